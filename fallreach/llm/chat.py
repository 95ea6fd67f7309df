"""Deduplicate cumulative chat snapshots, then render the remaining conversations for training.

A chat service that logs the full history on every request writes one snapshot of a conversation
per turn. Each message gets a rolling hash of the conversation prefix ending at it. A conversation whose
final hash also occurs midway through another is a prefix of that one, and an anti-join
removes it. Deduplication uses only digests; the retained texts are collected once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    isnull,
    length,
    lit,
    md5,
    replace,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from fallreach.llm.columns import whole_text
from fallreach.operators.ranking import scan_in_order
from fallreach.operators.skew import join_lookup
from fallreach.session import checkpoint


@dataclass(frozen=True)
class ChatTemplate:
    """The message format and the roles to train on. Defaults to ChatML.

    To prevent message injection, `escape` is inserted after the first character of any `before_role` or
    `end_of_message` marker found in a role or text. Within a role, it also replaces `after_role`.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_message: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"
    escape: str = "\\"

    def _defused(self, text: Column) -> Column:
        for marker in filter(None, (self.before_role, self.end_of_message)):
            text = replace(text, lit(marker), lit(marker[0] + self.escape + marker[1:]))
        return text

    def _header(self, message: Column) -> Column:
        role = self._defused(
            replace(message["role"], lit(self.after_role), lit(self.escape))
        )
        return concat(
            lit(self.before_role),
            coalesce(role, lit(self.missing_role)),
            lit(self.after_role),
        )

    def text(self, messages: Column) -> Column:
        """Render an array of messages, each with `role` and `text`, as a single string."""
        suffix = lit(self.end_of_message + self.separator)
        rendered = transform(
            messages,
            lambda msg: concat(self._header(msg), self._defused(msg["text"]), suffix),
        )
        return array_join(rendered, "")

    def trained_spans(self, messages: Column) -> Column:
        """Return the zero-based code point spans in `text` of messages from `trained_roles`, including end markers."""

        def accumulate_spans(acc: Column, message: Column) -> Column:
            start = acc["length"] + length(self._header(message))
            end = (
                start
                + length(self._defused(message["text"]))
                + len(self.end_of_message)
            )
            appended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(message["role"].isin(*self.trained_roles), appended).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        initial = expr(
            "struct(0L AS length, cast(array() AS array<struct<start: long, end: long>>) AS spans)"
        )
        return aggregate(messages, initial, accumulate_spans)["spans"]


def _hash_messages(conversations: DataFrame) -> DataFrame:
    """Compute a `digest` of each message's role and text. Ids and turns are wrapped in structs for null-safe joins."""
    role = col("role").cast("string")
    encoded_role = coalesce(
        concat(length(role).cast("string"), lit(":"), role), lit("-")
    )
    return conversations.select(
        struct(isnull("conv_id").alias("unnamed"), "conv_id").alias("conversation"),
        struct(isnull("turn").alias("unnumbered"), "turn", role.alias("role")).alias(
            "place"
        ),
        unhex(md5(concat(encoded_role, whole_text()))).alias("digest"),
        whole_text(),
    )


def _compute_prefix_hashes(messages: DataFrame) -> DataFrame:
    """Add a one-based `position`, a `prefix` hash and a `last` flag to each distinct message.

    The rolling hash is a pair of running sums of 64-bit hashes of position and digest. Partial sums can be
    combined across partitions, so a conversation of any length is hashed in parallel.
    """
    deduplicated = checkpoint(messages.drop("text").distinct())
    numbered = scan_in_order(
        deduplicated,
        ["conversation"],
        ["place", "digest"],
        running={"position": lit(1)},
        following={"more": lit(1)},
    )
    hashes = {
        name: xxhash64(lit(name), "position", "digest").cast("decimal(28)")
        for name in ("high", "low")
    }
    hashed = scan_in_order(numbered, ["conversation"], ["position"], running=hashes)
    prefix_expr = "struct(position, high, low) AS prefix"
    return hashed.selectExpr(
        *deduplicated.columns, "position", prefix_expr, "more IS NULL AS last"
    )


def _select_maximal(prefixes: DataFrame) -> DataFrame:
    full_conversations = prefixes.filter("last").groupBy("prefix")
    full_conversations = full_conversations.agg(
        F.min("conversation").alias("conversation"), count("*").alias("copies")
    )
    proper_prefixes = prefixes.filter("NOT last").select("prefix").distinct()
    maximal = full_conversations.join(proper_prefixes.hint("merge"), "prefix", "anti")
    return maximal.selectExpr("conversation", "copies", "prefix.position AS n_messages")


def find_maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Return `conv_id`, `copies` and `n_messages` for the conversations that `format_conversations` keeps."""
    return _select_maximal(
        _compute_prefix_hashes(_hash_messages(conversations))
    ).select("conversation.conv_id", "copies", "n_messages")


def _assign_parts(
    messages: DataFrame, prefixes: DataFrame, maximal: DataFrame, part_size: int | None
) -> DataFrame:
    """Join messages to the `maximal` conversations and assign each message a `part` number."""
    if part_size is None:
        return join_lookup(messages, maximal, ["conversation"]).withColumn(
            "part", lit(0).cast("long")
        )
    join_keys = ["conversation", "place", "digest"]
    part_numbers = prefixes.selectExpr(
        *join_keys, f"(position - 1) DIV {part_size} AS part"
    )
    return join_lookup(
        messages, join_lookup(part_numbers, maximal, ["conversation"]), join_keys
    )


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    messages_per_part: int | None = None,
) -> DataFrame:
    """Render conversations that are not a prefix of a longer one, keeping the smallest id among duplicates.

    Takes one row per message: `conv_id`, `turn`, `role` and `text`. Conversations are compared by
    their roles and full texts in turn order, ignoring the actual turn numbers. Returns `conv_id`,
    `copies` (the number of identical conversations logged), `n_messages`, `part`, `text` and
    `trained_spans`, the (start, end) ranges of the text to compute the loss on. Each conversation
    is one row (part 0) regardless of length, unless `messages_per_part` is set to split it.

    Duplicate rows count once. Distinct messages with the same turn are all kept, ordered by role and
    then by digest. Null turns sort last, null text is treated as empty, and a null role is rendered as
    the template's `missing_role`. Rows with a null id form one conversation, which ranks last in ties.
    Empty input returns no rows.
    """
    messages = _hash_messages(conversations)
    prefixes = _compute_prefix_hashes(messages)
    parts = (
        _assign_parts(messages, prefixes, _select_maximal(prefixes), messages_per_part)
        .groupBy("conversation", "copies", "n_messages", "part")
        .agg(
            sort_array(
                collect_set(struct("place", F.hex("digest"), "place.role", "text"))
            ).alias("messages")
        )
    )
    return parts.select(
        "conversation.conv_id",
        "copies",
        "n_messages",
        "part",
        template.text(col("messages")).alias("text"),
        template.trained_spans(col("messages")).alias("trained_spans"),
    )
