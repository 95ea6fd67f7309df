"""Fingerprint documents by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only Spark expressions.

A rolling hash is computed for every k-gram of tokens. The minimum of each window of consecutive hashes is
selected along with its position, taking the rightmost on ties. Selection depends only on the window, so two
texts that share k + window - 1 consecutive tokens are guaranteed to share a fingerprint in that passage, while
a shared passage of fewer than k tokens is never detected. About 2 / (window + 1) of the hashes are retained.

Each text is processed within its row in linear time, so fingerprinting never shuffles.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    concat,
    concat_ws,
    element_at,
    expr,
    flatten,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from fallreach.llm.columns import doc_id, whole_text
from fallreach.operators.shapes import with_column_once
from fallreach.operators.skew import join_lookup

# Token patterns. Each Chinese or Japanese character is its own token, and very long words are split.
WORDS = r"[^\s\x{2E80}-\x{9FFF}]{1,24}|\S"
CHARACTERS = r"\S"

# Spark copies an array on every append, so the rolling hash is computed in chunks of this many k-grams.
_STRETCH = 16


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `func` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _update_rolling_hash(state: Column, token: Column) -> Column:
    return _rotate_left(state, 1).bitwiseXOR(token)


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: `k` tokens per hash, `window` hashes per window and a `token` regex such as `WORDS`."""

    k: int = 5
    window: int = 8
    token: str = WORDS

    def __post_init__(self):
        if not (1 <= self.k < 64 and self.window >= 1):
            raise ValueError(
                "k must lie between 1 and 63, and the window must be positive"
            )

    @property
    def guarantee(self) -> int:
        """The minimum length, in tokens, at which a shared passage is guaranteed to be detected."""
        return self.k + self.window - 1

    def _token_hashes(self, text: Column) -> Column:
        """Hash each token, zero-padding the array to at least k elements."""
        hashes = transform(
            regexp_extract_all(lower(text), lit(self.token), 0),
            lambda token: xxhash64(token),
        )
        return _evaluate_once(
            hashes,
            lambda arr: concat(
                arr, array_repeat(lit(0).cast("long"), self.k - size(arr))
            ),
        )

    def _gram_hashes(self, tokens: Column) -> Column:
        """Compute the cyclic polynomial rolling hash of every k-gram (Cohen, 1997)."""
        last_start = size(tokens) - self.k

        def append_next_hash(hashes: Column, start: Column) -> Column:
            extended = _update_rolling_hash(
                element_at(hashes, -1), tokens[start + (self.k - 1)]
            )
            return array_append(
                hashes, extended.bitwiseXOR(_rotate_left(tokens[start - 1], self.k))
            )

        def hash_chunk(start: Column) -> Column:
            initial = array(
                aggregate(
                    F.slice(tokens, start + 1, self.k),
                    lit(0).cast("long"),
                    _update_rolling_hash,
                )
            )
            next_starts = sequence(start + 1, least(start + (_STRETCH - 1), last_start))
            return when(
                start < last_start, aggregate(next_starts, initial, append_next_hash)
            ).otherwise(initial)

        return flatten(
            transform(sequence(lit(0), last_start, lit(_STRETCH)), hash_chunk)
        )

    def _winners(self, padded: Column) -> Column:
        num_hashes = size(padded) - 2

        def is_window_minimum(index: Column) -> Column:
            left_span = when(padded[index - 1] < padded[index], 0)
            right_span = when(padded[index + 1] <= padded[index], 0)
            for offset in range(2, self.window):
                left_span = left_span.when(
                    get(padded, index - offset) < padded[index], offset - 1
                )
                right_span = right_span.when(
                    padded[index + offset] <= padded[index], offset - 1
                )
            span = (
                left_span.otherwise(self.window) + right_span.otherwise(self.window) + 1
            )
            return (span >= self.window) | (span >= num_hashes)

        indices = F.filter(sequence(lit(1), num_hashes), is_window_minimum)
        return transform(
            indices,
            lambda index: struct(
                (index - 1).alias("position"), padded[index].alias("hash")
            ),
        )

    def selected(self, hashes: Column) -> Column:
        """Return the `position` and `hash` of each window's rightmost minimum. A short input forms a single window.

        A hash is selected if a window fits between the nearest smaller hash on its left and the nearest smaller
        or equal hash on its right. Finding those takes a few steps on average, regardless of the window size.
        """
        sentinel = array(lit(-(1 << 63)))
        return _evaluate_once(concat(sentinel, hashes, sentinel), self._winners)

    def fingerprint(self, text: Column) -> Column:
        """Return the `selected` hashes of a non-null text, in order. Positions are zero-based token offsets."""
        return self.selected(
            _evaluate_once(self._token_hashes(text), self._gram_hashes)
        )


def likeness(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity, from 0 to 1, of the hashes in two fingerprints."""
    hashes = first["hash"], second["hash"]
    return size(array_intersect(*hashes)) / size(array_union(*hashes))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as POSITION:HASH entries, with the hashes in hexadecimal."""
    entries = transform(
        fingerprint,
        lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return array_join(entries, " ")


def with_fingerprint(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Add the fingerprint of a text column, computed once per row; see `fingerprint_documents`."""
    return with_column_once(df, output_col, winnowing.fingerprint(whole_text(text_col)))


def fingerprint_documents(
    documents: DataFrame, winnowing: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return each document's `doc_id` and `fingerprint`, an array of `position` and `hash` structs.

    Texts are never truncated, and case and whitespace are ignored. A text with fewer than k tokens gets a
    single hash of all its tokens; null, empty and blank texts all have the same fingerprint.
    Every row is returned, including duplicates and rows with a null id. Empty input yields no rows.
    """
    return with_fingerprint(
        documents.select(doc_id(), "text"), winnowing=winnowing
    ).drop("text")


def locate_passages(
    passages: DataFrame,
    documents: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Find where documents quote any of the given `passages`, which have `passage_id` and `text` columns.

    Returns `passage_id` and `doc_id` for each pair with a common fingerprint, including all pairs that share
    `winnowing.guarantee` consecutive tokens. `matches` counts the document's fingerprints that also occur in
    the passage; they lie in the token range [`start`, `end`). Rows with the same id are aggregated together,
    and texts without tokens match nothing. Frequent fingerprints are spread across tasks to limit skew.
    """

    def build_postings(texts: DataFrame) -> DataFrame:
        return (
            fingerprint_documents(texts, winnowing)
            .selectExpr("doc_id", "inline(fingerprint)")
            .filter("hash != 0")
        )

    passage_hashes = build_postings(
        passages.selectExpr("passage_id AS doc_id", "text")
    ).selectExpr("doc_id AS passage_id", "hash")
    return (
        join_lookup(build_postings(documents), passage_hashes.distinct(), ["hash"])
        .groupBy("passage_id", "doc_id")
        .agg(
            *map(
                expr,
                (
                    "count(*) AS matches",
                    "min(position) AS start",
                    f"max(position) + {winnowing.k} AS end",
                ),
            )
        )
    )
