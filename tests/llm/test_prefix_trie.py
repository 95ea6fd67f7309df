"""Tests for the prefix trie, checked against brute-force prefix enumeration. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count

from fallreach.llm import prefix_trie as tries
from tests.llm.corpus import assert_rows_equal, documents, table

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]


def expected_nodes(conversations, count_tokens=lambda text: len(text.encode())):
    """Yield the expected trie nodes for a mapping of conversation IDs to sequences of (role, text)."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(path[:-1] for path in ids_by_prefix if path)
    for path, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(path)] == path]
        ending_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(path)
        )
        yield (
            ids[0],
            len(path),
            ids_by_prefix[path[:-1]][0] if path else None,
            len(ids),
            child_counts[path],
            sum(not child_counts[node] for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * count_tokens(node[-1][1])
                for node in subtree
                if node
            ),
            hashlib.sha256(ending_ids.encode()).hexdigest(),
        )


def random_conversations(seed, count=240):
    """Generate short conversations from a few phrases.

    About a third are duplicates of one conversation, and another third share its first turn.
    """
    rng = random.Random(seed)
    phrases = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("", "hi", "naïve 😀")
    ]
    shared_turns = rng.choices(phrases, k=4)
    ids = rng.sample(range(-50, 2000), count)
    turns_by_id = {
        conv_id: rng.choices(phrases, k=rng.randint(1, 5)) for conv_id in ids
    }
    return {
        conv_id: (turns, shared_turns, shared_turns[:1] + turns)[conv_id % 3]
        for conv_id, turns in turns_by_id.items()
    }


def make_messages_df(spark, conversations):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return documents(spark, rows, SCHEMA)


def collect_nodes(trie):
    return tries.with_ending_digests(trie).select(COLUMNS).collect()


def test_nodes_and_endings_with_duplicates_across_shards(any_scale):
    conversations = random_conversations(1)
    trie = tries.build_prefix_trie(make_messages_df(any_scale, conversations))
    assert_rows_equal(collect_nodes(trie), expected_nodes(conversations))
    ending_rows = trie.endings.collect()
    assert sorted(conv_id for row in ending_rows for conv_id in row.ends) == sorted(
        conversations
    )
    assert max(len(row.ends) for row in ending_rows) < len(conversations) / 5


@pytest.mark.parametrize(("session", "leg_length"), [("spark", 1), ("scaled_out", 4)])
def test_trie_is_independent_of_segment_length(request, session, leg_length):
    conversations = random_conversations(4, 90)
    long_conv = [("user", "again")] * 120
    conversations |= {
        3000: long_conv[:40],
        3001: long_conv,
        3002: long_conv[:77] + [("user", "stop")] * 9,
        -99: long_conv[:8],
    }
    trie = tries.build_prefix_trie(
        make_messages_df(request.getfixturevalue(session), conversations),
        leg_length=leg_length,
    )
    assert_rows_equal(collect_nodes(trie), expected_nodes(conversations))


def test_skewed_conversation_is_distributed_across_shards(spark, monkeypatch):
    captured_dfs, original_reduce = [], tries._reduced
    monkeypatch.setattr(
        tries, "_reduced", lambda df: captured_dfs.append(df) or original_reduce(df)
    )
    turn_exprs = (
        "if(id < 60000, 0, id DIV 5) AS conv_id",
        "id AS turn",
        "'user' AS role",
        "string(id) AS text",
    )
    trie = tries.build_prefix_trie(
        spark.range(90_000).selectExpr(*turn_exprs), leg_length=200
    )
    assert trie.nodes.selectExpr("count(*)", "max(depth)", "max(n_leaves)").first() == (
        90_001,
        60_000,
        6001,
    )
    assert (
        captured_dfs[-1].groupBy("shard").count().agg(F.max("count")).first()[0]
        < 90_000 / 4
    )


def test_edge_case_rows_and_long_conversations(spark):
    long_text = "word " * 200_000
    long_conv = [("user", str(i)) for i in range(300)]
    rows = [
        *((1, None, "system", "first"), (1, -4, None, None), (1, 9, "user", long_text)),
        *((2, 0, "system", "first"), (2, 1, "", ""), (2, 2, "user", long_text + "!")),
        *(
            (3, 0, "user", "twice"),
            (3, 0, "user", "twice"),
            (3, 0, "assistant", "tied"),
        ),
        *((4, 0, "ab", "c"), (5, 0, "a", "bc"), (None, 0, "user", "lost")),
        *(
            (conv_id, i, *turn)
            for conv_id, size in ((6, 300), (2**62, 250))
            for i, turn in enumerate(long_conv[:size])
        ),
    ]
    shared_prefix = [("system", "first"), ("", "")]
    conversations = {
        1: [*shared_prefix, ("user", long_text)],
        2: [*shared_prefix, ("user", long_text + "!")],
        3: [("assistant", "tied"), ("user", "twice"), ("user", "twice")],
        4: [("ab", "c")],
        5: [("a", "bc")],
        6: long_conv,
        2**62: long_conv[:250],
        -7: [],
        10: [],
    }
    ids_df = table(spark, [(10,), (-7,), (10,), (1,), (None,)], "conv_id long")
    assert_rows_equal(
        collect_nodes(tries.build_prefix_trie(documents(spark, rows, SCHEMA), ids_df)),
        expected_nodes(conversations),
    )


def test_drops_splitters_over_broadcast_limit_and_supports_word_tokens(
    scaled_out, monkeypatch
):
    monkeypatch.setattr(tries, "SKELETON_BYTES", 200)
    skeletons, build_skeleton = [], tries._skeleton
    monkeypatch.setattr(
        tries,
        "_skeleton",
        lambda *args: skeletons.append(build_skeleton(*args)) or skeletons[0],
    )
    conversations = random_conversations(2)
    word_count = regexp_count("text", lit(r"\S+"))
    trie = tries.build_prefix_trie(
        make_messages_df(scaled_out, conversations), tokens=word_count
    )
    assert_rows_equal(
        collect_nodes(trie),
        expected_nodes(conversations, lambda text: len(text.split())),
    )
    assert 0 < sum(len(path) for path, _ in skeletons[0].splitters) <= 200


@pytest.mark.parametrize("ids", [[], [(5,)]])
def test_empty_messages_table(spark, ids):
    trie = tries.build_prefix_trie(
        documents(spark, [], SCHEMA), table(spark, ids, "conv_id long")
    )
    assert_rows_equal(
        collect_nodes(trie), expected_nodes({conv_id: [] for (conv_id,) in ids})
    )
