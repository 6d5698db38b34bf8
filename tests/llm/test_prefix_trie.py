"""Test the burst trie against a reference trie built one turn at a time. All chat turns here are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from dunlin.llm.digests import ID_RANGE_SIZE, compute_id_digests
from dunlin.llm.prefix_trie import build_prefix_trie
from dunlin.operators.frames import create_small_table
from tests.llm.support import COLLIDING_COLUMN_NAMES, naive_trie


def make_turns_df(spark, rows):
    df = create_small_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*COLLIDING_COLUMN_NAMES, "suffix", "heads", "depth", "step")
        ),
    )


def assert_trie_matches_reference(trie, conversations):
    expected_nodes = naive_trie(conversations)
    expected_ends = {}
    for node in expected_nodes:
        ending_conv_ids = node.pop("ends")
        node["ending"] = min(ending_conv_ids, default=None)
        expected_ends |= dict.fromkeys(ending_conv_ids, node["ending"])
    actual_nodes = [
        row.asDict() for row in trie.nodes.orderBy("conv_id", "depth").collect()
    ]
    assert actual_nodes == sorted(
        expected_nodes, key=lambda node: (node["conv_id"], node["depth"])
    )
    assert sorted(map(tuple, trie.ends.collect())) == sorted(expected_ends.items())


@pytest.mark.parametrize("capacity", [1, 12, 10_000])
def test_nodes_are_independent_of_container_capacity(spark, capacity):
    rng = random.Random(capacity)
    turns = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("hi", "¿qué tal?", "")
    ]
    paths = [
        rng.choices(turns[: rng.randint(2, 6)], k=rng.randint(1, 7)) for _ in range(400)
    ]
    # Add one session that is logged again after every turn, and another with many exact duplicates.
    session = [("user", f"step {i}") for i in range(40)]
    paths += [session[:length] for length in range(1, 41)] + [
        [("system", "be brief"), ("user", "ping")]
    ] * 200
    conversations = dict(zip(rng.sample(range(-1000, 1000), len(paths)), paths))
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, path in conversations.items()
        for i, turn in enumerate(path)
    ]
    assert_trie_matches_reference(
        build_prefix_trie(make_turns_df(spark, rows), capacity=capacity), conversations
    )


def test_handles_nulls_duplicates_long_texts_and_empty_conversations(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, 5, "user", None),
        (1, None, None, "first"),
        (2, 0, "", "first"),
        (2, 1, "user", ""),
        (3, 0, "user", "again"),
        (3, 0, "user", "again"),
        (4, 0, "usera", "gain"),
        (5, 0, "user", long_text),
        (6, 0, "user", long_text),
        (7, 0, "user", f"{long_text}!"),
        (None, 0, "user", "nobody's"),
    ]
    shared_turns = [("", "first"), ("user", "")]
    conversations = {
        0: [],
        1: shared_turns,
        2: shared_turns,
        3: [("user", "again")] * 2,
    }
    conversations |= {conv_id: [(role, text)] for conv_id, _, role, text in rows[6:-1]}
    conv_ids_df = create_small_table(spark, [(0,), (1,), (None,)], "conv_id bigint")
    assert_trie_matches_reference(
        build_prefix_trie(make_turns_df(spark, rows), conv_ids_df), conversations
    )


def test_orders_tied_turns_deterministically_and_supports_custom_token_counts(spark):
    rows = [
        (1, 0, "user", "a b c"),
        (1, 0, "user", "d e"),
        (2, 7, "user", "d e"),
        (2, 7, "user", "a b c"),
    ]
    trie = build_prefix_trie(
        make_turns_df(spark, rows), tokens=F.size(F.split("text", " "))
    )
    root, *descendants = trie.nodes.orderBy("depth").collect()
    assert (
        root.saved_tokens,
        root.n_leaves,
        [node.n_convs for node in descendants],
    ) == (5, 1, [2, 2])


def test_empty_input_produces_empty_trie(spark):
    trie = build_prefix_trie(make_turns_df(spark, []))
    assert trie.nodes.collect() == trie.ends.collect() == []


def test_digest_covers_all_id_ranges_in_group(spark):
    groups = {
        1: range(-3 * ID_RANGE_SIZE, 9 * ID_RANGE_SIZE, 7),
        2: [2**63 - 1],
        3: [9, 10],
    }
    ids_df = create_small_table(
        spark,
        [(name, member_id) for name, ids in groups.items() for member_id in ids],
        "name bigint, id bigint",
    )
    expected = {
        name: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        for name, ids in groups.items()
    }
    assert (
        dict(compute_id_digests(ids_df.repartition(3), "name", "id").collect())
        == expected
    )
