"""Shared helpers for the corpus tests."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.tables import SCHEMAS
from dunlin.operators.frames import create_small_table

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "key",
    "row",
    "node",
    "line",
    "size",
    "score",
    "spans",
    "sections",
    "hits",
    "first",
    "root",
    "dotted.name",
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of id, text and ``extra_schema``, plus columns that test for name collisions."""
    df = create_small_table(
        spark, rows, f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}"
    ).repartition(3)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def make_text(seed: int, words: int) -> str:
    """Generate a sequence of random pseudo-words that is distinct for each seed."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions."""
    return " ".join(
        f"{word}{position}" if position in positions else original
        for position, original in enumerate(text.split(" "))
    )


def naive_connected_components(nodes: Sequence, are_linked: Callable) -> dict:
    """Map each of the sorted nodes to the first node in its connected component, by comparing all pairs."""
    roots = {node: node for node in nodes}
    for first, second in combinations(nodes, 2):
        if roots[first] != roots[second] and are_linked(first, second):
            new_root, old_root = sorted((roots[first], roots[second]), key=nodes.index)
            roots = {
                node: new_root if root == old_root else root
                for node, root in roots.items()
            }
    return roots


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the corpus tables at ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def naive_periodic_runs(
    words: Sequence, min_length: int = 24, min_exponent: int = 3
) -> list[tuple[int, int, int]]:
    """Return the start, length and period of every periodic run, by trying each possible period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_exponent + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_run = lengths >= max(min_length, min_exponent * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_repeats(words: Sequence[str], runs: Iterable[tuple[int, int, int]]) -> str:
    """Join the words, dropping everything after the first period of each run."""
    dropped = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped
    )


def naive_trie(conversations: Mapping[int, Sequence[tuple[str, str]]]) -> list[dict]:
    """Build the prefix trie by inserting each conversation turn by turn, and return its nodes."""
    nodes = {}
    for conv_id, turns in sorted(conversations.items()):
        parent = None
        for depth, turn in enumerate([("", ""), *turns]):
            new_node = {
                "conv_id": conv_id,
                "depth": depth,
                "above": parent,
                "n_tokens": len(turn[1].encode()),
                "ends": [],
            }
            parent = nodes.setdefault((id(parent), turn), Counter(new_node))
            parent["n_convs"] += 1
        parent["ends"].append(conv_id)
    for node in sorted(nodes.values(), key=lambda node: -node["depth"]):
        parent = node.pop("above")
        node["parent_conv_id"] = parent and parent["conv_id"]
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["n_tokens"]
        if parent:
            parent.update(
                n_children=1,
                n_leaves=node["n_leaves"],
                saved_tokens=node["saved_tokens"],
            )
    return [{"n_children": 0, **node} for node in nodes.values()]
