"""Test that pivot-based clustering finds the same components as all-pairs comparison within each bucket."""

import random

from pyspark.sql import functions as F

from dunlin.llm.linking import connected_components, cluster_postings
from dunlin.llm.scratch import Scratch, materialize
from dunlin.operators.frames import create_small_table
from dunlin.sources import files
from tests.llm.support import naive_connected_components


def test_connected_components_of_long_paths_and_star_graph(spark):
    shuffled_nodes = random.Random(1).sample(range(150), 150)
    paths = [shuffled_nodes[:100], shuffled_nodes[100:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(900, 1000)
    ]
    with Scratch(spark) as scratch:
        actual = connected_components(
            create_small_table(spark, edges, "node bigint, other bigint"), scratch
        ).collect()
    expected = {
        node: min(group)
        for group in (*paths, range(900, 1000))
        for node in group
        if node != min(group)
    }
    assert dict(actual) == expected and len(actual) == len(expected)


def test_skewed_bucket_finds_all_links_with_few_comparisons(spark):
    rng = random.Random(2)
    hot_nodes = range(100, 1100)
    other_nodes = range(60)
    buckets = {node: set(rng.sample(range(1, 12), 2)) for node in other_nodes}
    # The hot bucket's first pivot (70) matches nothing, and two other outliers (77, 84) match only each other.
    buckets |= {node: {0} for node in (*hot_nodes, 70, 77, 84)}
    comparison_counts = []

    def verify_pairs(pairs_df):
        comparison_counts.append(pairs_df.count())
        is_similar = F.abs(F.col("node") - F.col("other")) == 7
        min_node = F.least("node", "other")
        return pairs_df.filter((min_node >= 100) | (is_similar & (min_node != 70)))

    rows = [
        (bucket, node, node % 13)
        for node, node_buckets in buckets.items()
        for bucket in node_buckets
    ]
    with Scratch(spark) as scratch:
        postings_df = create_small_table(
            spark, rows, "bucket bigint, node bigint, trait int"
        )
        actual = dict(
            cluster_postings(
                postings_df, "a.trait + b.trait != 7", verify_pairs, scratch
            ).collect()
        )
    expected = naive_connected_components(
        other_nodes,
        lambda a, b: buckets[a] & buckets[b] and b - a == 7 and a % 13 + b % 13 != 7,
    )
    expected |= dict.fromkeys(hot_nodes, 100) | {84: 77}
    assert actual == {node: root for node, root in expected.items() if node != root}
    assert sum(comparison_counts) < 6 * len(hot_nodes)


def test_scratch_cleanup_deletes_temp_files_and_preserves_materialized_tables(spark):
    with Scratch(spark) as scratch:
        temp_df = scratch.keep(spark.range(3))
        materialized_df, (part_file, *_) = materialize(temp_df), temp_df.inputFiles()
    assert not files.exists(spark, part_file) and materialized_df.count() == 3
