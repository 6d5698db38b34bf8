"""A metric tree search that reaches every block does not replicate its query points per block."""

import numpy as np
import pyarrow as pa

from dunlin.operators.clustering import metric_tree
from dunlin.operators.frames import create_small_table
from dunlin.operators.tiles import in_tiles
from dunlin.sources.workspace import pin


def test_query_is_shuffled_once_per_region_and_compared_with_all_other_blocks(
    spark, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(1500, 20)).tolist()
    points_df = create_small_table(
        spark, enumerate(vectors), "node bigint, vector array<double>"
    )
    tree = metric_tree.MetricTree(
        pin(points_df.selectExpr("*", "'' AS cell")), block_points=32
    )
    shuffled_counts = []

    def spy_in_tiles(queries_df, *args):
        shuffled_counts.append(queries_df.count())
        return in_tiles(queries_df, *args)

    def count_pairs(queries, candidates, pairs):
        return pa.table(
            {
                "node": queries["node"],
                "met": np.bincount(pairs.seekers, minlength=len(queries)),
            }
        )

    monkeypatch.setattr(metric_tree, "in_tiles", spy_in_tiles)
    exhaustive_search = metric_tree.SearchSpec(
        lambda queries, peaks: 100.0, count_pairs, "node bigint, met bigint"
    )
    pair_counts = dict(
        tree.search_abroad(exhaustive_search, tree.points, tree.points)
        .groupBy("node")
        .sum("met")
        .collect()
    )
    own_block_sizes = (
        tree.points.join(tree.cells, "cell").select("node", "size").collect()
    )
    assert pair_counts == {node: len(vectors) - size for node, size in own_block_sizes}
    assert max(shuffled_counts) <= 2 * len(vectors)
