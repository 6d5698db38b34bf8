"""Partitioning rows into tiles shuffles each input only once."""

import pyarrow as pa

from dunlin.operators.tiles import in_tiles
from dunlin.sources.workspace import pin


def test_tiling_shuffles_each_input_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = pin(session.range(900).selectExpr("string(id % 3) AS cell", "id"))
    pair_counts_df = in_tiles(
        df,
        df,
        lambda left, right: pa.table({"n": [len(left) * len(right)]}),
        "n bigint",
        100,
        200,
    )
    pair_counts_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert pair_counts_df.groupBy().sum("n").first()[0] == 3 * 300**2
