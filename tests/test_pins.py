"""Query planning stays cheap when a loop repeatedly joins and materializes DataFrames."""

from dunlin.sources.workspace import pin


def test_size_estimates_do_not_compound_across_iterations(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(50).selectExpr("id", "1L AS n")
    for _ in range(7):
        df = pin(
            df.join(df.selectExpr("id", "n AS more"), "id").selectExpr(
                "id", "n + more AS n"
            )
        )
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**72
    assert sorted(map(tuple, df.collect())) == [(i, 128) for i in range(50)]
