"""Ranks, scans, quantiles and range joins match their naive implementations on skewed data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from dunlin.operators.correlation import pairwise_correlations
from dunlin.operators.frames import join_lookup, create_small_table
from dunlin.operators.ordered import (
    BLOCK_COLUMN,
    RangeBlocks,
    scan_aggregates,
    scan_top_k,
    top_per_group,
    with_row_number,
    with_random_row_number,
)
from dunlin.operators.quantiles import (
    exact_quantiles,
    value_counts,
    with_percentile_rank,
)
from dunlin.operators.spans import join_days_to_spans
from tests.support import assert_same_rows, records


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 5 + ["a", "b", 'q"uote', "ñ"]
    rows = [
        (i, rng.choice(keys), rng.choice([None, 0.0, 1.5, rng.gauss(0, 9)]))
        for i in range(3000)
    ]
    return create_small_table(spark, rows, "id int, key string, value double")


def test_large_groups_are_split_into_small_blocks(skewed):
    block_sizes = (
        RangeBlocks(skewed, ["key"], ["value", "id"])
        .place(skewed)
        .groupBy("key", BLOCK_COLUMN)
        .count()
        .collect()
    )
    assert max(row["count"] for row in block_sizes) < 0.3 * skewed.count()
    assert {row.key for row in block_sizes if row[BLOCK_COLUMN]} == {"hot", None}


@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_number_matches_window_function(skewed, within):
    order_by = [-F.col("value"), "id"]
    window = Window.partitionBy(*within)
    expected = skewed.withColumns(
        {
            "posicion": F.row_number().over(window.orderBy(*order_by)),
            "posicion_total": F.count("*").over(window),
        }
    )
    assert_same_rows(with_row_number(skewed, order_by, within), expected)


def test_row_number_handles_empty_input(skewed):
    assert with_row_number(skewed.where("id < 0"), ["id"]).isEmpty()


@pytest.mark.parametrize("count", [3, 1100])
def test_top_per_group_with_small_and_large_limits(skewed, count):
    ranked_df = skewed.withColumn(
        "posicion",
        F.row_number().over(Window.partitionBy("key").orderBy("value", "id")),
    )
    assert_same_rows(
        top_per_group(skewed, ["value", "id"], ["key"], count),
        ranked_df.where(f"posicion <= {count}"),
    )


def test_random_row_number_is_independent_of_partitioning(skewed):
    duplicates_df = skewed.drop("id")
    assert_same_rows(
        with_random_row_number(duplicates_df.repartition(5)),
        with_random_row_number(duplicates_df.orderBy("value")),
    )


@pytest.mark.parametrize("descending", [False, True])
def test_scan_matches_sequential_loop(skewed, descending):
    input_df = skewed.selectExpr(
        "*",
        "1 AS seen",
        "int(value > 5) AS mark",
        "value AS latest",
        "value AS first",
        "double(NULL) AS second",
        "double(NULL) AS third",
    )

    def scan_step(df, window):
        aggregated_df = scan_aggregates(
            df, window, sums=["seen"], latest=["latest"], marks={"mark": "seen"}
        )
        return scan_top_k(
            aggregated_df, window, ["first", "second", "third"]
        ).withColumn("before", F.lag("id").over(window))

    rows_by_key = {}
    scanned_rows = records(
        RangeBlocks(input_df, ["key"], ["id"]).scan(input_df, scan_step, descending)
    )
    for row in sorted(scanned_rows, key=lambda row: row["id"], reverse=descending):
        seen_rows = rows_by_key.setdefault(row["key"], [])
        assert row["before"] == (seen_rows[-1]["id"] if seen_rows else None)
        seen_rows.append(row)
        values = [
            record["value"] for record in seen_rows if record["value"] is not None
        ]
        marked_positions = [
            position
            for position, record in enumerate(seen_rows, 1)
            if (record["value"] or 0) > 5
        ]
        assert (row["seen"], row["mark"], row["latest"]) == (
            len(seen_rows),
            max(marked_positions, default=0),
            [None, *values][-1],
        )
        assert [row["first"], row["second"], row["third"]] == [
            *sorted(values, reverse=True),
            None,
            None,
            None,
        ][:3]
    assert len(scanned_rows) == skewed.count()


def test_quantiles_match_numpy(skewed):
    percentiles = {
        f"p{percentile}": percentile for percentile in (0, 1, 25, 50, 70, 99, 100)
    }
    actual = exact_quantiles(
        value_counts(skewed, ["id", "value"], ["key"]), percentiles, ["key", "variable"]
    ).collect()
    assert len(actual) == 12
    for row in actual:
        values = [
            record[row.variable]
            for record in records(skewed)
            if record["key"] == row.key
        ]
        expected = np.nanpercentile(
            np.array(values, dtype=float), list(percentiles.values())
        )
        assert [row[name] for name in percentiles] == pytest.approx(expected)


def test_percentile_rank_averages_ties(skewed):
    result_pdf = (
        with_percentile_rank(skewed, ["key"], "value", "share").toArrow().to_pandas()
    )
    expected = result_pdf.groupby("key", dropna=False)["value"].rank(
        pct=True, na_option="top"
    )
    assert len(result_pdf) == skewed.count() and np.allclose(
        result_pdf["share"], expected
    )


def test_correlations_are_stable_across_batches_with_large_offset(spark):
    df = spark.range(45_000, numPartitions=2).selectExpr(
        "1e9 + sin(id) AS a",
        "if(id % 7 = 0, NULL, sin(id) + id / 9000) AS b",
        "if(id % 7 = 0, id, 4) AS c",
    )
    correlations = {
        (row.var1, row.var2): row["corr"]
        for row in pairwise_correlations(df, df.columns).collect()
    }
    centred_pdf = df.toArrow().to_pandas().eval("a = a - 1e9")
    assert correlations["a", "b"] == pytest.approx(
        centred_pdf.corr().loc["a", "b"], rel=1e-7
    )
    assert correlations["b", "c"] is None


def test_range_join_matches_filtered_join(spark):
    rng = random.Random(2)
    base_date = date(1969, 11, 1)
    start_dates = [base_date + timedelta(rng.randint(0, 150)) for _ in range(80)]
    spans = [
        (n % 2, start, start + timedelta(rng.choice([-2, 0, 31, 32, 70, 90_000])))
        for n, start in enumerate(start_dates)
    ]
    spans = create_small_table(spark, spans, "key int, first date, last date")
    days = create_small_table(
        spark,
        [(n % 3, base_date + timedelta(n)) for n in range(250)],
        "key int, day date",
    )
    expected = days.join(spans, "key").where("day BETWEEN first AND last")
    assert_same_rows(
        join_days_to_spans(days, spans, ["key"], "day", "first", "last"), expected
    )


def test_join_lookup_matches_left_join(spark, skewed):
    lookup_df = create_small_table(
        spark, [("hot", 1), ("a", 2), (None, 3)], "key string, found int"
    )
    assert_same_rows(
        join_lookup(skewed, lookup_df, "key"), skewed.join(lookup_df, "key", "left")
    )
