"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from collections import Counter

import pytest

from dunlin.features.paid_history import with_paid_summary
from dunlin.models.history import PredictionHistory
from dunlin.operators.frames import join_lookup, summarise
from dunlin.plans.operations.ledger_views import invoices_at_cutoff
from dunlin.plans.operations.queues import prioritized_queue
from dunlin.plans.scoring.what_if import what_if_sweep
from dunlin.session import apply_defaults
from dunlin.sources.store import Store
from dunlin.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_queue_pushes_down_filters_and_limits_before_shuffle(spark, sample, plan_of):
    plan = plan_of(prioritized_queue(spark, sample))
    assert (
        "EqualTo(fecha_corte,2023-01-30)" in plan
        and "LessThanOrEqual(fecha_emision,2023-01-30)" in plan
    )
    assert "row_number(), 200, Partial" in plan
    assert not any(
        "updated_at" in read_schema
        for read_schema in re.findall("ReadSchema: .*", plan)
    )


def test_queue_prunes_published_history_to_one_month_partition(
    spark, sample, plan_of, tmp_path
):
    store = Store(spark, tmp_path)
    with store.release() as release:
        PredictionHistory(sample, store).save(release)
        for table_name in ("facturas", "clientes", "segmentos_cliente"):
            release.append(table_name, read_table(spark, sample, table_name))
    queue_df = prioritized_queue(spark, store.root)
    assert re.search(r"PartitionFilters: .*mes_corte#\d+ = 202301", plan_of(queue_df))
    assert_same_rows(queue_df, prioritized_queue(spark, sample))


def test_client_with_many_cutoffs_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    issued_df = session.range(60).selectExpr(
        "'one' AS cliente_id", "date_from_unix_date(int(id)) AS fecha_emision"
    )
    payment_exprs = (
        "fecha_emision + 3 AS fecha_pago_real",
        "1D AS monto",
        "0 AS dias_mora_real",
    )
    invoices_df = issued_df.selectExpr(
        "*", "string(fecha_emision) AS factura_id", *payment_exprs
    )
    cutoffs_df = issued_df.selectExpr(
        "*", "explode(sequence(fecha_emision, fecha_emision + 49)) AS fecha_corte"
    )
    result_rows = (
        with_paid_summary(cutoffs_df, invoices_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert max(Counter(row.task for row in result_rows).values()) < len(result_rows) / 3
    paid_counts = [
        (row.fecha_emision.toordinal(), row.fecha_corte.toordinal(), row.history.paid)
        for row in result_rows
    ]
    first_issue_day = min(paid_counts)[0]
    assert all(
        num_paid == max(min(issue_day, cutoff_day - 2) - first_issue_day, 0)
        for issue_day, cutoff_day, num_paid in paid_counts
    )


@pytest.mark.parametrize("job", [invoices_at_cutoff, what_if_sweep])
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    spark, larger_sample, plan_of, job
):
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|EvalPython|InArrow",
        plan_of(job(spark, larger_sample)),
    )


def test_skew_join_optimization_applies_when_joining_an_aggregate(spark, plan_of):
    session = spark.newSession()
    apply_defaults(session)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    skewed_df = session.range(90_000).selectExpr(
        "nullif(if(id % 3 = 0, 0, id), -1) AS key", "xxhash64(id) AS payload"
    )
    joined_df = join_lookup(
        skewed_df, summarise(skewed_df, "key", copies="count(*)"), "key"
    )
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_defaults_do_not_override_user_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    apply_defaults(session)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
