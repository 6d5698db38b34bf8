"""Snapshots are split and prepared for training without an extra sort or shuffle."""

from dunlin.models.training import TRAIN, TrainingSet, labelled_rows
from dunlin.operators.splits import with_split
from dunlin.sources.workspace import pin


def test_large_split_table_uses_hash_join_instead_of_sorting_snapshots(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    invoices_df = session.range(120_000).selectExpr("string(id) AS factura_id")
    assignments_df = invoices_df.selectExpr(
        "*", "if(endswith(factura_id, '0'), 'test', 'train') AS conjunto"
    )
    split_df = with_split(
        invoices_df.selectExpr("*", "'on_time' AS target_mora"), assignments_df
    )
    split_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert split_df.filter(TRAIN).count() == 108_000


def test_training_set_is_not_repartitioned_when_it_already_uses_all_cores(
    spark, sample
):
    num_partitions = spark.sparkContext.defaultParallelism + 1
    train_df = pin(
        labelled_rows(spark, sample).filter(TRAIN).repartition(num_partitions)
    )
    assert TrainingSet(train_df).rows.rdd.getNumPartitions() == num_partitions
