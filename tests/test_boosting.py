"""Test that boosting input is capped at one partition per core, since training makes thousands of passes over it."""

from dunlin.models import training as training_sets
from dunlin.models import trees
from dunlin.models.training import TRAIN, TrainingSet, labelled_rows


def test_partition_count_is_capped_at_cores_unless_row_limit_is_exceeded(
    spark, sample, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    training = TrainingSet(
        labelled_rows(spark, sample).filter(TRAIN).repartition(4 * num_cores)
    )
    monkeypatch.setattr(training_sets, "MIN_ROWS_PER_TASK", 1)
    boosting_df = trees.prepare_boosting_rows(training)
    assert (
        boosting_df.rdd.getNumPartitions() <= num_cores
        and boosting_df.count() == training.size
    )
    monkeypatch.setattr(trees, "MAX_ROWS_PER_TASK", 1)
    assert trees.prepare_boosting_rows(training).rdd.getNumPartitions() == 4 * num_cores
