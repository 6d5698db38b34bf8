"""Test that repeated operations, such as monthly model fits, delete their checkpoints after each run."""

from pathlib import Path
from urllib.parse import urlparse

from dunlin.models.logistic import fit_logistic
from dunlin.models.training import TRAIN, labelled_rows
from dunlin.sources import workspace


def test_fit_deletes_intermediate_checkpoints_and_preserves_input(
    spark, sample, monkeypatch
):
    train_df = workspace.pin(labelled_rows(spark, sample).filter(TRAIN))
    original_settle = workspace.settle
    checkpoint_dirs = []

    def record_checkpoint(df):
        checkpointed_df = original_settle(df)
        if df.sparkSession is session:
            checkpoint_dir = Path(
                urlparse(
                    checkpointed_df._jdf.queryExecution()
                    .logical()
                    .rdd()
                    .getCheckpointFile()
                    .get()
                ).path
            )
            checkpoint_dirs.append((checkpoint_dir, checkpoint_dir.exists()))
        return checkpointed_df

    # Use a separate session to distinguish this fit from those started by other tests.
    session = spark.newSession()
    train_df.createOrReplaceGlobalTempView("given_train_rows")
    monkeypatch.setattr(workspace, "settle", record_checkpoint)
    model = fit_logistic(session.table("global_temp.given_train_rows"))
    assert len(checkpoint_dirs) >= 2 and all(
        existed and not checkpoint_dir.exists()
        for checkpoint_dir, existed in checkpoint_dirs
    )
    assert (
        model.score(train_df).filter("confidence > 0").count() == train_df.count() > 0
    )
