"""Prepare labelled data for model training and evaluation."""

import hashlib
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.catalogs import CLASSES
from dunlin.errors import InputError
from dunlin.features.predictors import (
    ID_COLUMNS,
    LABEL_COLUMN,
    LAST_RESULT_COLUMN,
    NUMERIC_PREDICTORS,
    PREDICTORS,
    prepare_snapshots,
)
from dunlin.functions.common import translate
from dunlin.models.preprocessing import Preprocessing
from dunlin.operators.frames import union_by_name, summarise, run_concurrently
from dunlin.operators.quantiles import exact_quantiles, value_counts
from dunlin.operators.splits import with_split
from dunlin.sources.tables import read_tables, require_columns
from dunlin.sources.workspace import Pin, pin

TRAINING_TABLES = ("features_ml", "division_facturas")
TRAIN = "conjunto = 'train'"
TEST = "conjunto = 'test'"

# Iterative training incurs per-task overhead on every iteration, so partitions smaller than this are coalesced.
MIN_ROWS_PER_TASK = 40_000


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prepared snapshots that have a valid label and exactly one stored split, given in ``conjunto``."""
    return prepare_snapshots(
        with_split(*read_tables(spark, data_dir, *TRAINING_TABLES))
    )


def select_training_rows(
    train: DataFrame, keep: Pin = pin, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the label, predictors and ``extra_cols`` of prepared rows, materialized with ``keep`` for reuse."""
    require_columns(train, (*PREDICTORS, LABEL_COLUMN), "training")
    selected_df = keep(train.selectExpr(LABEL_COLUMN, *PREDICTORS, *extra_cols))
    # Rebalancing sorts and shuffles every row, so it is only worthwhile when there are fewer partitions than cores.
    if (
        selected_df.rdd.getNumPartitions()
        < train.sparkSession.sparkContext.defaultParallelism
    ):
        return keep(selected_df.hint("rebalance"))
    return selected_df


def compute_baseline_profile(
    train: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Compute the median of each numeric ``variable`` and the mode of the categorical one. The result is pinned.

    Pass ``counts`` to reuse precomputed ``value_counts`` of the numeric predictors.
    """
    counts = value_counts(train, NUMERIC_PREDICTORS) if counts is None else counts
    medians_df = exact_quantiles(counts, {"mediana_train": 50})
    mode_df = summarise(
        train,
        variable=f"'{LAST_RESULT_COLUMN}'",
        moda_train=f"mode({LAST_RESULT_COLUMN}, true)",
    )
    return pin(union_by_name(medians_df, mode_df))


def with_features(rows: DataFrame) -> DataFrame:
    """Convert the ``vector`` array column to the ``features`` column that Spark ML expects."""
    return rows.withColumn("features", array_to_vector("vector")).drop("vector")


class TrainingSet:
    """Training rows, with the preprocessing and class weights fitted on those rows only.

    Pass ``preprocessing`` if it is already fitted on these rows. ``keep`` materializes the rows, unless they come
    from ``select_training_rows`` and the value ``counts`` of their numeric predictors are provided.
    """

    def __init__(
        self,
        train: DataFrame,
        preprocessing: Preprocessing | None = None,
        keep: Pin = pin,
        counts: DataFrame | None = None,
    ):
        self.rows = (
            select_training_rows(train, keep)
            if counts is None
            else train.selectExpr(LABEL_COLUMN, *PREDICTORS)
        )
        hashed_df = self.rows.selectExpr(LABEL_COLUMN, "decimal(hash(*)) AS digest")
        class_stats, self.preprocessing = run_concurrently(
            train.sparkSession,
            lambda: sorted(
                summarise(
                    hashed_df, LABEL_COLUMN, n="count(*)", checksum="sum(digest)"
                ).collect()
            ),
            lambda: preprocessing
            or (
                None
                if self.rows.isEmpty()
                else Preprocessing.fit(self.rows, counts=counts)
            ),
        )
        if not class_stats:
            raise InputError("There are no train rows")
        self._census = repr([tuple(row) for row in class_stats])
        class_counts = {row[LABEL_COLUMN]: row.n for row in class_stats}
        self.class_rows = {
            name: class_counts[name] for name in CLASSES if name in class_counts
        }
        self.classes = tuple(self.class_rows)
        self.size = sum(class_counts.values())
        self.class_weights = {
            name: self.size / (len(class_counts) * count)
            for name, count in self.class_rows.items()
        }
        if leakage_cols := sorted(
            {*ID_COLUMNS, LABEL_COLUMN} & set(self.preprocessing.inputs())
        ):
            raise InputError(
                f"These columns must not be predictors: {', '.join(leakage_cols)}"
            )

    def vectors(self) -> DataFrame:
        """Return the model inputs as ``vector``, the class index as ``label`` and the balanced class ``weight``."""
        label = F.col(LABEL_COLUMN)
        return self.rows.coalesce(self.size // MIN_ROWS_PER_TASK + 1).select(
            self.preprocessing.vector().alias("vector"),
            translate(
                label, {name: float(index) for index, name in enumerate(self.classes)}
            ).alias("label"),
            translate(label, self.class_weights).alias("weight"),
        )

    def version(self, kind: str, settings: object) -> str:
        """Return a deterministic model version derived from the training data and ``settings``."""
        return f"{kind}-{hashlib.sha256(f'{self._census}{settings}'.encode()).hexdigest()[:10]}"
