"""Gradient-boosted trees, a candidate model alongside logistic regression and the random forest."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from dunlin.defaults import SEED
from dunlin.models.classifier import Classifier
from dunlin.models.forest import NUM_TREES
from dunlin.models.training import TrainingSet, with_features
from dunlin.operators.frames import map_concurrently, with_sql
from dunlin.sources.workspace import pin

BOOSTING_DEPTH = 6
BOOSTING_LEARNING_RATE = 0.1
# Spark caches each partition as a single block, which must fit in memory.
MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class TreeModel(Classifier):
    """One-vs-rest classifier with one binary pipeline stage per class."""

    ensemble: PipelineModel

    def _with_odds(self, rows: DataFrame) -> tuple[DataFrame, Sequence[str]]:
        probability_cols = [stage.getProbabilityCol() for stage in self.ensemble.stages]
        scored_df = self.ensemble.transform(
            with_features(rows.withColumn("vector", self.preprocessing.vector()))
        )
        probabilities_df = scored_df.withColumns(
            {name: vector_to_array(scored_df[name]) for name in probability_cols}
        )
        return probabilities_df, [f"{name}[1]" for name in probability_cols]


def prepare_boosting_rows(training: TrainingSet) -> DataFrame:
    """Return the training rows as ``features``, in the fewest partitions that use all cores and fit in memory.

    Each level of each tree runs two tasks per partition, and every task carries the lineage of its input.
    """
    features_df = pin(with_features(training.vectors()))
    # The ensembles train concurrently, and each frees its cores for the others between tree levels.
    min_partitions = math.ceil(
        2
        * features_df.sparkSession.sparkContext.defaultParallelism
        / len(training.classes)
    )
    return features_df.coalesce(
        max(min_partitions, training.size // MAX_ROWS_PER_TASK + 1)
    )


def fit_boosted_trees(
    training: TrainingSet, trees: int = NUM_TREES, depth: int = BOOSTING_DEPTH
) -> TreeModel:
    """Fit one gradient-boosted ensemble per class concurrently, since Spark's GBTClassifier is binary only."""
    params = {"maxIter": trees, "maxDepth": depth, "stepSize": BOOSTING_LEARNING_RATE}
    features_df = prepare_boosting_rows(training)

    def fit_one_vs_rest(class_index: int) -> GBTClassificationModel:
        stage = GBTClassifier(seed=SEED, **params).fit(
            with_sql(features_df, label=f"double(label = {class_index})")
        )
        return (
            stage.setProbabilityCol(f"_votes_{class_index}")
            .setRawPredictionCol("")
            .setPredictionCol("")
        )

    ensemble = PipelineModel(
        map_concurrently(
            features_df.sparkSession, fit_one_vs_rest, range(len(training.classes))
        )
    )
    return TreeModel(
        training.version("boosted_trees", params),
        training.classes,
        training.preprocessing,
        ensemble,
    )
