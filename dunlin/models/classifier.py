"""The base class shared by all delinquency classifiers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dunlin.features.predictors import LABEL_COLUMN, PREDICTORS
from dunlin.functions.actions import with_action
from dunlin.functions.scores import (
    PROBABILITY_COLUMN_BY_CLASS,
    adjust_pre_due_probabilities,
    with_scores,
)
from dunlin.models.preprocessing import Preprocessing
from dunlin.operators.classification import confusion_counts
from dunlin.sources.tables import require_columns


@dataclass(frozen=True)
class Classifier(ABC):
    """A fitted model with its preprocessing and the classes seen in training, in the model's output order."""

    version: str
    classes: tuple[str, ...]
    preprocessing: Preprocessing

    @abstractmethod
    def _with_odds(self, rows: DataFrame) -> tuple[DataFrame, Sequence[str]]:
        """Return the rows with intermediate columns added, and the SQL for each class's unnormalized probability."""

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add the four class probabilities. Extra columns are preserved; a missing predictor raises an error."""
        require_columns(rows, PREDICTORS, "scoring")
        intermediate_df, odds_exprs = self._with_odds(rows)
        odds_columns = {
            name: f"_odds_{index}" for index, name in enumerate(self.classes)
        }
        total = " + ".join(odds_columns.values())
        return intermediate_df.selectExpr(
            *rows.columns, *map("{} AS {}".format, odds_exprs, odds_columns.values())
        ).selectExpr(
            *rows.columns,
            *(
                f"{odds_columns.get(name, '0D')} / ({total}) AS {column}"
                for name, column in PROBABILITY_COLUMN_BY_CLASS.items()
            ),
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add probabilities, predicted class and priority score. Any label column is renamed to ``actual_class``."""
        return with_scores(
            self.with_probabilities(
                rows.withColumnRenamed(LABEL_COLUMN, "actual_class")
            )
        )

    def confusion(self, labelled: DataFrame, *group_by: str) -> DataFrame:
        """Return the confusion matrix counts for labelled rows."""
        return confusion_counts(self.score(labelled), *group_by)

    def recommend(self, features: DataFrame) -> DataFrame:
        """Score rated invoices for the work queue, applying the pre-due adjustment and adding a recommended action."""
        return with_action(
            with_scores(adjust_pre_due_probabilities(self.with_probabilities(features)))
        )
