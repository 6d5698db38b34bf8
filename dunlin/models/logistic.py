"""The production classifier: multinomial logistic regression, scored as column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.catalogs import CLASS_TIE_ORDER, CLASSES
from dunlin.errors import InputError
from dunlin.features.predictors import LABEL_COLUMN
from dunlin.functions.common import translate
from dunlin.models.classifier import Classifier
from dunlin.models.training import TRAIN, TrainingSet
from dunlin.operators.linear_votes import count_predicted_classes
from dunlin.operators.softmax import SoftmaxRegression
from dunlin.sources.workspace import Pin, passing_pins, pin


class LogisticParams(NamedTuple):
    """``c`` is the inverse strength of the L2 penalty; ``class_weight`` is ``balanced`` or ``none``."""

    c: float = 1.0
    class_weight: str = "balanced"
    max_iter: int = 1000
    tol: float = 1e-8


@dataclass(frozen=True)
class LogisticModel(Classifier):
    """A fitted model with one intercept per class, and one coefficient per class and input feature."""

    intercepts: Sequence[float]
    coefficients: Sequence[Sequence[float]]
    iterations: int

    def _with_odds(self, rows: DataFrame) -> tuple[DataFrame, Sequence[str]]:
        inputs = [
            f"{sql} AS _x{index}"
            for index, sql in enumerate(self.preprocessing.inputs().values())
        ]
        margins = {
            f"_margin_{class_index}": " + ".join(
                [
                    f"{intercept}D",
                    *(f"{w}D * _x{index}" for index, w in enumerate(weights)),
                ]
            )
            for class_index, (intercept, weights) in enumerate(
                zip(self.intercepts, self.coefficients)
            )
        }
        margins_df = rows.selectExpr("*", *inputs).selectExpr(
            *rows.columns, *(f"{sql} AS {name}" for name, sql in margins.items())
        )
        max_margin = f"greatest({', '.join(margins)}, double('-inf'))"
        return margins_df, [f"exp({name} - {max_margin})" for name in margins]


class LogisticTrainer:
    """Fits logistic models on one training set, using ``keep`` to materialize its feature vectors."""

    def __init__(self, training: TrainingSet, keep: Pin = pin):
        if len(training.classes) < 2:
            raise InputError(f"All train rows have class {training.classes[0]}")
        self._training = training
        num_features = len(training.preprocessing.inputs())
        self._regression = SoftmaxRegression(
            training.vectors(), training.size, num_features, len(training.classes), keep
        )

    def fit(self, settings: LogisticParams = LogisticParams()) -> LogisticModel:
        """Minimise the summed, weighted log loss plus the squared coefficients over ``2 * c``."""
        training = self._training
        is_balanced = settings.class_weight == "balanced"
        parameters, iterations = self._regression.fit(
            1 / settings.c, is_balanced, settings.max_iter, settings.tol
        )
        return LogisticModel(
            training.version("logistic", settings),
            training.classes,
            training.preprocessing,
            intercepts=parameters[:, 0].tolist(),
            coefficients=parameters[:, 1:].tolist(),
            iterations=iterations,
        )


def fit_logistic(train: DataFrame, counts: DataFrame | None = None) -> LogisticModel:
    """Fit the production model and its preprocessing on prepared training rows, then release any temporary copies.

    If ``counts`` is given, in the format ``TrainingSet`` expects, the rows are not materialized or counted again.
    """
    with passing_pins() as materialize:
        return LogisticTrainer(
            TrainingSet(train, keep=materialize, counts=counts), materialize
        ).fit()


def confusions_by_side(
    models: Sequence[LogisticModel], labelled: DataFrame
) -> DataFrame:
    """Return confusion counts per split (``conjunto``) for models from one trainer, indexed from 0 in ``model``.

    The rows must have a valid class and a train/test split. They are read and preprocessed once for all the models.
    """
    classes = models[0].classes
    preprocessing = models[0].preprocessing
    parameters = np.stack(
        [np.column_stack([model.intercepts, model.coefficients]) for model in models]
    )
    tie_break_order = [
        classes.index(name) if name in classes else -1 for name in CLASS_TIE_ORDER
    ]
    label_index = translate(
        F.col(LABEL_COLUMN), {name: index for index, name in enumerate(CLASSES)}
    )
    group = 2 * label_index + F.expr(f"int({TRAIN})")
    rows = labelled.select(preprocessing.vector().alias("vector"), group.alias("group"))
    return count_predicted_classes(
        rows, parameters, tie_break_order, 2 * len(CLASSES)
    ).select(
        "model",
        F.expr("if(`group` % 2 = 1, 'train', 'test') AS conjunto"),
        translate(F.expr("`group` DIV 2"), dict(enumerate(CLASSES))).alias(
            "actual_class"
        ),
        translate(F.col("winner"), dict(enumerate(CLASS_TIE_ORDER))).alias(
            "predicted_class"
        ),
        "n",
    )


def fit_majority_baseline(training: TrainingSet) -> LogisticModel:
    """Fit a baseline that gives every row the training class priors, and so always predicts the majority class."""
    return LogisticModel(
        training.version("dummy", None),
        training.classes,
        training.preprocessing,
        intercepts=[math.log(row_count) for row_count in training.class_rows.values()],
        coefficients=[[] for _ in training.classes],
        iterations=0,
    )
