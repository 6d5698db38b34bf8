"""Scoring a saved logistic model in numpy, to compare the column expressions with."""

import numpy as np
import pandas as pd

from dunlin.models.logistic import LogisticModel


class NaiveModel:
    """A logistic model applied to a pandas table of predictors."""

    def __init__(self, model: LogisticModel):
        self._model = model
        self.coefficients = np.array(model.coefficients)

    def inputs(self, rows: pd.DataFrame) -> np.ndarray:
        columns = []
        for scaling in self._model.preprocessing.scalings:
            values = rows[scaling.variable].astype(float).fillna(scaling.relleno)
            values = (
                np.log1p(values.clip(lower=0)) if scaling.rol == "log1p" else values
            )
            if not scaling.constante:
                columns.append((values - scaling.centro) / scaling.escala)
        columns += [
            rows.ultimo_resultado_enc == category
            for category in self._model.preprocessing.categories
        ]
        return np.column_stack(columns)

    def probabilities(self, rows: pd.DataFrame) -> np.ndarray:
        margins = self.inputs(rows) @ self.coefficients.T + self._model.intercepts
        odds = np.exp(margins - margins.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def classes(self, rows: pd.DataFrame) -> np.ndarray:
        return np.array(self._model.classes)[self.probabilities(rows).argmax(axis=1)]

    def scores(self, rows: pd.DataFrame) -> np.ndarray:
        return self.probabilities(rows) @ [0, 40, 70, 100]


def macro_f1(actual: pd.Series, predicted: np.ndarray) -> float:
    per_class = (
        2
        * ((actual == name) & (predicted == name)).sum()
        / ((actual == name).sum() + (predicted == name).sum())
        for name in {*actual, *predicted}
    )
    return np.mean(list(per_class))
