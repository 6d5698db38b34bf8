"""The scaled feature space used to compute distances between clients."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from dunlin.errors import InputError
from dunlin.features.clients import CLIENT_FEATURES
from dunlin.operators.frames import repartition_across_cores, summarise, with_sql
from dunlin.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    unpivot_numeric,
    value_counts,
)
from dunlin.sources.workspace import pin

# Long-tailed variables whose mean, max and sum features are log-transformed.
LOG_SCALED_COLUMNS = (
    "monto",
    "monto_promedio_hist",
    "ratio_monto",
    "promesas_total",
    "num_promesas_rotas",
    "num_gestiones_factura",
    "dias_mora_observable",
    "num_no_contesta_cons",
    "dias_hasta_vence_pos",
    "dias_desde_ultima_gestion",
)
SCALERS = ("robust", "standard")

# Scales below this are replaced with 1, so near-constant features are kept without dividing by almost zero.
MIN_SCALE = 1e-9

# Means of equal values can differ by floating-point error, so a relative range below this is treated as constant.
MIN_RANGE = 1e-13


@dataclass
class ClientSpace:
    """Centred and scaled client features, excluding constant ones."""

    scaled: DataFrame
    features: list[str]

    @classmethod
    def fit(
        cls, clients: DataFrame, scaler: str = "robust", use_log1p: bool = True
    ) -> "ClientSpace":
        """Scale features by median and interquartile range (``robust``) or mean and standard deviation (``standard``)."""
        log_features = [
            name
            for name in CLIENT_FEATURES
            if use_log1p and name.rsplit("_", 1)[0] in LOG_SCALED_COLUMNS
        ]
        unscaled = with_sql(
            clients,
            **{name: f"if({name} < 0, 0, log1p({name}))" for name in log_features},
        )
        if scaler == "robust":
            quantiles = exact_quantiles(
                value_counts(unscaled, CLIENT_FEATURES),
                {"low": 0, **QUARTILES, "high": 100},
            )
            stats = with_sql(quantiles, centre="median", scale="q3 - q1")
        else:
            aggregations = {
                "low": "min",
                "high": "max",
                "centre": "avg",
                "scale": "stddev_pop",
            }
            values = unpivot_numeric(unscaled, CLIENT_FEATURES)
            stats = summarise(
                values,
                "variable",
                **{
                    name: f"{agg_func}(value)"
                    for name, agg_func in aggregations.items()
                },
            )
        non_constant_stats = stats.filter(
            f"high - low > {MIN_RANGE} * greatest(abs(low), abs(high))"
        ).collect()
        scaling_exprs = {
            row.variable: f"({row.variable} - {row.centre}D) / {row.scale if row.scale >= MIN_SCALE else 1}D"
            for row in sorted(
                non_constant_stats, key=lambda row: CLIENT_FEATURES.index(row.variable)
            )
        }
        return cls(
            with_sql(unscaled, **scaling_exprs).selectExpr(
                "cliente_id", *scaling_exprs
            ),
            list(scaling_exprs),
        )

    def cells(self) -> DataFrame:
        """Unpivot the scaled features to one row of ``feature`` and ``valor`` per client and feature."""
        unpivoted = unpivot_numeric(self.scaled, self.features, ["cliente_id"])
        return unpivoted.withColumnsRenamed({"variable": "feature", "value": "valor"})

    @cached_property
    def points(self) -> DataFrame:
        """One feature ``vector`` per client, repartitioned across cores and pinned."""
        if not self.features:
            raise InputError("The clients do not differ in any feature")
        return pin(
            repartition_across_cores(self.scaled).selectExpr(
                "cliente_id", f"array({', '.join(self.features)}) AS vector"
            )
        )
