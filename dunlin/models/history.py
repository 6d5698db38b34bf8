"""The prediction history table: point-in-time reads, joins to actual outcomes, and appends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.cutoff import has_valid_class
from dunlin.functions.scores import PROBABILITY_COLUMNS, with_scores
from dunlin.operators.frames import join_lookup, union_by_name, summarise, with_sql
from dunlin.operators.ordered import last_per_group, with_row_number
from dunlin.sources.schemas import PARTITION_COLUMNS
from dunlin.sources.store import Release, Store
from dunlin.sources.tables import read_tables
from dunlin.sources.workspace import pin

HISTORY_TABLE = "predicciones_factura"

# Prediction origins. Only imported predictions hold raw probabilities; the scoring jobs store adjusted ones.
IMPORTED = "historico"
BY_BATCH = "lote"
BY_EVENT = "evento"
ON_DEMAND = "demanda"

(_MONTH,) = PARTITION_COLUMNS[HISTORY_TABLE]
_IMPORT_DEFAULTS = {
    "origen": f"'{IMPORTED}'",
    "solicitud_id": "bigint(NULL)",
    _MONTH: "year(fecha_corte) * 100 + month(fecha_corte)",
}
# Floating-point summation order affects only the last digits of a probability.
_PROBABILITY_TOLERANCE = 1e-9


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the most recently logged prediction for each invoice and cutoff date."""
    return last_per_group(predictions, ["prediccion_id"], ["factura_id", "fecha_corte"])


def with_stored_scores(
    invoices: DataFrame, predictions: DataFrame, cutoff_date: date, how: str = "left"
) -> DataFrame:
    """Add the scores of the latest prediction for exactly ``cutoff_date``, with no fallback to other dates."""
    latest = summarise(
        _filter_by_cutoff_date(predictions, cutoff_date),
        "factura_id",
        **{name: f"max_by({name}, prediccion_id)" for name in PROBABILITY_COLUMNS},
    )
    return invoices.join(with_scores(latest), "factura_id", how)


def get_labelled_predictions(predictions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the latest prediction per invoice and cutoff date before payment, with scores and ``actual_class``."""
    outcomes = invoices.filter(has_valid_class()).selectExpr(
        "factura_id",
        "cliente_id",
        "fecha_vencimiento",
        "fecha_pago_real",
        "target_mora AS actual_class",
    )
    latest = get_latest_predictions(predictions.drop("cliente_id"))
    return with_scores(
        latest.join(outcomes, "factura_id").filter("fecha_pago_real > fecha_corte")
    )


def read_history(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Read the history, defaulting the ``origen``, ``solicitud_id`` (request id) and partition columns if absent."""
    (rows,) = read_tables(
        spark, data_dir, HISTORY_TABLE, newer=store, optional=list(_IMPORT_DEFAULTS)
    )
    return with_sql(
        rows,
        **{
            name: name if name in rows.columns else value
            for name, value in _IMPORT_DEFAULTS.items()
        },
    )


def to_history_records(
    scored: DataFrame, origin: str, model_version: str | None = None
) -> DataFrame:
    """Convert scored invoices to history records.

    Without ``model_version``, the rows must have their own ``modelo_version`` and ``solicitud_id`` columns.
    """
    if model_version:
        scored = scored.withColumns(
            {
                "modelo_version": F.lit(model_version),
                "solicitud_id": F.expr("bigint(NULL)"),
            }
        )
    columns = (
        "factura_id",
        "cliente_id",
        "fecha_corte",
        "modelo_version",
        *PROBABILITY_COLUMNS,
        "solicitud_id",
    )
    return scored.select(*columns, F.lit(origin).alias("origen"))


class PredictionHistory:
    """An output location's prediction history, initialized from the input table and excluding outdated invoices.

    It is partitioned by cutoff month, so that single-day reads prune the other months. New predictions are appended;
    once the table is partitioned, only a run that deletes rows rewrites it.
    """

    def __init__(
        self, data_dir: str, store: Store, outdated_invoices: DataFrame | None = None
    ):
        self.rows = self._stored = read_history(store.spark, data_dir, store)
        self._is_laid_out = (
            HISTORY_TABLE in store and _MONTH in store.entries[HISTORY_TABLE]["columns"]
        )
        self._outdated = (
            None
            if outdated_invoices is None
            else outdated_invoices.select("factura_id").distinct()
        )
        if outdated_invoices is not None:
            retained = join_lookup(
                self._stored, self._outdated, "factura_id", how="left_anti"
            )
            self.rows = retained.select(self._stored.columns)

    def unrecorded(self, batch: DataFrame, cutoff_date: date) -> DataFrame:
        """Return the ``to_history_records`` rows that are new or differ from their invoice's latest batch score."""
        logged = get_latest_predictions(
            _filter_by_cutoff_date(self.rows, cutoff_date).filter(
                F.col("origen") == BY_BATCH
            )
        )
        joined = batch.join(
            logged.selectExpr("factura_id", "struct(*) AS logged"), "factura_id", "left"
        )
        probabilities_match = " AND ".join(
            f"abs({name} - logged.{name}) < {_PROBABILITY_TOLERANCE}"
            for name in PROBABILITY_COLUMNS
        )
        return joined.filter(
            f"(modelo_version = logged.modelo_version AND {probabilities_match}) IS NOT TRUE"
        ).drop("logged")

    def numbered(self, new_records: DataFrame) -> DataFrame:
        """Convert ``to_history_records`` rows to the table schema, assigning ids above the current maximum.

        Batch predictions are numbered first, then the rest in request order.
        """
        max_id = self._stored.agg(F.max("prediccion_id")).first()[0] or 0
        records = with_sql(
            with_row_number(
                pin(new_records), ["solicitud_id", "fecha_corte", "factura_id"]
            ),
            prediccion_id=f"posicion + {max_id}",
            created_at="current_timestamp()",
            **{_MONTH: _IMPORT_DEFAULTS[_MONTH]},
        )
        return records.select(self._stored.columns)

    def save(self, release: Release, new_records: DataFrame | None = None) -> None:
        """Publish any deletions and append ``new_records``, as returned by ``to_history_records``."""
        new_dfs = [] if new_records is None else [self.numbered(new_records)]
        if not self._is_laid_out or self._has_deletions():
            self.rewrite(release, union_by_name(self.rows, *new_dfs))
        elif new_dfs:
            release.append(HISTORY_TABLE, *new_dfs, partition_by=[_MONTH])

    @staticmethod
    def rewrite(release: Release, rows: DataFrame) -> None:
        """Overwrite the whole history table with ``rows``."""
        release.replace([_MONTH], **{HISTORY_TABLE: rows})

    def _has_deletions(self) -> bool:
        if self._outdated is None:
            return False
        return not join_lookup(
            self._stored.select("factura_id"),
            self._outdated,
            "factura_id",
            how="left_semi",
        ).isEmpty()


def _filter_by_cutoff_date(predictions: DataFrame, cutoff_date: date) -> DataFrame:
    if _MONTH in predictions.columns:
        predictions = predictions.filter(
            F.col(_MONTH) == cutoff_date.year * 100 + cutoff_date.month
        )
    return predictions.filter(F.col("fecha_corte") == cutoff_date)
