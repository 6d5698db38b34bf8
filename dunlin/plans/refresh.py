"""End-to-end pipeline from the raw ledger to a scored and rated work queue."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.defaults import CUTOFF_DATE
from dunlin.errors import InputError
from dunlin.features.live import get_invoices_at_cutoff, compute_live_features
from dunlin.functions.cutoff import is_active, mask_until_paid, queue_state
from dunlin.functions.scores import priority_sort_key
from dunlin.models.logistic import LogisticTrainer
from dunlin.models.preprocessing import Preprocessing
from dunlin.models.registry import load_model, save_model
from dunlin.models.training import TEST, TRAIN, TrainingSet
from dunlin.operators.classification import summary_metrics
from dunlin.operators.frames import map_concurrently
from dunlin.operators.ordered import with_row_number
from dunlin.operators.splits import with_split
from dunlin.plans.features.training import publish_feature_table
from dunlin.plans.preparation.predictors import publish_prepared
from dunlin.plans.segmentation.grouping import publish_segments
from dunlin.sources.ledger import Ledger
from dunlin.sources.schemas import LEDGER_IDS
from dunlin.sources.store import Store
from dunlin.sources.tables import table_signature
from dunlin.sources.workspace import new_scratch_dir, pin


def ledger_to_queue_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: date = CUTOFF_DATE,
) -> DataFrame:
    """Build and prepare features, segment clients, train a model and score active invoices as of the cutoff date.

    Each phase publishes to its own directory under ``output_dir``. A rerun skips completed phases unless
    the ledger has changed since they ran.
    """
    refresh = RefreshContext(spark, data_dir, output_dir or new_scratch_dir(spark), cut)
    for parallel_phases in (
        ["features"],
        ["preparation"],
        ["segmentation", "training"],
        ["scoring"],
    ):
        map_concurrently(
            spark,
            refresh.run,
            [phase for phase in parallel_phases if not refresh.is_finished(phase)],
        )
    return refresh.store("scoring").read("work_queue")


def refresh_phase(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    phase: str,
    cut: date = CUTOFF_DATE,
) -> DataFrame:
    """Run one phase, even if already completed, and return its main table. Downstream phases become stale."""
    if phase not in PHASES:
        raise InputError(f"Unknown phase {phase}; choose among {', '.join(PHASES)}")
    return RefreshContext(spark, data_dir, output_dir, cut).run(phase)


@dataclass(frozen=True)
class RefreshContext:
    """Input and output paths and cutoff date for one refresh run."""

    spark: SparkSession
    data_dir: str
    output_dir: str
    cut: date

    def store(self, phase: str) -> Store:
        """Return the output store for a phase."""
        return Store(self.spark, f"{self.output_dir}/{phase}")

    def is_finished(self, phase: str) -> bool:
        """Return whether the phase's last run completed with the current ledger, cutoff date and upstream versions."""
        store = self.store(phase)
        record = store.document("phase_record") if "phase_record" in store else {}
        return record.get("release") == store.version and record[
            "inputs"
        ] == self._inputs(phase)

    def run(self, phase: str) -> DataFrame:
        """Run a phase and record its completion. Raises ``InputError`` if an upstream phase has not finished."""
        run_phase, dependencies = PHASES[phase]
        if unfinished := [
            dependency
            for dependency in dependencies
            if not self.is_finished(dependency)
        ]:
            raise InputError(
                f"Phase {phase} lacks its inputs; run phase {unfinished[0]} first"
            )
        store = self.store(phase)
        result = run_phase(self, store)
        record = {
            "inputs": self._inputs(phase),
            "release": store.version + 1,
            "rows": result.count(),
        }
        with store.release() as release:
            release.document("phase_record", record)
        return result

    def _inputs(self, phase: str) -> dict:
        upstream_versions = {
            name: self.store(name).version for name in PHASES[phase][1]
        }
        ledger_signatures = [
            table_signature(self.spark, self.data_dir, name) for name in LEDGER_IDS
        ]
        return {"ledger": ledger_signatures, "cut": str(self.cut), **upstream_versions}


def _run_features_phase(refresh: RefreshContext, store: Store) -> DataFrame:
    """Publish the feature table, masking outcomes after the cutoff to prevent leakage into labels or client history."""
    ledger = Ledger.read(refresh.spark, refresh.data_dir)
    masked_outcomes = {
        name: mask_until_paid(name, refresh.cut)
        for name in ("fecha_pago_real", "target_mora", "dias_mora_real")
    }
    masked_ledger = replace(
        ledger, invoices=ledger.invoices.withColumns(masked_outcomes)
    )
    return publish_feature_table(
        masked_ledger, store, keep=f"fecha_corte <= DATE '{refresh.cut}'"
    )


def _run_preparation_phase(refresh: RefreshContext, store: Store) -> DataFrame:
    """Publish the prepared features. Checks are recorded but not enforced because unpaid invoices have no label yet."""
    return publish_prepared(
        refresh.store("features").read("features_ml"), store, override_checks=True
    )


def _run_segmentation_phase(refresh: RefreshContext, store: Store) -> DataFrame:
    return publish_segments(refresh.store("preparation").read("client_features"), store)


def _training(refresh: RefreshContext, store: Store) -> DataFrame:
    preparation_store = refresh.store("preparation")
    features_df = with_split(
        preparation_store.read("prepared_features"),
        preparation_store.read("division_facturas"),
    )
    training_set = TrainingSet(
        features_df.filter(TRAIN),
        Preprocessing.from_document(preparation_store.document("preprocessing")),
    )
    model = LogisticTrainer(training_set).fit()
    metadata_columns = {
        "modelo_version": F.lit(model.version),
        "train_rows": F.lit(training_set.size),
    }
    with store.release() as release:
        save_model(release, model)
        release.replace(
            held_out_metrics=summary_metrics(
                model.confusion(features_df.filter(TEST))
            ).withColumns(metadata_columns)
        )
    return store.read("held_out_metrics")


def _run_scoring_phase(refresh: RefreshContext, store: Store) -> DataFrame:
    cut = refresh.cut
    ledger = Ledger.read(refresh.spark, refresh.data_dir).rated(
        refresh.store("segmentation").read("segmentos_cliente")
    )
    features_df = compute_live_features(
        get_invoices_at_cutoff(ledger.invoices.filter(is_active(cut)), cut),
        ledger,
        cut,
        few=True,
    )
    scored_df = (
        load_model(refresh.store("training"))
        .recommend(features_df)
        .withColumn("estado_corte", queue_state(cut))
    )
    output_columns = (
        "factura_id",
        "cliente_id",
        "estado_corte",
        "rating_estrellas",
        "priority_score_0_100",
        "accion_codigo",
    )
    queue = with_row_number(
        pin(scored_df.select(*output_columns)),
        [priority_sort_key(), "factura_id"],
        ["estado_corte"],
    )
    return store.publish(work_queue=queue.drop("posicion_total")).read("work_queue")


# Maps each phase name to its function and upstream dependencies.
PHASES: dict[
    str, tuple[Callable[[RefreshContext, Store], DataFrame], tuple[str, ...]]
] = {
    "features": (_run_features_phase, ()),
    "preparation": (_run_preparation_phase, ("features",)),
    "segmentation": (_run_segmentation_phase, ("preparation",)),
    "training": (_training, ("preparation",)),
    "scoring": (_run_scoring_phase, ("segmentation", "training")),
}
