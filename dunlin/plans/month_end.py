"""Month-end jobs that process change requests, update the prediction history and build the work queues."""

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.defaults import CUTOFF_DATE, MONTH_END
from dunlin.features.live import get_invoices_at_cutoff, compute_live_features
from dunlin.functions.cutoff import is_active, is_issued, is_withdrawn, queue_state
from dunlin.functions.scores import PROBABILITY_COLUMNS, priority_sort_key, with_scores
from dunlin.ledger.closing import apply_requests
from dunlin.ledger.edits import EDIT, outdating_edits
from dunlin.ledger.intake import MONTH_RECORD
from dunlin.ledger.replay import build_invoice_events, replay_events
from dunlin.models.history import (
    BY_BATCH,
    BY_EVENT,
    HISTORY_TABLE,
    ON_DEMAND,
    PredictionHistory,
    to_history_records,
)
from dunlin.models.registry import get_production_model
from dunlin.operators.frames import (
    join_lookup,
    merged,
    union_by_name,
    summarise,
    run_concurrently,
)
from dunlin.operators.ordered import with_row_number
from dunlin.plans.scoring.portfolio import on_demand_scoring, portfolio_rescoring
from dunlin.sources.ledger import Ledger
from dunlin.sources.requests import deduplicate_requests, parse_requests
from dunlin.sources.schemas import LEDGER_IDS
from dunlin.sources.store import Store, open_separate_output_store
from dunlin.sources.tables import read_tables, table_signature
from dunlin.sources.workspace import pin
from dunlin.streaming.requests import stream_event_rescoring

_INPUT_TABLES = (*LEDGER_IDS, "solicitudes", "segmentos_cliente", HISTORY_TABLE)
_QUEUE_COLUMNS = (
    "factura_id",
    "cliente_id",
    "estado_corte",
    "monto",
    "dias_mora_observable",
    "num_facturas_prev",
    "num_gestiones_factura",
    "ultimo_resultado_enc",
    "tiene_disputa_activa",
    "tiene_promesa_activa",
    "promesas_total",
    "num_promesas_rotas",
    "priority_score_0_100",
    "accion_codigo",
)


def requests_to_queue_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cut: date = MONTH_END,
) -> DataFrame:
    """Close the month: apply all change requests in order, rescore the updated ledger and publish the work queue.

    The ledger, the quarantine, the prediction history and the queue are published in one release. Every run recomputes
    from the input ledger and history, so late-arriving requests are applied in id order and the result is independent
    of arrival order. Nothing is written if the inputs are unchanged.
    """
    model = get_production_model(spark, data_dir, model_dir)
    store = open_separate_output_store(spark, data_dir, output_dir)
    signatures = _input_signatures(spark, data_dir, cut, model.version)
    if MONTH_RECORD in store and store.document(MONTH_RECORD) == signatures:
        return store.read("work_queue")
    requests, segments = read_tables(
        spark, data_dir, "solicitudes", "segmentos_cliente"
    )
    close_result = apply_requests(Ledger.read(spark, data_dir), requests)
    history = PredictionHistory(
        data_dir, Store(spark, data_dir), outdating_edits(close_result.invoice_events)
    )
    with store.release() as release:
        release.replace(
            **close_result.ledger.tables(),
            segmentos_cliente=segments,
            request_quarantine=close_result.rejected,
        )
        ledger = Ledger(*map(release.read, LEDGER_IDS)).rated(segments)
        active_invoices = get_invoices_at_cutoff(
            ledger.invoices.filter(is_active(cut)), cut
        )
        scored = model.recommend(
            compute_live_features(active_invoices, ledger, cut, few=True)
        )
        with_queue_state = scored.withColumn("estado_corte", queue_state(cut))
        queue = pin(
            with_queue_state.select(
                *_QUEUE_COLUMNS, "fecha_corte", *PROBABILITY_COLUMNS
            )
        )
        new_predictions = history.unrecorded(
            to_history_records(queue, BY_BATCH, model.version), cut
        )
        PredictionHistory.rewrite(
            release, union_by_name(history.rows, history.numbered(new_predictions))
        )
        ranked = with_row_number(
            queue, [priority_sort_key(), "factura_id"], ["estado_corte"]
        )
        release.replace(work_queue=ranked.select(*_QUEUE_COLUMNS, "posicion"))
        release.document(MONTH_RECORD, signatures)
    return store.read("work_queue")


def shared_history_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cut: date = CUTOFF_DATE,
) -> DataFrame:
    """Combine batch, event and on-demand scores into one prediction history and build each date's queues from it.

    The input history comes first, then the batch, then the requests in id order; an edit deletes its invoice's earlier
    predictions. Each request is scored once, but the history is rebuilt whenever the inputs change, so that
    late-arriving requests are ordered correctly. A different model or ledger triggers a full rescore. Nothing is
    written if the inputs are unchanged.
    """
    model_version = get_production_model(spark, data_dir, model_dir).version
    store = open_separate_output_store(spark, data_dir, output_dir)
    signatures = _input_signatures(spark, data_dir, cut, model_version)
    if "history_record" not in store or store.document("history_record") != signatures:
        cache_key = repr(
            [signatures[name] for name in ("model", *LEDGER_IDS, "segmentos_cliente")]
        )
        score_store = Store(
            spark,
            f"{store.root}/scores-{hashlib.sha256(cache_key.encode()).hexdigest()[:12]}",
        )
        batch_scores, request_scores, latest_edits = run_concurrently(
            spark,
            lambda: portfolio_rescoring(
                spark, data_dir, model_dir=model_dir, cut=cut, persist=False
            ),
            lambda: _score_requests(spark, data_dir, score_store.root, model_dir),
            lambda: _get_latest_edit_ids(spark, data_dir),
        )
        score_store.publish(
            batches=merged(
                score_store.get("batches"),
                to_history_records(batch_scores, BY_BATCH, model_version),
                "fecha_corte",
            )
        )
        with store.release() as release:
            input_history = PredictionHistory(data_dir, Store(spark, data_dir))
            predictions = union_by_name(
                input_history.rows,
                input_history.numbered(
                    union_by_name(score_store.read("batches"), request_scores)
                ),
            )
            valid_predictions = join_lookup(
                predictions, latest_edits, "factura_id"
            ).filter("last_edit IS NULL OR solicitud_id > last_edit")
            PredictionHistory.rewrite(
                release, valid_predictions.select(predictions.columns)
            )
            release.document("history_record", signatures)
    return build_daily_queues(
        store.read(HISTORY_TABLE), *read_tables(spark, data_dir, "facturas", "clientes")
    )


def build_daily_queues(
    history: DataFrame, invoices: DataFrame, clients: DataFrame
) -> DataFrame:
    """Rank the invoices scored for each cutoff date within their queue, using their latest prediction for that date."""
    latest_aggs = {
        name: f"max_by({name}, prediccion_id)"
        for name in ("origen", "solicitud_id", *PROBABILITY_COLUMNS)
    }
    latest_scores = with_scores(
        summarise(
            history,
            "factura_id",
            "fecha_corte",
            n_predicciones="count(*)",
            **latest_aggs,
        )
    )
    eligible_invoices = invoices.filter(~is_withdrawn()).join(
        clients, "cliente_id", "left_semi"
    )
    cutoff = F.col("fecha_corte")
    with_queue_state = (
        latest_scores.join(eligible_invoices, "factura_id")
        .filter(is_issued(cutoff))
        .withColumn("estado_corte", queue_state(cutoff))
    )
    partition_columns = ["fecha_corte", "estado_corte"]
    score_columns = ["origen", "solicitud_id", "priority_score_0_100"]
    queues = pin(
        with_queue_state.select(
            "factura_id", *partition_columns, "n_predicciones", *score_columns
        )
    )
    return with_row_number(
        queues, [priority_sort_key(), "factura_id"], partition_columns
    ).drop("posicion_total")


def _score_requests(
    spark: SparkSession, data_dir: str, scores_dir: str, model_dir: str | None
) -> DataFrame:
    events_dir = f"{scores_dir}/events"
    on_demand_dir = f"{scores_dir}/demands"
    run_concurrently(
        spark,
        lambda: stream_event_rescoring(
            spark, data_dir, events_dir, model_dir, to_history=False
        ),
        lambda: on_demand_scoring(
            spark, data_dir, on_demand_dir, model_dir, to_history=False
        ),
    )
    return union_by_name(
        to_history_records(
            Store(spark, events_dir).read("event_predictions"), BY_EVENT
        ),
        to_history_records(
            Store(spark, on_demand_dir).read("requested_predictions"), ON_DEMAND
        ),
    )


def _get_latest_edit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, invoices = read_tables(spark, data_dir, "solicitudes", "facturas")
    replayed = replay_events(
        build_invoice_events(
            parse_requests(deduplicate_requests(requests, EDIT), EDIT), [EDIT]
        ),
        invoices,
        [EDIT],
    )
    return summarise(
        outdating_edits(replayed.outcomes), "factura_id", last_edit="max(solicitud_id)"
    )


def _input_signatures(
    spark: SparkSession, data_dir: str, cut: date, model_version: str
) -> dict[str, str]:
    table_signatures = {
        name: table_signature(spark, data_dir, name) for name in _INPUT_TABLES
    }
    return {"cut": str(cut), "model": model_version, **table_signatures}
