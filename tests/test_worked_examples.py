"""Small test cases with hand-calculated expected results, independent of any SQL definition."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from dunlin.defaults import CUTOFF_DATE
from dunlin.functions.scores import PROBABILITY_COLUMNS
from dunlin.plans.evaluation.accuracy import prediction_metrics
from dunlin.plans.features.training import payment_history_at_issue
from dunlin.plans.operations.dashboard import portfolio_alerts
from dunlin.plans.quality.sources import source_quality_audit
from dunlin.plans.robustness.shifts import feature_drift
from tests.support import create_dataset, read_rows

CLIENT = {
    "cliente_id": "C",
    "nombre": "Uno",
    "sector": "agro",
    "antiguedad_meses": 5,
    "tiene_garantia": False,
}
OLD_TIMESTAMP = datetime(2020, 1, 1, tzinfo=UTC)


def january(day):
    return date(2023, 1, day)


def invoice(name, **overrides):
    defaults = {
        "cliente_id": "C",
        "fecha_emision": january(1),
        "fecha_vencimiento": date(2023, 3, 1),
        "monto": 100.0,
    }
    return defaults | {"factura_id": name, "estado_factura": "abierta"} | overrides


def contact(contact_number, name, contact_date, result="no_contesta", reached=False):
    base_fields = {
        "gestion_id": f"G{contact_number}",
        "factura_id": name,
        "cliente_id": "C",
        "fecha_gestion": contact_date,
    }
    return base_fields | {"resultado": result, "contacto_exitoso": reached}


def make_predictions(*rows):
    return [
        dict(
            zip(PROBABILITY_COLUMNS, probabilities),
            prediccion_id=prediction_id,
            factura_id=invoice_id,
            fecha_corte=CUTOFF_DATE,
            modelo_version="v",
        )
        for prediction_id, (invoice_id, *probabilities) in enumerate(rows)
    ]


def test_prediction_metrics_for_five_evaluated_predictions(spark, sample, tmp_path):
    labels = {"a": "on_time", "b": "on_time", "c": "+30", "d": "+60", "e": "+90"}
    invoices = [
        invoice(
            invoice_id, fecha_pago_real=CUTOFF_DATE + timedelta(1), target_mora=label
        )
        for invoice_id, label in labels.items()
    ]
    invoices.append(
        invoice("paid on the day", fecha_pago_real=CUTOFF_DATE, target_mora="+90")
    )
    predictions = make_predictions(
        ("a", 0.0, 0.0, 0.0, 1.0),
        ("a", 0.7, 0.1, 0.1, 0.1),
        ("b", 0.4, 0.4, 0.1, 0.1),
        ("c", 0.4, 0.5, 0.1, 0.0),
        ("d", 0.1, 0.1, 0.2, 0.6),
        ("e", 0.1, 0.1, 0.3, 0.5),
        ("paid on the day", 1.0, 0.0, 0.0, 0.0),
    )
    metrics_df = prediction_metrics(
        spark,
        create_dataset(
            tmp_path, sample, facturas=invoices, predicciones_factura=predictions
        ),
    )
    # The tie-break classifies b as +30, and d is misclassified as +90. The per-class AUCs are 11/12, 1, 3/4 and 3/4.
    assert tuple(metrics_df.first())[1:] == pytest.approx(
        (5, 3 / 5, 5 / 8, 1 / 2, 5 / 8, 1 / 2, 13 / 15)
    )


def test_payment_history_includes_only_payments_made_by_issue_date(
    spark, sample, tmp_path
):
    paid_rows = [
        (1, 5, 0, "on_time", 100.0),
        (2, 10, 20, "+30", 300.0),
        (10, 25, 40, "+60", 200.0),
    ]
    columns = (
        "fecha_emision",
        "fecha_pago_real",
        "dias_mora_real",
        "target_mora",
        "monto",
    )
    invoices = [
        invoice(
            f"F{issue_day:02}",
            **dict(zip(columns, (january(issue_day), january(payment_day), *rest))),
        )
        for issue_day, payment_day, *rest in paid_rows
    ]
    invoices += [
        invoice(f"F{issue_day}", fecha_emision=january(issue_day), monto=400.0)
        for issue_day in (20, 25)
    ]
    history_df = payment_history_at_issue(
        spark, create_dataset(tmp_path, sample, facturas=invoices)
    )
    assert sorted(map(tuple, history_df.collect())) == [
        ("F01", 0, 100, 1, 0, 0, 1, 0),
        ("F02", 1, 100, 3, 0, 0, 1, 0),
        ("F10", 2, 200, 1, 10, 10, 1 / 2, 1),
        ("F20", 3, 200, 2, 10, 10, 1 / 2, 0),
        ("F25", 4, 250, 1.6, 20, 20, 1 / 3, 0),
    ]


def test_portfolio_alerts_at_threshold_boundaries(spark, sample, tmp_path):
    invoices = [
        invoice(invoice_id)
        for invoice_id in ("promised", "promised today", "critical", "disputed")
    ]
    invoices += [
        invoice(invoice_id, fecha_vencimiento=january(29))
        for invoice_id in ("neglected", "attended")
    ]
    invoices += [
        invoice("large", monto=20000.0),
        invoice("nearly large", monto=19999.0),
    ]
    active_promise = {
        "cliente_id": "C",
        "fecha_promesa": january(2),
        "estado_promesa": "activa",
        "updated_at": OLD_TIMESTAMP,
    }
    tables = {
        "clientes": [CLIENT],
        "facturas": invoices,
        "gestiones": [
            contact(1, "neglected", january(16)),
            contact(2, "neglected", january(31), "disputa_monto"),
            contact(3, "attended", january(17)),
            contact(4, "disputed", january(30), "disputa_monto"),
        ],
        "promesas_pago": [
            dict(
                active_promise,
                promesa_id=invoice_id,
                factura_id=invoice_id,
                fecha_compromiso=january(day),
            )
            for invoice_id, day in (("promised", 29), ("promised today", 30))
        ],
        "predicciones_factura": make_predictions(
            ("critical", 0.4, 0.1, 0.1, 0.4),
            ("large", 0.1, 0.1, 0.4, 0.4),
            ("nearly large", 0.1, 0.1, 0.7, 0.1),
        ),
    }
    alerts = (
        portfolio_alerts(spark, create_dataset(tmp_path, sample, **tables))
        .select("factura_id", "alerta")
        .collect()
    )
    assert sorted(alerts) == [
        ("critical", "atraso_critico"),
        ("disputed", "disputa_activa"),
        ("large", "monto_alto_riesgo"),
        ("neglected", "sin_gestion_reciente"),
        ("promised", "promesa_vencida"),
    ]


def test_source_quality_audit_counts_each_injected_violation(spark, sample, tmp_path):
    snapshot = read_rows(sample, "features_ml")[0] | {"target_mora": "+30"}
    tables = {
        "clientes": [CLIENT],
        "facturas": [
            invoice(
                "sound",
                fecha_pago_real=january(20),
                dias_mora_real=30,
                target_mora="+30",
            ),
            invoice(
                "mislabelled", dias_mora_real=31, target_mora="+30", cliente_id="nobody"
            ),
            invoice(
                "backwards", fecha_emision=date(2023, 4, 1), fecha_pago_real=january(5)
            ),
        ],
        "gestiones": [
            contact(1, "sound", january(20)),
            contact(2, "sound", january(21), reached=True),
            contact(3, "backwards", january(9), "pagado"),
            contact(4, "unknown", january(1)),
        ],
        "promesas_pago": [
            {"promesa_id": "P", "gestion_id": "G9", "factura_id": "sound"}
        ],
        "features_ml": [snapshot] * 3 + [snapshot | {"target_mora": "+60"}],
    }
    checks = source_quality_audit(
        spark, create_dataset(tmp_path, sample, **tables)
    ).collect()
    single_violation_checks = """factura_cliente_fk_missing gestion_factura_fk_missing promesa_gestion_fk_missing fact_venc_before_emision
        fact_pago_before_emision target_mismatch gest_before_emision bad_result_when_contact bad_result_when_no_contact
        target_no_unico"""
    expected = dict.fromkeys(single_violation_checks.split(), 1) | {
        "gest_after_pago": 2,
        "features_ml_duplicate_rows": 2,
    }
    assert {
        name: count for name, status, count in checks if status == "Revisar"
    } == expected and len(checks) == 17


def test_feature_drift_when_amounts_shift_above_train_median(spark, sample, tmp_path):
    snapshot = read_rows(sample, "features_ml")[0] | {"target_mora": "+30"}
    amounts = {"train": range(1, 21), "test": range(11, 21)}
    rows = [
        snapshot | {"factura_id": split, "monto": float(amount)}
        for split in amounts
        for amount in amounts[split]
    ]
    split_assignments = [{"factura_id": split, "conjunto": split} for split in amounts]
    drift_df = feature_drift(
        spark,
        create_dataset(
            tmp_path, sample, features_ml=rows, division_facturas=split_assignments
        ),
    )
    (drifted_feature,) = drift_df.filter("psi > 0 OR ks_statistic > 0").collect()
    # Each decile holds 10% of the train rows; five contain no test rows, and the other five hold 20% of them each.
    expected_psi = 5 * (1e-6 - 0.1) * math.log(1e-5) + 5 * 0.1 * math.log(2)
    assert (
        drifted_feature.variable,
        drifted_feature.media_train,
        drifted_feature.media_test,
    ) == ("monto", 10.5, 15.5)
    assert (drifted_feature.psi, drifted_feature.ks_statistic) == pytest.approx(
        (expected_psi, 0.5)
    )
