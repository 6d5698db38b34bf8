"""Tests for the operational views and their options, including hand-computed cases."""

from datetime import UTC, date, datetime

import pandas as pd
import pytest

from dunlin.cli import discover_jobs, main
from dunlin.definitions import load_sql_definition
from dunlin.plans.operations.dashboard import dashboard_summary
from dunlin.plans.operations.ledger_views import customer_search, invoices_at_cutoff
from dunlin.plans.operations.queues import filtered_queue, prioritized_queue
from dunlin.plans.operations.recommendations import table_rule_actions
from tests.support import assert_same_rows, create_dataset, read_rows, run_sql


def test_cutoff_excludes_later_invoices_and_payments(spark, sample, tmp_path):
    def make_invoice(invoice_id, issue_date, due_date, paid_date=None):
        return {
            **{
                "factura_id": invoice_id,
                "cliente_id": "C",
                "monto": 100.0,
                "updated_at": datetime(2024, 3, 1, tzinfo=UTC),
            },
            **{
                "fecha_emision": issue_date,
                "fecha_vencimiento": due_date,
                "fecha_pago_real": paid_date,
                "target_mora": paid_date and "+30",
            },
            **{
                "estado_factura": "pagada" if paid_date else "abierta",
                "saldo_pendiente": 0.0 if paid_date else 100.0,
            },
        }

    jan_1 = date(2024, 1, 1)
    jan_10 = date(2024, 1, 10)
    invoices = [
        make_invoice("not due", jan_1, date(2024, 1, 31)),
        make_invoice("overdue", jan_1, jan_10),
        make_invoice("paid", jan_1, jan_10, date(2024, 1, 15)),
        make_invoice("paid later", jan_1, jan_10, date(2024, 2, 5)),
        make_invoice("issued later", date(2024, 2, 1), date(2024, 3, 1)),
    ]
    result_df = invoices_at_cutoff(
        spark,
        create_dataset(tmp_path, sample, facturas=invoices),
        cut=date(2024, 1, 20),
    )
    columns = (
        "estado_corte",
        "dias_mora_observable",
        "target_mora",
        "saldo_pendiente",
        "orden_cobro",
    )
    assert {
        row.factura_id: tuple(row[name] for name in columns)
        for row in result_df.collect()
    } == {
        "not due": ("preventive", 0, None, 100, 3),
        "overdue": ("overdue", 10, None, 100, 1),
        "paid": ("paid", 5, "+30", 0, None),
        "paid later": ("overdue", 10, None, 100, 2),
    }


def test_summary_before_first_invoice_is_all_zeros(spark, sample):
    assert (
        tuple(dashboard_summary(spark, sample, date(2000, 1, 1)).first())[2:]
        == (0,) * 6
    )


def test_large_rule_table_matches_reference_sql(spark, sample, tmp_path):
    rules = read_rows(sample, "reglas_accion_sugerida")
    for i in range(600):
        conditions_json = f'{{"monto_gte": {50 * i}, "monto_lte": {60 * i}, "rating_estrellas": {i % 6}}}'
        overrides = {
            "regla_id": 100 + i,
            "prioridad_regla": 20 * (i % 9),
            "activa": True,
        }
        rules.append(rules[0] | overrides | {"condiciones_json": conditions_json})
    data_dir = create_dataset(tmp_path, sample, reglas_accion_sugerida=rules)
    expected = run_sql(load_sql_definition("table_rule_actions"), data_dir)
    assert len(expected["regla_id"].unique()) > 20
    assert_same_rows(table_rule_actions(spark, data_dir), expected)


def test_cli_passes_typed_options_and_saves_output(spark, sample, tmp_path):
    main(
        [
            "filtered_queue",
            sample,
            "--cut",
            "2022-12-31",
            "--filters",
            "vencida=si",
            "--save",
            f"{tmp_path}/queue",
        ]
    )
    expected = filtered_queue(spark, sample, date(2022, 12, 31), {"vencida": "si"})
    assert_same_rows(spark.read.parquet(f"{tmp_path}/queue"), expected)


def test_cli_reports_missing_inputs(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["dashboard_summary", str(tmp_path)])
    assert "table facturas is missing" in capsys.readouterr().err


def test_every_job_has_a_docstring():
    assert [name for name, job in discover_jobs().items() if not job.__doc__] == []
