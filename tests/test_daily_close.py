"""Test that the daily close reconciles each active payment promise once, using the first matching rule."""

from datetime import UTC, date, datetime

from dunlin.plans.ingestion.daily_close import promise_reconciliation
from dunlin.sources.store import Store
from tests.support import assert_same_rows, create_dataset, records

OLD_TIMESTAMP = datetime(2023, 1, 1, tzinfo=UTC)
PAYMENT_DATES = {
    "paid": date(2023, 3, 10),
    "paid later": date(2023, 4, 2),
    "open": None,
    "chain": None,
    "quiet": None,
}
# (invoice ID, day in March the promise was made, due date, stored status, expected status after the 31 March close)
PROMISES = [
    ("paid", 1, date(2023, 3, 10), "activa", "cumplida"),
    ("paid", 2, date(2023, 3, 9), "activa", "incumplida"),
    ("paid later", 1, date(2023, 3, 31), "activa", "activa"),
    ("open", 1, date(2023, 3, 30), "activa", "incumplida"),
    ("open", 2, date(2023, 3, 30), "cancelada", "cancelada"),
    ("chain", 1, date(2023, 3, 4), "activa", "incumplida"),
    ("chain", 5, date(2023, 3, 5), "activa", "reemplazada"),
    ("chain", 5, date(2023, 3, 20), "activa", "reemplazada"),
    ("chain", 20, date(2023, 4, 20), "activa", "activa"),
    ("quiet", 1, date(2023, 3, 5), "cumplida", "cumplida"),
    ("unknown", 1, date(2023, 3, 5), "activa", "activa"),
]


def test_promise_reconciliation_is_idempotent_and_incremental(spark, sample, tmp_path):
    invoice_defaults = {"fecha_emision": date(2023, 1, 1), "estado_factura": "abierta"}
    invoices = [
        dict(
            invoice_defaults,
            factura_id=invoice_id,
            cliente_id=invoice_id,
            fecha_pago_real=payment_date,
        )
        for invoice_id, payment_date in PAYMENT_DATES.items()
    ]
    promises = [
        {
            "promesa_id": f"P{i:02}",
            "factura_id": invoice_id,
            "cliente_id": invoice_id,
            "updated_at": OLD_TIMESTAMP,
        }
        | {
            "fecha_promesa": date(2023, 3, created_day),
            "fecha_compromiso": due_date,
            "estado_promesa": status,
            "se_cumplio": False,
        }
        for i, (invoice_id, created_day, due_date, status, _) in enumerate(PROMISES)
    ]
    data_dir = create_dataset(
        tmp_path / "in", sample, facturas=invoices, promesas_pago=promises
    )
    reconciled = (
        promise_reconciliation(spark, data_dir, str(tmp_path / "out"))
        .orderBy("promesa_id")
        .toArrow()
    )
    expected = [
        (old, new, (old, new) == ("activa", "cumplida"), old != new)
        for *_, old, new in PROMISES
    ]
    assert [tuple(row.values())[3:] for row in records(reconciled)] == expected

    store = Store(spark, tmp_path / "out")
    stored_rows = records(store.read("promesas_pago").orderBy("promesa_id"))
    updated_dates = [row["updated_at"].astimezone(UTC).date() for row in stored_rows]
    assert updated_dates == [
        date(2023, 3, 31) if changed else OLD_TIMESTAMP.date()
        for *_, changed in expected
    ]
    assert store.read("promises_set_aside").select(
        "promesa_id", "reason"
    ).collect() == [("P10", "unknown_invoice")]
    assert {row.factura_id for row in store.read("invoices_to_rescore").collect()} == {
        "open",
        "chain",
    }

    assert_same_rows(promise_reconciliation(spark, data_dir, store.root), reconciled)
    assert Store(spark, store.root).version == store.version
    next_day_changes_df = promise_reconciliation(
        spark, data_dir, store.root, today=date(2023, 4, 1)
    ).filter("cambio")
    assert next_day_changes_df.select("promesa_id", "estado_promesa").collect() == [
        ("P02", "incumplida")
    ]
