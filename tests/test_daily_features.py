"""Test that daily features are looked up only on the dates when their values can change."""

from dunlin.defaults import CUTOFF_DATE
from dunlin.features import live
from dunlin.features.paid_history import with_paid_summary
from dunlin.sources.ledger import Ledger
from tests.support import read_rows


def test_payment_history_is_looked_up_only_on_issue_date_or_when_older_invoice_is_paid(
    spark, sample, monkeypatch
):
    lookups = []

    def spy_with_paid_summary(lookups_df, *args):
        lookups.extend(lookups_df.collect())
        return with_paid_summary(lookups_df, *args)

    monkeypatch.setattr(live, "with_paid_summary", spy_with_paid_summary)
    live.compute_daily_features(Ledger.read(spark, sample), CUTOFF_DATE)
    invoices_desc = sorted(
        read_rows(sample, "facturas"),
        key=lambda row: row["fecha_emision"],
        reverse=True,
    )
    min_issue_date_by_payment = {
        (row["cliente_id"], row["fecha_pago_real"]): row["fecha_emision"]
        for row in invoices_desc
    }
    assert any(cutoff > issue_date for _, issue_date, cutoff in lookups)
    assert all(
        cutoff == issue_date
        or min_issue_date_by_payment.get((client_id, cutoff), issue_date) < issue_date
        for client_id, issue_date, cutoff in lookups
    )
