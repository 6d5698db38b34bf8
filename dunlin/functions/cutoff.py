"""Point-in-time expressions for the state of an invoice or promise as of a cutoff date, ignoring later events.

``cutoff`` is either a fixed date or a column of per-row dates.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunlin.catalogs import CLASSES, WITHDRAWN_STATES
from dunlin.functions.common import first_match, holds, to_utc_date

Cutoff = date | Column

# Maximum days late for each payment class; anything higher is +90.
CLASS_MAX_DAYS_LATE = {"on_time": 0, "+30": 30, "+60": 60}


def is_issued(cutoff: Cutoff) -> Column:
    """Check whether the invoice was issued on or before the cutoff."""
    return F.col("fecha_emision") <= F.lit(cutoff)


def is_paid(cutoff: Cutoff) -> Column:
    """Check whether the invoice was paid on or before the cutoff."""
    return holds(F.col("fecha_pago_real") <= F.lit(cutoff))


def is_overdue(cutoff: Cutoff) -> Column:
    """Check whether the due date is before the cutoff."""
    return F.col("fecha_vencimiento") < F.lit(cutoff)


def is_withdrawn() -> Column:
    """Check whether the invoice is void or written off."""
    return F.col("estado_factura").isin(*WITHDRAWN_STATES)


def is_active(cutoff: Cutoff) -> Column:
    """Check whether the invoice is issued, unpaid and not withdrawn. Supports Parquet predicate pushdown."""
    payment_date = F.col("fecha_pago_real")
    return (
        is_issued(cutoff)
        & ~is_withdrawn()
        & (payment_date.isNull() | (payment_date > F.lit(cutoff)))
    )


def queue_state(cutoff: Cutoff) -> Column:
    """Return the invoice's work queue as of the cutoff."""
    return first_match(
        [(is_paid(cutoff), "paid"), (is_overdue(cutoff), "overdue")], "preventive"
    )


def mask_until_paid(column: str, cutoff: Cutoff) -> Column:
    """Return an outcome column if the invoice was paid by the cutoff, otherwise null."""
    return F.when(is_paid(cutoff), F.col(column))


def days_late(
    end_date: Column | str, due_date: Column | str = "fecha_vencimiento"
) -> Column:
    """Return the number of days from ``due_date`` to ``end_date``, floored at 0."""
    return F.greatest(F.datediff(end_date, due_date), F.lit(0))


def observable_days_late(cutoff: Cutoff) -> Column:
    """Return the days late as of the cutoff or the payment date, whichever is earlier."""
    return days_late(F.least(F.lit(cutoff), F.col("fecha_pago_real")))


def classify_days_late(days_col: str) -> Column:
    """Bucket a days-late column into payment classes; null input yields null."""
    days = F.col(days_col)
    return first_match(
        [
            *((days <= limit, name) for name, limit in CLASS_MAX_DAYS_LATE.items()),
            (days.isNotNull(), "+90"),
        ]
    )


def has_valid_class() -> Column:
    """Check whether the label exactly matches one of the payment classes."""
    return F.col("target_mora").isin(*CLASSES)


def is_updated_after(cutoff: Cutoff) -> Column:
    """Check whether the row's last state change was after the cutoff date."""
    return to_utc_date("updated_at") > F.lit(cutoff)


def is_promise_active(cutoff: Cutoff) -> Column:
    """Check whether the promise is active, or was active at the cutoff because its state changed afterwards."""
    return (F.col("estado_promesa") == "activa") | is_updated_after(cutoff)


def is_promise_expired(cutoff: Cutoff) -> Column:
    """Check whether a promise made by the cutoff was still active but past its committed date at that point."""
    return (
        (F.col("fecha_promesa") <= F.lit(cutoff))
        & (F.col("fecha_compromiso") < F.lit(cutoff))
        & is_promise_active(cutoff)
    )
