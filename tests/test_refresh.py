"""Tests for phase dependencies and invalidation in the end-to-end refresh."""

import pytest

from dunlin.defaults import CUTOFF_DATE
from dunlin.errors import InputError
from dunlin.plans.refresh import RefreshContext, ledger_to_queue_refresh, refresh_phase
from tests.support import create_dataset, read_rows, write_table


def test_phase_with_missing_inputs_reports_upstream_phase(spark, sample, tmp_path):
    with pytest.raises(InputError, match="run phase preparation first"):
        refresh_phase(spark, sample, str(tmp_path), "training", CUTOFF_DATE)


def test_ledger_change_invalidates_finished_phases(spark, sample, tmp_path):
    invoices = read_rows(sample, "facturas")
    refresh = RefreshContext(
        spark,
        create_dataset(tmp_path / "in", sample, facturas=invoices[1:]),
        str(tmp_path / "out"),
        CUTOFF_DATE,
    )
    refresh.run("features")
    assert refresh.is_finished("features")
    write_table(tmp_path / "in", "facturas", invoices[:1], part=1)
    assert not refresh.is_finished("features")
