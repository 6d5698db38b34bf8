"""Streams produce the same tables regardless of arrival order, micro-batch boundaries and restarts."""

import inspect
import random
from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from dunlin.sources.store import Store
from dunlin.sources.tables import stream_table
from dunlin.streaming.batches import process_available, process_available_requests
from tests.support import read_rows, make_request_row, write_table

CONTACT_STREAMS = [
    "stream_contact_activity",
    "stream_contact_bursts",
    "stream_no_answer_runs",
    "stream_promise_followups",
]
REQUEST_STREAMS = [
    "stream_request_intake",
    "stream_ledger_updates",
    "stream_event_rescoring",
]
STREAMS_WITH_REFERENCE = [*CONTACT_STREAMS, "stream_request_intake"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("piecemeal")


def test_deduplicates_requests_including_late_arrivals_without_state_store(
    spark, tmp_path
):
    requests = [make_request_row(i, "puntuar_factura") for i in range(3000)]
    late_request = requests.pop(7) | {
        "enviada_at": requests[0]["enviada_at"] - timedelta(365)
    }
    input_batches = [
        requests[:1500],
        requests[1500:] * 2,
        [late_request, requests[3]],
        [late_request],
        requests,
    ]
    processed_counts = []
    for part, rows in enumerate(input_batches):
        write_table(tmp_path, "solicitudes", rows, part)
        stream_df = stream_table(spark, str(tmp_path), "solicitudes")
        store = Store(spark, tmp_path / "out")
        process_available_requests(
            stream_df,
            store,
            "landing",
            lambda batch_df, _: processed_counts.append(batch_df.count()),
        )
    assert processed_counts == [1500, 1499, 1, 0, 0] and not list(
        (tmp_path / "out" / "_progress").rglob("state")
    )


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_written_exactly_once_on_failure_before_or_after_publish(
    spark, sample, tmp_path, published
):
    stream_df = stream_table(spark, sample, "solicitudes").dropDuplicates(
        ["solicitud_id"]
    )

    class FailingStore(Store):
        @contextmanager
        def release(self):
            with super().release() as release:
                yield release
                if not published:
                    raise RuntimeError("lost before publishing")
            raise RuntimeError("lost after publishing")

    def append_batch(batch_df, release):
        release.append("landed", batch_df)

    with pytest.raises(StreamingQueryException):
        process_available(
            stream_df, FailingStore(spark, str(tmp_path)), "landing", append_batch
        )
    output_df = process_available(
        stream_df, Store(spark, str(tmp_path)), "landing", append_batch
    ).read("landed")
    assert output_df.count() == len(
        {row["solicitud_id"] for row in read_rows(sample, "solicitudes")}
    )
