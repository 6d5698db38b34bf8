"""Event-driven rescoring shuffles only the invoices referenced by the events."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from dunlin.operators import frames
from dunlin.streaming import requests


@pytest.mark.parametrize("most_broadcast", [frames.MAX_BROADCAST_KEYS, 0])
def test_unaffected_invoices_are_filtered_out_before_join(
    spark, monkeypatch, most_broadcast
):
    observation = Observation()
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", most_broadcast)
    monkeypatch.setattr(
        requests,
        "narrowed",
        lambda *args: frames.narrowed(*args).observe(observation, F.count("*")),
    )
    invoices_df = spark.range(5000).selectExpr(
        "string(id) AS factura_id", "DATE '2024-01-10' AS fecha_emision"
    )
    triggers_df = spark.sql(
        "SELECT factura_id, date(day) AS fecha_corte FROM VALUES ('7', '2024-01-10'), ('7', '2024-01-10'),"
        " ('7', '2024-02-01'), ('8', '2024-01-09'), ('unknown', '2024-02-01'), (NULL, '2024-02-01') t(factura_id, day)"
    )
    affected_df = requests.get_affected_invoices(triggers_df, invoices_df).selectExpr(
        "factura_id", "string(fecha_corte)"
    )
    assert sorted(map(tuple, affected_df.collect())) == [
        ("7", "2024-01-10"),
        ("7", "2024-02-01"),
    ]
    assert observation.get["count(1)"] < 100
