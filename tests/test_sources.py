"""Tests for strict input parsing and atomic publishing. The malformed lines and request bodies are synthetic."""

import csv
import re
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from dunlin.errors import InputError
from dunlin.operators.frames import merged, create_small_table
from dunlin.plans.ingestion.changes import merge_promise_updates
from dunlin.plans.operations.dashboard import dashboard_summary
from dunlin.sources.requests import parse_requests
from dunlin.sources.schemas import SCHEMAS, to_ddl
from dunlin.sources.store import Store
from dunlin.sources.tables import read_table, read_tables
from dunlin.sources.workspace import work_dir
from tests.support import assert_same_rows


def test_reports_all_missing_tables_and_columns_in_one_error(spark, sample, tmp_path):
    read_table(spark, sample, "facturas").drop("monto", "updated_at").write.parquet(
        f"{tmp_path}/facturas.parquet"
    )
    with pytest.raises(
        InputError, match="clientes is missing; table facturas lacks monto, updated_at"
    ):
        read_tables(spark, str(tmp_path), "clientes", "facturas")


@pytest.mark.parametrize("kind", ["csv", "json"])
def test_reads_text_formats_with_legacy_label_column(spark, sample, tmp_path, kind):
    snapshots_df = read_table(spark, sample, "features_ml")
    snapshots_df.withColumnRenamed("target_mora", "target").write.save(
        f"{tmp_path}/features_ml.{kind}", kind, header=True
    )
    reloaded_df = read_table(spark, str(tmp_path), "features_ml")
    assert reloaded_df.dtypes == snapshots_df.dtypes
    assert_same_rows(reloaded_df, snapshots_df)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        work_dir(Mock(sparkContext=spark_context, conf={}))
    work_dir(
        Mock(
            sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
        )
    )
    spark_context.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_failed_release_preserves_previous_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path)).publish(
        one=spark.range(1), other=spark.range(2)
    )
    with pytest.raises(PySparkException):
        store.publish(
            one=spark.range(5),
            other=spark.range(5).selectExpr("bigint(raise_error('stop')) AS id"),
        )
    reopened_store = Store(spark, str(tmp_path))
    assert (
        reopened_store.read("one").count(),
        reopened_store.read("other").count(),
    ) == (1, 2)


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.publish(table=spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.publish(table=spark.range(2))


def test_interleaved_upserts_and_appends_produce_expected_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    expected = dict.fromkeys(range(5), -1)
    initial_df = create_small_table(spark, expected.items(), "key int, value int")
    for i, key in enumerate([100, 1, 101, 102, 100, 7]):
        updates_df = create_small_table(spark, [(key, i)], "key int, value int")
        with store.release() as release:
            if key >= 100 and key not in expected:
                release.append("table", updates_df, start=initial_df)
            else:
                release.replace(table=merged(store.get("table"), updates_df, "key"))
        expected[key] = i
        assert sorted(map(tuple, store.read("table").collect())) == sorted(
            expected.items()
        )


REQUEST_BODY_CASES = {
    "{}": True,
    ' {"monto": 1e2, "condicion_dias": 30, "fecha_pago_real": null, "unlisted": [1], "factura_id": 7} ': True,
    '{"monto": "1", "monto": 2}': True,
    '{"fecha_emision": "2024-02-29"}': True,
    '{"fecha_emision": "2023-02-29"}': False,
    '{"fecha_emision": "2023-2-1"}': False,
    '{"fecha_emision": "2023-02-01T00:00"}': False,
    '{"fecha_emision": "2023-02-01\\n"}': False,
    '{"monto": "5"}': False,
    '{"monto": true}': False,
    '{"monto": [5]}': False,
    '{"monto": NaN}': False,
    '{"monto": 1e999}': False,
    '{"condicion_dias": 30.5}': False,
    '{"condicion_dias": 99999999999}': False,
    '{"cliente_id": 5}': False,
    "{'monto': 5}": False,
    '{"monto": 5} x': False,
    '{"monto": 5}]': False,
    '{"monto": 5}, {}': False,
    '[{"monto": 5}]': False,
    "null": False,
    "": False,
    None: False,
}


def test_request_bodies_are_parsed_strictly(spark):
    rows = [
        (i, None, "editar_factura", "F1", body)
        for i, body in enumerate(REQUEST_BODY_CASES)
    ]
    parsed_df = parse_requests(
        create_small_table(spark, rows, to_ddl(SCHEMAS["solicitudes"]))
    )
    assert (
        dict(parsed_df.select("cuerpo", "bien_formada").collect()) == REQUEST_BODY_CASES
    )


EDGE_CASE_CSV_LINES = [
    ("clientes", 'X1,"Coma, y ""comillas""",retail,5,'),
    ("clientes", "X1,Repetida,retail,5,1"),
    ("clientes", "X2,Espacio,retail, 5,1"),
    ("clientes", 'X2,Pulgada 5",retail,"5",1'),
    ("clientes", 'X3,"",retail,5,1'),
    ("clientes", 'X4,"Sin cerrar,retail,5,1'),
    ("clientes", "X5,Bandera,retail,5,true"),
    ("clientes", "X6,Sobra,retail,5,1,"),
    ("clientes", f'X7,"{"larga, " * 9000}",retail,5,1'),
    ("clientes", " "),
    ("facturas", "Y1,X1,2023-01-01,2023-01-31,,30,1e3,,"),
    ("facturas", "Y2,X1,2023-01-01,2023-01-31,,30.0,10,,"),
    ("facturas", "Y3,NADIE,2023-01-01,2023-01-31,,30,-10.50,,"),
]


@pytest.mark.parametrize(
    ("name", "is_split"), [('Comillas "y", comas', True), ("Dos\nlineas", False)]
)
def test_csv_is_split_into_partitions_unless_it_has_multiline_fields(
    spark, tmp_path, name, is_split
):
    with open(tmp_path / "clientes.csv", "w", newline="") as file:
        rows = [(f"C{i}", name, "retail", 5, "true") for i in range(500)]
        csv.writer(file, lineterminator="\n").writerows([SCHEMAS["clientes"], *rows])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    clients_df = read_table(session, str(tmp_path), "clientes")
    assert [row.nombre for row in clients_df.collect()] == [name] * 500
    assert (clients_df.rdd.getNumPartitions() > 1) == is_split
