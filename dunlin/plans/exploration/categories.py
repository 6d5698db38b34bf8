"""Frequency tables and crosstabs of the categorical columns."""

from pyspark.sql import DataFrame, SparkSession

from dunlin.catalogs import HIGH_RISK_CLASSES
from dunlin.functions.common import to_sql_list
from dunlin.operators.frames import union_by_name, summarise, with_sql
from dunlin.operators.profiling import shares
from dunlin.sources.tables import read_tables

_TABLES = ("clientes", "facturas", "gestiones", "features_ml")
COUNTED_COLUMNS = (
    ("clientes", "sector"),
    ("gestiones", "canal"),
    ("gestiones", "resultado"),
    ("facturas", "target_mora"),
    ("features_ml", "target_mora"),
)


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each raw sector, channel, contact result and class value, including nulls."""
    tables = dict(zip(_TABLES, read_tables(spark, data_dir, *_TABLES)))
    values = union_by_name(
        *(
            tables[table].selectExpr(
                f"'{table}.{column}' AS variable",
                f"coalesce({column}, '(null)') AS valor",
            )
            for table, column in COUNTED_COLUMNS
        )
    )
    return shares(values, ["variable"], "valor").selectExpr(
        "variable", "valor", "n", "100 * proporcion AS pct"
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution by invoice and by snapshot. They differ as late invoices have more snapshots."""
    return class_shares(*read_tables(spark, data_dir, "facturas", "features_ml"))


def class_shares(invoices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each label's count and share per ``unidad``, with the combined share of the two high-risk classes."""
    labels = union_by_name(
        invoices.selectExpr("'factura' AS unidad", "target_mora"),
        snapshots.selectExpr("'corte' AS unidad", "target_mora"),
    )
    high_risk_share = (
        f"if(target_mora IN {to_sql_list(HIGH_RISK_CLASSES)}, proporcion, 0)"
    )
    distribution = shares(labels.dropna(), ["unidad"], "target_mora")
    return with_sql(
        distribution,
        proporcion_severa=f"sum({high_risk_share}) OVER (PARTITION BY unidad)",
    )


def crosstab_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate class by guarantee, credit term and cutoff number, and contact result by contact success.

    Empty cells are included, and the shares of each row sum to 1.
    """
    clients, invoices, contacts, snapshots = read_tables(spark, data_dir, *_TABLES)
    # Pre-aggregate invoices per client so that a large client contributes only a few rows to the join.
    per_client = summarise(
        invoices, "cliente_id", "target_mora", records="count(*)"
    ).join(clients, "cliente_id")
    crosstab_specs = {
        "garantia": (per_client, "int(tiene_garantia)", "target_mora", "records"),
        "condicion": (invoices, "condicion_dias", "target_mora", "1"),
        "contacto": (contacts, "int(contacto_exitoso)", "resultado", "1"),
        "corte": (snapshots, "num_corte", "target_mora", "1"),
    }
    records = union_by_name(
        *(
            df.selectExpr(
                f"'{name}' AS cruce",
                f"string({row}) AS fila",
                f"{column} AS columna",
                f"{weight} AS n",
            )
            for name, (df, row, column, weight) in crosstab_specs.items()
        )
    )
    cells = with_sql(
        summarise(records.dropna(), "cruce", "fila", "columna", n="sum(n)"),
        columnas="sort_array(collect_set(columna) OVER (PARTITION BY cruce))",
    )
    rows = summarise(
        cells,
        "cruce",
        "fila",
        "columnas",
        filled="map_from_entries(collect_list(struct(columna, n)))",
        total="sum(n)",
    )
    cell_count = "coalesce(try_element_at(filled, columna), 0)"
    return with_sql(rows, columna="explode(columnas)").selectExpr(
        "cruce",
        "fila",
        "columna",
        f"{cell_count} AS n",
        f"{cell_count} / total AS proporcion",
    )


def promise_fulfilment_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promise-to-pay fulfilment rate for each client sector."""
    promises, clients = read_tables(spark, data_dir, "promesas_pago", "clientes")
    per_client = summarise(
        promises, "cliente_id", made="count(*)", kept="count_if(se_cumplio)"
    )
    return summarise(
        per_client.join(clients, "cliente_id"),
        "sector",
        n_promesas="sum(made)",
        n_clientes="count(*)",
        n_cumplidas="sum(kept)",
        tasa="sum(kept) / sum(made)",
    )
