"""The four operational tables that features are computed from."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators.frames import (
    MAX_BROADCAST_KEYS,
    map_concurrently,
    merged,
    union_by_name,
)
from dunlin.sources.schemas import LEDGER_IDS
from dunlin.sources.tables import read_tables
from dunlin.sources.workspace import pin


@dataclass(frozen=True)
class Ledger:
    """Container for the client, invoice, collection contact and payment promise tables."""

    clients: DataFrame
    invoices: DataFrame
    contacts: DataFrame
    promises: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Ledger":
        """Read the ledger tables from ``data_dir``."""
        return cls(*read_tables(spark, data_dir, *LEDGER_IDS))

    @classmethod
    def read_rated(cls, spark: SparkSession, data_dir: str) -> "Ledger":
        """Read the ledger tables from ``data_dir`` and add client ratings from its segments table."""
        *tables, segments = read_tables(
            spark, data_dir, *LEDGER_IDS, "segmentos_cliente"
        )
        return cls(*tables).rated(segments)

    def rated(self, segments: DataFrame) -> "Ledger":
        """Return a ledger with ``rating_estrellas`` joined onto clients, null for clients without a segment."""
        ratings = segments.select("cliente_id", "rating_estrellas")
        return replace(self, clients=self.clients.join(ratings, "cliente_id", "left"))

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return dict(
            zip(LEDGER_IDS, (self.clients, self.invoices, self.contacts, self.promises))
        )

    def with_changes(self, changes: "Ledger") -> "Ledger":
        """Return a ledger with the invoices and promises in ``changes`` upserted and its contacts appended."""
        return replace(
            self,
            invoices=merged(self.invoices, changes.invoices, "factura_id"),
            contacts=union_by_name(self.contacts, changes.contacts),
            promises=merged(self.promises, changes.promises, "promesa_id"),
        )

    def pinned(self) -> "Ledger":
        """Checkpoint all four tables. Use this when a ledger built from joins will be read several times."""
        return Ledger(
            *map_concurrently(self.clients.sparkSession, pin, self.tables().values())
        )

    def around(self, keys_df: DataFrame) -> "Ledger":
        """Filter the ledger to rows matching a ``cliente_id`` or ``factura_id`` in the checkpointed ``keys_df``.

        For a small batch, broadcast joins filter the tables as they are scanned, so unrelated rows are not shuffled. If
        the batch is too large to broadcast, the full ledger is returned, which produces the same features.
        """
        if keys_df.count() > MAX_BROADCAST_KEYS:
            return self
        client_keys, invoice_keys = (
            F.broadcast(
                keys_df.select(key, F.lit(True).alias(f"_wanted_{key}")).distinct()
            )
            for key in ("cliente_id", "factura_id")
        )

        def filter_by_client_or_invoice(events: DataFrame) -> DataFrame:
            flagged = events.join(client_keys, "cliente_id", "left").join(
                invoice_keys, "factura_id", "left"
            )
            return flagged.filter(
                "_wanted_cliente_id OR _wanted_factura_id"
            ).selectExpr(*events.columns)

        return Ledger(
            self.clients.join(client_keys, "cliente_id", "left_semi"),
            self.invoices.join(client_keys, "cliente_id", "left_semi"),
            filter_by_client_or_invoice(self.contacts),
            filter_by_client_or_invoice(self.promises),
        )
