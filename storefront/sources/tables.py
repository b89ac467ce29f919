"""Typed scans of the shop's state tables and command logs.

Every table is read with its explicit schema from ``storefront.schemas``; the
scan is lazy, so a job that touches two columns of two tables reads only those
(Catalyst prunes the rest and pushes filters into the Parquet reader).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storefront import schemas


def table_path(source: str, name: str) -> str:
    """Location of one table under a source folder: ``<source>/<name>.parquet``."""
    return os.path.join(source, f"{name}.parquet")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(schemas.ALL_TABLES[name]).parquet(table_path(source, name))


def read_checked_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """``read_table``, but a declared column that the file lacks or holds with another type is an error."""
    found = {field.name: field.dataType for field in spark.read.parquet(table_path(source, name)).schema}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in schemas.ALL_TABLES[name] if found.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{table_path(source, name)} does not have the declared columns: {', '.join(wrong)}")
    return read_table(spark, source, name)


def load_log(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan one of the raw command logs (purchase_requests, shopper_commands, ...)."""
    if name not in schemas.COMMAND_LOGS:
        raise ValueError(f"not a command log: {name}")
    return read_table(spark, source, name)


class Shop:
    """The seven state tables of one shop snapshot, scanned on first use.

    Attributes are DataFrames named like the tables: users, games, shop_orders,
    order_items, wallet_ledger, discount_codes and cart_items. A snapshot can
    also be assembled from DataFrames already in hand with ``Shop.of``.
    """

    def __init__(self, spark: SparkSession, source: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.source = source
        self._frames = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Shop":
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source is None:
                raise KeyError(f"table {name} is not part of this snapshot")
            self._frames[name] = read_table(self.spark, self.source, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Shop":
        """A new snapshot with some tables swapped for new versions."""
        merged = {n: self.table(n) for n in schemas.STATE_TABLES if n in self._frames or self.source}
        merged.update(frames)
        return Shop(self.spark, self.source, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.STATE_TABLES:
            return self.table(name)
        raise AttributeError(name)


def load_shop(spark: SparkSession, source: str) -> Shop:
    """The shop snapshot stored under ``source``."""
    return Shop(spark, source)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id.

    Export overlaps repeat whole order rows, and rows with equal ids are exact
    copies, so keeping any copy is correct. Deduplicating on ``id`` hash-
    partitions the orders by id, which the usual join to order_items on
    ``order_id`` then reuses without a second shuffle of the orders.
    """
    return orders.dropDuplicates(["id"])


def distinct_ledger(ledger: DataFrame) -> DataFrame:
    """One row per ledger entry id (repeated rows are exact copies)."""
    return ledger.dropDuplicates(["id"])


def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per command ``seq``; redelivered messages are identical copies."""
    return commands.dropDuplicates(["seq"])
