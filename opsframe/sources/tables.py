"""Access to the operational tables stored as Parquet, one file or folder each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OPERATIONAL_TABLES = (
    "accounts", "sku_catalog", "carrier_rates", "shipments", "tracking_events",
    "stock_moves", "stock_counts", "returns", "tickets", "order_emails",
    "applications", "field_edits", "shipment_handling", "ticket_reviews",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def table_schema(spark: SparkSession, root: str, name: str):
    """Schema of a stored table, for stream readers that need it up front."""
    return read_table(spark, root, name).schema
