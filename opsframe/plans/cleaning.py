"""Profiling and cleaning jobs over the raw operational tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.time import utc_month
from opsframe.operators import clean as C
from opsframe.session import work_path
from opsframe.sources.files import read_csv, write_processed
from opsframe.sources.tables import read_table

RAW_FEEDS = ("shipments", "tracking_events", "stock_moves", "returns", "tickets", "order_emails")


def profile_stock_moves_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the raw stock movement feed."""
    return C.profile_shape(read_table(spark, root, "stock_moves"))


def profile_shipment_columns(spark: SparkSession, root: str) -> DataFrame:
    """Position, type and non-missing count of each shipment column."""
    return C.profile_columns(read_table(spark, root, "shipments"))


def returns_with_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Return requests that carry a client, a SKU and a value."""
    return C.drop_missing_rows(read_table(spark, root, "returns"), ["client_id", "sku", "value_cents"])


def tickets_with_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Tickets with unrated satisfaction as 0 and unknown channels named."""
    return C.fill_missing(read_table(spark, root, "tickets"), {"satisfaction": 0, "channel": "unknown"})


def distinct_scans(spark: SparkSession, root: str) -> DataFrame:
    """Carrier scans with exact re-sent copies removed."""
    return C.drop_duplicate_rows(read_table(spark, root, "tracking_events"))


def duplicate_counts(spark: SparkSession, root: str, tables=RAW_FEEDS) -> DataFrame:
    """Rows before and after removing full-row repeats, per raw feed."""
    parts = [
        C.count_duplicates(read_table(spark, root, t)).select(
            F.lit(t).alias("table_name"), "rows_before", "rows_after", "rows_dropped")
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def first_shipments(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` shipment rows by creation time, then id and version."""
    df = read_table(spark, root, "shipments")
    return C.head(df, [F.col("created_at").asc(), F.col("shipment_id").asc(),
                       F.col("updated_at").asc()], n)


RETURNS_REQUIRED = ("shipment_id", "requested_at")
RETURNS_FILL = {"reason": "unknown"}


def clean_returns(spark: SparkSession, root: str) -> DataFrame:
    """Default cleaning of return requests."""
    return C.clean_table(read_table(spark, root, "returns"), RETURNS_REQUIRED, RETURNS_FILL)


def clean_returns_report(spark: SparkSession, root: str) -> DataFrame:
    """Diagnostics of the default cleaning of return requests."""
    return C.cleaning_report(read_table(spark, root, "returns"), RETURNS_REQUIRED, RETURNS_FILL)


def store_returns_by_month(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store return requests partitioned by request month; reruns replace the table."""
    out_dir = out_dir or work_path(spark, "processed", "returns_by_month", source=root)
    df = read_table(spark, root, "returns").withColumn("request_month", utc_month("requested_at"))
    return write_processed(df, out_dir, partition_by=["request_month"])


def clean_raw_table_job(spark: SparkSession, csv_path: str, out_dir: str,
                        required=(), fill=None, multiline: bool = True) -> DataFrame:
    """Read a raw CSV drop, clean it, store it and its one-row report.

    The processed table goes to ``out_dir/table`` and the report to
    ``out_dir/report``; both are replaced on rerun.  Returns the stored
    table as read back.
    """
    raw = read_csv(spark, csv_path, multiline=multiline)
    cleaned = C.clean_table(raw, required, fill)
    stored = write_processed(cleaned, f"{out_dir}/table")
    C.cleaning_report(raw, required, fill).write.mode("overwrite").parquet(f"{out_dir}/report")
    return stored
