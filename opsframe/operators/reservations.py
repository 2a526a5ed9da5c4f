"""Stock promised to incoming order lines, first come first served."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions.time import utc_date
from opsframe.operators.inventory import mapped_moves
from opsframe.operators.running import running

# Emails can name any number of units, so sums are kept in more than 64 bits.
UNITS = "decimal(38,0)"


def opening_stock(days: DataFrame, moves: DataFrame, catalog: DataFrame) -> DataFrame:
    """``days`` (distinct ``sku`` and ``day``) with ``stock`` on hand when the day began, in all warehouses.

    Movements are summed per day first, so the running total has at most one row per
    SKU and day.  Below zero, or without any movement, there is nothing to promise: 0.
    """
    moved = mapped_moves(moves, catalog, "moved_at").groupBy("sku", utc_date("moved_at").alias("day")).agg(F.sum("quantity").alias("change"))
    both = moved.unionByName(days.select("sku", "day", F.lit(True).alias("asked")), allowMissingColumns=True) \
        .groupBy("sku", "day").agg(F.sum("change").alias("change"), F.max("asked").alias("asked"))
    earlier = Window.partitionBy("sku").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    stock = F.greatest(F.coalesce(F.sum("change").over(earlier), F.lit(0)), F.lit(0))
    return both.withColumn("stock", stock).filter("asked").select("sku", "day", "stock")


def reserve_stock(lines: DataFrame, moves: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each order line gets of its day's opening stock: ``reserved`` and ``missing`` units.

    ``lines`` has ``email_id``, ``line_no``, ``sku``, ``quantity`` and ``received_at``.  Lines of a SKU
    and day are served by arrival, then email, then line.  The opening stock stands before them as a
    line of its own with its units below zero; what a line finds left is the running total turned round.
    One SKU may hold any share of the lines: the running total spreads over tasks.
    """
    asked = lines.select("email_id", "line_no", "sku", "quantity", "received_at", utc_date("received_at").alias("day"))
    stock = opening_stock(asked.select("sku", "day").distinct(), moves, catalog) \
        .select("sku", "day", (-F.col("stock")).cast(UNITS).alias("units"))
    rows = asked.withColumn("units", F.col("quantity").cast(UNITS)).unionByName(stock, allowMissingColumns=True)
    served = running(rows, ["sku", "day"], ["received_at", "email_id", "line_no"], F.col("units"), "upto")
    left = F.greatest(F.col("units") - F.col("upto"), F.lit(0))
    served = served.filter(F.isnotnull("email_id")).withColumn("reserved", F.least(left, F.col("units")).cast("bigint"))
    return served.select("email_id", "line_no", "sku", "day", "quantity", "reserved", (F.col("quantity") - F.col("reserved")).alias("missing"))


def shortages(reserved: DataFrame) -> DataFrame:
    """Units missing per day and SKU, with the number of lines that went short, for purchasing."""
    return reserved.filter(F.col("missing") > 0).groupBy("day", "sku").agg(
        F.sum(F.col("missing").cast(UNITS)).alias("missing"), F.count(F.lit(1)).alias("lines"))
