"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest reference table shipped whole to every executor.  Rows of the
# reference tables are small (a few dozen bytes to a few hundred), so this
# stays well under the executor memory set aside for broadcasts.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is within ``max_rows``.

    The count is a cheap action on a reference table (Parquet footers).
    When ``df`` is derived by filters, projections or aggregation from a
    table, pass that table as ``bound``: its row count is an upper bound
    for ``df`` and is counted instead, so the derivation is not computed
    once for the check and again for the join.
    Above the bound the frame is returned unchanged, so the join falls back
    to a shuffle join, which adaptive execution may still turn into a
    broadcast or split for skew at run time.
    """
    n = (bound if bound is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df
