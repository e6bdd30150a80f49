"""Joins against small tables, broadcast only behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold to be broadcast explicitly.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The count is taken first; a larger side is returned unmarked and joins by
    shuffle, where adaptive execution still splits skewed partitions.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
