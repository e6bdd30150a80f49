"""Spreading small inputs before CPU-heavy work.

Scoring and parsing are CPU-bound and run where rows are read. A large table
scans as many partitions and needs nothing. A table stored as a few large row
groups scans as a handful of tasks and would leave most cores idle, so it is
spread round-robin first. Only scans with fewer partitions than the cluster
has cores are touched, so big inputs never pay the extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (default: the cluster's cores)."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
