"""Top-k per group that stays balanced when one group is huge.

A plain ``row_number() OVER (PARTITION BY g ORDER BY ...)`` sends a whole
group to one task. Here the rows of each group are first spread over
``spread`` sub-groups by a hash of a unique column, the top k of every
sub-group is kept, and only those ``spread * k`` candidates per group are
ranked again. The top k of a group is always among the top k of its
sub-groups, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.sources.storage import fresh_folder


def default_spread(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    unique_cols: list[str],
    rank_col: str = "rank",
    spread: int | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them
    1..k in ``rank_col``. ``order`` must be a total order within a group
    (end it with a unique column); ``unique_cols`` identify a row."""
    if k <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    spread = spread or default_spread(df)
    salt = "__pp_salt"
    first = (
        df.withColumn(salt, F.pmod(F.xxhash64(*[F.col(c) for c in unique_cols]), F.lit(spread)))
        .withColumn("__pp_rn", F.row_number().over(Window.partitionBy(*group_cols, salt).orderBy(*order)))
        .where(F.col("__pp_rn") <= k)
        .drop(salt, "__pp_rn")
    )
    ranked = first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k of a small or pre-aggregated frame, numbered 1..k."""
    if k <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_running_count(values: DataFrame, group_cols: list[str], value: str, n: str, out: str = "running") -> DataFrame:
    """Add how many values of a row's group are no greater than its own.

    ``values`` has one row per group and distinct value, with its count in column
    ``n``. Rows are dealt out by range, so a huge group is spread over many tasks:
    each counts its own stretch, and the small table of the stretches' totals gives
    what lies before it.
    """
    spark = values.sparkSession
    path = fresh_folder(spark, "running-counts")
    dealt = values.repartitionByRange(*group_cols, value).withColumn("__pp_part", F.spark_partition_id())
    dealt.write.parquet(path)  # written once, since ranges are drawn anew each time they are computed
    dealt = spark.read.schema(dealt.schema).parquet(path)
    totals = dealt.groupBy(*group_cols, "__pp_part").agg(F.sum(n).alias("__pp_total"))
    earlier = Window.partitionBy(*group_cols).orderBy("__pp_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*group_cols, "__pp_part", F.coalesce(F.sum("__pp_total").over(earlier), F.lit(0)).alias("__pp_before"))
    within = Window.partitionBy(*group_cols, "__pp_part").orderBy(value)
    counted = dealt.withColumn("__pp_within", F.sum(n).over(within)).join(before, [*group_cols, "__pp_part"])
    return counted.select(*values.columns, (F.col("__pp_before") + F.col("__pp_within")).alias(out))
