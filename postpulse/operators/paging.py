"""Id cursors and pages over a table keyed by a string id.

Ids compare as exact strings in binary (code point) order: '012' < '12' and
upper case sorts before lower case. A range filter on ``id`` is pushed down
to the Parquet scan, and ``orderBy(id).limit(n)`` becomes a per-task top-n
followed by a merge, so a page never sorts the whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.storage import list_children, path_exists

_PART_BITS = 33


def ids_after(df: DataFrame, after: str | None) -> DataFrame:
    """Rows with id strictly greater than ``after``; all rows for None."""
    if after is None:
        return df
    return df.where(F.col("id") > F.lit(after))


def id_page(df: DataFrame, after: str | None, count: int | None) -> DataFrame:
    """The first ``count`` rows after the cursor in id order.

    None or a negative count means every row after the cursor; 0 means none.
    """
    rows = ids_after(df, after)
    if count is None or count < 0:
        return rows.orderBy("id")
    return rows.orderBy("id").limit(int(count))


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders in ``path`` whose write was completed, in name order."""
    return sorted(c for c in list_children(spark, path) if path_exists(spark, f"{path}/{c}/_SUCCESS"))


class IdOrder:
    """A copy of a table in id order, from which any range of places is read alone.

    ``row_key`` rises with the place: the sorted partition's number, then the
    row's place in it. Only the partitions' row counts come to the driver, so a
    range of places becomes a range of keys, which Parquet statistics can skip by.
    """

    def __init__(self, df: DataFrame):
        self.df = df
        part = F.shiftright("row_key", _PART_BITS).alias("part")
        self.parts = sorted(tuple(r) for r in df.groupBy(part).count().collect())
        self.total = sum(n for _, n in self.parts)

    @staticmethod
    def at(spark: SparkSession, path: str, rows: DataFrame) -> IdOrder:
        """The copy kept in ``path``, made from ``rows`` if there is none yet."""
        if not finished_folders(spark, path):
            ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
            ordered.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(f"{path}/{uuid.uuid4().hex}")
        return IdOrder(spark.read.parquet(f"{path}/{finished_folders(spark, path)[0]}"))

    def _key(self, place: int) -> int:
        for part, n in self.parts:
            if place < n:
                return (part << _PART_BITS) + place
            place -= n
        return (1 << 63) - 1

    def between(self, start: int, stop: int) -> DataFrame:
        """The rows at the places from ``start`` up to, but not including, ``stop``."""
        return self.df.where((F.col("row_key") >= self._key(start)) & (F.col("row_key") < self._key(stop)))
