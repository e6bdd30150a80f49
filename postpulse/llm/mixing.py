"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled by hash, laid end to end and cut into equal
blocks of at most ``SLOT_WORDS`` words; a small source is one block. A source has
as many slots in the schedule as blocks of its size make up its target. What
rounding takes from one source, the next of the same weight gets.

The slots of all sources lie side by side, and the schedule visits them in steps
of about the golden ratio. Such steps cover them evenly at every length, so any
stretch of the schedule holds the sources close to their shares. A source's slots
take its blocks in turn, from the start again when they run out, at most
``MAX_EPOCHS`` times.

All steps are DataFrame operations. Running totals are taken in hash cells of a
source and then over the cells, so a source with most of the rows is spread.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.staging import documents, in_one_column, staged

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
SLOT_WORDS = 256

_WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN = (5**0.5 - 1) / 2
_CELL_BITS = 12
_SLOT_CHUNK = 1 << 16
_SHARE_CELLS = 1024


def _source_key() -> Column:
    """A source's name as a join key; null is a source too."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def source_targets(sizes: DataFrame) -> DataFrame:
    """(key, source_size, target, low, high, blocks) per source of ``sizes`` (key, source, size).

    Targets share ``TOTAL_SHARE`` of all words by weight. None is above
    ``MAX_EPOCHS`` times its source's size; what that leaves over is shared by
    the others. The source has the slots from low to below high.
    """
    total = sizes.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    cap = MAX_EPOCHS * F.col("source_size")
    weighted = (
        total.withColumn("weight", F.element_at(weights, (F.row_number().over(named) - 1) % len(WEIGHTS) + 1))
        .withColumn("full_at", cap / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(Window.partitionBy()))
    )
    filling = Window.orderBy("full_at", "key")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (TOTAL_SHARE * F.col("words") - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(onward)
    slots = F.coalesce(F.try_divide(F.col("target") * F.col("blocks"), "source_size"), F.lit(0.0))
    # alike sources are neighbours, so that together they get their due however small each is
    alike = Window.orderBy("weight", F.col("slots") / F.greatest("blocks", F.lit(1)), F.xxhash64("key"), "key")
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(Window.partitionBy()))
        .withColumn("target", F.least(cap.cast("double"), F.coalesce(F.col("level") * F.col("weight"), cap)))
        .withColumn("blocks", F.ceil(F.col("source_size") / SLOT_WORDS))
        .withColumn("slots", slots)
        .withColumn("high", F.round(F.sum("slots").over(alike.rowsBetween(Window.unboundedPreceding, Window.currentRow))).cast("long"))
        .withColumn("low", F.coalesce(F.lag("high").over(alike), F.lit(0)))
        .select("key", "source_size", "target", "low", "high", "blocks")
    )


def schedule(spark: SparkSession, targets: DataFrame, slots: int) -> DataFrame:
    """(slot, key, block): which block of which source fills each slot of the mix."""
    step = next((n for n in range(round(slots * _GOLDEN), slots) if gcd(n, slots) == 1), 1)
    whole = "long" if slots < 1 << 31 else "decimal(18,0)"  # holds the product
    point = (F.col("slot").cast(whole) * F.lit(step).cast(whole) % F.lit(slots).cast(whole)).cast("long")
    width = slots // _SHARE_CELLS + 1
    points = spark.range(slots).toDF("slot").withColumn("point", point).withColumn("cell", F.floor(F.col("point") / width))
    cells = F.sequence(F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))
    shares = targets.where("high > low").withColumn("cell", F.explode(cells))
    drawn = points.join(shares, "cell").where("point >= low and point < high").select(
        "slot", "key", "blocks", F.floor(F.col("slot") / _SLOT_CHUNK).alias("chunk")
    )
    earlier = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        drawn.groupBy("key", "chunk")
        .agg(F.count("*").alias("n"))
        .select("key", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    rank = F.col("before") + F.row_number().over(Window.partitionBy("key", "chunk").orderBy("slot")) - 1
    return (
        drawn.join(counts, ["key", "chunk"])
        .withColumn("rank", rank)
        .where(F.col("rank") < MAX_EPOCHS * F.col("blocks"))
        .select("slot", "key", (F.col("rank") % F.col("blocks")).alias("block"))
    )


def in_blocks(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add source_size, target and ``block``: where the document's middle lies when its source is shuffled and laid end to end."""
    placed = sizes.withColumn("order", F.xxhash64("doc_id")).withColumn("cell", F.shiftright("order", 64 - _CELL_BITS))
    earlier = Window.partitionBy("key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        placed.groupBy("key", "cell")
        .agg(F.sum("size").alias("n"))
        .select("key", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
        .join(targets.select("key", "source_size", "target", "blocks"), "key")
    )
    inside = Window.partitionBy("key", "cell").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(inside) - F.col("size") / 2
    block = F.least(F.floor(middle * F.col("blocks") / F.greatest("source_size", F.lit(1))), F.col("blocks") - 1)
    return placed.join(cells, ["key", "cell"]).withColumn("block", block).drop("order", "cell", "before", "blocks")


def mixed(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken, times) of every row of ``docs``.

    ``size`` counts words, 0 for a null text; ``times`` is how often the mix
    holds the document (0 to 2) and ``taken`` the words it gives. Sources weigh
    3, 1, 2, 3, 1, ... in code-point order, null last. The mix depends on ids,
    sources and sizes alone, so reruns agree.
    """
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(_WORD)), F.lit(0)).cast("long")
    sizes = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"))
    sizes = staged(sizes.withColumn("key", _source_key()), "document-sizes")
    targets = staged(source_targets(sizes), "source-targets")
    plan = schedule(docs.sparkSession, targets, targets.agg(F.max("high")).first()[0] or 0)
    uses = plan.groupBy("key", "block").agg(F.count("*").alias("uses"))
    times = F.when(F.col("size") > 0, F.coalesce("uses", F.lit(0))).otherwise(0)
    return (
        in_blocks(sizes, targets)
        .join(uses, ["key", "block"], "left")
        .withColumn("times", times)
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: rows left out, once or twice, columns as they were."""
    times = mixed(docs).where("times > 0").groupBy(F.col("doc_id").alias("mix_id")).agg(F.max("times").alias("mix_times"))
    taken = in_one_column(docs).join(times, F.col("row.doc_id").eqNullSafe(F.col("mix_id")))
    copies = F.explode(F.sequence(F.lit(1), F.col("mix_times").cast("int")))
    return taken.select("row", copies).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the ``documents`` table is mixed."""
    return mixed(documents(spark, tables_dir))
