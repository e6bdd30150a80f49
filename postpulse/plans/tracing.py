"""Where posts and messages are, and how long they take: from listing to topic to post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.timefmt import utc_hour
from postpulse.operators.messages import MESSAGE_KEY, distinct_messages
from postpulse.operators.ranking import with_running_count
from postpulse.plans.common import narrow_messages
from postpulse.plans.messages import OFFSET_BLOCK
from postpulse.sources import tables


def _handled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the ingest was first done with each message; later rows are repeats after a restart."""
    return tables.ingest_log(spark, tables_dir).groupBy(*MESSAGE_KEY).agg(F.min("handled_at").alias("handled_at"))


def _times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_messages(tables.topic_messages(spark, tables_dir).select(*MESSAGE_KEY, "timestamp"))


def ingest_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and hour, how long after its timestamp the ingest was done with a message.

    Percentiles are exact: equal delays are counted together, and the least delay
    that at least half, or 95 %, of the handled messages don't exceed is found by
    running counts, so a topic that holds most messages is not gathered in one task.
    """
    msgs = _times(spark, tables_dir).join(_handled(spark, tables_dir), MESSAGE_KEY, "left")
    delay = (F.unix_micros("handled_at") - F.unix_micros("timestamp")).alias("delay_us")
    hour = ["topic", "hour"]
    counts = msgs.select("topic", utc_hour(F.col("timestamp")).alias("hour"), delay).groupBy(*hour, "delay_us").agg(F.count("*").alias("n"))
    d, n = F.col("delay_us"), F.col("n")
    handled = F.coalesce(F.sum(F.when(d.isNotNull(), n)), F.lit(0))
    stats = counts.groupBy(*hour).agg(
        F.sum(n).alias("n_messages"), handled.alias("n_handled"), F.min(d).alias("min_delay_us"),
        (F.sum(d.cast("decimal(38,0)") * n) / handled).cast("double").alias("mean_delay_us"), F.max(d).alias("max_delay_us"),
    )
    ranked = with_running_count(counts.where(d.isNotNull()), hour, "delay_us", "n").join(stats.select(*hour, "n_handled"), hour)
    least = lambda percent: F.min(F.when(100 * F.col("running") >= percent * F.col("n_handled"), d))
    ranks = ranked.groupBy(*hour).agg(least(50).alias("p50_delay_us"), least(95).alias("p95_delay_us"))
    return stats.join(ranks, hour, "left").select(*stats.columns, "p50_delay_us", "p95_delay_us")


def ingest_outages(spark: SparkSession, tables_dir: str, min_wait_seconds: int = 600) -> DataFrame:
    """Periods in which a topic partition's messages waited at least ``min_wait_seconds`` for the ingest.

    A message arrived at the greatest timestamp among its partition's offsets up to
    its own. That running maximum is taken per block of offsets, as for late messages.
    """
    part = ["topic", "partition"]
    msgs = _times(spark, tables_dir).withColumn("block", F.floor(F.col("offset") / OFFSET_BLOCK))
    blocks = msgs.groupBy(*part, "block").agg(F.max("timestamp").alias("block_max"))
    earlier = Window.partitionBy(*part).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.select(*part, "block", F.max("block_max").over(earlier).alias("prior_max"))
    within = Window.partitionBy(*part, "block").orderBy("offset")
    arrived = F.greatest(F.max("timestamp").over(within), F.col("prior_max")).alias("arrived")
    waits = msgs.join(prior, [*part, "block"]).select(*MESSAGE_KEY, arrived).join(_handled(spark, tables_dir), MESSAGE_KEY)
    held = waits.where(F.unix_micros("handled_at") - F.unix_micros("arrived") >= min_wait_seconds * 1_000_000)
    # one row for each pair of times: an outage's messages are mostly handled together
    spans = held.groupBy(*part, "arrived", "handled_at").agg(F.count("*").alias("n"))
    in_order = Window.partitionBy(*part).orderBy("arrived", "handled_at")
    until = F.max("handled_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(until >= F.col("arrived"), 0).otherwise(1)
    joined = spans.withColumn("begins", begins).withColumn("period", F.sum("begins").over(in_order))
    return joined.groupBy(*part, "period").agg(
        F.min("arrived").alias("started_at"), F.max("handled_at").alias("ended_at"), F.sum("n").alias("n_messages")
    ).drop("period")


def post_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post id that a listing, an ok message or the post table holds, with when and how often it was seen there.

    The three sources are reduced to one row an id each and then grouped together once.
    """
    listed = (
        tables.listing_snapshots(spark, tables_dir).groupBy("id", "snapshot_id").agg(F.min("fetched_at").alias("at"))
        .groupBy("id").agg(F.count("*").alias("n_snapshots"), F.min("at").alias("first_listed_at"))
    )
    sent = narrow_messages(spark, tables_dir, "id", "timestamp").groupBy("id").agg(
        F.count("*").alias("n_messages"), F.min("timestamp").alias("first_sent_at")
    )
    stored = tables.post_store(spark, tables_dir).select("id", F.lit(True).alias("stored"))
    seen = listed.unionByName(sent, allowMissingColumns=True).unionByName(stored, allowMissingColumns=True)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return seen.groupBy("id").agg(
        count("n_snapshots"), F.min("first_listed_at").alias("first_listed_at"), count("n_messages"),
        F.min("first_sent_at").alias("first_sent_at"), F.coalesce(F.max("stored"), F.lit(False)).alias("stored"),
    )
