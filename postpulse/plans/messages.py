"""Queries over topic messages: decoding, parsing, ingest outcomes and audits.

Every query first keeps one row per (topic, partition, offset), since whole
deliveries can repeat. Groupings by post id are partial aggregates, so an id
repeated in a large share of all messages is reduced on the map side; joins
are on unique keys or against tables bounded by the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.payload import decode
from postpulse.functions.sentiment import label, with_compound
from postpulse.functions.text import naive_word_count
from postpulse.functions.timefmt import utc_hour
from postpulse.operators import ingest
from postpulse.operators.joins import broadcast_if_small
from postpulse.operators.partitioning import spread
from postpulse.operators.messages import (
    MESSAGE_KEY,
    OK,
    arrival_key,
    distinct_messages,
    with_decoded_text,
    with_lenient_body,
)
from postpulse.plans.common import load_lexicon, narrow_messages, ok_messages, parsed_messages
from postpulse.sources import tables

# Offsets per block when a partition's messages are split for ordered scans.
OFFSET_BLOCK = 1 << 20


def _distinct(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Distinct messages, projected to ``columns`` (all for none) before deduplicating."""
    msgs = tables.topic_messages(spark, tables_dir)
    if columns:
        msgs = msgs.select(*MESSAGE_KEY, *[c for c in columns if c not in MESSAGE_KEY])
    return distinct_messages(msgs)


def payload_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's payload as text (invalid UTF-8 replaced) and whether it was valid."""
    return with_decoded_text(_distinct(spark, tables_dir, "value")).select(*MESSAGE_KEY, "text", "valid")


def selftext_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's lenient body: its selftext member, or one space."""
    return with_lenient_body(_distinct(spark, tables_dir, "value")).select(*MESSAGE_KEY, "selftext")


def post_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's strict parse: status and the four post fields."""
    return parsed_messages(spark, tables_dir).select(
        *MESSAGE_KEY, "status", "id", "title", "selftext", "created"
    )


def post_tag_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ok messages as table rows, the topic as written becoming the forum."""
    return ingest.tagged_posts(parsed_messages(spark, tables_dir))


def ingest_outcomes(spark: SparkSession, tables_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """Distinct messages with the ingest's outcome against the stored ids."""
    stored = stored if stored is not None else tables.post_store(spark, tables_dir)
    return ingest.with_outcome(parsed_messages(spark, tables_dir), stored.select("id"))


def ingest_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic by outcome: 'stored' or the reject reason."""
    out = ingest_outcomes(spark, tables_dir)
    return out.groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("n_messages"))


def hourly_message_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, payload bytes and parseable posts per topic and UTC hour."""
    n_bytes = F.octet_length("value").alias("n_bytes")
    parsed = narrow_messages(spark, tables_dir, "timestamp", "status", n_bytes, ok=False)
    return parsed.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("n_bytes"),
        F.count_if(F.col("status") == OK).alias("n_ok"),
    )


def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids carried by two or more messages, with spread and first arrival."""
    ok = narrow_messages(spark, tables_dir, "id", "timestamp", F.sha2("selftext", 256).alias("body"))
    agg = ok.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("topic").alias("n_topics"),
        (F.count_distinct("body") + F.max(F.col("body").isNull().cast("int"))).alias("n_bodies"),
        F.min(arrival_key()).alias("first"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )
    return agg.where(F.col("n_messages") >= 2).select(
        "id", "n_messages", "n_topics", F.col("n_bodies").cast("long").alias("n_bodies"),
        F.col("first.topic").alias("first_topic"), "first_at", "last_at",
    )


def edited_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose non-null body differs between messages: first and last body by arrival."""
    ok = ok_messages(spark, tables_dir).where(F.col("selftext").isNotNull())
    agg = ok.groupBy("id").agg(
        F.count_distinct("selftext").alias("n_versions"),
        F.min_by("selftext", arrival_key()).alias("first_selftext"),
        F.max_by("selftext", arrival_key()).alias("last_selftext"),
        F.count(F.lit(1)).alias("n_messages"),
    )
    return agg.where(F.col("n_versions") >= 2)


def crosspost_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids sent to two or more topics (topic case matters)."""
    ok = narrow_messages(spark, tables_dir, "id")
    agg = ok.groupBy("id").agg(
        F.sort_array(F.collect_set("topic")).alias("topics"), F.count(F.lit(1)).alias("n_messages")
    )
    return agg.where(F.size("topics") >= 2)


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped earlier than some message at a lower offset of their partition.

    A partition is cut into blocks of ``OFFSET_BLOCK`` offsets. The greatest
    timestamp of every earlier block comes from a small per-block table;
    within a block a running maximum finishes the job. No task ever holds more
    than one block, however large a partition grows.
    """
    msgs = _distinct(spark, tables_dir, "timestamp").withColumn(
        "block", F.floor(F.col("offset") / OFFSET_BLOCK)
    )
    part = ["topic", "partition"]
    blocks = msgs.groupBy(*part, "block").agg(F.max("timestamp").alias("block_max"))
    earlier = Window.partitionBy(*part).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.select(*part, "block", F.max("block_max").over(earlier).alias("prior_max"))
    within = Window.partitionBy(*part, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    running = msgs.withColumn("run_max", F.max("timestamp").over(within)).join(
        prior, [*part, "block"], "left"
    )
    seen = F.greatest(F.col("run_max"), F.col("prior_max"))
    lateness = F.unix_micros(seen) - F.unix_micros(F.col("timestamp"))
    return running.where(seen > F.col("timestamp")).select(
        *MESSAGE_KEY, "timestamp", lateness.alias("lateness_us")
    )


def partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: message count, offset range, gaps, time range, null payloads."""
    msgs = distinct_messages(
        tables.topic_messages(spark, tables_dir).select(
            *MESSAGE_KEY, "timestamp", F.col("value").isNull().alias("null_value")
        )
    )
    agg = msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count_if(F.col("null_value")).alias("n_null_values"),
    )
    gaps = F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages")
    return agg.select(
        "topic", "partition", "n_messages", "min_offset", "max_offset", gaps.alias("gaps"),
        "min_ts", "max_ts", "n_null_values",
    )


def committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, partition, next_offset): one row per consumed partition."""
    return tables.ingest_offsets(spark, tables_dir).dropDuplicates(["topic", "partition"]).select(
        "topic", "partition", "next_offset"
    )


def ingest_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: committed position, last offset and messages still pending.

    The committed positions (one row per consumed partition) are broadcast
    after a size check, so messages are compared where they are read and only
    per-partition partial counts shuffle.
    """
    msgs = _distinct(spark, tables_dir, *MESSAGE_KEY)
    part = ["topic", "partition"]
    committed = broadcast_if_small(committed_offsets(spark, tables_dir))
    per_part = msgs.groupBy(*part).agg(F.max("offset").alias("max_offset"))
    pending = (
        msgs.join(committed, part, "left")
        .groupBy(*part)
        .agg(F.count_if(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).alias("pending"))
    )
    return per_part.join(committed, part, "left").join(pending, part).select(
        "topic", "partition", "next_offset", "max_offset", "pending"
    )


def key_id_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed ok messages whose decoded key is not exactly the payload's id."""
    ok = narrow_messages(spark, tables_dir, "key", "id").where(F.col("key").isNotNull())
    keyed = ok.withColumn("key_text", decode(F.col("key")))
    return keyed.where(F.col("key_text") != F.col("id")).select(*MESSAGE_KEY, "key_text", "id")


def topic_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic names equal up to letter case, with every spelling and their messages."""
    per_topic = _distinct(spark, tables_dir, *MESSAGE_KEY).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    agg = per_topic.groupBy(F.lower("topic").alias("name_lower")).agg(
        F.sort_array(F.collect_list("topic")).alias("names"), F.sum("n").cast("long").alias("n_messages")
    )
    return agg.where(F.size("names") >= 2)


def distinct_ids_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per topic: ok messages (exact) and an HyperLogLog++ estimate of distinct ids."""
    ok = narrow_messages(spark, tables_dir, "id")
    return ok.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.approx_count_distinct("id", rsd).cast("double").alias("n_ids_est"),
    )


def post_latest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every post: the stored row, then ok messages by arrival.

    Versions are reduced with ``max_by`` grouped by id, a partial aggregate.
    """
    stored = tables.post_store(spark, tables_dir).select(
        "id", "title", "selftext", "subreddit", "created",
        F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("timestamp"),
                 F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
                 F.lit(None).cast("long").alias("offset")).alias("v"),
    )
    msgs = ok_messages(spark, tables_dir).select(
        "id", "title", "selftext", F.col("topic").alias("subreddit"), "created",
        F.struct(F.lit(1).alias("src"), "timestamp", "topic", "partition", "offset").alias("v"),
    )
    versions = stored.unionByName(msgs)
    latest = versions.groupBy("id").agg(
        F.max_by(F.struct("title", "selftext", "created", "subreddit"), F.col("v")).alias("row"),
        F.count(F.lit(1)).alias("n_versions"),
        F.max("v").alias("version"),
    )
    return latest.select(
        "id", "row.title", "row.selftext", "row.subreddit", "row.created", "n_versions", "version"
    )


def edit_label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose label differs between their first and latest version.

    Every version (the stored row, then ok messages by arrival) is scored
    where it is read; only (id, version, compound) then shuffles to find each
    id's first and latest version, and the label test runs on that small
    aggregate.
    """
    origin = F.struct(
        F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
    )
    stored = tables.post_store(spark, tables_dir).select("id", "selftext", origin.alias("v"))
    msgs = ok_messages(spark, tables_dir).select(
        "id", "selftext", F.struct(F.lit(1).alias("src"), "timestamp", "topic", "partition", "offset").alias("v")
    )
    scored = with_compound(spread(stored).unionByName(msgs), "selftext", load_lexicon(spark, tables_dir), key=["id", "v"])
    ends = scored.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("compound", F.col("v")).alias("first_compound"),
        F.max_by("compound", F.col("v")).alias("last_compound"),
    )
    labelled = ends.where(F.col("n") >= 2).select(
        "id",
        label(F.col("first_compound")).alias("first_label"),
        label(F.col("last_compound")).alias("last_label"),
        "first_compound",
        "last_compound",
    )
    return labelled.where(F.col("first_label") != F.col("last_label"))


def stream_label_rows(spark: SparkSession, tables_dir: str, messages: DataFrame | None = None) -> DataFrame:
    """Distinct messages labelled as the live stream labels them, with their id."""
    msgs = messages if messages is not None else _distinct(spark, tables_dir)
    body = with_lenient_body(msgs, with_id=True)
    scored = with_compound(body, "selftext", load_lexicon(spark, tables_dir), key=MESSAGE_KEY)
    return scored.select(
        *MESSAGE_KEY, "timestamp", "id", "selftext",
        label(F.col("compound")).alias("_sentiment"),
        naive_word_count(F.col("selftext")).alias("_wc"),
    )


# Expected-result SQL (DuckDB, tables as views under their names) for the queries
# that need no JSON parsing; tests compare the queries with them.

PARTITION_OFFSETS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value IS NULL AS null_value FROM topic_messages)
SELECT topic, "partition", count(*) AS n_messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps, min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(*) FILTER (WHERE null_value) AS n_null_values
FROM m GROUP BY topic, "partition"
"""

LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages),
w AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM m)
SELECT topic, "partition", "offset", "timestamp", epoch_us(seen) - epoch_us("timestamp") AS lateness_us
FROM w WHERE seen > "timestamp"
"""

INGEST_BACKLOG_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
o AS (SELECT DISTINCT topic, "partition", next_offset FROM ingest_offsets)
SELECT m.topic, m."partition", any_value(o.next_offset) AS next_offset, max(m."offset") AS max_offset,
       count(*) FILTER (WHERE o.next_offset IS NULL OR m."offset" >= o.next_offset) AS pending
FROM m LEFT JOIN o ON m.topic = o.topic AND m."partition" = o."partition"
GROUP BY m.topic, m."partition"
"""

TOPIC_CASE_COLLISIONS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages)
SELECT lower(topic) AS name_lower, list_sort(list(DISTINCT topic)) AS names, count(*) AS n_messages
FROM m GROUP BY lower(topic) HAVING count(DISTINCT topic) >= 2
"""


def topic_partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly each topic's messages spread over its partitions.

    Per topic: n_messages (distinct), n_partitions, largest_partition (the
    partition holding most messages; the lowest number on a tie) and
    largest_share, its share of the topic's messages. A producer that keys
    badly shows up as a share near 1.
    """
    per_part = _distinct(spark, tables_dir, *MESSAGE_KEY).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n")
    )
    agg = per_part.groupBy("topic").agg(
        F.sum("n").alias("n_messages"),
        F.count(F.lit(1)).alias("n_partitions"),
        F.max(F.struct(F.col("n"), (-F.col("partition")).alias("neg"))).alias("top"),
    )
    return agg.select(
        "topic", "n_messages", "n_partitions",
        (-F.col("top.neg")).cast("int").alias("largest_partition"),
        (F.col("top.n") / F.col("n_messages")).alias("largest_share"),
    )


def reject_samples_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and reject reason: how many messages the ingest rejects, and
    the first and last of them in arrival order, payload included, to debug
    the producer that sent them.

    The first and last messages come from ``min_by``/``max_by`` over the
    arrival key, partial aggregates, so a reason covering most of a topic is
    reduced on the map side.
    """
    out = ingest_outcomes(spark, tables_dir).where(F.col("outcome") != "stored")
    key = arrival_key()
    sample = F.struct("partition", "offset", "timestamp", "value")
    agg = out.groupBy("topic", F.col("outcome").alias("reason")).agg(
        F.count(F.lit(1)).alias("n_rejects"),
        F.min_by(sample, key).alias("first"),
        F.max_by(sample, key).alias("last"),
    )
    return agg.select(
        "topic", "reason", "n_rejects",
        F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"),
        F.col("first.timestamp").alias("first_at"), F.col("first.value").alias("first_value"),
        F.col("last.partition").alias("last_partition"), F.col("last.offset").alias("last_offset"),
        F.col("last.timestamp").alias("last_at"), F.col("last.value").alias("last_value"),
    )
