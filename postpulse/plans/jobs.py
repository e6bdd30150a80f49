"""Batch jobs that write: publishing, rejects, page walks, backfills and merges.

Each job writes to a path it is given (or a fresh folder under the session's
shared checkpoint folder) and returns what it wrote, read back, so a caller
sees exactly the stored result.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.payload import decode, encode_post
from postpulse.functions.sentiment import label, with_compound
from postpulse.operators import ingest
from postpulse.operators.listings import project_posts
from postpulse.operators.messages import MESSAGE_KEY
from postpulse.operators.paging import IdOrder, finished_folders
from postpulse.operators.partitioning import spread
from postpulse.plans.common import load_lexicon, ok_messages
from postpulse.plans.listings import DEFAULT_CHUNK, DEFAULT_LIMIT, listing_messages
from postpulse.plans.messages import ingest_outcomes
from postpulse.sources import tables
from postpulse.sources.post_table import PostTable, RejectTable
from postpulse.sources.storage import fresh_folder, list_children, path_exists
from postpulse.sources.topics import keyless, publish, read_topic_batch

#: Posts that one job of a page walk labels.
ROWS_PER_JOB = 10_000_000
PAGE = "id string, _sentiment string"


def topic_publish(
    spark: SparkSession, tables_dir: str, store: str | None = None, bootstrap_servers: str | None = None
) -> DataFrame:
    """Append each complete stored post as a keyless JSON message to its forum's topic.

    Posts with a NULL id, title, selftext or created send nothing. With
    ``bootstrap_servers`` the messages go to Kafka and are returned as sent;
    otherwise they are appended to a topic folder and read back from it.
    Columns: topic, id, value.
    """
    store = store or fresh_folder(spark, "topic_publish")
    posts = tables.post_store(spark, tables_dir)
    complete = posts.where(
        F.col("id").isNotNull() & F.col("title").isNotNull() & F.col("selftext").isNotNull() & F.col("created").isNotNull()
    )
    value = encode_post(F.col("id"), F.col("selftext"), F.col("title"), F.col("created"))
    if bootstrap_servers:
        messages = complete.select(F.col("subreddit").alias("topic"), "id", value.alias("value"))
        publish(keyless(messages, F.col("topic"), F.col("value")), bootstrap_servers=bootstrap_servers)
        return messages
    publish(keyless(complete, F.col("subreddit"), value), store)
    sent = read_topic_batch(spark, store)
    return sent.select("topic", F.get_json_object(decode(F.col("value")), "$.id").alias("id"), "value")


def listing_publish(
    spark: SparkSession,
    tables_dir: str,
    forums: list[str] | None = None,
    n: int = DEFAULT_LIMIT,
    size: int = DEFAULT_CHUNK,
    store: str | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Publish each forum's current listing as JSON messages, chunk by chunk.

    The messages are computed once into an outbox; chunk 0 of every forum is
    appended to the topic folder, then chunk 1, and so on, so a consumer sees
    a forum's posts in listing order. Returns topic, listing_pos, chunk_no,
    value of every message sent.
    """
    store = store or fresh_folder(spark, "listing_publish")
    outbox_path = f"{store}/_outbox/{uuid.uuid4().hex}"
    listing_messages(tables.listing_snapshots(spark, tables_dir), n, size, forums).write.parquet(outbox_path)
    outbox = spark.read.parquet(outbox_path)
    for chunk in range(max(0, math.ceil(n / size))):
        rows = outbox.where(F.col("chunk_no") == chunk)
        publish(keyless(rows, F.col("topic"), F.col("value")), f"{store}/topics", bootstrap_servers)
    return outbox.select("topic", "listing_pos", "chunk_no", "value")


def post_rejects(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Write every message the ingest would not store, with its reason, to a rejects table.

    A message that the table already holds is not written again.
    """
    rejects = RejectTable.create(spark, rejects_path or fresh_folder(spark, "post_rejects"))
    known = rejects.read().select(*MESSAGE_KEY)
    new = ingest.reject_rows(ingest_outcomes(spark, tables_dir)).join(known, MESSAGE_KEY, "left_anti")
    rejects.write(new, f"batch-{uuid.uuid4().hex}")
    return rejects.read()


def batch_sentiment_all(
    spark: SparkSession,
    tables_dir: str,
    n: int = 100,
    work: str | None = None,
    max_pages: int | None = None,
    pages_per_job: int | None = None,
) -> DataFrame:
    """Label every stored post, walking the table in id order by pages of ``n`` posts.

    ``pages_per_job`` pages (by default as many as hold ``ROWS_PER_JOB`` posts)
    are labelled at once, in parallel, each job reading only its own range of
    an id-sorted copy. A finished job's folder in ``<work>/pages`` is named for
    the places it served and holds the last id among them, so a walk started
    again on the same ``work`` goes on behind it. ``max_pages`` ends this call
    after that many pages. The result holds every page served so far; rows that
    repeat an id are labelled each.
    """
    if n <= 0 or (pages_per_job is not None and pages_per_job <= 0):
        raise ValueError("page size and pages per job must be positive")
    work = work or fresh_folder(spark, "batch_sentiment_all")
    pages = f"{work}/pages"
    by_id = IdOrder.at(spark, f"{work}/by_id", tables.post_store(spark, tables_dir).select("id", "selftext"))
    lexicon = load_lexicon(spark, tables_dir)
    served = max((int(name.split("-")[1]) for name in finished_folders(spark, pages)), default=0)
    stop = by_id.total if max_pages is None else min(by_id.total, served + max_pages * n)
    step = n * (pages_per_job or max(1, ROWS_PER_JOB // n))
    while served < stop:
        upto = min(served + step, stop)
        labelled = with_compound(spread(by_id.between(served, upto)), "selftext", lexicon, key=["row_key"])
        target = f"{pages}/{served:015d}-{upto:015d}-{uuid.uuid4().hex}"
        labelled.select("id", label(F.col("compound")).alias("_sentiment")).write.parquet(target)
        served = upto
    done = [f"{pages}/{name}" for name in finished_folders(spark, pages)]
    if not done:
        return spark.createDataFrame([], PAGE)
    return spark.read.schema(PAGE).parquet(*done)


def post_table_compact(spark: SparkSession, table_path: str) -> DataFrame:
    """Join the post table's many small files into few; return the table as it reads afterwards."""
    table = PostTable(spark, table_path)
    table.compact()
    return table.read()


def listing_backfill(spark: SparkSession, tables_dir: str, table_path: str, tag: str | None = None) -> DataFrame:
    """Store the posts of all listing snapshots into the post table, once per id.

    Readable rows are taken in (fetched_at, snapshot_id, listing_pos) order; a
    post is appended only when its id is neither stored nor listed by an
    earlier row. Stored rows are never updated; running again adds nothing.
    ``tag`` names this run's part of the table; a failed run repeated under its
    tag replaces what it had written.
    """
    tag = tag or f"backfill-{uuid.uuid4().hex}"
    table = PostTable.create(spark, table_path)
    posts = project_posts(tables.listing_snapshots(spark, tables_dir)).select(
        "id", "title", "selftext", "subreddit", "created",
        F.struct("fetched_at", "snapshot_id", "listing_pos").alias("arrival"),
    )
    added = ingest.insert_if_absent(posts, table.read_except(tag).select("id"))
    table.write(added, tag)
    return table.read()


VERSION = T.StructType([
    T.StructField("src", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

LATEST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("n_versions", T.LongType()),
    T.StructField("version", VERSION),
])


class LatestTable:
    """Each post's latest version, kept as numbered full snapshots ``v=<n>``.

    A merge reads the current snapshot and writes the next one; the newest
    complete snapshot is the table. ``version`` records the latest version
    applied, (0, NULL...) for a row that came from the post table. Each merge
    also keeps the keys of the messages it applied, in ``applied/v=<n>``, so a
    message stamped early that arrives late still counts, and counts once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        names = [c for c in list_children(self.spark, self.path) if c.startswith("v=")]
        return sorted(int(c[2:]) for c in names if path_exists(self.spark, f"{self.path}/{c}/_SUCCESS"))

    def read(self) -> DataFrame:
        v = self.versions()
        if not v:
            return self.spark.createDataFrame([], LATEST)
        return self.spark.read.schema(LATEST).parquet(f"{self.path}/v={v[-1]}")

    def seed(self, posts: DataFrame) -> None:
        """Start the table from post-table rows, each its own first version."""
        if self.versions():
            return
        start = F.struct(
            F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("timestamp"),
            F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("long").alias("offset"),
        )
        posts.select(
            "id", "title", "selftext", "subreddit", "created", F.lit(1).cast("long").alias("n_versions"),
            start.alias("version"),
        ).write.parquet(f"{self.path}/v=0")

    def merge(self, parsed_ok: DataFrame) -> DataFrame:
        """Apply ok messages: update changed ids, insert new ones, return the new table.

        Messages that an earlier merge applied are skipped, so applying the same
        messages again changes nothing.
        """
        current, versions = self.read(), self.versions()
        # behind every folder there is, those of merges that stopped half-way too
        taken = list_children(self.spark, self.path) + list_children(self.spark, f"{self.path}/applied")
        nxt = max((int(c[2:]) for c in taken if c.startswith("v=")), default=-1) + 1
        msgs = parsed_ok.select(
            "id", "title", "selftext", F.col("topic").alias("subreddit"), "created",
            F.struct(F.lit(1).alias("src"), "timestamp", "topic", "partition", "offset").alias("v"),
        )
        keys = [F.col("v")[c].alias(c) for c in MESSAGE_KEY]
        fresh = msgs.select("*", *keys)
        if merges := [f"{self.path}/applied/v={v}" for v in versions if path_exists(self.spark, f"{self.path}/applied/v={v}")]:
            fresh = fresh.join(self.spark.read.parquet(*merges), MESSAGE_KEY, "left_anti")
        fresh.select(*MESSAGE_KEY).write.parquet(f"{self.path}/applied/v={nxt}")
        fresh = fresh.drop(*MESSAGE_KEY)
        combined = current.select(
            "id", "title", "selftext", "subreddit", "created", F.col("version").alias("v"), F.col("n_versions").alias("n")
        ).unionByName(fresh.withColumn("n", F.lit(1).cast("long")))
        merged = combined.groupBy("id").agg(
            F.max_by(F.struct("title", "selftext", "subreddit", "created"), F.col("v")).alias("row"),
            F.sum("n").alias("n_versions"),
            F.max("v").alias("version"),
        ).select("id", "row.title", "row.selftext", "row.subreddit", "row.created", "n_versions", "version")
        merged.write.parquet(f"{self.path}/v={nxt}")
        return self.read()


def post_latest_version(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Merge the topic messages into the latest-version table at ``table_path``."""
    table = LatestTable(spark, table_path)
    merged = table.merge(ok_messages(spark, tables_dir))
    return merged.select("id", "title", "selftext", "subreddit", "created", "n_versions")
