"""Posts the ingest missed: passed over by its committed position, or turned down but still readable."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.joins import broadcast_if_small
from postpulse.operators.messages import INVALID_UTF8, MESSAGE_KEY, MISSING_FIELD, arrival_key, distinct_messages, with_readable_fields
from postpulse.plans.common import ok_messages
from postpulse.plans.messages import committed_offsets
from postpulse.sources import tables
from postpulse.sources.post_table import PostTable, RejectTable
from postpulse.sources.storage import fresh_folder

REPLACEMENT = "�"


def _store(table: PostTable, posts: DataFrame, purpose: str) -> DataFrame:
    """Append posts to the table; return them as they were worked out once."""
    path = fresh_folder(table.spark, purpose)
    posts.write.parquet(path)
    found = table.spark.read.schema(posts.schema).parquet(path)
    table.write(found, f"{purpose}-{uuid.uuid4().hex}")
    return found


def lost_post_recovery(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Store the posts that the committed positions have passed but the post table lacks; return them.

    Of an id's passed messages the first to arrive counts. Stored rows and committed
    positions stay as they are, and a second run finds nothing.
    """
    table = PostTable.create(spark, table_path)
    committed = broadcast_if_small(committed_offsets(spark, tables_dir))
    passed = ok_messages(spark, tables_dir).join(committed, ["topic", "partition"]).where("offset < next_offset")
    fields = F.struct("title", "selftext", F.col("topic").alias("subreddit"), "created", "partition", "offset")
    first = passed.groupBy("id").agg(F.min_by(fields, arrival_key()).alias("post"), F.count("*").alias("n_messages"))
    lost = first.join(table.ids(), "id", "left_anti").select("id", "post.*", "n_messages")
    return _store(table, lost, "lost-posts")


def reject_repair(spark: SparkSession, tables_dir: str, table_path: str, rejects_path: str) -> DataFrame:
    """Store rejected posts that can still be read despite damaged text or missing fields; return them.

    A missing title, body or time becomes null and a damaged character stays U+FFFD,
    but an id must be whole. Of an id's messages the first to arrive counts. The
    rejects table keeps its rows; a second run stores nothing.
    """
    table = PostTable.create(spark, table_path)
    rejects = RejectTable(spark, rejects_path).read().where(F.col("reason").isin(INVALID_UTF8, MISSING_FIELD))
    times = distinct_messages(tables.topic_messages(spark, tables_dir).select(*MESSAGE_KEY, "timestamp"))
    read = with_readable_fields(rejects.dropDuplicates(MESSAGE_KEY)).where(F.col("id").isNotNull() & ~F.col("id").contains(REPLACEMENT))
    fields = F.struct("title", "selftext", F.col("topic").alias("subreddit"), "created", "reason", "partition", "offset")
    first = read.join(times, MESSAGE_KEY).groupBy("id").agg(F.min_by(fields, arrival_key()).alias("post"))
    return _store(table, first.join(table.ids(), "id", "left_anti").select("id", "post.*"), "repaired-posts")
