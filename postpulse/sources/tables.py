"""Declared schemas and readers for the tables the jobs work on.

Every table is read with a declared schema, never an inferred one, so a file
with an extra or reordered column cannot silently change a job's types. A
table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One message read from a topic: the column layout of Spark's Kafka source.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The stored post table, in its column order.
POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("created", T.StringType()),
])
POST_COLUMNS = [f.name for f in POST.fields]

# One row per post per fetch of a forum's "hot" listing.
LISTING = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("listing_pos", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Committed consumer positions of an earlier ingest run.
INGEST_OFFSETS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# One row per time an ingest was done with a message: stored it or turned it down.
HANDLED = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("handled_at", T.TimestampType()),
])

LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

MODIFIERS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("role", T.StringType()),
])

# Messages the ingest does not store, with the first reason that applies.
REJECT = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

SCHEMAS = {
    "topic_messages": ENVELOPE,
    "post_store": POST,
    "listing_snapshots": LISTING,
    "ingest_offsets": INGEST_OFFSETS,
    "ingest_log": HANDLED,
    "sentiment_lexicon": LEXICON,
    "modifier_words": MODIFIERS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def post_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_store")


def listing_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_snapshots")


def ingest_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_offsets")


def ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_log")


def sentiment_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentiment_lexicon")


def modifier_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "modifier_words")
