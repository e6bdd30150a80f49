"""Inputs shared by the batch queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.sentiment import MAX_EMBEDDED_WORDS, Lexicon, LexiconTooLarge, WordTables, label, with_compound
from postpulse.functions.text import body_or_fallback, naive_word_count
from postpulse.operators.messages import MESSAGE_KEY, distinct_messages, with_post_fields
from postpulse.operators.partitioning import spread
from postpulse.sources import tables
from postpulse.sources.tables import MODIFIERS


def load_lexicon(
    spark: SparkSession, tables_dir: str, with_modifiers: bool = True, max_words: int = MAX_EMBEDDED_WORDS
) -> Lexicon | WordTables:
    """The scorer's word lists from the sentiment_lexicon and modifier_words tables.

    Lists of up to ``max_words`` words (counted first) are embedded in the
    plan; larger ones stay tables and are joined to the tokens.
    """
    lex = tables.sentiment_lexicon(spark, tables_dir)
    mods = tables.modifier_words(spark, tables_dir) if with_modifiers else spark.createDataFrame([], MODIFIERS)
    try:
        return Lexicon.from_frames(lex, mods, max_words)
    except LexiconTooLarge:
        return WordTables.from_frames(lex, mods)


def scored_posts(spark: SparkSession, tables_dir: str, lexicon: Lexicon | WordTables | None = None) -> DataFrame:
    """post_store with ``compound`` (NULL selftext scores 0) and ``_sentiment``."""
    lexicon = lexicon or load_lexicon(spark, tables_dir)
    posts = spread(tables.post_store(spark, tables_dir))
    return with_compound(posts, "selftext", lexicon, key=["id"]).withColumn("_sentiment", label(F.col("compound")))


def posts_with_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """post_store with the stream's word count ``_wc`` (NULL selftext counts 2)."""
    posts = tables.post_store(spark, tables_dir)
    return posts.withColumn("_wc", naive_word_count(body_or_fallback(F.col("selftext"))))


def parsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct topic messages with their strict parse (status, id, title, selftext, created)."""
    return with_post_fields(distinct_messages(tables.topic_messages(spark, tables_dir)))


def ok_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages whose strict parse is ok."""
    return parsed_messages(spark, tables_dir).where(F.col("status") == "ok")


def narrow_messages(spark: SparkSession, tables_dir: str, *columns: str | Column, ok: bool = True) -> DataFrame:
    """Distinct messages with ``columns`` of their strict parse; only ok ones unless told otherwise.

    Messages are parsed where they are read, and payloads are dropped before
    the copies of a message (which parse alike) meet, so only the message key
    and ``columns`` are shuffled.
    """
    parsed = with_post_fields(spread(tables.topic_messages(spark, tables_dir)))
    rows = parsed.where(F.col("status") == "ok") if ok else parsed
    return distinct_messages(rows.select(*MESSAGE_KEY, *columns))
