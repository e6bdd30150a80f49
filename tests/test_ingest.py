"""Storing posts once per id: first arrival wins, replays change nothing."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from postpulse.operators.paging import id_page
from postpulse.sources.tables import ENVELOPE


def _msg(topic, offset, seconds, pid, body):
    value = json.dumps({"id": pid, "selftext": body, "title": "t", "created": "1.0"}).encode()
    return (None, value, topic, 0, offset, dt.datetime(2026, 3, 1, 0, 0, seconds), 0)


# Two micro-batches in arrival order (made up for the test).
BATCH0 = [_msg("news", 0, 1, "b2", "first"), _msg("news", 1, 2, "a1", "one"), _msg("news", 2, 3, "b2", "edited")]
BATCH1 = [_msg("news", 3, 4, "a1", "one"), _msg("sport", 0, 5, "b2", "other"), _msg("sport", 1, 6, "c3", "three")]


def _run(spark, sink, batches):
    for i, rows in enumerate(batches):
        sink.process(spark.createDataFrame(rows, ENVELOPE), i)


def test_pages_cover_the_table_once(spark):
    posts = spark.createDataFrame([("a1",), ("b2",), ("c3",), ("012",), ("12",), ("B2",)], "id string")
    assert [r.id for r in id_page(posts, None, 2).collect()] == ["012", "12"]
    assert [r.id for r in id_page(posts, "b2", 2).collect()] == ["c3"]
    assert id_page(posts, "c3", 2).count() == 0
    assert id_page(posts, None, 0).count() == 0
    assert id_page(posts, None, -1).count() == 6
    walked, after = [], None
    while True:
        page = [r.id for r in id_page(posts, after, 4).collect()]
        if not page:
            break
        walked += page
        after = page[-1]
    assert walked == sorted(r.id for r in posts.collect())


def test_batch_sentiment_all_equals_one_page(spark, small_dir, scratch):
    from postpulse.plans import jobs, store

    whole = sorted(store.batch_sentiment(spark, small_dir, None, -1).collect())
    assert sorted(jobs.batch_sentiment_all(spark, small_dir, n=30, work=scratch).collect()) == whole
    # A second call on the same folder resumes after the last page: nothing new.
    assert sorted(jobs.batch_sentiment_all(spark, small_dir, n=30, work=scratch).collect()) == whole


def test_batch_sentiment_all_resumes_a_stopped_walk(spark, small_dir, scratch):
    from postpulse.plans import jobs, store

    whole = sorted(store.batch_sentiment(spark, small_dir, None, -1).collect())
    part = jobs.batch_sentiment_all(spark, small_dir, n=20, work=scratch, max_pages=2).collect()
    assert len(part) == 40 and sorted(part) == whole[:40]
    assert sorted(jobs.batch_sentiment_all(spark, small_dir, n=20, work=scratch).collect()) == whole


def test_outcomes_add_up(spark, odd_dir):
    from postpulse.plans import messages

    outcomes = messages.ingest_outcomes(spark, odd_dir)
    n_distinct = outcomes.count()
    counts = messages.ingest_outcome_counts(spark, odd_dir).agg(F.sum("n_messages")).first()[0]
    assert counts == n_distinct
    stored = outcomes.where(F.col("outcome") == "stored")
    assert stored.select("id").distinct().count() == stored.count()
