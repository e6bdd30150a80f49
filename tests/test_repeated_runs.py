"""Jobs run again, or over other input, into the same table, and odd but valid payloads."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from postpulse.operators.messages import with_lenient_body, with_post_fields
from postpulse.plans import jobs as batch_jobs
from postpulse.sources import tables
from postpulse.streaming import jobs


def _folder_of_files(spark, source: str, target: str, where: str = "true") -> str:
    for name in ("sentiment_lexicon", "modifier_words", "ingest_offsets"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    messages = tables.topic_messages(spark, source).where(where)
    messages.repartition(4).write.parquet(f"{target}/topic_messages.parquet")
    return target


def test_streams_read_a_table_of_several_files(spark, small_dir, scratch):
    split = _folder_of_files(spark, small_dir, f"{scratch}/split")
    want = sorted(map(str, jobs.topic_subscribe(spark, small_dir).collect()))
    assert want and sorted(map(str, jobs.topic_subscribe(spark, split).collect())) == want


def test_a_second_ingest_keeps_the_first_ones_posts(spark, small_dir, scratch):
    odd = _folder_of_files(spark, small_dir, f"{scratch}/odd", "offset % 2 = 1")
    even = _folder_of_files(spark, small_dir, f"{scratch}/even", "offset % 2 = 0")
    path = f"{scratch}/posts"
    first = {r["id"]: r for r in jobs.stream_ingest(spark, odd, path).collect()}
    both = {r["id"]: r for r in jobs.stream_ingest(spark, even, path).collect()}
    assert first and len(both) > len(first)
    assert all(both[k] == r for k, r in first.items())


def test_inserting_a_batch_again_inserts_nothing(spark, small_dir, scratch):
    assert jobs.insert_batch(spark, small_dir, f"{scratch}/posts").count() > 0
    assert jobs.insert_batch(spark, small_dir, f"{scratch}/posts").count() == 0


def test_rejects_are_written_once(spark, small_dir, scratch):
    first = batch_jobs.post_rejects(spark, small_dir, f"{scratch}/rejects").count()
    assert first and batch_jobs.post_rejects(spark, small_dir, f"{scratch}/rejects").count() == first


def test_listings_can_be_published_again(spark, small_dir, scratch):
    sent = batch_jobs.listing_publish(spark, small_dir, n=3, store=scratch).count()
    assert batch_jobs.listing_publish(spark, small_dir, n=3, store=scratch).count() == sent
    assert spark.read.parquet(f"{scratch}/topics").count() == 2 * sent


REST = '"title":"t","created":"1"'


@pytest.mark.parametrize(
    ("payload", "status", "selftext"),
    [
        ('{"\\u0069d":1.0,"selftext":"x",' + REST + "}", "ok", "x"),
        ('{"id":"a","selftext":"x",' + REST + "}] x }", "malformed_json", None),
        ('{"id":"a","selftext":"x",' + REST + "}]}", "malformed_json", None),
        ('{"id":"a","selftext":"x",' + REST + '},{"id":"b"}', "malformed_json", None),
        ('{"id":"a","selftext":{"b":1,"a":2},' + REST + "}", "ok", '{"b":1,"a":2}'),
        ('{"id":"a","selftext":{"a":1,"a":2},' + REST + "}", "ok", '{"a":1,"a":2}'),
        (json.dumps({"id": "a", "selftext": None, "title": "t", "created": 1.5}), "ok", None),
    ],
)
def test_odd_payloads(spark, payload, status, selftext):
    row = spark.createDataFrame([(bytearray(payload.encode()),)], "value binary")
    strict = with_post_fields(row).select("status", "selftext").first()
    assert (strict["status"], strict["selftext"]) == (status, selftext)
    body = with_lenient_body(row).select(F.col("selftext")).first()[0]
    assert body == (selftext if selftext is not None else " ")


def test_stored_posts_are_labelled_once_over_restarts(spark, small_dir, scratch):
    first = jobs.stored_post_labels(spark, small_dir, f"{scratch}/posts", f"{scratch}/work").collect()
    again = jobs.stored_post_labels(spark, small_dir, f"{scratch}/posts", f"{scratch}/work").collect()
    assert first and sorted(first) == sorted(again)
    assert {r["_sentiment"] for r in again} <= {"good", "bad", "neutral"}


def test_the_next_resume_starts_where_the_last_one_committed(spark, small_dir, scratch):
    assert jobs.ingest_resume(spark, small_dir, f"{scratch}/posts").count() > 0
    assert jobs.ingest_resume(spark, small_dir, f"{scratch}/posts").count() == 0


def test_capitals_without_a_small_letter_are_upper_case(spark):
    from postpulse.functions.sentiment import _is_upper

    words = ["\U0001d400\U0001d401", "GOODª", "GOOD", "Good", "123", "ÉT", "É1", "ǅ"]
    rows = spark.createDataFrame([(w,) for w in words], "t string")
    assert [r[0] for r in rows.select(_is_upper(F.col("t"), F.lower("t"))).collect()] == [w.isupper() for w in words]
