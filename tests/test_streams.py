"""Streaming jobs agree with their batch form, across splits and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from postpulse.plans.common import load_lexicon
from postpulse.sources import tables
from postpulse.streaming import enrich as enrich_job
from postpulse.streaming import jobs


def test_stream_enrich_equals_batch(spark, odd_dir):
    streamed = jobs.stream_enrich(spark, odd_dir).collect()
    batch = enrich_job.enrich(tables.topic_messages(spark, odd_dir), load_lexicon(spark, odd_dir)).collect()
    assert sorted(streamed) == sorted(batch)
    assert len(streamed) == tables.topic_messages(spark, odd_dir).count()


def test_live_labels_are_the_same_with_word_lists_too_large_for_a_plan(spark, odd_dir):
    for job in (jobs.stream_enrich, jobs.stream_label_messages, jobs.stream_label_counts_hourly):
        embedded, joined = job(spark, odd_dir).collect(), job(spark, odd_dir, max_words=10).collect()
        assert embedded and sorted(joined, key=repr) == sorted(embedded, key=repr)
    printed = jobs.console_sink(spark, odd_dir, max_words=10)
    assert sum(r.num_input_rows for r in printed.collect()) >= tables.topic_messages(spark, odd_dir).count()


def test_subscribe_keeps_every_row(spark, odd_dir):
    got = jobs.topic_subscribe(spark, odd_dir).collect()
    assert sorted(got, key=repr) == sorted(tables.topic_messages(spark, odd_dir).collect(), key=repr)
    one = jobs.topic_subscribe(spark, odd_dir, topic="dailyrambles").collect()
    assert one and all(r.topic == "dailyrambles" for r in one)


def _split_topic_folder(spark, tables_dir, folder, parts):
    msgs = tables.topic_messages(spark, tables_dir).withColumn("part", F.pmod(F.col("offset"), F.lit(parts)))
    for p in range(parts):
        msgs.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{folder}/file{p}")


def test_stream_label_counts_match_batch(spark, small_dir):
    from postpulse.plans.messages import stream_label_rows

    streamed = {(r.topic, r.window_start): (r.n_good, r.n_bad, r.n_neutral)
                for r in jobs.stream_label_counts_hourly(spark, small_dir).collect()}
    rows = stream_label_rows(spark, small_dir).collect()
    want: dict = {}
    for r in rows:
        key = (r.topic, r.timestamp.replace(minute=0, second=0, microsecond=0))
        g, b, n = want.get(key, (0, 0, 0))
        want[key] = (g + (r._sentiment == "good"), b + (r._sentiment == "bad"), n + (r._sentiment == "neutral"))
    assert streamed == want


def test_live_labels_equal_for_any_split(spark, small_dir, scratch):
    folder = f"{scratch}/topics"
    _split_topic_folder(spark, small_dir, folder, 3)
    stream = spark.readStream.schema(tables.ENVELOPE).option("maxFilesPerTrigger", "1").parquet(f"{folder}/file*")
    lexicon = load_lexicon(spark, small_dir)
    q = enrich_job.start_batched(stream, lexicon, f"{scratch}/checkpoint", sink="parquet", path=f"{scratch}/out",
                                 available_now=True)
    q.awaitTermination()
    assert len(q.recentProgress) >= 3
    streamed = spark.read.parquet(f"{scratch}/out").select(*enrich_job.ENRICHED_COLUMNS).collect()
    batch = enrich_job.enrich(tables.topic_messages(spark, small_dir), lexicon).collect()
    assert sorted(streamed) == sorted(batch)
