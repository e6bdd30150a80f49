"""The page walk, late versions of posts, and what message queries shuffle."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from postpulse.operators.paging import IdOrder
from postpulse.plans import jobs, messages, store
from postpulse.plans.common import ok_messages


def test_places_follow_the_id_order(spark, scratch):
    ids = ["b2", None, "012", "12", "B2", "a1", "a1", "c3"]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").repartition(3)
    order = IdOrder.at(spark, scratch, rows)
    want = sorted(ids, key=lambda i: (i is not None, i))
    assert order.total == len(ids)
    for start in range(0, 9, 3):
        got = [r["id"] for r in order.between(start, start + 3).orderBy("row_key").collect()]
        assert got == want[start : start + 3]


def test_any_page_size_gives_the_same_labels(spark, odd_dir, scratch):
    whole = sorted(map(str, store.batch_sentiment(spark, odd_dir, None, -1).collect()))
    for n, pages_per_job in ((7, 9), (100, None)):
        work = f"{scratch}/{n}"
        jobs.batch_sentiment_all(spark, odd_dir, n, work, max_pages=3, pages_per_job=pages_per_job)
        walked = jobs.batch_sentiment_all(spark, odd_dir, n, work, pages_per_job=pages_per_job)
        assert sorted(map(str, walked.collect())) == whole


def test_an_empty_table_has_no_pages(spark, small_dir, scratch):
    for name in ("post_store", "sentiment_lexicon", "modifier_words"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.limit(0 if name == "post_store" else 9999).write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.batch_sentiment_all(spark, scratch).collect() == []


def test_versions_that_arrive_late_count(spark, small_dir, scratch):
    table, parsed = jobs.LatestTable(spark, f"{scratch}/latest"), ok_messages(spark, small_dir)
    middle = parsed.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    table.merge(parsed.where(F.col("timestamp") > middle))
    late = table.merge(parsed).drop("version").collect()
    at_once = jobs.LatestTable(spark, f"{scratch}/other").merge(parsed).drop("version").collect()
    assert sorted(map(str, late)) == sorted(map(str, at_once))


def test_payloads_are_not_shuffled(spark, small_dir):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")  # as many partitions as a large table has
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        for query in (messages.hourly_message_volume, messages.crosspost_ids, messages.distinct_ids_approx, messages.duplicate_ids):
            plan = query(spark, small_dir)._jdf.queryExecution()
            text = spark.sparkContext._jvm.PythonSQLUtils.explainString(plan, "formatted")
            shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", text)
            assert shuffled
            assert not any(re.search(r"\b(value|selftext)#", columns) for columns in shuffled)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
