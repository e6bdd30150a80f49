"""Physical plans: no Python in the hot path, no shuffle where none is needed."""

from __future__ import annotations

from postpulse.plans import store
from postpulse.plans.common import load_lexicon
from postpulse.sources import tables
from postpulse.streaming import enrich as enrich_job


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_live_labels_run_without_python_or_shuffle(spark, small_dir):
    plan = _plan(enrich_job.enrich(tables.topic_messages(spark, small_dir), load_lexicon(spark, small_dir)))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_id_cursor_reaches_the_scan(spark, small_dir):
    plan = _plan(store.post_id_filter(spark, small_dir, after="1000"))
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,1000)]" in plan


def test_page_is_a_top_n_not_a_sort(spark, small_dir):
    plan = _plan(store.post_page(spark, small_dir, after="1000", count=5))
    assert "TakeOrderedAndProject" in plan


def test_spread_only_touches_thin_inputs(spark, odd_dir):
    from postpulse.operators.partitioning import spread

    thin = spark.range(100).coalesce(1)
    assert spread(thin, 4).rdd.getNumPartitions() == 4
    wide = spark.range(100).repartition(6)
    assert spread(wide, 4) is wide
    stream = spark.readStream.schema(tables.ENVELOPE).option("pathGlobFilter", "topic_messages.parquet").parquet(odd_dir)
    assert spread(stream, 4) is stream
