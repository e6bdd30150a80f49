"""The command line lists every query and runs one."""

from __future__ import annotations

from postpulse import cli


def test_run_writes_a_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "counts")
    assert cli.main(["run", "word_count_stats_by_subreddit", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_parameters(spark, small_dir, tmp_path):
    out = str(tmp_path / "page")
    assert cli.main(["run", "post_page", small_dir, "--set", "after=0", "--set", "count=3", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3


def test_live_jobs_go_on_where_they_stopped(spark, small_dir, scratch, capfd):
    for _ in range(2):
        assert cli.main(["publish", small_dir, "--interval", "0", "--work", f"{scratch}/publisher"]) == 0
    topics = f"{scratch}/publisher/topics"
    sent = spark.read.parquet(topics)
    counts = []
    for _ in range(2):
        assert cli.main(["ingest", "--topics", topics, "--once", "--table", f"{scratch}/posts", "--work", f"{scratch}/ingest"]) == 0
        counts.append(spark.read.parquet(f"{scratch}/posts").count())
    assert counts[0] == counts[1] > 0
    topic = sent.first().topic
    capfd.readouterr()
    assert cli.main(["label", "--topics", topics, "--topic", topic, "--once", "--lexicon", small_dir, "--work", f"{scratch}/labels"]) == 0
    assert "_sentiment" in capfd.readouterr().out
