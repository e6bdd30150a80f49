"""Run queries and live jobs from the command line.

    python -m postpulse list
    python -m postpulse run label_counts_by_subreddit /data/forums --show 50
    python -m postpulse run post_page /data/forums --set after=abc --set count=20
    python -m postpulse label --kafka broker:9092 --topic python --lexicon /data/forums --work /data/labels
    python -m postpulse ingest --kafka broker:9092 --topic python --table /data/posts --work /data/ingest
    python -m postpulse publish /data/forums --forum python --interval 5 --work /data/publisher
    python -m postpulse live /data/forums --forum python --table /data/posts --work /data/live --every "10 seconds"

``run`` shows the first rows, or writes the whole result as Parquet with
``--out``; ``--set`` gives a query's parameters, texts as they are and other values as JSON. Queries that
write (streams, the ingest, publishing) use the folder named by
``spark.checkpoint.dir``; those that need a post table to append to take ``--table``.

``label`` prints each batch's labels and ``ingest`` stores posts, both until they are
stopped, or with ``--once`` until they have read what is there. They read a Kafka
topic, or with ``--topics`` a folder of topics. A job started again on the same
``--work`` folder goes on where it stopped.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans import jobs, listings, messages, recovery, sentiment, store, tracing, vocabulary
from postpulse.plans.common import load_lexicon
from postpulse.sources.topics import read_kafka_stream, read_topic_stream
from postpulse.streaming import enrich, ingest, live
from postpulse.streaming import jobs as stream_jobs

# Queries of (spark, tables_folder).
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name)
    for module, names in [
        (store, "post_table_create post_table_scan post_id_filter post_page batch_sentiment post_encode created_parse "
                "oversize_posts repost_bodies near_duplicate_bodies word_count"),
        (sentiment, "sentiment_score sentiment_label label_counts_by_subreddit daily_sentiment_by_subreddit "
                    "sentiment_rolling_7d subreddit_mood_shift score_histogram top_posts_by_score "
                    "top_tokens_by_subreddit lexicon_hit_rate top_sentiment_words word_count_stats_by_subreddit "
                    "word_count_quantiles_approx"),
        (messages, "payload_decode selftext_extract post_parse post_tag_topic ingest_outcome_counts "
                   "hourly_message_volume duplicate_ids edited_posts crosspost_ids late_messages partition_offsets "
                   "topic_partition_skew reject_samples_by_reason ingest_backlog key_id_mismatch topic_case_collisions distinct_ids_approx "
                   "edit_label_changes"),
        (listings, "listing_scan post_project post_chunk listing_latest_posts listing_new_posts listing_churn "
                   "snapshot_label_mix"),
        (tracing, "ingest_latency ingest_outages post_trace"),
        (vocabulary, "trending_words lexicon_candidates"),
        (live, "timed_publish"),
        (jobs, "topic_publish listing_publish post_rejects batch_sentiment_all"),
        (stream_jobs, "stream_enrich topic_subscribe console_sink stream_label_messages stream_label_counts_hourly "
                      "post_table_rebuild"),
    ]
    for name in names.split()
}

# Queries that append to a post table: (spark, tables_folder, table_path).
TABLE_QUERIES = {
    "stream_ingest": stream_jobs.stream_ingest,
    "stored_post_labels": stream_jobs.stored_post_labels,
    "ingest_resume": stream_jobs.ingest_resume,
    "post_insert_if_absent": stream_jobs.insert_batch,
    "listing_backfill": jobs.listing_backfill,
    "post_latest_version": jobs.post_latest_version,
    "post_table_compact": lambda spark, _, table: jobs.post_table_compact(spark, table),
    "lost_post_recovery": recovery.lost_post_recovery,
    "reject_repair": recovery.reject_repair,
    "forum_live_run": live.forum_live_run,
}


def _parameter(text: str) -> tuple[str, str]:
    name, sign, value = text.partition("=")
    if not sign:
        raise argparse.ArgumentTypeError("give a parameter as name=value")
    return name, value


def _parameters(query: Callable, given: list[tuple[str, str]]) -> dict[str, object]:
    """Texts stay texts where the query takes one; other values are JSON."""
    takes = inspect.signature(query).parameters
    return {name: value if name in takes and str(takes[name].annotation).startswith("str") else json.loads(value) for name, value in given}


def _add_live_jobs(sub) -> None:
    for name, does in (("label", "print every message's label and word count"), ("ingest", "store each post once")):
        job = sub.add_parser(name, help=f"{does}, until stopped")
        source = job.add_mutually_exclusive_group(required=True)
        source.add_argument("--kafka", help="bootstrap servers")
        source.add_argument("--topics", help="folder of topics")
        job.add_argument("--topic", help="one topic; all without")
        job.add_argument("--once", action="store_true", help="end when everything there has been read")
    for name, does in (("publish", "send every listing fetch, a chunk at a time"), ("live", "publish, store and label")):
        job = sub.add_parser(name, help=does)
        job.add_argument("tables")
        job.add_argument("--forum", action="append", help="a forum to publish; all without")
        job.add_argument("--interval", type=float, default=live.INTERVAL, help="seconds between a forum's chunks")
    sub.choices["publish"].add_argument("--kafka", help="bootstrap servers; without, topics are a folder in --work")
    for name in ("label", "ingest", "publish", "live"):
        sub.choices[name].add_argument("--work", required=True, help="the job's own folder; a restart goes on from it")
    for name in ("ingest", "live"):
        sub.choices[name].add_argument("--table", required=True, help="post table folder")
    for name in ("label", "ingest", "live"):
        sub.choices[name].add_argument("--every", default="5 seconds", help="time between micro-batches")


def _run_live_job(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "publish":
        sent = live.timed_publish(spark, args.tables, args.forum, interval=args.interval, work=args.work, bootstrap_servers=args.kafka)
        sent.groupBy("topic").count().show(truncate=False)
        return
    if args.command == "live":
        live.forum_live_run(spark, args.tables, args.table, args.forum, args.work, args.interval, args.every).show(truncate=80)
        return
    stream = read_kafka_stream(spark, args.kafka, args.topic) if args.kafka else read_topic_stream(spark, args.topics, args.topic)
    trigger = {"available_now": True} if args.once else {"processing_time": args.every}
    if args.command == "label":
        query = enrich.start_batched(stream, load_lexicon(spark, args.lexicon), f"{args.work}/checkpoint", **trigger)
    else:
        query = ingest.start(stream, ingest.IngestSink.at(spark, args.table, f"{args.work}/state"), f"{args.work}/checkpoint", **trigger)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postpulse", description=__doc__.split("\n\n", 1)[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query over a folder of tables")
    run.add_argument("query")
    run.add_argument("tables")
    run.add_argument("--table", help="post table folder, for queries that append to one")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result as Parquet here instead of printing")
    run.add_argument("--set", type=_parameter, action="append", default=[], metavar="NAME=VALUE", help="a parameter of the query")
    _add_live_jobs(sub)
    sub.choices["label"].add_argument("--lexicon", required=True, help="folder with the word lists' tables")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted([*QUERIES, *TABLE_QUERIES]):
            print(name)
        return 0
    spark = SparkSession.builder.appName(f"postpulse {getattr(args, 'query', args.command)}").getOrCreate()
    if args.command != "run":
        _run_live_job(spark, args)
        return 0
    if args.query in TABLE_QUERIES:
        if not args.table:
            parser.error(f"{args.query} needs --table")
        result = TABLE_QUERIES[args.query](spark, args.tables, args.table, **_parameters(TABLE_QUERIES[args.query], args.set))
    elif args.query in QUERIES:
        result = QUERIES[args.query](spark, args.tables, **_parameters(QUERIES[args.query], args.set))
    else:
        parser.error(f"unknown query {args.query}; see 'list'")
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
