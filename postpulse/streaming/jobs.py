"""Streaming jobs run over a folder of tables, to completion.

Each function reads ``topic_messages`` of a tables folder as a stream (the
file source, starting at the earliest message), runs the job with an
``availableNow`` trigger into a fresh sub-folder of the session's shared
checkpoint folder, and returns what the job wrote as a DataFrame. The same
job functions run continuously with another trigger or a Kafka source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.sentiment import MAX_EMBEDDED_WORDS, label, with_compound
from postpulse.functions.text import naive_word_count
from postpulse.operators.joins import broadcast_if_small
from postpulse.operators.messages import MESSAGE_KEY, distinct_messages, with_lenient_body
from postpulse.plans.common import load_lexicon
from postpulse.plans.messages import committed_offsets
from postpulse.sources import tables
from postpulse.sources.storage import fresh_folder, is_folder, path_exists
from postpulse.sources.topics import ENVELOPE_COLUMNS, read_topic_stream
from postpulse.streaming import enrich as enrich_job
from postpulse.streaming import ingest as ingest_job

MESSAGES_FILE = "topic_messages.parquet"


def message_stream(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """topic_messages of a tables folder, a file or a folder of files, as an unbounded stream of envelopes."""
    folder = f"{tables_dir}/{MESSAGES_FILE}"
    if is_folder(spark, folder):
        return read_topic_stream(spark, folder, topic=topic)
    return read_topic_stream(spark, tables_dir, topic=topic, file_glob=MESSAGES_FILE)


def _work(spark: SparkSession, purpose: str, work: str | None) -> str:
    return work or fresh_folder(spark, purpose)


def stream_enrich(
    spark: SparkSession, tables_dir: str, topic: str | None = None, work: str | None = None,
    max_words: int = MAX_EMBEDDED_WORDS,
) -> DataFrame:
    """Every message's (selftext, _sentiment, _wc), as the live stream emits them."""
    work = _work(spark, "stream_enrich", work)
    q = enrich_job.start_batched(
        message_stream(spark, tables_dir, topic), load_lexicon(spark, tables_dir, max_words=max_words), f"{work}/checkpoint",
        sink="parquet", path=f"{work}/out", available_now=True,
    )
    q.awaitTermination()
    return spark.read.schema("selftext string, _sentiment string, _wc int").parquet(f"{work}/out").select(
        *enrich_job.ENRICHED_COLUMNS
    )


def topic_subscribe(spark: SparkSession, tables_dir: str, topic: str | None = None, work: str | None = None) -> DataFrame:
    """All envelopes of one topic (or all) read as a stream from the earliest offset."""
    work = _work(spark, "topic_subscribe", work)
    stream = message_stream(spark, tables_dir, topic)
    q = enrich_job.start(stream, f"{work}/checkpoint", sink="parquet", path=f"{work}/out", available_now=True)
    q.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{work}/out").select(*ENVELOPE_COLUMNS)


def console_sink(
    spark: SparkSession, tables_dir: str, topic: str | None = None, work: str | None = None,
    max_words: int = MAX_EMBEDDED_WORDS,
) -> DataFrame:
    """Print each micro-batch of the live labels to the console for a person to watch.

    Returns the query's progress: one row per micro-batch with its input rows.
    """
    work = _work(spark, "console_sink", work)
    q = enrich_job.start_batched(
        message_stream(spark, tables_dir, topic), load_lexicon(spark, tables_dir, max_words=max_words), f"{work}/checkpoint",
        sink="console", available_now=True,
    )
    q.awaitTermination()
    progress = [(int(p["batchId"]), int(p["numInputRows"])) for p in q.recentProgress]
    return spark.createDataFrame(progress, "batch_id long, num_input_rows long")


def _label_each_message(
    spark: SparkSession, tables_dir: str, work: str, max_words: int, shape: Callable[[DataFrame], DataFrame]
) -> str:
    """Label each distinct message once; write ``shape`` of every micro-batch's labels, return the folder.

    Payloads are reduced to id and body before the shuffle that finds copies.
    A replayed batch replaces its own sub-folder.
    """
    lexicon = load_lexicon(spark, tables_dir, max_words=max_words)
    out = f"{work}/out"
    bodies = with_lenient_body(message_stream(spark, tables_dir), with_id=True)
    distinct = bodies.select(*MESSAGE_KEY, "timestamp", "id", "selftext").dropDuplicates(MESSAGE_KEY)

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()  # scoring with word tables reads the batch twice, its state may be read once
        scored = with_compound(kept, "selftext", lexicon).withColumn("_sentiment", label(F.col("compound")))
        shape(scored).write.mode("overwrite").partitionBy("topic").parquet(f"{out}/batch={batch_id}")
        kept.unpersist()

    q = (
        distinct.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return out


def stream_label_messages(
    spark: SparkSession, tables_dir: str, work: str | None = None, max_words: int = MAX_EMBEDDED_WORDS
) -> DataFrame:
    """Each distinct message labelled with its id, body, label and word count.

    The result is appended to a table partitioned by topic.
    """
    def rows(scored: DataFrame) -> DataFrame:
        words = naive_word_count(F.col("selftext")).alias("_wc")
        return scored.select(*MESSAGE_KEY, "timestamp", "id", "selftext", "_sentiment", words)

    out = _label_each_message(spark, tables_dir, _work(spark, "stream_label_messages", work), max_words, rows)
    schema = "topic string, partition int, offset long, timestamp timestamp, id string, selftext string, _sentiment string, _wc int"
    labelled = spark.read.schema(schema).parquet(out)
    return labelled.select(*MESSAGE_KEY, "timestamp", "id", "selftext", "_sentiment", "_wc")


def stream_label_counts_hourly(
    spark: SparkSession, tables_dir: str, work: str | None = None, max_words: int = MAX_EMBEDDED_WORDS
) -> DataFrame:
    """Label counts per topic and hourly event-time window, late messages kept.

    Each micro-batch appends what it adds to its windows, so no message is
    ever too late; the returned counts are the sums over the batches.
    """
    labels = ["good", "bad", "neutral"]

    def added(scored: DataFrame) -> DataFrame:
        counts = scored.groupBy("topic", F.window("timestamp", "1 hour").alias("w")).agg(
            *[F.count_if(F.col("_sentiment") == name).alias(f"n_{name}") for name in labels]
        )
        return counts.select("topic", F.col("w.start").alias("window_start"), *[f"n_{name}" for name in labels])

    out = _label_each_message(spark, tables_dir, _work(spark, "stream_label_counts_hourly", work), max_words, added)
    schema = "topic string, window_start timestamp, n_good long, n_bad long, n_neutral long"
    changes = spark.read.schema(schema).parquet(out)
    return changes.groupBy("topic", "window_start").agg(*[F.sum(f"n_{name}").alias(f"n_{name}") for name in labels])


def run_ingest(
    messages: DataFrame, sink: ingest_job.IngestSink, checkpoint: str
) -> ingest_job.IngestSink:
    """Run the ingest over a message stream until it has read everything."""
    q = ingest_job.start(messages, sink, checkpoint, available_now=True)
    q.awaitTermination()
    return sink


def stream_ingest(spark: SparkSession, tables_dir: str, table_path: str, work: str | None = None) -> DataFrame:
    """Store every topic's posts once per id into the table at ``table_path``.

    Returns the table after the run; rejects are in ``<work>/state/rejects``.
    """
    work = _work(spark, "stream_ingest", work)
    sink = ingest_job.IngestSink.at(spark, table_path, f"{work}/state")
    run_ingest(message_stream(spark, tables_dir), sink, f"{work}/checkpoint")
    return sink.table.read()


def post_table_rebuild(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """A new post table built by replaying every topic from its earliest offset."""
    work = _work(spark, "post_table_rebuild", work)
    return stream_ingest(spark, tables_dir, f"{work}/posts", work)


def stored_post_labels(spark: SparkSession, tables_dir: str, table_path: str, work: str | None = None) -> DataFrame:
    """Keep a labelled copy of the post table current while the ingest adds posts.

    Rows already in the table are labelled once when the copy is created;
    each micro-batch then labels exactly the posts it stores.
    """
    work = _work(spark, "stored_post_labels", work)
    lexicon = load_lexicon(spark, tables_dir)
    labels = ingest_job.LabelTable.create(spark, f"{work}/labels")
    if not path_exists(spark, f"{labels.path}/batch=base/_SUCCESS"):
        labels.write(ingest_job.label_rows(ingest_job.PostTable.create(spark, table_path).read(), lexicon), "base")
    sink = ingest_job.IngestSink.at(spark, table_path, f"{work}/state", labels=labels, lexicon=lexicon)
    run_ingest(message_stream(spark, tables_dir), sink, f"{work}/checkpoint")
    return labels.read()


def ingest_resume(spark: SparkSession, tables_dir: str, table_path: str, work: str | None = None) -> DataFrame:
    """Resume the ingest from each partition's committed offset; report what it stores.

    Committed positions are broadcast (one row per partition, checked) into a
    stream-static join; partitions never consumed start at their first offset.
    Positions are committed again after each stored batch, beside the post
    table, and the next resume starts from them.
    """
    work = _work(spark, "ingest_resume", work)
    offsets = ingest_job.OffsetTable.create(spark, f"{table_path.rstrip('/')}_offsets")
    own = offsets.read().select("topic", "partition", "next_offset")
    committed = committed_offsets(spark, tables_dir).select("topic", "partition", "next_offset").union(own)
    committed = broadcast_if_small(committed.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset")))
    msgs = message_stream(spark, tables_dir).join(committed, ["topic", "partition"], "left")
    resumed = msgs.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).select(
        *ENVELOPE_COLUMNS
    )
    sink = ingest_job.IngestSink.at(spark, table_path, f"{work}/state", offsets=offsets)
    run_ingest(resumed, sink, f"{work}/checkpoint")
    log = sink.log.read().where(F.col("outcome") == "stored").select("id", "topic", "partition", "offset")
    return log.join(sink.table.read(), "id").select(
        "id", "title", "selftext", "subreddit", "created", "topic", "partition", "offset"
    )


def insert_batch(spark: SparkSession, tables_dir: str, table_path: str, work: str | None = None) -> DataFrame:
    """Insert the topic messages, as one batch, into the table; return the inserted rows."""
    work = _work(spark, "post_insert_if_absent", work)
    sink = ingest_job.IngestSink.at(spark, table_path, f"{work}/state", writer="insert")
    batch = distinct_messages(tables.topic_messages(spark, tables_dir))
    sink.process(batch, 0)
    tag = sink.tag(0)
    return spark.read.schema(ingest_job.PostTable.schema).parquet(f"{sink.table.path}/batch={tag}")
