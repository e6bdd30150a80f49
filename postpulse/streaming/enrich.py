"""Live labels: every message's body, sentiment label and naive word count.

The job is a stateless chain of projections over the message stream, so it
runs in append mode with no shuffle and no state: decode the payload, take
the body leniently (one space when anything is wrong), score it with the
lexicon expression, label it and count its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.sentiment import Lexicon, WordTables, label, with_compound
from postpulse.functions.text import naive_word_count
from postpulse.operators.messages import with_lenient_body

ENRICHED_COLUMNS = ["selftext", "_sentiment", "_wc"]


def enrich(messages: DataFrame, lexicon: Lexicon | WordTables) -> DataFrame:
    """(selftext, _sentiment, _wc) for every message, duplicates and bad payloads included."""
    body = with_lenient_body(messages)
    scored = with_compound(body, "selftext", lexicon)
    return scored.select(
        "selftext", label(F.col("compound")).alias("_sentiment"), naive_word_count(F.col("selftext")).alias("_wc")
    )


def start(
    enriched: DataFrame,
    checkpoint: str,
    sink: str = "console",
    path: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Start an append-mode query of ``enriched`` to ``sink`` (console by default).

    With a file sink (``parquet``) give ``path``. The checkpoint makes a
    restart resume after the last committed micro-batch.
    """
    writer = enriched.writeStream.outputMode("append").format(sink).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if path is not None:
        writer = writer.option("path", path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_batched(
    messages: DataFrame,
    lexicon: Lexicon | WordTables,
    checkpoint: str,
    sink: str = "console",
    path: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run the live labels micro-batch by micro-batch with ``foreachBatch``.

    Each micro-batch of raw messages that arrives in fewer partitions than
    the cluster has cores (one Kafka partition, one large file) is spread
    before it is labelled, so scoring uses every core; larger batches are
    labelled where they are. With ``sink="console"`` each batch is printed;
    any other format is written to ``<path>/batch=<id>``, replaced when a
    batch is replayed, so every message is written once.
    """
    from postpulse.operators.partitioning import spread

    def write(batch: DataFrame, batch_id: int) -> None:
        labelled = enrich(spread(batch), lexicon)
        if sink == "console":
            labelled.show(20, truncate=True)
        else:
            labelled.write.mode("overwrite").format(sink).save(f"{path}/batch={batch_id}")

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
