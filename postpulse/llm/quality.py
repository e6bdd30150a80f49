"""Quality rules: length and repetition, then a perplexity band per language.

A model of the corpus's own running text (``kneser_ney``) gives every text a
perplexity per byte. Texts far above the usual values of their language are
noise (symbol runs, scrambled letters), texts far below are boilerplate or one
phrase over and over.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.byte_model import GramScores
from postpulse.llm.kneser_ney import most_frequent, train
from postpulse.llm.staging import documents, in_one_column, staged
from postpulse.llm.tokens import forget
from postpulse.llm.words import WordIds, slices, utf8

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: How many times the middle half's width a text may lie outside it.
BAND = 8.0
#: N-grams of the model that each task holds; the rest of a text's are looked up by a join.
HELD_GRAMS = 1 << 21

_SYMBOLS = b"#*$%&|<>"
_WHITE = b" \t\n\x0b\x0c\r"
_MAX_WORDS_KNOWN = 250_000
_STATS = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, row_key long, n_bytes long, log10_p double, others array<long>"
_FIELDS = pa.schema(
    [("doc_id", pa.int64()), ("lang", pa.string())]
    + [(k, pa.int64()) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("row_key", pa.int64()), ("n_bytes", pa.int64()), ("log10_p", pa.float64()), ("others", pa.list_(pa.int64()))]
)


def repeated_words(ids: np.ndarray) -> int:
    """Words in three-word windows that occur at least twice in the text."""
    if len(ids) < 4:
        return 0
    if ids.max() >= 1 << 21:
        ids = np.unique(ids, return_inverse=True)[1]
        pairs = np.unique(ids[:-1] << 32 | ids[1:], return_inverse=True)[1]
        windows = pairs[:-1] << 32 | ids[2:]
    else:
        windows = ids[:-2] << 42 | ids[1:-1] << 21 | ids[2:]
    _, where, counts = np.unique(windows, return_inverse=True, return_counts=True)
    twice = counts[where] > 1
    inside = np.zeros(len(ids), bool)
    for offset in range(3):
        inside[offset : offset + len(twice)] |= twice
    return int(inside.sum())


def duplicate_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _measure(batches: Iterable[pa.RecordBatch], scores: GramScores) -> Iterator[pa.RecordBatch]:
    forget()
    known = WordIds()
    for batch in slices(batches):
        if len(known) > _MAX_WORDS_KNOWN:
            known = WordIds()
        texts = utf8(batch, "text")
        running = [b" ".join(text.lower().split()) for text in texts]
        log10_p, missing, others = scores.log10_texts(running)
        rows = []
        for text in texts:
            words = known.of(text.split())
            white = len(text) - len(text.translate(None, _WHITE))
            chars = len(text.decode("utf-8", "replace")) if not text.isascii() else len(text)
            rows.append(
                (
                    len(words),
                    chars - white,
                    len(text) - len(text.translate(None, _SYMBOLS)),
                    duplicate_lines(text),
                    repeated_words(words),
                )
            )
        counts = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
        ends = pa.array(np.concatenate([[0], np.cumsum(missing)]), pa.int32())
        model = [pa.array(list(map(len, running)), pa.int64()), pa.array(log10_p), pa.ListArray.from_arrays(ends, pa.array(others))]
        columns = [batch.column("doc_id"), batch.column("lang"), *counts, batch.column("row_key"), *model]
        yield pa.RecordBatch.from_arrays(columns, schema=_FIELDS)


def measured(docs: DataFrame, held: int = HELD_GRAMS) -> DataFrame:
    """Per row of ``docs``: counts behind the rules, and bits per byte under a model of all its texts."""
    scores, seldom = most_frequent(train(docs), held)
    shared = docs.sparkSession.sparkContext.broadcast(scores)
    narrow = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"), F.monotonically_increasing_id().alias("row_key")
    )
    rows = staged(narrow.mapInArrow(lambda batches: _measure(batches, shared.value), _STATS), "quality-measures")
    others = (
        rows.select("row_key", F.explode("others").alias("gram"))
        .join(seldom.select("gram", F.col("log10_p").alias("p")), "gram")
        .groupBy("row_key")
        .agg(F.sum("p").alias("others_p"))
    )
    log2_p = (F.col("log10_p") + F.coalesce("others_p", F.lit(0.0))) / F.log10(F.lit(2.0))
    bits = F.when(F.col("n_bytes") > 0, -log2_p / (F.col("n_bytes") + 1))
    measures = rows.drop("others").join(others, "row_key", "left").withColumn("bits", bits)
    return measures.drop("row_key", "n_bytes", "log10_p", "others_p")


def judged(docs: DataFrame, band: float = BAND, held: int = HELD_GRAMS) -> DataFrame:
    """Measure every document and decide which to keep.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows. ``kept``: neither that, nor bits per byte further than
    ``band`` interquartile ranges outside the middle half of the language's
    other documents. A null text has no words; a null language is a language of
    its own; repeated rows are judged each.
    """
    stats = staged(measured(docs, held), "quality-verdicts").withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    quarters = F.percentile_approx("bits", F.array(F.lit(0.25), F.lit(0.75)), 10_000)
    bands = (
        stats.where(~F.col("base_failed"))
        .groupBy(F.col("lang").alias("band_lang"))
        .agg(quarters.alias("q"))
        .select(
            "band_lang",
            (F.col("q")[0] - band * (F.col("q")[1] - F.col("q")[0])).alias("low"),
            (F.col("q")[1] + band * (F.col("q")[1] - F.col("q")[0])).alias("high"),
        )
    )
    inside = F.coalesce(F.col("bits").between(F.col("low"), F.col("high")), F.lit(False))
    return (
        stats.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
        .withColumn("kept", ~F.col("base_failed") & inside)
        .drop("band_lang")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their columns as they were."""
    kept = judged(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return in_one_column(docs).join(kept, F.col("row.doc_id").eqNullSafe(F.col("kept_id")), "left_semi").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for each document of the ``documents`` table."""
    return judged(documents(spark, tables_dir))
