"""Repeated passages across documents, found by hashing pieces of lines and confirmed word by word.

1. A piece is half as long as the shortest passage. Of each stretch of neighbouring
   pieces the one with the least hash is taken, so every passage holds a piece that
   its copies take too, wherever in a line they start and however lines are broken.
2. Where a taken piece repeats, every run of ``min_words`` words around it is hashed
   and grouped over the whole corpus. The occurrence earliest by (doc_id, start)
   stays; overlapping runs that an earlier place holds make up a passage.
3. Each text is one more run, as long as itself. So copies of a whole text meet in one
   row each, and a piece that occurs in them alone does not count as repeated.

Words are compared with A-Z lower-cased. Texts of fewer than ``min_words`` words, and
short lines that many texts share, such as a heading or a licence notice, stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postpulse.llm.staging import documents, in_one_column, staged
from postpulse.llm.words import slices, utf8
from postpulse.operators.joins import broadcast_if_small

MIN_WORDS = 50

#: Repeated pieces are marked in 64 times so many bits. Others that meet a mark only cost time.
_MARKS = 1 << 22
_SENT_ROWS = 1 << 17
_MAX_WORDS_KNOWN = 500_000
_FACTOR = 0x9E3779B97F4A7C15
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_RUNS = "digest long, doc_id long, row_key long, at int, words int, start int, end int"


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxh64_intdigest(word)
        return value


class _Runs:
    """Hashes of all runs of neighbouring words in a text."""

    def __init__(self) -> None:
        self._words = _Hashes()
        self._powers = self._inverse = np.ones(1, np.uint64)

    def sums(self, text: bytes) -> np.ndarray:
        """Running totals of the text's word hashes, each times a power of the factor."""
        if len(self._words) > _MAX_WORDS_KNOWN:
            self._words.clear()
        words = text.lower().split()
        if len(words) >= len(self._powers):
            of = lambda factor: np.multiply.accumulate(np.append(np.uint64(1), np.full(2 * len(words), factor, np.uint64)))
            self._powers, self._inverse = of(_FACTOR), of(pow(_FACTOR, -1, 1 << 64))
        hashed = np.fromiter(map(self._words.__getitem__, words), np.uint64, len(words))
        return np.append(np.uint64(0), np.cumsum(hashed * self._powers[: len(words)], dtype=np.uint64))

    def digests(self, sums: np.ndarray, words: int) -> np.ndarray:
        """One hash per run of so many words, the same wherever the run stands."""
        h = (sums[words:] - sums[:-words]) * self._inverse[: len(sums) - words]
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        return h ^ (h >> np.uint64(33))

    def whole(self, sums: np.ndarray) -> np.ndarray:
        """The digest of the text as one run."""
        return self.digests(sums, len(sums) - 1)


def _over(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """The least (or greatest) of each ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = least(values[:-step], values[step:])
        span += step
    return values


def taken_pieces(digests: np.ndarray, width: int) -> np.ndarray:
    """Places of the pieces that have the least hash of some ``width`` neighbours."""
    edge = np.zeros(width - 1, np.uint64)
    least = np.concatenate([edge, _over(digests, width, np.minimum), edge])
    return np.flatnonzero(_over(least, width, np.maximum) == digests)


def _pieces(batches: Iterable[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    runs, size = _Runs(), -(-min_words // 2)
    for batch in slices(batches):
        found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for text in utf8(batch, "text"):
            sums = runs.sums(text)
            if len(sums) > min_words:
                digests, whole = runs.digests(sums, size), runs.whole(sums)
                taken = np.sort(digests[taken_pieces(digests, min_words - size + 1)])
                again = taken[1:][taken[1:] == taken[:-1]]
                # a piece that the text itself repeats counts as one of another text, too
                found += [taken, again]
                owner += [whole.repeat(len(taken)), ~whole.repeat(len(again))]
        columns = [pa.array(np.concatenate(c).view(np.int64)) for c in (found, owner)]
        yield from slices([pa.RecordBatch.from_arrays(columns, ["digest", "whole"])], _SENT_ROWS)


def _edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in code points; white space between a word and an end of its line belongs to it."""
    data = np.frombuffer(text, np.uint8)
    white = np.concatenate([[True], _WHITE[data], [True]])
    edges = np.flatnonzero(white[1:] != white[:-1])
    starts, ends = edges[::2], edges[1::2]
    lines = np.concatenate([[-1], np.flatnonzero(data == 10), [len(data)]])
    opens = lines[np.searchsorted(lines, starts) - 1] + 1
    closes = lines[np.searchsorted(lines, ends)]
    starts, ends = (
        np.where(opens >= np.append(0, ends[:-1]), opens, starts),
        np.where(closes <= np.append(starts[1:], len(data)), closes, ends),
    )
    places = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return places[starts], places[ends]


def _ends(text: bytes) -> tuple[int, int]:
    """Where the first word's line starts and the last word's line ends, in code points."""
    start = text.rfind(b"\n", 0, len(text) - len(text.lstrip())) + 1
    end = text.find(b"\n", len(text.rstrip()))
    points = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return np.count_nonzero(points[:start]), np.count_nonzero(points[: end if end >= 0 else None])


def _runs_around(batches: Iterable[pa.RecordBatch], min_words: int, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    runs, size = _Runs(), -(-min_words // 2)
    for batch in slices(batches):
        owner, found = [], []
        for row, text in enumerate(utf8(batch, "text")):
            sums = runs.sums(text)
            if len(sums) <= min_words:
                continue
            owner.append([row])
            found.append((runs.whole(sums).view(np.int64), [0], [len(sums) - 1], *([place] for place in _ends(text))))
            digests = runs.digests(sums, size)
            pieces = taken_pieces(digests, min_words - size + 1)
            digests = digests[pieces]
            pieces = pieces[marks[digests >> np.uint64(6) & np.uint64(_MARKS - 1)] >> (digests & np.uint64(63)) & np.uint64(1) == 1]
            if not len(pieces):
                continue
            # the runs that hold one of these pieces whole
            change = np.zeros(len(sums) + 1, np.int64)
            np.add.at(change, np.maximum(pieces - (min_words - size), 0), 1)
            np.add.at(change, pieces + 1, -1)
            at = np.flatnonzero(np.cumsum(change)[: len(sums) - min_words])
            start, end = _edges(text)
            owner.append(np.full(len(at), row))
            words = np.full(len(at), min_words)
            found.append((runs.digests(sums, min_words)[at].view(np.int64), at, words, start[at], end[at + min_words - 1]))
        if found:
            rows = pa.array(np.concatenate(owner))
            digest, *places = (np.concatenate(c) for c in zip(*found, strict=True))
            columns = [pa.array(digest), batch.column("doc_id").take(rows), batch.column("row_key").take(rows)]
            columns += [pa.array(c, pa.int32()) for c in places]
            yield from slices([pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in _RUNS.split(", ")])], _SENT_ROWS)


def _texts(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, text); the key tells rows apart that share a doc_id but not their text."""
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    return docs.select(doc_id.alias("doc_id"), F.xxhash64(doc_id, text).alias("row_key"), text.alias("text"))


def _marks(texts: DataFrame, min_words: int) -> np.ndarray:
    """A bit for each taken piece that occurs in different texts or twice in one."""
    pieces = texts.select("text").mapInArrow(lambda batches: _pieces(batches, min_words), "digest long, whole long")
    again = pieces.groupBy("digest").agg(F.min("whole").alias("least"), F.max("whole").alias("greatest")).where("least < greatest")
    slot = F.shiftright("digest", 6).bitwiseAND(F.lit(_MARKS - 1)).cast("int")
    bit = F.expr("shiftleft(1L, cast(digest & 63 as int))")
    found = again.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(_MARKS, np.uint64)
    marks[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marks


def _passages(texts: DataFrame, min_words: int) -> DataFrame:
    """The passages to remove: doc_id, row_key, start, end, n_words, first_doc_id, first_start."""
    marks = texts.sparkSession.sparkContext.broadcast(_marks(texts, min_words))
    found = staged(texts.mapInArrow(lambda batches: _runs_around(batches, min_words, marks.value), _RUNS), "word-runs")
    first = (
        found.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "start", "row_key")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # a table of its own, so that the join can split the rows of a very common passage
    again = found.join(staged(first, "repeated-runs"), "digest").where("not (row_key = first.row_key and start = first.start)")
    in_text = Window.partitionBy("row_key").orderBy("at", "words")
    reached = F.max(F.col("at") + F.col("words")).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("at") >= reached, F.lit(True))
    return (
        again.withColumn("first", F.col("first").dropFields("row_key"))
        .repartition("row_key")  # serves all steps below
        .dropDuplicates(["row_key", "at", "words"])
        .withColumn("apart", apart.cast("int"))
        .withColumn("passage", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row_key", "passage")
        .agg(F.first("doc_id").alias("doc_id"), F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end"),
             (F.max(F.col("at") + F.col("words")) - F.min("at")).cast("long").alias("n_words"),
             F.min_by("first", F.struct("at", "words")).alias("first"))
        .select("doc_id", "row_key", "start", "end", "n_words", F.col("first.doc_id").alias("first_doc_id"),
                F.col("first.start").cast("long").alias("first_start"))
    )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages to remove: (doc_id, start, length, n_words, first_doc_id, first_start).

    ``start`` and ``length`` count code points in the original text, line ends
    within the passage included; ``first_*`` say where its beginning is kept. Null
    and empty texts and blank lines take no part. Rows that repeat both a doc_id
    and its text count as one document. Two passages of a text may touch.
    """
    return _passages(_texts(docs), min_words).select(
        "doc_id", "start", (F.col("end") - F.col("start")).alias("length"), "n_words", "first_doc_id", "first_start"
    )


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with those passages cut out of ``text``; other columns and rows as they were."""
    spans = F.array_sort(F.collect_list(F.struct("start", "end")))
    gone = staged(_passages(_texts(docs), min_words), "repeated-passages").groupBy("row_key").agg(spans.alias("spans"))
    key = F.xxhash64(F.col("row.doc_id").cast("long"), F.col("row.text").cast("string"))
    text, zero = F.col("row.text"), F.array(F.lit(0).cast("long"))
    size = F.length(text).cast("long")
    char = lambda at: F.substring(text, at.cast("int"), F.lit(1))

    def with_line_end(span: Column) -> Column:
        """A passage of whole lines takes one of the line ends around it along."""
        start, end = span["start"], span["end"]
        opens = (start == 0) | (char(start) == "\n")
        return F.struct(
            F.when(opens & (start > 0) & (end == size), start - 1).otherwise(start).alias("start"),
            F.when(opens & (end < size) & (char(end + 1) == "\n"), end + 1).otherwise(end).alias("end"),
        )

    # what lies between the end of one passage and the start of the next
    kept = F.zip_with(
        F.concat(zero, F.col("spans.end")), F.concat(F.col("spans.start"), F.array(size)),
        lambda a, b: F.substring(text, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int")),
    )
    joined = in_one_column(docs).withColumn("row_key", key).join(broadcast_if_small(gone), "row_key", "left")
    joined = joined.withColumn("spans", F.transform("spans", with_line_end))
    new = F.when(F.col("spans").isNull(), text).otherwise(F.array_join(kept, ""))
    return joined.select(F.col("row").withField("text", new).alias("row")).select("row.*")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of at least 50 words in the ``documents`` table."""
    return repeated_passages(documents(spark, tables_dir))
