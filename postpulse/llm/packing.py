"""Packing tokenised documents into training sequences with the sources in proportion.

Each source is a queue of documents. Deficit round-robin serves the queues: per
window of ``sequence_tokens``, every queue earns its share of the window, takes
as many tokens as it has earned, and keeps what it did not use (or owes what it
took too much) for the next window. A queue that has earned only a short piece
of a longer document waits, so documents are not cut into crumbs.

Documents are spread by hash over partitions of about ``PARTITION_TOKENS``, so
no task holds a whole source. What a source was owed when the partitions before
ended is its starting balance in the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.staging import documents, staged
from postpulse.llm.tokens import default_tokenizer, encoder, id_type, read_tokenizer
from postpulse.llm.words import slices

SEQUENCE_TOKENS = 2048
PARTITION_TOKENS = 1 << 21
SHORTEST_PIECE = 512
END_OF_DOCUMENT = 1

_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_PIECE_SCHEMA = pa.schema(
    [(k, pa.int64()) for k in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())]
)


def tokenised(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """(doc_id, source, n, ids) of every row: the text's ids and the end id; a null text is empty."""
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(spec.value)
        closing = np.array([end], own.id_type).tobytes()
        width = len(closing)
        for batch in slices(batches):
            ids = [x + closing for x in own.encode([text or "" for text in batch.column("text").to_pylist()])]
            sizes = pa.array([len(x) // width for x in ids], pa.int64())
            columns = [batch.column("doc_id"), batch.column("source"), sizes, pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "n", "ids"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    return narrow.mapInArrow(encode, "doc_id long, source string, n long, ids binary")


@dataclass
class _Queue:
    share: float
    balance: float
    rows: list[int] = field(default_factory=list)
    at: int = 0
    taken: int = 0


def deal(queues: list[_Queue], sizes: list[int], window: int) -> Iterator[tuple[int, int, int]]:
    """Serve all queues to the end: (row, first token, number of tokens) in the order of the output."""
    active = [q for q in queues if q.rows]
    while active:
        earned = window / sum(q.share for q in active)
        for q in active:
            q.balance += earned * q.share
            while q.at < len(q.rows):
                row = q.rows[q.at]
                left = sizes[row] - q.taken
                take = min(left, int(q.balance))
                if take < left and take < SHORTEST_PIECE:
                    break
                yield row, q.taken, take
                q.balance -= take
                q.taken += take
                if take == left:
                    q.at, q.taken = q.at + 1, 0
        active = [q for q in active if q.at < len(q.rows)]


def _pack(rows: pa.Table, window: int, width: str) -> pa.Table:
    """Pack one partition: rows with ids are documents, rows without give a source's share and balance."""
    is_document = pc.is_valid(rows["ids"])
    queues = {
        r["source"]: _Queue(max(r["share"], 1e-9), min(max(r["balance"], -window), window))
        for r in rows.filter(pc.invert(is_document)).select(["source", "share", "balance"]).to_pylist()
    }
    docs = rows.filter(is_document).sort_by([("place", "ascending"), ("doc_id", "ascending")])
    for row, source in enumerate(docs["source"].to_pylist()):
        queues[source].rows.append(row)
    sizes, doc_ids, ids = docs["n"].to_pylist(), docs["doc_id"].to_pylist(), docs["ids"]
    first = rows["part"][0].as_py() << 32
    out, filled = [], 0
    for row, start, length in deal([queues[k] for k in sorted(queues, key=lambda k: (k is None, k))], sizes, window):
        tokens = np.frombuffer(ids[row].as_buffer(), width)
        while length:
            offset = filled % window
            piece = min(length, window - offset)
            cut = tokens[start : start + piece].astype("<u4").tobytes()
            out.append((doc_ids[row], start, piece, sizes[row], first + filled // window, offset, cut))
            start, length, filled = start + piece, length - piece, filled + piece
    columns = zip(*out, strict=True) if out else [[]] * len(_PIECE_SCHEMA)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECE_SCHEMA, strict=True)], schema=_PIECE_SCHEMA)


def _parts(table: DataFrame, shares: dict[str, float] | None, total: int) -> tuple[Column, Column, int]:
    """The partition of each document, its source's share, and the number of tokens per partition.

    A document at the fraction u of its source's queue is due after as many
    tokens of the mix as all sources have given by then; a source that has run
    out gives no more.
    """
    place = F.col("place")
    parts = max(1, round(total / PARTITION_TOKENS))
    per_part = -(-total // parts)
    if shares is None:
        return F.floor(place * parts), F.col("source_tokens") / total, per_part
    owned = {r["source"]: r["n"] for r in table.where(F.col("source").isin(list(shares))).groupBy("source").agg(F.sum("n").alias("n")).collect()}
    rest = total - sum(owned.values())
    sources = [(shares[k], n) for k, n in owned.items()] + ([(1e-6, rest)] if rest else [])
    share = F.coalesce(*(F.when(F.col("source") == k, F.lit(float(shares[k]))) for k in owned), F.lit(1e-6))
    size = F.coalesce(*(F.when(F.col("source") == k, F.lit(float(n))) for k, n in owned.items()), F.lit(float(rest)))
    due = sum((F.least(place * size / share * p, F.lit(float(n))) for p, n in sources), F.lit(0.0))
    return F.least(F.floor(due / per_part), F.lit(parts - 1)), share, per_part


def packed(
    docs: DataFrame,
    tokenizer: str | None = None,
    shares: dict[str, float] | None = None,
    end: int = END_OF_DOCUMENT,
    window: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``window`` tokens.

    Columns: doc_id, start and length (in the document's ids), doc_tokens,
    sequence_id, offset (in the sequence, without gaps), ids (unsigned 32-bit,
    little-endian). Every id of every row is in exactly one piece; only the last
    sequence of a partition can be short.

    ``shares`` gives sources their proportions of each sequence as long as they
    last; sources it leaves out follow at the end. Without it each source has
    the proportion it has in ``docs``. A null source is a source of its own.
    """
    path = tokenizer or default_tokenizer()
    width = id_type(read_tokenizer(path))
    tokens = tokenised(docs, path, end)
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    table = staged(tokens.withColumn("place", place), "token-ids")
    total = table.agg(F.sum("n")).first()[0] or 1
    by_source = Window.partitionBy("source")
    counts = table.select("source", "n", "place", F.lit(0).alias("source_tokens"))
    part, share, per_part = _parts(table, shares, total)
    if shares is None:
        counts = counts.withColumn("part", part).groupBy("part", "source").agg(F.sum("n").alias("n"))
        counts = counts.withColumn("source_tokens", F.sum("n").over(by_source)).withColumn("share", share)
    else:
        counts = counts.withColumn("part", part).withColumn("share", share).groupBy("part", "source", "share").agg(F.sum("n").alias("n"))
    earlier = F.sum("n").over(by_source.orderBy("part")) - F.col("n")
    balances = counts.select("part", "source", "share", (F.col("share") * F.col("part") * per_part - earlier).alias("balance"))
    rows = table.withColumn("part", part).unionByName(balances, allowMissingColumns=True)
    return rows.groupBy("part").applyInArrow(lambda group: _pack(group, window, width), _PIECES)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of the packed ``documents`` table, with a checksum of each piece's ids."""
    return packed(documents(spark, tables_dir)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
