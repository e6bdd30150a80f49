"""Token ids in wavelet matrices: compressed shards that answer questions in place.

A wavelet matrix keeps one bit plane per bit of the ids, highest first. After
each plane the ids are reordered, those with a 0 before those with a 1, so that
ranks in the planes lead from a position to its id and back. One file then
serves reading any token, counting an id, and finding its occurrences.

File format: a Parquet file per shard with one row: ``part`` and ``number``
(shards in document order), ``doc_ids`` and ``sizes`` (tokens per document), the
number of tokens ``n``, and ``planes``: the bit planes one after another, each
padded to whole bytes, first bit highest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.staging import documents
from postpulse.llm.tokens import default_tokenizer, encoder, read_tokenizer
from postpulse.llm.words import slices
from postpulse.sources.storage import fresh_folder

SHARD_TOKENS = 1 << 18
END_OF_DOCUMENT = 2
_SHARD = "part int, number int, n long, doc_ids array<long>, sizes array<long>, planes binary"


def _zeros_first(one: np.ndarray) -> np.ndarray:
    """Positions of the zeros, then of the ones, each in order."""
    return np.concatenate([np.flatnonzero(~one), np.flatnonzero(one)])


class WaveletMatrix:
    """Ids with access, rank and select over packed bit planes."""

    def __init__(self, n: int, planes: bytes):
        self.n = n
        width = max(1, -(-n // 8))
        self._packed = np.frombuffer(planes, np.uint8).reshape(-1, width)
        self.bits = len(self._packed)
        self._ones: list[np.ndarray] | None = None

    @staticmethod
    def of(ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        planes = []
        for level in range(bits - 1, -1, -1):
            one = (ids >> level).astype(np.uint8) & 1
            planes.append(np.packbits(one) if len(ids) else np.zeros(1, np.uint8))
            ids = ids.take(_zeros_first(one.view(bool)))
        return WaveletMatrix(len(ids), b"".join(p.tobytes() for p in planes))

    def tobytes(self) -> bytes:
        return self._packed.tobytes()

    def _plane(self, k: int) -> np.ndarray:
        return np.unpackbits(self._packed[k], count=self.n).view(bool)

    def decode(self) -> np.ndarray:
        """All ids, in order."""
        ids = np.zeros(self.n, np.uint16 if self.bits <= 16 else np.uint32)
        for k in range(self.bits - 1, -1, -1):
            one = self._plane(k)
            before = np.empty_like(ids)
            before[_zeros_first(one)] = ids
            ids = before | one.astype(ids.dtype) << (self.bits - 1 - k)
        return ids

    def _rank1(self, k: int, i: int) -> int:
        """Ones among the first i bits of plane k: sums up to each byte, then the bits within."""
        if self._ones is None:
            counts = np.bitwise_count(self._packed)
            self._ones = [np.concatenate([[0], np.cumsum(c, dtype=np.int64)]) for c in counts]
        whole, rest = divmod(i, 8)
        inside = int(self._packed[k][whole] >> (8 - rest)).bit_count() if rest else 0
        return int(self._ones[k][whole]) + inside

    def access(self, i: int) -> int:
        value = 0
        for k in range(self.bits):
            ones = self._rank1(k, i)
            bit = self._rank1(k, i + 1) - ones
            i = self.n - self._rank1(k, self.n) + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, symbol: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``symbol`` among the first ``end`` ids lie below the last plane."""
        if symbol < 0 or symbol >> self.bits:
            return 0, 0
        low, high = 0, end
        for k in range(self.bits):
            a, b = self._rank1(k, low), self._rank1(k, high)
            if symbol >> (self.bits - 1 - k) & 1:
                zeros = self.n - self._rank1(k, self.n)
                low, high = zeros + a, zeros + b
            else:
                low, high = low - a, high - b
        return low, high

    def rank(self, symbol: int, end: int) -> int:
        """How often ``symbol`` occurs among the first ``end`` ids."""
        low, high = self._range(symbol, end)
        return high - low

    def select(self, symbol: int, k: int) -> int:
        """The position of the k-th occurrence, from 0; -1 if there are fewer."""
        low, high = self._range(symbol, self.n)
        if not 0 <= k < high - low:
            return -1
        at = low + k
        for level in range(self.bits - 1, -1, -1):
            zeros = self.n - self._rank1(level, self.n)
            one = symbol >> (self.bits - 1 - level) & 1
            at = self._select_bit(level, one, at - zeros if one else at)
        return at

    def _select_bit(self, level: int, one: int, k: int) -> int:
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            ones = self._rank1(level, middle + 1)
            if (ones if one else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low


def write_shards(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = END_OF_DOCUMENT) -> None:
    """Encode every row's text plus the end id, and write shards in ascending doc_id order.

    A null text is empty. Equal doc_ids follow each other, ordered by text. A
    document lies in one shard whole; shards close after ``SHARD_TOKENS``.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer or default_tokenizer()))

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(spec.value)
        closing = np.array([end], own.id_type).tobytes()
        part, number = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        ids: list[bytes] = []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.frombuffer(b"".join(ids), own.id_type))
            sizes = [len(x) // len(closing) for x in ids]
            row = {"part": part, "number": number, "n": matrix.n, "doc_ids": doc_ids, "sizes": sizes, "planes": matrix.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=_SHARD_SCHEMA)

        held = 0
        for batch in slices(batches, 64):
            encoded = own.encode([text or "" for text in batch.column("text").to_pylist()])
            for doc_id, x in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                doc_ids.append(doc_id)
                ids.append(x + closing)
                held += len(ids[-1]) // len(closing)
                if held >= SHARD_TOKENS:
                    yield shard()
                    number, held = number + 1, 0
                    doc_ids, ids = [], []
        if ids:
            yield shard()

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = narrow.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(shards, _SHARD).write.option("maxRecordsPerFile", 1)
    files.option("compression", "zstd").parquet(path)


_SHARD_SCHEMA = pa.schema(
    [("part", pa.int32()), ("number", pa.int32()), ("n", pa.int64())]
    + [("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("planes", pa.binary())]
)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the shards under ``path``.

    ``start`` counts the ids of all documents before it; ids are unsigned 32-bit, little-endian.
    """
    shards = spark.read.schema(_SHARD).parquet(path)
    in_part = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    first = parts.select("part", F.coalesce(earlier, F.lit(0)).alias("part_start"))
    starts = (
        shards.select("part", "number", F.coalesce(F.sum("n").over(in_part), F.lit(0)).alias("in_part"))
        .join(first, "part")
        .select("part", "number", (F.col("part_start") + F.col("in_part")).alias("start"))
    )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            ids = WaveletMatrix(row["n"], row["planes"]).decode().astype("<u4")
            sizes = np.array(row["sizes"], np.int64)
            ends = np.cumsum(sizes)
            offsets = pa.array(np.concatenate([[0], ends * 4]).astype(np.int32)).buffers()[1]
            texts = pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(ids.tobytes())])
            columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes), texts]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return shards.join(starts, ["part", "number"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table written to shards and read back, with a checksum of each document's ids."""
    path = fresh_folder(spark, "wavelet-shards")
    write_shards(documents(spark, tables_dir), path)
    return read_documents(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
