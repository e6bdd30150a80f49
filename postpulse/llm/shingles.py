"""Word shingle sets of whole texts and their MinHash signatures, made inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import slices, utf8

_MAX_WORDS_KNOWN = 500_000
_BLOCK = 1024


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole value (the 64-bit finaliser of MurmurHash3)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass(frozen=True)
class Shingling:
    """Sets of runs of ``words`` words; a shorter text is one run; a text without words has none."""

    words: int = 5

    def hashes(self, words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
        """Sorted distinct 64-bit hashes of the text's shingles."""
        if not words:
            return np.zeros(0, np.uint64)
        of_words = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        width = min(self.words, len(words))
        rng = np.random.default_rng(width)
        total = np.full(len(words) - width + 1, width, np.uint64)
        for offset, factor in enumerate(rng.integers(0, 1 << 63, width, np.uint64) * np.uint64(2) + np.uint64(1)):
            total += of_words[offset : offset + len(total)] * factor
        return np.unique(_mixed(total))

    def sets(self, docs: DataFrame) -> DataFrame:
        """(doc_id, shingles) of every row."""

        def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, found in self.of(batches):
                shingles = pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), shingles], ["doc_id", "shingles"])

        narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        return narrow.mapInArrow(make, "doc_id long, shingles array<long>")

    def of(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        known = _WordHashes()
        for batch in slices(batches):
            if len(known) > _MAX_WORDS_KNOWN:
                known.clear()
            yield batch, [self.hashes(text.lower().split(), known) for text in utf8(batch, "text")]


@dataclass(frozen=True)
class MinHash:
    """``bands`` groups of ``rows`` minima of universal hash functions over a shingle set."""

    bands: int = 32
    rows: int = 5
    seed: int = 1

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        size = self.bands * self.rows
        factor = rng.integers(0, 1 << 63, (size, 1), np.uint64) * np.uint64(2) + np.uint64(1)
        shift = rng.integers(0, 1 << 63, (size, 1), np.uint64)
        low = shingles & np.uint64(0xFFFFFFFF)
        least = np.full(size, np.uint64(0xFFFFFFFFFFFFFFFF))
        for start in range(0, len(low), _BLOCK):
            np.minimum(least, (factor * low[start : start + _BLOCK] + shift).min(axis=1), out=least)
        return (least >> np.uint64(32)).astype(np.uint32)

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """One 64-bit key per band, different between bands that hold the same minima."""
        parts = signature.reshape(self.bands, self.rows).astype(np.uint64)
        key = np.arange(1, self.bands + 1, dtype=np.uint64)
        for column in range(self.rows):
            key = _mixed(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, column])
        return key

    def signed(self, docs: DataFrame, shingling: Shingling) -> DataFrame:
        """(doc_id, n_shingles, set_key, signature, bands) of every row.

        ``set_key`` is the same for equal sets alone; the last three are null for an empty set.
        """

        def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, found in shingling.of(batches):
                signatures = [self.signature(x) if len(x) else None for x in found]
                columns = [
                    batch.column("doc_id"),
                    pa.array([len(x) for x in found], pa.int64()),
                    pa.array([blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in found], pa.binary()),
                    pa.array([None if s is None else s.view(np.int32) for s in signatures], pa.list_(pa.int32())),
                    pa.array(
                        [None if s is None else self.band_keys(s).view(np.int64) for s in signatures], pa.list_(pa.int64())
                    ),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "signature", "bands"])

        narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        return narrow.mapInArrow(
            make, "doc_id long, n_shingles long, set_key binary, signature array<int>, bands array<long>"
        )
