"""Words of whole texts inside Arrow tasks.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``),
which is what ``bytes.split()`` gives; ``bytes.lower()`` lower-cases A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_ROWS = 256


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut record batches into short ones, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null is the empty text."""
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]


class WordIds(dict):
    """Maps each word to a number, counted up as words are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))
