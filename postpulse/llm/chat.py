"""Chat formatting: conversations as marked-up text with a loss mask.

A turn becomes ``<turn>role``, the text and ``</turn>``, each on a line of its
own. Where a role or text holds one of the two marks itself, a backslash more
is put before it, so a mark is real only without one, and reading gives back
every text as it was. The loss mask covers the assistants' texts alone.

Turns are assembled column-wise: numpy works out where each segment goes in one
preallocated buffer and copies all headers, texts and ends at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import slices

OPEN, CLOSE = b"<turn>", b"\n</turn>\n"
LEARNED_ROLE = "assistant"

_PARTS = "conv_id long, part long, text string, loss_start array<long>, loss_length array<long>"
_TURN = re.compile(rb"<turn>([^\n]*)\n(.*?)\n</turn>\n", re.DOTALL)
_ESCAPED = re.compile(rb"\\(\\*</?turn>)")
_DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def _escaped(column: pa.Array, one_line: bool) -> pa.Array:
    column = pc.fill_null(column.cast(pa.string()), "")
    if one_line:
        column = pc.replace_substring(pc.replace_substring(column, "\\", "\\\\"), "\n", "\\n")
    return pc.replace_substring_regex(column, r"(\\*</?turn>)", r"\\\1")


def _offsets(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def assemble(segments: list[pa.Array | bytes], rows: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Join segments row by row: the bytes, each row's start and the end of all, each segment's starts."""
    lengths = np.stack([np.full(rows, len(s)) if isinstance(s, bytes) else np.diff(_offsets(s)) for s in segments], 1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]) if rows else 0, np.uint8)
    for k, segment in enumerate(segments):
        if isinstance(segment, bytes):
            out[starts[:, k, None] + np.arange(len(segment))] = np.frombuffer(segment, np.uint8)
        elif lengths[:, k].any():
            source = _offsets(segment)
            data = np.frombuffer(segment.buffers()[2], np.uint8)[source[0] : source[-1]]
            out[np.arange(len(data)) + np.repeat(starts[:, k] - (source[:-1] - source[0]), lengths[:, k])] = data
    return out, np.append(starts[:, 0], len(out)), [starts[:, k] for k in range(len(segments))]


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = 0
    for batch in slices(batches, 1024):
        text = _escaped(batch.column("text"), False)
        out, rows, starts = assemble([OPEN, _escaped(batch.column("role"), True), b"\n", text, CLOSE], batch.num_rows)
        conv = batch.column("conv_id")
        named = pc.is_valid(conv).to_numpy(zero_copy_only=False)
        number = pc.fill_null(conv, 0).to_numpy()
        changed = (number[1:] != number[:-1]) | (named[1:] != named[:-1])
        first = np.append(np.flatnonzero(np.append(True, changed)), len(conv))
        learned = pc.fill_null(pc.equal(batch.column("role"), LEARNED_ROLE), False).to_numpy(zero_copy_only=False)
        sizes = np.diff(_offsets(text))
        spans = [np.flatnonzero(learned[a:b]) + a for a, b in zip(first, first[1:], strict=False)]
        yield pa.RecordBatch.from_arrays(
            [
                conv.take(pa.array(first[:-1])),
                pa.array(np.arange(part, part + len(spans))),
                pa.Array.from_buffers(pa.string(), len(spans), [None, pa.py_buffer(rows[first].astype(np.int32)), pa.py_buffer(out)]),
                pa.array([starts[3][at] - rows[a] for a, at in zip(first, spans, strict=False)], pa.list_(pa.int64())),
                pa.array([sizes[at] for at in spans], pa.list_(pa.int64())),
            ],
            ["conv_id", "part", "text", "loss_start", "loss_length"],
        )
        part += len(spans)


def formatted(conversations: DataFrame) -> DataFrame:
    """(conv_id, part, text, loss_start, loss_length): each conversation's turns as marked-up text.

    A conversation that spans several Arrow batches comes in parts, to be joined
    in their order; so none has to fit in memory. The mask's starts and lengths
    count UTF-8 bytes in the part. Turns go by number, equal numbers by role and
    text; null roles and texts are empty; repeated rows are repeated turns. Rows
    without a conv_id are one conversation, which has none either.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_format, _PARTS)


def unescaped(text: bytes) -> bytes:
    return _ESCAPED.sub(rb"\1", text)


def _role(raw: bytes) -> bytes:
    return re.sub(rb"\\(.)", lambda m: b"\n" if m[1] == b"n" else m[1], unescaped(raw))


def read_turns(text: bytes) -> Iterator[tuple[bytes, bytes]]:
    """(role, text) of each turn in formatted text."""
    for m in _TURN.finditer(text):
        yield _role(m[1]), unescaped(m[2])


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def closed() -> pa.RecordBatch:
        row = (conv, turns, all_text.hexdigest(), loss_chars, loss_text.hexdigest(), chars)
        fields = [f.split() for f in _DIGESTS.split(", ")]
        kinds = {"long": pa.int64(), "string": pa.string()}
        return pa.RecordBatch.from_arrays([pa.array([x], kinds[f[1]]) for x, f in zip(row, fields, strict=True)], [f[0] for f in fields])

    conv, opened = None, False
    for batch in slices(batches):
        for part in batch.to_pylist():
            if not opened or part["conv_id"] != conv:
                if opened:
                    yield closed()
                conv, opened = part["conv_id"], True
                turns = loss_chars = chars = 0
                all_text, loss_text = sha256(), sha256()
            raw = part["text"].encode()
            chars += len(part["text"])
            for role, text in read_turns(raw):
                turns += 1
                all_text.update(role + b"\n" + text + b"\n")
            for start, length in zip(part["loss_start"], part["loss_length"], strict=True):
                text = unescaped(raw[start : start + length])
                loss_chars += len(text.decode())
                loss_text.update(text)
    if opened:
        yield closed()


def digests(parts: DataFrame) -> DataFrame:
    """Per conversation, read back from formatted parts: turns, their digest, the masked text's, lengths."""
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_digest, _DIGESTS)
