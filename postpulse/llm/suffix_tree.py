"""Language-model scores of texts by a probabilistic suffix tree over words.

The tree's states are contexts: none, or the one, two or three words before. A
context becomes a state if training texts hold it ``LEAST_COUNT`` times and if it
predicts its next words better than the next shorter context does, tested on each
word with that word left out of the counts. A word's probability comes from the
longest state that fits, smoothed with the shorter ones; at the root a word never
seen has the share of words seen once. Each text closes with an end token, which
is also what the first word follows.

The tree grows with the corpus and is never in one place. Texts are read once and
cut into chunks. A chunk asks for the corpus counts of its own word sequences,
each listed once; the sums are made in buckets of sequences and sent back to the
chunks that asked. Sequences are told apart by 64-bit digests, single words by
their text.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.staging import documents, staged
from postpulse.llm.words import WordIds, slices, utf8

CHUNK_WORDS = 1 << 20
#: How often training texts must hold a context, and its words at most.
LEAST_COUNT, LONGEST = 100, 3
#: How much better (in nats) a context must predict its next words than the shorter one.
LEAST_GAIN = 10.0
END = b"\n"

_CHUNK = "chunk long, docs string, sizes binary, learned binary, tokens binary, digests binary, words array<binary>, counts array<long>"
_ASKED = "bucket long, chunk long, kind string, keys binary, amounts binary"
_ANSWER = "chunk long, kind string, bucket long, data binary"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
#: Gains are summed as whole numbers of this part of a nat, so that their order doesn't matter.
_GAIN_UNIT = 1 / 1024


def _names(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(", ")]


def _pressed(numbers: np.ndarray) -> bytes:
    """64-bit numbers compressed: bytes of one significance lie together, the upper ones are mostly zero."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpressed(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and for each key its number among them.

    Sorts numbers made of a key's upper bits and its position, which is several
    times faster than sorting positions by key.
    """
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    low, bits = keys.min(), np.uint64(len(keys).bit_length())
    free = np.uint64(64 - int(keys.max() - low).bit_length())
    mixed = (keys - low << free if free < 64 else np.zeros_like(keys)) >> bits << bits | np.arange(len(keys), dtype=np.uint64)
    order = (np.sort(mixed) & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    ordered = keys[order]
    if (ordered[1:] < ordered[:-1]).any():  # some keys differ in their lower bits only
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
    first = np.append(True, ordered[1:] != ordered[:-1])
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(first) - 1
    return ordered[first], number


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into chunks: each text as numbers of words, each distinct word with its training count."""
    chunk = TaskContext.get().partitionId() << 32
    known, docs, held = WordIds(), [], 0
    types = [pa.int64(), pa.string(), *[pa.binary()] * 4, pa.list_(pa.binary()), pa.list_(pa.int64())]

    def closed() -> pa.RecordBatch:
        sizes = np.array([len(ids) for _, _, ids in docs])
        tokens = np.concatenate([ids for _, _, ids in docs])
        learned = np.array([not held_out for _, held_out, _ in docs])
        counts = np.bincount(tokens[np.repeat(learned, sizes)], minlength=len(known))
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))
        parts = [_pressed(x) for x in (sizes, learned.astype(np.int64), tokens, digests)]
        row = (chunk, json.dumps([d for d, _, _ in docs]), *parts, list(known), counts)
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], _names(_CHUNK))

    for batch in slices(batches):
        sides = zip(batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(), utf8(batch, "text"), strict=True)
        for doc_id, held_out, text in sides:
            docs.append((doc_id, held_out, known.of([*text.lower().split(), END])))
            held += len(docs[-1][2])
            if held >= CHUNK_WORDS:
                yield closed()
                known, docs, held, chunk = WordIds(), [], 0, chunk + 1
    if docs:
        yield closed()


class Chunk:
    """A chunk's tokens. Arrays have one item a token, in text order; the last token is an end.

    So ``np.roll(x, 1)`` is what lies before each token, for the first one too.
    """

    def __init__(self, row: dict):
        self.number = row["chunk"]
        self.sizes = _unpressed(row["sizes"])
        self.learned = np.repeat(_unpressed(row["learned"]), self.sizes)
        self.tokens = _unpressed(row["tokens"])
        self.place = np.arange(len(self.tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.digests = _unpressed(row["digests"]).view(np.uint64)
        self.keys = [self.digests[self.tokens]]
        for _ in range(LONGEST):
            before = np.roll(self.keys[-1], 1) * np.uint64(0x9E3779B97F4A7C15)
            self.keys.append((before ^ before >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + self.keys[0])

    def ask(self, kind: str, distinct: np.ndarray, own: np.ndarray, buckets: int) -> Iterator[tuple]:
        """Rows that ask for sums over all chunks by key; ``own`` is what this chunk adds to each."""
        bucket = ((distinct >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else []
        for a, b in zip(cuts, cuts[1:], strict=False):
            steps = np.diff(distinct[a:b], prepend=np.uint64(0))
            yield int(bucket[a]), self.number, kind, _pressed(steps), _pressed(own[a:b])


@dataclass
class Sequences:
    """The word sequences of one length that end at a chunk's tokens."""

    keys: np.ndarray  # each distinct sequence once
    number: np.ndarray  # for each token its sequence among them, -1 without one
    counts: np.ndarray | None = None  # of each distinct sequence in all training texts

    @staticmethod
    def at(chunk: Chunk, places: np.ndarray, words: int) -> Sequences:
        number = np.full(len(chunk.tokens), -1)
        keys, number[places] = numbered(chunk.keys[words - 1][places])
        return Sequences(keys, number)

    def own(self, amounts: np.ndarray) -> np.ndarray:
        """Sums of the tokens' ``amounts`` for each distinct sequence."""
        there = self.number >= 0
        return np.bincount(self.number[there], amounts[there], len(self.keys)).astype(np.int64)

    def each(self, of_sequence: np.ndarray) -> np.ndarray:
        """For each token the value of its sequence, 0 without one."""
        return np.append(of_sequence, 0)[self.number]


def _asked_rows(rows: Iterable[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _names(_ASKED))


def _summed(group: pa.Table) -> pa.Table:
    """One bucket's sums by key, for each chunk in the order in which it asked."""
    keys = [np.cumsum(_unpressed(k).view(np.uint64)) for k in group["keys"].to_pylist()]
    amounts = np.concatenate([_unpressed(a) for a in group["amounts"].to_pylist()])
    distinct, which = numbered(np.concatenate(keys))
    sums = np.bincount(which, weights=amounts, minlength=len(distinct)).astype(np.int64)[which]
    parts = np.split(sums, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table([group["chunk"], group["kind"], group["bucket"], pa.array(map(_pressed, parts), pa.binary())], _names(_ANSWER))


def _answers(asked: DataFrame, purpose: str) -> DataFrame:
    return staged(asked.groupBy("bucket").applyInArrow(_summed, _ANSWER), purpose)


def _word_totals(group: pa.Table) -> pa.Table:
    group = group.sort_by("at")
    return pa.table([group["chunk"][:1], pa.array(["words"]), pa.array([0]), pa.array([_pressed(group["n"].to_numpy())])], _names(_ANSWER))


@dataclass(frozen=True)
class Tree:
    """The corpus-wide numbers behind every probability."""

    total: int
    distinct: int
    once: int
    least_count: int

    @property
    def unseen(self) -> float:
        """The root's probability of a word that training texts don't hold."""
        return (self.once + 1) / (self.total + 2)

    def new_words(self, count: np.ndarray) -> np.ndarray:
        """How many different words follow a context seen ``count`` times, if they grow as in the whole corpus (Heaps' law)."""
        return count ** (np.log(max(self.distinct, 2)) / np.log(max(self.total, 3)))

    def wanted(self, chunk: Chunk, pairs: np.ndarray, length: int) -> np.ndarray:
        """Tokens whose context of 2 or 3 words may be frequent, since all pairs in it are."""
        frequent = (np.roll(pairs, 1) >= self.least_count) & (chunk.place >= 1)
        return np.flatnonzero(frequent if length == 2 else frequent & np.roll(frequent, 1) & (chunk.place >= 2))

    def sequences(self, chunk: Chunk, found: dict[str, np.ndarray]) -> list[Sequences]:
        """The chunk's words and longer sequences, with the counts it was told."""
        out = [Sequences(chunk.digests, chunk.tokens, found["words"])]
        for length in range(1, LONGEST + 1):
            if f"after {length}" in found:
                places = np.arange(len(chunk.tokens)) if length == 1 else self.wanted(chunk, out[1].each(out[1].counts), length)
                out.append(Sequences.at(chunk, places, length + 1))
                out[-1].counts = found[f"after {length}"]
        return out

    def levels(self, chunk: Chunk, sequences: list[Sequences]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each context length: tokens after frequent contexts, the contexts' counts, the tokens' counts after them."""
        counts = [s.each(s.counts) for s in sequences]
        for length in range(1, len(counts)):
            context = np.roll(counts[length - 1], 1)
            at = np.flatnonzero((context >= self.least_count) & (chunk.place >= length - 1))
            yield length, at, context[at], counts[length][at]

    def root(self, words: Sequences) -> np.ndarray:
        n = words.counts
        return words.each(np.where(n > 0, n * (1 - self.unseen) / max(self.total, 1), self.unseen))

    def ask_longer(self, chunk: Chunk, found: dict[str, np.ndarray], buckets: int) -> Iterator[tuple]:
        pairs = self.sequences(chunk, found)[1]
        for length in range(2, LONGEST + 1):
            longer = Sequences.at(chunk, self.wanted(chunk, pairs.each(pairs.counts), length), length + 1)
            yield from chunk.ask(f"after {length}", longer.keys, longer.own(chunk.learned), buckets)

    def ask_gains(self, chunk: Chunk, found: dict[str, np.ndarray], buckets: int) -> Iterator[tuple]:
        """How much better each frequent context predicts this chunk's training tokens than the next shorter one."""
        sequences = self.sequences(chunk, found)
        chance = self.root(sequences[0])
        for length, at, context, n in self.levels(chunk, sequences):
            new, shorter = self.new_words(context), chance[at]
            left_out = (np.maximum(n - 1, 0) + new * shorter) / (context - 1 + new)
            gain = np.zeros(len(chance))
            gain[at] = np.rint(chunk.learned[at] * np.log(left_out / shorter) / _GAIN_UNIT)
            contexts = sequences[length - 1]
            frequent = contexts.counts >= self.least_count
            keys, own = contexts.keys[frequent], contexts.own(np.roll(gain, -1))[frequent]
            order = np.argsort(keys)
            yield from chunk.ask(f"gain {length}", keys[order], own[order], buckets)
            chance[at] = (n + new * shorter) / (context + new)

    def chances(self, chunk: Chunk, found: dict[str, np.ndarray], sequences: list[Sequences]) -> np.ndarray:
        """Each token's probability after the longest state before it."""
        chance = self.root(sequences[0])
        for length, at, context, n in self.levels(chunk, sequences):
            contexts = sequences[length - 1]
            frequent = np.flatnonzero(contexts.counts >= self.least_count)
            state = np.zeros(len(contexts.keys), bool)
            if len(frequent):
                state[frequent[np.argsort(contexts.keys[frequent])]] = found[f"gain {length}"] * _GAIN_UNIT >= LEAST_GAIN
            kept = np.roll(contexts.each(state), 1)[at] > 0
            at, new = at[kept], self.new_words(context[kept])
            chance[at] = (n[kept] + new * chance[at]) / (context[kept] + new)
        return chance


def _visit(group: pa.Table) -> tuple[dict, Chunk, dict[str, np.ndarray]]:
    """A chunk with the answers it got so far."""
    rows = group.to_pylist()
    row = next(r for r in rows if r["tokens"] is not None)
    parts: dict[str, list[np.ndarray]] = {}
    for r in sorted((r for r in rows if r["data"] is not None), key=lambda r: r["bucket"]):
        parts.setdefault(r["kind"], []).append(_unpressed(r["data"]))
    return row, Chunk(row), {kind: np.concatenate(found) for kind, found in parts.items()}


def scored(docs: DataFrame, held_out: Column | None = None, least_count: int = LEAST_COUNT) -> DataFrame:
    """Score every row of ``docs`` by a model trained on those not ``held_out``.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens seen
    in training), train_tokens, base_score (log10 probability by add-one word
    counts) and score (by the suffix tree). Null and empty texts are an end
    alone. By default rows with crc32(doc_id) mod 7 = 2 are held out, a null
    doc_id is not. Rows that repeat a doc_id are scored and learned one by one.
    """
    out = held_out if held_out is not None else F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    narrow = docs.select(F.col("doc_id").cast("long"), F.coalesce(out, F.lit(False)).alias("held_out"), F.col("text").cast("string"))
    chunks = staged(narrow.mapInArrow(_chunks, _CHUNK), "word-chunks")
    buckets = max(1, chunks.count())

    words = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w"))
    words = words.select("chunk", "at", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    counts = staged(words.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    seen = counts.where("n > 0").agg(F.sum("n").alias("n"), F.count("*").alias("v"), F.count_if(F.col("n") == 1).alias("once")).first()
    tree = Tree(seen["n"] or 0, seen["v"], seen["once"], max(2, least_count))
    totals = words.drop("n").join(counts, "word").select("chunk", "at", "n").groupBy("chunk").applyInArrow(_word_totals, _ANSWER)

    def ask_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            chunk = Chunk(batch.to_pylist()[0])
            pairs = Sequences.at(chunk, np.arange(len(chunk.tokens)), 2)
            yield _asked_rows(chunk.ask("after 1", pairs.keys, pairs.own(chunk.learned), buckets))

    def ask_longer(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_asked_rows(tree.ask_longer(*_visit(group)[1:], buckets))])

    def ask_gains(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_asked_rows(tree.ask_gains(*_visit(group)[1:], buckets))])

    def score(group: pa.Table) -> pa.Table:
        row, chunk, found = _visit(group)
        sequences = tree.sequences(chunk, found)
        n = sequences[0].each(found["words"])
        starts = np.cumsum(chunk.sizes) - chunk.sizes
        summed = lambda of_token: np.add.reduceat(of_token, starts)
        columns = [
            pa.array(json.loads(row["docs"]), pa.int64()),
            pa.array(_unpressed(row["learned"]) == 0),
            pa.array(chunk.sizes),
            pa.array(summed((n > 0).astype(np.int64))),
            pa.array(np.full(len(starts), tree.total, np.int64)),
            pa.array(summed(np.log10(n + 1)) - chunk.sizes * np.log10(tree.total + tree.distinct + 1)),
            pa.array(summed(np.log10(tree.chances(chunk, found, sequences)))),
        ]
        return pa.table(columns, _names(_SCORES))

    texts = chunks.drop("words", "counts")
    known = staged(totals, "word-totals").union(_answers(texts.mapInArrow(ask_pairs, _ASKED), "pair-counts"))
    for ask, purpose in ((ask_longer, "longer-counts"), (ask_gains, "context-gains")):
        asked = texts.unionByName(known, allowMissingColumns=True).groupBy("chunk").applyInArrow(ask, _ASKED)
        known = known.union(_answers(asked, purpose))
    return texts.unionByName(known, allowMissingColumns=True).groupBy("chunk").applyInArrow(score, _SCORES)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the ``documents`` table, a seventh of it held out."""
    return scored(documents(spark, tables_dir))
