"""Hard negatives: rows of another label that score nearly as high as a true match.

Scores are exact integer inner products. Each is computed modulo a few small
primes with float32 matrix products, whose sums stay below 2**24 and so lose
nothing, and put together again by the Chinese remainder theorem.

Anchors and rows are dealt into blocks, and every block of anchors meets every
block of rows in one task. First each anchor's best rows of its own label are its
positives; then, for each positive, the best rows of other labels are taken whose
scores lie in a window below the positive's own.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.staging import staged

#: Rows of a block at most, and cells of a task's score matrix.
BLOCK_ROWS, CELLS = 65_536, 1 << 23
_LARGEST_SCORE = 2**52
_EXACT_FLOAT32 = 2**24


def moduli(largest_component: int, width: int) -> list[int]:
    """Primes, largest first, that are small enough for exact float32 sums and together tell all scores apart."""
    reach = 2 * width * largest_component**2 + 1
    if reach > _LARGEST_SCORE:
        raise OverflowError("components are too large for exact scores")
    half = int((_EXACT_FLOAT32 / max(1, width)) ** 0.5) - 1
    found, product = [], 1
    for n in count(2 * half, -1):
        if product > reach:
            return found
        if n < 2:
            raise OverflowError("vectors are too long for exact scores")
        if all(n % d for d in range(2, int(n**0.5) + 1)):
            found.append(n)
            product *= n


def _residues(vectors: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime/2 and prime/2."""
    return ((vectors + prime // 2) % prime - prime // 2).astype(np.float32)


def exact_products(left: np.ndarray, right: np.ndarray, primes: list[int]) -> np.ndarray:
    """``left @ right.T`` of integer matrices, by remainders."""
    total = np.zeros((len(left), len(right)), np.int64)
    base = 1
    for prime in primes:
        remainder = (_residues(left, prime) @ _residues(right, prime).T).astype(np.int64)
        # the next digit in the mixed base that the primes make
        total += (remainder - total) * pow(base, -1, prime) % prime * base
        base *= prime
    return np.where(total > base // 2, total - base, total)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.int64)


_HITS = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
                   ("vec_id", pa.int64()), ("score", pa.int64())])
_HITS_DDL = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


@dataclass(frozen=True)
class HardNegatives:
    """How many positives an anchor has, how many negatives each of them, and the window in percent of its score."""

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: int = 256

    def mined(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, embedding, label).

        Components count as floor(scale * x). Higher scores come first, ties by
        smaller vec_id. Rows take no part when their vec_id, label or vector is
        null, or a component is null or not finite; rows that repeat a vec_id count
        as one. Shorter vectors count as filled up with zeros. An anchor or
        positive without any match has no rows.
        """
        vectors = self._vectors(embeddings)
        n, largest, width = vectors.agg(F.count("*"), F.max(F.array_max(F.transform("vector", F.abs))), F.max(F.size("vector"))).first()
        primes = moduli(largest or 0, width or 0)
        fill = F.array_repeat(F.lit(0).cast("long"), F.lit(width or 0) - F.size("vector"))
        vectors = staged(vectors.withColumn("vector", F.concat("vector", fill).cast("array<int>")), "whole-vectors")
        anchors = vectors.where(is_anchor)

        best = self._met(anchors.withColumn("positives", F.array().cast(_POSITIVES)), vectors, n, primes, False)
        order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
        chosen = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= self.positives)
        positives = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).cast(_POSITIVES).alias("positives"))
        with_positives = anchors.join(staged(positives, "positives"), F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")

        near = self._met(with_positives, vectors, n, primes, True)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= self.negatives).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )

    def _vectors(self, embeddings: DataFrame) -> DataFrame:
        x = F.col("embedding")
        finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
        whole = F.transform(x, lambda v: F.floor(v.cast("double") * self.scale))
        return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector")).dropDuplicates(["vec_id"])

    def _met(self, anchors: DataFrame, vectors: DataFrame, n: int, primes: list[int], others: bool) -> DataFrame:
        """Each block of anchors against each block of rows, with the best of every such pair."""
        cores = anchors.sparkSession.sparkContext.defaultParallelism
        rows = min(BLOCK_ROWS, max(1024, n // (2 * cores)))
        slices = max(1, -(-n // rows))
        blocks = max(1, -(-anchors.count() // rows))
        dealt = lambda parts, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts)).cast("int")
        every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
        left = anchors.select("*", dealt(blocks, 1).alias("block"), every(slices).alias("slice"))
        right = vectors.select(
            F.col("vec_id").alias("row_id"), F.col("label").alias("row_label"), F.col("vector").alias("row"),
            every(blocks).alias("block"), dealt(slices, 2).alias("slice"),
        )

        def search(a: pa.Table, b: pa.Table) -> pa.Table:
            return self._search(a, b, primes, others)

        return left.groupBy("block", "slice").cogroup(right.groupBy("block", "slice")).applyInArrow(search, _HITS_DDL)

    def _search(self, anchors: pa.Table, rows: pa.Table, primes: list[int], others: bool) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            ids, labels = (rows.column(c).to_numpy() for c in ("row_id", "row_label"))
            own_ids, own_labels, wanted = (anchors.column(c) for c in ("vec_id", "label", "positives"))
            left, right = _matrix(anchors.column("vector")), _matrix(rows.column("row"))
            step = max(1, CELLS // len(right))
            for start in range(0, len(left), step):
                for at, scores in enumerate(exact_products(left[start : start + step], right, primes), start):
                    anchor, label = own_ids[at].as_py(), own_labels[at].as_py()
                    if others:
                        open_ = np.flatnonzero(labels != label)
                        found += self._windowed(anchor, scores[open_], ids[open_], wanted[at].as_py())
                    else:
                        open_ = np.flatnonzero((labels == label) & (ids != anchor))
                        best = open_[_first(scores[open_], ids[open_], self.positives)]
                        found += ((anchor, None, None, i, s) for i, s in zip(ids[best].tolist(), scores[best].tolist(), strict=True))
        columns = zip(*found, strict=True) if found else [[]] * len(_HITS)
        return pa.table([pa.array(c, pa.int64()) for c in columns], schema=_HITS)

    def _windowed(self, anchor: int, scores: np.ndarray, ids: np.ndarray, positives: list[dict]):
        for positive in positives:
            mark = positive["score"]
            inside = np.flatnonzero((100 * scores >= self.least_percent * mark) & (100 * scores <= self.most_percent * mark))
            best = inside[_first(scores[inside], ids[inside], self.negatives)]
            for i, s in zip(ids[best].tolist(), scores[best].tolist(), strict=True):
                yield anchor, positive["vec_id"], mark, i, s


_POSITIVES = "array<struct<vec_id:long,score:long>>"
