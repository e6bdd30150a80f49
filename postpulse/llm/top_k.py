"""Exact top-k search by inner product with vector-approximation files.

Vectors are cut into blocks. In a block, every component is also kept as one of
256 equal cells between the component's least and largest value. For a query,
the cells alone bound each vector's score from above. Vectors are then read
exactly in the order of these bounds, until k scores are at least as high as
every bound that is left.

Queries come in blocks too, and each block of vectors meets each block of
queries in one row, so neither side has to fit one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.staging import staged

BLOCK_ROWS = 4096
QUERY_ROWS = 512
SCALE = 64
_CELLS = 256
_HITS = "query_id long, vec_id long, score long"
_EXACT = 2.0**53


def best_in_block(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query row: its number, and positions and scores of its k best vectors, ties to smaller ids."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = np.where(high > low, (high - low) / (_CELLS - 1), 1.0)
    cells = np.rint((vectors - low) / width).astype(np.uint8)
    middles = cells * width + low
    # half a cell either way, and what rounding can add
    slack = np.abs(queries) @ (width * 0.5000001) + 1e-9 * (np.abs(queries) @ np.maximum(np.abs(low), np.abs(high)))
    bounds = queries @ middles.T + slack[:, None]
    for row, (query, bound) in enumerate(zip(queries, bounds, strict=True)):
        bound[ids == own[row]] = -np.inf
        step = min(4 * k, len(ids))
        while True:
            read = np.argpartition(-bound, step - 1)[:step]
            read = read[bound[read] > -np.inf]
            scores = vectors[read] @ query
            order = np.lexsort((ids[read], -scores))[:k]
            if step == len(ids) or (len(order) == k and scores[order[-1]] > np.partition(-bound, step)[step] * -1):
                yield row, read[order], scores[order]
                break
            step = min(4 * step, len(ids))


def _search(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            side = {c: batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("ids", "query_ids", "vectors", "queries")}
            vectors = side["vectors"].reshape(len(side["ids"]), -1)
            queries = side["queries"].reshape(len(side["query_ids"]), -1)
            if np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * max(1, vectors.shape[1]) >= _EXACT:
                raise OverflowError("components are too large for exact scores")
            found = [
                (np.full(len(at), side["query_ids"][q]), side["ids"][at], scores.astype(np.int64))
                for q, at, scores in best_in_block(queries, vectors, side["ids"], side["query_ids"], k)
            ]
            columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def _blocks(vectors: DataFrame, rows: int, names: tuple[str, str, str]) -> DataFrame:
    """Vectors of one length in blocks of about ``rows``: (size, block, ids, flat components)."""
    count = vectors.count()
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-count // rows))))
    return (
        vectors.groupBy("size", block.alias(names[0]))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        .select("size", names[0], F.col("rows.vec_id").alias(names[1]), F.flatten("rows.vector").alias(names[2]))
    )


def nearest(embeddings: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products, ties to smaller vec_id.

    Components count as floor(64 x). A query meets every vector of its own
    length except itself. Vectors that are null or empty, or hold a null or
    non-finite component, and rows without a vec_id take no part; rows that repeat
    a vec_id are one vector.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = (
        embeddings.where(F.col("vec_id").isNotNull() & x.isNotNull() & (F.size(x) > 0) & F.coalesce(finite, F.lit(False)))
        .select(
            F.col("vec_id").cast("long"),
            F.size(x).alias("size"),
            F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("double")).alias("vector"),
        )
        .dropDuplicates(["vec_id"])
    )
    vectors = staged(vectors, "vectors")
    blocks = staged(_blocks(vectors, BLOCK_ROWS, ("block", "ids", "vectors")), "vector-blocks")
    queries = _blocks(vectors.where(is_query), QUERY_ROWS, ("query_block", "query_ids", "queries"))
    places = blocks.select("size", "block")
    met = queries.join(places, "size").join(blocks, ["size", "block"])
    hits = met.select("ids", "vectors", "query_ids", "queries").mapInArrow(lambda b: _search(b, k), _HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector in the ``embeddings`` table."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(embeddings, F.col("vec_id") % 20 == 0, 20)
