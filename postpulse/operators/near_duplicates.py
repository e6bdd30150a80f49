"""Near-duplicate texts: MinHash signatures, LSH buckets, verified clusters.

Texts are compared by the Jaccard similarity of their word 3-gram shingles.

1. Each distinct text gets a MinHash signature of ``N_HASHES`` values: its
   shingles are hashed once, exploded in the task that read the text, and the
   minimum of every hash function is a grouped ``min`` (partial, codegen'd).
2. Signatures are cut into ``BANDS`` bands; texts sharing a band bucket are
   candidates. A bucket never emits all of its pairs: every member is linked
   to the bucket's smallest text only, so a bucket of n texts gives n - 1 edges.
3. An edge is kept when the signatures agree on at least ``threshold`` of their
   positions (the estimated Jaccard similarity).
4. Clusters are the connected components of the kept edges, found by
   propagating the smallest text key; every round is written out, which cuts
   the lineage, and rounds stop when no label changes.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import lower_tokens

SHINGLE_WORDS = 3
BANDS = 16
ROWS_PER_BAND = 4
N_HASHES = BANDS * ROWS_PER_BAND
PRIME = (1 << 31) - 1
# Coefficients of the universal hash family h_i(x) = (a_i * x + b_i) mod PRIME,
# drawn once from a fixed seed so that signatures are stable between runs.
_rng = random.Random(20140601)
COEFFICIENTS = [(_rng.randrange(1, PRIME), _rng.randrange(0, PRIME)) for _ in range(N_HASHES)]


def shingle_hashes(toks: Column) -> Column:
    """Distinct 64-bit hashes of the word 3-grams of a token array column.

    Fewer than three words make one shingle; no words make none. ``toks``
    must be a bound column: the lambda indexes it once per shingle.
    """
    n = F.size(toks)
    grams = F.when(n < SHINGLE_WORDS, F.array(F.array_join(toks, " "))).otherwise(
        F.transform(F.sequence(F.lit(0), n - SHINGLE_WORDS), lambda i: F.array_join(F.slice(toks, i + 1, SHINGLE_WORDS), " "))
    )
    return F.when(n == 0, F.array().cast("array<bigint>")).otherwise(
        F.array_distinct(F.transform(grams, lambda g: F.xxhash64(g)))
    )


def signatures(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(key, sig array<bigint>) for every text with at least one shingle."""
    toks = texts.select(key, lower_tokens(F.col(text)).alias("toks"))
    exploded = toks.select(key, F.explode(shingle_hashes(F.col("toks"))).alias("h")).withColumn(
        "h", F.pmod(F.col("h"), F.lit(PRIME))
    )
    mins = [F.min(F.pmod(F.col("h") * F.lit(a) + F.lit(b), F.lit(PRIME))).alias(f"m{i}")
            for i, (a, b) in enumerate(COEFFICIENTS)]
    agg = exploded.groupBy(key).agg(*mins)
    return agg.select(key, F.array(*[F.col(f"m{i}") for i in range(N_HASHES)]).alias("sig"))


def estimated_similarity(sig_a: Column, sig_b: Column) -> Column:
    """Share of equal signature positions: an estimate of Jaccard similarity."""
    same = F.zip_with(sig_a, sig_b, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda acc, v: acc + v) / F.lit(float(N_HASHES))


def candidate_edges(sigs: DataFrame, key: str) -> DataFrame:
    """(src, dst) pairs linking each text to the smallest text of every LSH bucket it is in."""
    bands = F.array(*[
        F.struct(F.lit(j).alias("band"),
                 F.xxhash64(F.lit(j), F.slice("sig", j * ROWS_PER_BAND + 1, ROWS_PER_BAND)).alias("bucket"))
        for j in range(BANDS)
    ])
    members = sigs.select(key, F.explode(bands).alias("b")).select(key, "b.band", "b.bucket")
    roots = members.groupBy("band", "bucket").agg(F.min(key).alias("root"), F.count(F.lit(1)).alias("n"))
    roots = roots.where(F.col("n") >= 2).drop("n")
    return (
        members.join(roots, ["band", "bucket"])
        .where(F.col(key) != F.col("root"))
        .select(F.col(key).alias("src"), F.col("root").alias("dst"))
        .distinct()
    )


def verified_edges(sigs: DataFrame, key: str, threshold: float) -> DataFrame:
    """Candidate edges whose estimated similarity reaches ``threshold``."""
    edges = candidate_edges(sigs, key)
    a = sigs.select(F.col(key).alias("src"), F.col("sig").alias("sa"))
    b = sigs.select(F.col(key).alias("dst"), F.col("sig").alias("sb"))
    scored = edges.join(a, "src").join(b, "dst")
    return scored.where(estimated_similarity(F.col("sa"), F.col("sb")) >= threshold).select("src", "dst")


def connected_components(edges: DataFrame, work: str) -> DataFrame:
    """(node, component) where component is the smallest node connected to it.

    Each round writes the labels to ``<work>/round=<k>`` and reads them back.
    Labels only decrease, so the rounds end; there is no round limit.
    """
    spark = edges.sparkSession
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    path = f"{work}/edges"
    both.write.parquet(path)
    both = spark.read.parquet(path)
    if not both.limit(1).collect():
        return both.select(F.col("src").alias("node"), F.col("dst").alias("comp"))
    labels = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("comp")).withColumnRenamed("src", "node")
    k = 0
    labels.write.parquet(f"{work}/round={k}")
    labels = spark.read.parquet(f"{work}/round={k}")
    while True:
        pulled = both.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(
            F.min("comp").alias("nbr")
        )
        nxt = labels.join(pulled.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.least(F.col("comp"), F.coalesce(F.col("nbr"), F.col("comp"))).alias("comp")
        )
        k += 1
        nxt.write.parquet(f"{work}/round={k}")
        nxt = spark.read.parquet(f"{work}/round={k}")
        changed = nxt.join(labels.withColumnRenamed("comp", "old"), "node").where(F.col("comp") != F.col("old")).count()
        labels = nxt
        if changed == 0:
            return labels
