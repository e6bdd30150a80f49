"""Modified Kneser-Ney model of the bytes of running text, counted by Spark.

Each byte is predicted from the six before it (see ``byte_model``).

Every n-gram counts, however seldom. The whole model is a table; tasks hold only
its most frequent n-grams, and the others are joined to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.byte_model import BLANK, GramScores, text_grams
from postpulse.llm.staging import staged
from postpulse.llm.tokens import forget
from postpulse.llm.words import slices, utf8

ORDER = 7
_COUNTED_BYTES = 1 << 22
_SENT_ROWS = 1 << 17


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget()
    texts = (b" ".join(text.lower().split()) for batch in slices(batches) for text in utf8(batch, "text"))
    for _, grams, _ in text_grams(texts, ORDER, _COUNTED_BYTES):
        distinct, n = np.unique(grams, return_counts=True)
        del grams
        # short batches, since each is copied on its way to Spark
        yield from slices([pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(n)], ["gram", "n"])], _SENT_ROWS)


def _discounts(n: dict[int, int]) -> tuple[float, float, float]:
    """Chen and Goodman's discounts for counts 1, 2 and 3 or more from the counts of counts."""
    n1, n2, n3, n4 = (n.get(k, 0) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return 0.5, 0.75, 1.0
    y = n1 / (n1 + 2 * n2)
    found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return tuple(min(max(d, 0.1), k - 0.1) for k, d in enumerate(found, 1))


def train(docs: DataFrame) -> DataFrame:
    """Every seven-byte n-gram of ``text`` once: gram, how often it occurs (n), and log10_p,
    the log10 probability of its last byte after the other six.

    Null and empty texts add nothing.
    """
    counts = docs.select("text").mapInArrow(_count_grams, "gram long, n long")
    tables = [_by_context(counts)]
    for order in range(ORDER - 1, 0, -1):
        # how many different bytes precede it; where the text starts, how often it occurs
        kept = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))
        starts = F.shiftright(kept, 8 * max(order - 2, 0)) == (BLANK << 8 | BLANK)
        tables.append(_by_context(tables[-1].select(kept.alias("gram"), F.when(starts, F.col("n")).otherwise(F.lit(1)).alias("n"))))
    chances = None
    for order in range(1, ORDER + 1):
        table = tables.pop()
        own, left = _discounted(table)
        if chances is None:
            chances = table.withColumn("p", own + left / 256)
            continue
        suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))
        shorter = chances.select(F.col("gram").alias("suffix"), F.col("p").alias("shorter_p"))
        chances = table.withColumn("suffix", suffix).join(shorter, "suffix").withColumn("p", own + left * F.col("shorter_p"))
    return staged(chances.select("gram", "n", F.log10("p").alias("log10_p")), "ngram-chances")


def _by_context(counts: DataFrame) -> DataFrame:
    """Add up n per n-gram, and per context: all n (total), and how many n-grams have n = 1 and 2, and more."""
    summed = counts.groupBy("gram").agg(F.sum("n").alias("n"))
    context = Window.partitionBy(F.shiftright("gram", 8))  # at most 256 n-grams
    of_context = {"total": F.sum("n"), "ones": F.count_if(F.col("n") == 1), "twos": F.count_if(F.col("n") == 2), "more": F.count_if(F.col("n") > 2)}
    return staged(summed.select("gram", "n", *[c.over(context).alias(k) for k, c in of_context.items()]), "ngram-counts")


def _discounted(table: DataFrame) -> tuple[Column, Column]:
    """An n-gram's own discounted probability, and what its context leaves to the lower order."""
    sizes = table.groupBy(F.least("n", F.lit(5)).alias("n")).agg(F.count("*").alias("grams"))
    one, two, more = _discounts({r["n"]: r["grams"] for r in sizes.collect()})
    discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
    freed = one * F.col("ones") + two * F.col("twos") + more * F.col("more")
    return (F.col("n") - discount) / F.col("total"), freed / F.col("total")


def most_frequent(chances: DataFrame, held: int) -> tuple[GramScores, DataFrame]:
    """At most ``held`` n-grams of a trained table, the most frequent ones, for looking up in tasks; and the others."""
    step = F.floor(8 * F.log2("n"))
    steps = sorted(chances.groupBy(step.alias("step")).agg(F.count("*").alias("grams")).collect(), reverse=True)
    fit = [r["step"] for r, size in zip(steps, accumulate(r["grams"] for r in steps), strict=True) if size <= held]
    frequent = step >= fit[-1] if fit else F.lit(False)
    found = chances.where(frequent).select("gram", "log10_p").toArrow()
    grams, log10_p = found["gram"].to_numpy(), found["log10_p"].to_numpy()
    order = np.argsort(grams)
    return GramScores(grams[order], log10_p[order], ORDER), chances.where(~frequent)
