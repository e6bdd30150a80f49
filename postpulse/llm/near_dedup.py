"""Near-duplicate documents: MinHash candidates, exact confirmation, components.

1. Documents with equal shingle sets collapse to one representative, so a text
   copied a million times costs one row from here on.
2. Representatives that agree in a band of their MinHash signatures share a
   bucket. Each is compared with one member of the bucket only, its hub: the one
   that shares most buckets with others, usually the text the rest were copied
   from.
3. Members that differ from the hub by more than the threshold may still be
   linked to each other or to a closer member. A link needs a certain number of
   shared differences from the hub (``_least_shared``), so such pairs are found
   by joining the rarest differences of each (prefix filtering) instead of by
   comparing all members.
4. Signatures rule out most pairs, full shingle sets decide the rest.

No pair that shares a bucket is lost, and no step lists all pairs of a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.components import smallest_reachable
from postpulse.llm.shingles import MinHash, Shingling
from postpulse.llm.staging import documents, in_one_column, staged


@dataclass(frozen=True)
class NearDuplicates:
    """Links documents whose shingle sets have at least ``percent`` % of their union in common.

    With the default bands, a pair at 80 % shares no bucket once in 330,000
    times, a pair at 85 % once in 140 million.
    """

    shingle_words: int = 5
    percent: int = 80
    minhash: MinHash = MinHash()

    def grouped(self, docs: DataFrame) -> DataFrame:
        """(doc_id, n_shingles, component_id, kept) of every row of ``docs``.

        ``component_id`` is the smallest doc_id reachable over links, and
        ``kept`` marks that document. Null and empty texts, and texts without
        words, have no shingles and are linked with nothing. Rows that repeat a
        doc_id repeat its verdict.
        """
        shingling = Shingling(self.shingle_words)
        signed = staged(self.minhash.signed(docs, shingling), "signatures")
        sets = (
            signed.where("n_shingles > 0")
            .groupBy("set_key")
            .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
        )
        sets = staged(sets, "distinct-sets")
        component = smallest_reachable(self._links(docs, sets, shingling))
        owner = sets.select("set_key", "id").join(component, F.col("id") == F.col("node"), "left")
        owner = owner.select("set_key", F.coalesce("component", "id").alias("component"))
        return (
            signed.select("doc_id", "n_shingles", "set_key")
            .join(owner, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        )

    def _links(self, docs: DataFrame, sets: DataFrame, shingling: Shingling) -> DataFrame:
        member = sets.select("id", F.explode("bands").alias("bucket"))
        shared = member.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
        member = staged(member.join(shared, "bucket"), "buckets")
        central = member.groupBy("id").agg(F.sum("members").alias("weight"))
        hub = (
            member.join(central, "id")
            .groupBy("bucket")
            .agg(F.max(F.struct("weight", (-F.col("id")).alias("minus_id"))).alias("best"))
            .select("bucket", (-F.col("best.minus_id")).alias("hub"))
        )
        tested = staged(member.join(hub, "bucket").where("id <> hub").select("id", "hub").distinct(), "hub-pairs")

        wanted = staged(central.select(F.col("id").alias("doc_id")), "candidates")
        full = shingling.sets(docs.join(wanted, "doc_id", "left_semi")).groupBy("doc_id").agg(F.first("shingles").alias("shingles"))
        full = staged(full.join(sets.select(F.col("id").alias("doc_id"), "signature"), "doc_id"), "candidate-sets")

        against_hub = staged(
            self._with_sets(tested, full)
            .withColumn("gone", F.array_except("b_set", "a_set"))
            .withColumn("new", F.array_except("a_set", "b_set"))
            .select("id", "hub", F.size("b_set").alias("hub_size"), "gone", "new"),
            "hub-differences",
        )
        common = F.col("hub_size") - F.size("gone")
        linked = 100 * common >= self.percent * (F.col("hub_size") + F.size("new"))
        near = against_hub.where(linked).select("id", "hub")
        return near.union(self._links_beside_hubs(against_hub.withColumn("linked", linked), full))

    def _with_sets(self, pairs: DataFrame, full: DataFrame) -> DataFrame:
        """Add both shingle sets and signatures to pairs given by their first two columns."""
        a, b = pairs.columns[:2]
        one = full.select(F.col("doc_id").alias(a), F.col("shingles").alias("a_set"), F.col("signature").alias("a_signature"))
        two = full.select(F.col("doc_id").alias(b), F.col("shingles").alias("b_set"), F.col("signature").alias("b_signature"))
        return pairs.join(one, a).join(two, b)

    def _least_shared(self, cost: Column) -> Column:
        """How many differences from the hub two linked texts must share at least.

        Let x lack r of the hub's m shingles and have a others, and let S be the
        differences that x and y share. With p = percent, they are linked if
        (100 + p) S >= cost(x) + cost(y) - (100 - p) m, where cost = 100 r + p a.
        If y isn't linked to the hub, cost(y) > (100 - p) m; and cost(x) > 0, as
        no two sets are equal. So S exceeds each text's own part of the right side.
        """
        return F.floor(cost / (100 + self.percent)) + 1

    def _links_beside_hubs(self, against_hub: DataFrame, full: DataFrame) -> DataFrame:
        t = self.percent / 100
        cost = 100 * F.size("gone") + self.percent * F.size("new")
        far = ~F.col("linked")
        least = self._least_shared(F.when(far, cost - (100 - self.percent) * F.col("hub_size")).otherwise(cost))
        entries = (
            against_hub.withColumn("differences", F.size("gone") + F.size("new"))
            .select(
                "hub",
                "hub_size",
                "id",
                far.alias("far"),
                cost.alias("cost"),
                "differences",
                (F.col("differences") - least + 1).alias("prefix"),
                F.explode(F.concat("new", "gone")).alias("difference"),
            )
            .where("prefix > 0")
        )
        rarest_first = Window.partitionBy("hub", "id").orderBy("holders", "difference")
        entries = (
            entries.withColumn("holders", F.count("*").over(Window.partitionBy("hub", "difference")))
            .withColumn("rank", F.row_number().over(rarest_first))
            .where("rank <= prefix and holders > 1")
            .withColumn("after", F.col("differences") - F.col("rank") + 1)
        )
        entries = staged(entries.select("hub", "difference", "hub_size", "id", "far", "cost", "after"), "differences")
        x, y = entries.where("far").alias("x"), entries.alias("y")
        needed = (F.col("x.cost") + F.col("y.cost") - (100 - self.percent) * F.col("x.hub_size")) / (100 + self.percent)
        pairs = x.join(
            y,
            (F.col("x.hub") == F.col("y.hub"))
            & (F.col("x.difference") == F.col("y.difference"))
            & (F.col("x.id") != F.col("y.id"))
            & ((F.col("x.id") < F.col("y.id")) | ~F.col("y.far"))
            # the rarest shared difference must leave room for as many as the pair needs
            & (F.least("x.after", "y.after") >= needed),
        ).select(F.col("x.id").alias("x"), F.col("y.id").alias("y"))
        pairs = staged(pairs.distinct(), "pairs-beside-hubs")
        agreed = F.size(F.filter(F.zip_with("a_signature", "b_signature", lambda p, q: p == q), lambda same: same))
        size = self.minhash.bands * self.minhash.rows
        slack = 5 * (t * (1 - t) / size) ** 0.5
        common = F.size(F.array_intersect("a_set", "b_set"))
        return (
            self._with_sets(pairs, full)
            .where(agreed >= (t - slack) * size)
            .where(100 * common >= self.percent * (F.size("a_set") + F.size("b_set") - common))
            .select("x", "y")
        )


def keep_one_of_each(docs: DataFrame, method: NearDuplicates = NearDuplicates()) -> DataFrame:
    """The documents without near copies of an earlier one, with their columns as they were."""
    dropped = method.grouped(docs).where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return in_one_column(docs).join(dropped, F.col("row.doc_id") == F.col("dropped_id"), "left_anti").select("row.*")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: three-word shingles, 85 % in common."""
    return NearDuplicates(shingle_words=3, percent=85).grouped(documents(spark, tables_dir))
