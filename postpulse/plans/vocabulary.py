"""Words of stored posts: what forums suddenly talk about, and what the sentiment lexicon lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.text import lower_tokens
from postpulse.functions.timefmt import parse_epoch_seconds, utc_date
from postpulse.operators.joins import broadcast_if_small
from postpulse.operators.partitioning import spread
from postpulse.operators.ranking import top_k_per_group
from postpulse.plans.common import scored_posts
from postpulse.sources import tables

DAYS_BEFORE = 7


def trending_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each forum's k words per day whose share of all words rose most over that of the seven days before.

    A word's rise is a difference of two fractions whose denominators are the same
    for a forum and day, so words are ranked by whole numbers, exactly.
    """
    posts = spread(tables.post_store(spark, tables_dir).where(F.col("selftext").isNotNull()))
    day = F.unix_date(utc_date(parse_epoch_seconds(F.col("created")))).alias("day")
    words = posts.select("subreddit", day, F.explode(lower_tokens(F.col("selftext"))).alias("token")).where("day is not null")
    counts = words.groupBy("subreddit", "day", "token").agg(F.count("*").alias("n"))
    week = lambda *group: Window.partitionBy(*group).orderBy("day").rangeBetween(-DAYS_BEFORE, -1)
    totals = counts.groupBy("subreddit", "day").agg(F.sum("n").alias("all")).withColumn("all_before", F.sum("all").over(week("subreddit")))
    before = F.coalesce(F.sum("n").over(week("subreddit", "token")), F.lit(0)).alias("n_before")
    both = counts.select("*", before).join(totals.where("all_before > 0"), ["subreddit", "day"])
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    rose = both.withColumn("gain", whole("n") * whole("all_before") - whole("n_before") * whole("all")).where("gain > 0")
    ranked = top_k_per_group(rose, ["subreddit", "day"], [F.desc("gain"), F.col("token")], k, ["token"])
    rise = F.col("n") / F.col("all") - F.col("n_before") / F.col("all_before")
    return ranked.select("subreddit", F.date_from_unix_date("day").alias("day"), F.col("rank").cast("int").alias("rank"), "token", "n", "n_before", rise.alias("rise"))


def lexicon_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that neither the lexicon nor the modifier words hold: occurrences, posts, and these posts' mean compound.

    Posts are scored first; then only ids and scores travel with the words, and a
    post's occurrences of a word are counted where the post is read.
    """
    scored = scored_posts(spark, tables_dir).where(F.col("selftext").isNotNull())
    words = scored.select("id", "compound", F.explode(lower_tokens(F.col("selftext"))).alias("token"))
    per_post = words.groupBy("token", "id").agg(F.count("*").alias("n"), F.first("compound").alias("compound"))
    counts = per_post.groupBy("token").agg(F.sum("n").alias("n"), F.count("*").alias("n_posts"), F.avg("compound").alias("mean_compound"))
    known = tables.sentiment_lexicon(spark, tables_dir).select("token").union(tables.modifier_words(spark, tables_dir).select("token"))
    return counts.join(broadcast_if_small(known), "token", "left_anti")
