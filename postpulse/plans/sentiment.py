"""Sentiment and word-count analytics over the stored post table.

Every query scores posts with the same expression as the live stream
(:func:`postpulse.functions.sentiment.with_compound`), inside the task that
reads them. Aggregations are partial (map-side) before they shuffle, and
per-forum rankings use :func:`postpulse.operators.ranking.top_k_per_group`,
so a forum holding a large share of all posts does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.sentiment import label
from postpulse.functions.text import lower_tokens
from postpulse.functions.timefmt import parse_epoch_seconds, utc_date
from postpulse.operators.partitioning import spread
from postpulse.operators.ranking import default_spread, top_k, top_k_per_group
from postpulse.plans.common import posts_with_word_count, scored_posts
from postpulse.sources import tables


def _label_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("_sentiment") == "good").alias("n_good"),
        F.count_if(F.col("_sentiment") == "bad").alias("n_bad"),
        F.count_if(F.col("_sentiment") == "neutral").alias("n_neutral"),
        F.avg("compound").alias("mean_compound"),
    )


def sentiment_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound polarity in [-1, 1] of each stored body (NULL scores 0)."""
    return scored_posts(spark, tables_dir).select("id", "compound")


def sentiment_label(
    spark: SparkSession, tables_dir: str, good_above: float = 0.05, bad_below: float = 0.05
) -> DataFrame:
    """Each stored post's compound and label; by default only 0.05 itself is neutral."""
    scored = scored_posts(spark, tables_dir)
    return scored.select("id", "compound", label(F.col("compound"), good_above, bad_below).alias("_sentiment"))


def label_counts_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per forum by label, with the mean compound."""
    return _label_counts(scored_posts(spark, tables_dir), ["subreddit"])


def _dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scored_posts(spark, tables_dir)
    day = utc_date(parse_epoch_seconds(F.col("created")))
    return scored.withColumn("day", day).where(F.col("day").isNotNull())


def daily_sentiment_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per forum and UTC creation day by label, with the mean compound."""
    return _label_counts(_dated(spark, tables_dir), ["subreddit", "day"])


def sentiment_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling post count and mean compound per forum and posting day.

    Posts are first reduced to one row per (forum, day); the rolling window
    then runs over days, so its size is bounded by the calendar.
    """
    daily = _dated(spark, tables_dir).groupBy("subreddit", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("compound").alias("s")
    )
    days = Window.partitionBy("subreddit").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "subreddit",
        "day",
        F.sum("n").over(days).alias("n_posts_7d"),
        (F.sum("s").over(days) / F.sum("n").over(days)).alias("mean_compound_7d"),
    )


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per forum by compound bucket of width 0.1, from -1.0 to 0.9."""
    k = F.round(F.col("compound") * 10000).cast("long")
    bucket = F.least(F.floor(k / 1000), F.lit(9))
    scored = scored_posts(spark, tables_dir).withColumn("bucket_lo", bucket / 10.0)
    return scored.groupBy("subreddit", "bucket_lo").agg(F.count(F.lit(1)).alias("n_posts"))


def top_posts_by_score(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most positive ('top') and k most negative ('bottom') posts per forum.

    Posts are scored once and ranked in both directions over the same
    windows: first within hashed sub-groups of each forum, keeping rows in
    either top k, then across a forum's candidates.
    """
    scored = scored_posts(spark, tables_dir).select("subreddit", "id", "compound")
    if k <= 0:
        return spark.createDataFrame([], "subreddit string, side string, rank int, id string, compound double")
    spread_n = default_spread(scored)
    desc = [F.col("compound").desc(), F.col("id")]
    asc = [F.col("compound").asc(), F.col("id")]
    salted = scored.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(spread_n)))
    sub = Window.partitionBy("subreddit", "salt")
    candidates = (
        salted.withColumn("t", F.row_number().over(sub.orderBy(*desc)))
        .withColumn("b", F.row_number().over(sub.orderBy(*asc)))
        .where((F.col("t") <= k) | (F.col("b") <= k))
    )
    forum = Window.partitionBy("subreddit")
    ranked = candidates.withColumn("t", F.row_number().over(forum.orderBy(*desc))).withColumn(
        "b", F.row_number().over(forum.orderBy(*asc))
    )
    sides = F.array(
        F.struct(F.lit("top").alias("side"), F.col("t").alias("rank")),
        F.struct(F.lit("bottom").alias("side"), F.col("b").alias("rank")),
    )
    entries = ranked.select("subreddit", "id", "compound", F.explode(sides).alias("e"))
    return entries.where(F.col("e.rank") <= k).select(
        "subreddit", F.col("e.side").alias("side"), F.col("e.rank").cast("int").alias("rank"), "id", "compound"
    )


def _body_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = spread(tables.post_store(spark, tables_dir).where(F.col("selftext").isNotNull()))
    return posts.select("subreddit", lower_tokens(F.col("selftext")).alias("tokens"))


def top_tokens_by_subreddit(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Each forum's k most frequent lower-cased body tokens, ties by token."""
    counts = (
        _body_tokens(spark, tables_dir)
        .select("subreddit", F.explode("tokens").alias("token"))
        .groupBy("subreddit", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = top_k_per_group(counts, ["subreddit"], [F.col("n").desc(), F.col("token")], k, ["token"])
    return ranked.select("subreddit", F.col("rank").cast("int").alias("rank"), "token", "n")


def lexicon_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forum: body tokens, how many are lexicon words, and the ratio.

    Occurrences are counted per (forum, token) first, a partial aggregate, and
    only those counts meet the lexicon table.
    """
    toks = _body_tokens(spark, tables_dir)
    sizes = toks.groupBy("subreddit").agg(F.sum(F.size("tokens")).cast("long").alias("n_tokens"))
    counts = toks.select("subreddit", F.explode("tokens").alias("token")).groupBy("subreddit", "token").agg(
        F.count(F.lit(1)).alias("n")
    )
    lexicon = tables.sentiment_lexicon(spark, tables_dir).select("token")
    hits = counts.join(lexicon, "token", "left_semi").groupBy("subreddit").agg(F.sum("n").alias("n_hits"))
    agg = sizes.join(hits, "subreddit", "left").withColumn("n_hits", F.coalesce(F.col("n_hits"), F.lit(0)).cast("long"))
    return agg.select(
        "subreddit", "n_tokens", "n_hits",
        F.when(F.col("n_tokens") > 0, F.col("n_hits") / F.col("n_tokens")).alias("hit_rate"),
    )


def top_sentiment_words(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k lexicon words that occur most in stored bodies, with their valence.

    Tokens are counted first (partial aggregate); the counts are joined to the
    lexicon table and ranked.
    """
    toks = _body_tokens(spark, tables_dir)
    counts = toks.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    valences = tables.sentiment_lexicon(spark, tables_dir)
    hits = counts.join(valences, "token")
    ranked = top_k(hits, [F.col("n").desc(), F.col("token")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "token", "valence", "n")


def word_count_stats_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max, total and mean naive word count of stored posts per forum."""
    wc = posts_with_word_count(spark, tables_dir)
    return wc.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.min("_wc").alias("min_wc"),
        F.max("_wc").alias("max_wc"),
        F.sum("_wc").cast("long").alias("total_wc"),
        (F.sum("_wc") / F.count(F.lit(1))).alias("mean_wc"),
    )


def word_count_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of word counts per forum.

    ``percentile_approx`` keeps a bounded sketch per forum (rank error 1e-4),
    merged across tasks, so no forum's values are gathered in one place.
    """
    wc = posts_with_word_count(spark, tables_dir)
    q = F.percentile_approx("_wc", [0.5, 0.9, 0.99], 10000)
    agg = wc.groupBy("subreddit").agg(F.count(F.lit(1)).alias("n_posts"), q.alias("q"))
    return agg.select(
        "subreddit",
        "n_posts",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# Expected-result SQL (DuckDB) for the word-count summary; tests compare with it.
WORD_COUNT_STATS_BY_SUBREDDIT_SQL = """
WITH w AS (SELECT subreddit, CAST(len(string_split(coalesce(selftext, ' '), ' ')) AS INTEGER) AS wc FROM post_store)
SELECT subreddit, count(*) AS n_posts, min(wc) AS min_wc, max(wc) AS max_wc, CAST(sum(wc) AS BIGINT) AS total_wc,
       sum(wc) / count(*) AS mean_wc
FROM w GROUP BY subreddit
"""


def subreddit_mood_shift(spark: SparkSession, tables_dir: str, threshold: float = 0.2) -> DataFrame:
    """Forum days whose mean compound moved at least ``threshold`` away from the
    forum's mean over the seven days before.

    One row per (forum, posting day) with posts in the previous seven days:
    n_posts and mean_compound of the day, n_prev_7d and prev_mean_7d of days
    day-7 .. day-1, and shift = mean_compound - prev_mean_7d. Posts are
    reduced to one row per (forum, day) before the window runs over days.
    """
    daily = _dated(spark, tables_dir).groupBy("subreddit", "day").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("compound").alias("s")
    )
    before = Window.partitionBy("subreddit").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    prev = daily.select(
        "subreddit", "day", "n_posts", (F.col("s") / F.col("n_posts")).alias("mean_compound"),
        F.sum("n_posts").over(before).alias("n_prev_7d"),
        (F.sum("s").over(before) / F.sum("n_posts").over(before)).alias("prev_mean_7d"),
    )
    shifted = prev.where(F.col("n_prev_7d").isNotNull()).withColumn(
        "shift", F.col("mean_compound") - F.col("prev_mean_7d")
    )
    return shifted.where(F.abs(F.col("shift")) >= threshold)
