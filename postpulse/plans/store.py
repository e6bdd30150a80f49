"""Queries over the stored post table: scans, cursors, pages and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.payload import encode_post
from postpulse.functions.sentiment import label, with_compound
from postpulse.functions.text import WHITESPACE, body_or_fallback, naive_word_count
from postpulse.functions.timefmt import parse_epoch_seconds
from postpulse.operators.paging import id_page, ids_after
from postpulse.operators.partitioning import spread
from postpulse.plans.common import load_lexicon
from postpulse.sources import tables
from postpulse.sources.post_table import PostTable
from postpulse.sources.tables import POST_COLUMNS, table_path

# Column lengths the original table declared, in characters.
DECLARED_LENGTHS = {"title": 256, "selftext": 2000, "subreddit": 200, "created": 100}


def post_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored post with all five columns, in table order, values untouched."""
    return tables.post_store(spark, tables_dir).select(*POST_COLUMNS)


def post_table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open the post table, creating an empty five-column table only if absent."""
    return PostTable.create(spark, table_path(tables_dir, "post_store")).read()


def post_id_filter(spark: SparkSession, tables_dir: str, after: str | None = None) -> DataFrame:
    """Stored posts with id > ``after`` in binary string order (all for NULL)."""
    return ids_after(tables.post_store(spark, tables_dir), after)


def post_page(spark: SparkSession, tables_dir: str, after: str | None = None, count: int | None = None) -> DataFrame:
    """At most ``count`` stored posts after the cursor, ascending by id.

    A negative or NULL count means all rows; 0 gives none.
    """
    return id_page(tables.post_store(spark, tables_dir), after, count)


def batch_sentiment(spark: SparkSession, tables_dir: str, after: str | None = None, count: int | None = None) -> DataFrame:
    """Label one page of stored posts: (id, _sentiment) of the page's selftext.

    The page is taken first, so only its rows are scored.
    """
    posts = tables.post_store(spark, tables_dir).select("id", "selftext")
    # An unbounded page is every row after the cursor; only a bounded one needs the id order.
    page = spread(ids_after(posts, after)) if count is None or count < 0 else id_page(posts, after, count)
    scored = with_compound(page, "selftext", load_lexicon(spark, tables_dir), key=["id"])
    return scored.select("id", label(F.col("compound")).alias("_sentiment"))


def post_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored post as a UTF-8 JSON payload; NULL fields become JSON null."""
    posts = tables.post_store(spark, tables_dir)
    return posts.select("id", encode_post(F.col("id"), F.col("selftext"), F.col("title"), F.col("created")).alias("value"))


def created_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's created text and the UTC time it names, NULL unless a plain number."""
    posts = tables.post_store(spark, tables_dir)
    return posts.select("id", "created", parse_epoch_seconds(F.col("created")).alias("created_ts"))


def oversize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with a field longer than the original table declared; nothing is cut."""
    posts = tables.post_store(spark, tables_dir)
    over = F.filter(
        F.array(*[F.when(F.char_length(F.col(c)) > n, F.lit(c)) for c, n in DECLARED_LENGTHS.items()]),
        lambda x: x.isNotNull(),
    )
    return (
        posts.select(
            "id",
            F.char_length("title").cast("int").alias("title_len"),
            F.char_length("selftext").cast("int").alias("selftext_len"),
            over.alias("over"),
        )
        .where(F.size("over") > 0)
    )


def repost_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies stored under two or more ids, with those ids in binary order.

    Blank bodies (NULL, empty or only white space) are left out.
    """
    posts = tables.post_store(spark, tables_dir).select("id", "selftext")
    has_text = F.regexp_replace(F.col("selftext"), WHITESPACE, "") != F.lit("")
    return (
        posts.where(F.col("selftext").isNotNull() & has_text)
        .groupBy("selftext")
        .agg(F.count("id").alias("n_posts"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("n_posts") >= 2)
    )


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream's naive word count of each stored body (NULL counts as one space)."""
    posts = tables.post_store(spark, tables_dir)
    return posts.select("id", naive_word_count(body_or_fallback(F.col("selftext"))).alias("_wc"))


# Expected-result SQL (DuckDB, tables as views under their names) for the queries
# whose result plain SQL states exactly; tests compare the queries with them.

POST_TABLE_SCAN_SQL = "SELECT id, title, selftext, subreddit, created FROM post_store"

WORD_COUNT_SQL = """
SELECT id, CAST(len(string_split(coalesce(selftext, ' '), ' ')) AS INTEGER) AS _wc
FROM post_store
"""

CREATED_PARSE_SQL = r"""
SELECT id, created,
  CASE WHEN regexp_full_match(created, '-?[0-9]+(\.[0-9]+)?') THEN make_timestamp(
    (CASE WHEN starts_with(created, '-') THEN -1 ELSE 1 END) * (
      CAST(regexp_extract(created, '^-?([0-9]+)', 1) AS BIGINT) * 1000000
      + CAST(rpad(left(regexp_extract(created, '\.([0-9]+)$', 1), 6), 6, '0') AS BIGINT)))
  END AS created_ts
FROM post_store
"""

OVERSIZE_POSTS_SQL = """
SELECT id, CAST(length(title) AS INTEGER) AS title_len, CAST(length(selftext) AS INTEGER) AS selftext_len,
  list_filter([CASE WHEN length(title) > 256 THEN 'title' END,
               CASE WHEN length(selftext) > 2000 THEN 'selftext' END,
               CASE WHEN length(subreddit) > 200 THEN 'subreddit' END,
               CASE WHEN length(created) > 100 THEN 'created' END], lambda x: x IS NOT NULL) AS over
FROM post_store
WHERE length(title) > 256 OR length(selftext) > 2000 OR length(subreddit) > 200 OR length(created) > 100
"""

REPOST_BODIES_SQL = r"""
SELECT selftext, count(*) AS n_posts, list_sort(list(id)) AS ids
FROM post_store
WHERE selftext IS NOT NULL
  AND regexp_matches(selftext, '[^\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')
GROUP BY selftext
HAVING count(*) >= 2
"""


def near_duplicate_bodies(
    spark: SparkSession, tables_dir: str, threshold: float = 0.7, work: str | None = None
) -> DataFrame:
    """Stored posts whose bodies are nearly, but not exactly, the same.

    Exact copies of a body are first collapsed to one text (a SHA-256 key,
    grouped with a partial aggregate); distinct texts are then clustered by
    MinHash LSH with verified edges (see
    :mod:`postpulse.operators.near_duplicates`). One row per post in a
    cluster holding two or more distinct bodies: id, subreddit, cluster_id
    (the cluster's least post id), n_posts and n_bodies of the cluster, and
    similarity, the estimated Jaccard similarity of the post's body to the
    cluster's first body.
    """
    from postpulse.operators import near_duplicates as nd
    from postpulse.sources.storage import fresh_folder

    work = work or fresh_folder(spark, "near_duplicate_bodies")
    has_text = F.regexp_replace(F.col("selftext"), WHITESPACE, "") != F.lit("")
    posts = tables.post_store(spark, tables_dir).where(F.col("selftext").isNotNull() & has_text).select(
        "id", "subreddit", "selftext", F.sha2(F.col("selftext"), 256).alias("body")
    )
    bodies = spread(posts.groupBy("body").agg(F.min("selftext").alias("selftext")))
    sigs_path = f"{work}/signatures"
    nd.signatures(bodies, "body", "selftext").write.parquet(sigs_path)
    sigs = spark.read.parquet(sigs_path)
    comps = nd.connected_components(nd.verified_edges(sigs, "body", threshold), f"{work}/components")
    members = posts.select("id", "subreddit", "body").join(comps.withColumnRenamed("node", "body"), "body")
    clusters = members.groupBy("comp").agg(
        F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("n_posts"), F.count_distinct("body").alias("n_bodies")
    )
    root_sig = sigs.select(F.col("body").alias("comp"), F.col("sig").alias("root_sig"))
    own_sig = sigs.select("body", F.col("sig").alias("own_sig"))
    return (
        members.join(clusters, "comp")
        .join(own_sig, "body")
        .join(root_sig, "comp")
        .select(
            "id", "subreddit", "cluster_id", "n_posts", "n_bodies",
            nd.estimated_similarity(F.col("own_sig"), F.col("root_sig")).alias("similarity"),
        )
    )
