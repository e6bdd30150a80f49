"""The scorer: worked cases, thresholds, bounds, and a brute-force comparison."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.sentiment import Lexicon, label, with_compound
from postpulse.functions.text import lower_tokens
from postpulse.plans import sentiment
from postpulse.sources import tables
from tests import brute_force as B

# A small lexicon of our own, not a published one; "okay" lands exactly on 0.05.
LEXICON = {"good": 2.0, "great": 3.0, "best": 3.0, "okay": 0.194, "bad": -2.5, "awful": -3.0,
           "stupid": -2.5, "idiot": -2.0, "worthless": -2.0}
ROLES = {"very": "booster", "slightly": "dampener", "not": "negator", "never": "negator"}

CASES = [
    ("", 0.0, "bad", "neutral"),
    ("the plan is here", 0.0, "bad", "neutral"),
    ("the plan is good", 0.4588, "good", "good"),
    ("the plan is bad", -0.5423, "bad", "bad"),
    ("the plan is okay", 0.05, "neutral", "neutral"),
    ("the plan is not good", -0.357, "bad", "bad"),
    ("the plan is very good", 0.5095, "good", "good"),
    ("the plan is slightly bad", -0.4951, "bad", "bad"),
    ("the plan is GOOD", 0.5766, "good", "good"),
    ("the plan is good!!", 0.555, "good", "good"),
    ("is it good??", 0.5204, "good", "good"),
    ("good plan but awful result", -0.6705, "bad", "bad"),
    ("the least good plan", -0.357, "bad", "bad"),
    ("never so good", 0.6124, "good", "good"),
    (None, 0.0, "bad", "neutral"),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    lex = spark.createDataFrame(list(LEXICON.items()), "token string, valence double")
    mods = spark.createDataFrame(list(ROLES.items()), "token string, role string")
    return Lexicon.from_frames(lex, mods)


def test_worked_cases(spark, lexicon):
    df = spark.createDataFrame([(i, t) for i, (t, *_r) in enumerate(CASES)], "i int, t string")
    out = with_compound(df, "t", lexicon).select(
        "i", "compound", label(F.col("compound")).alias("l1"), label(F.col("compound"), 0.05, -0.05).alias("l2")
    )
    got = {r.i: (r.compound, r.l1, r.l2) for r in out.collect()}
    for i, (_t, c, l1, l2) in enumerate(CASES):
        assert got[i] == (c, l1, l2), CASES[i]


def test_tokens_strip_edges_but_keep_emoticons(spark):
    df = spark.createDataFrame([("Hi, (there)!! :) <3 a x. yes...no GOOD　ok",)], "t string")
    got = df.select(lower_tokens(F.col("t")).alias("k")).first().k
    assert got == ["hi,", "there", ":)", "<3", "x.", "yes...no", "good", "ok"]


words = st.sampled_from(list(LEXICON) + list(ROLES) + ["the", "plan", "but", "least", "at", "so", "this",
                                                        "GOOD", "Bad", "NOT", "VERY", "!", "?", "x", "!!"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(words, max_size=12).map(" ".join), min_size=1, max_size=8))
def test_random_texts_match_brute_force(spark, lexicon, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.compound for r in with_compound(df, "t", lexicon).collect()}
    for i, t in enumerate(texts):
        want = B.compound(t, LEXICON, ROLES)
        assert abs(got[i] - want) < 1e-12, t
        assert -1.0 <= got[i] <= 1.0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_stored_posts_match_brute_force(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    lex = {r.token: r.valence for r in tables.sentiment_lexicon(spark, tables_dir).collect()}
    roles = {r.token: r.role for r in tables.modifier_words(spark, tables_dir).collect()}
    posts = {r.id: r.selftext for r in tables.post_store(spark, tables_dir).collect()}
    for r in sentiment.sentiment_label(spark, tables_dir).collect():
        want = B.compound(posts[r.id], lex, roles)
        assert r.compound == want, r.id
        assert r._sentiment == B.label(want)


def test_label_counts_add_up(spark, odd_dir):
    for r in sentiment.label_counts_by_subreddit(spark, odd_dir).collect():
        assert r.n_good + r.n_bad + r.n_neutral == r.n_posts


def test_score_histogram_counts_add_up(spark, odd_dir):
    per_forum = {r.subreddit: r.n_posts for r in sentiment.label_counts_by_subreddit(spark, odd_dir).collect()}
    hist = sentiment.score_histogram(spark, odd_dir).collect()
    sums: dict[str, int] = {}
    for r in hist:
        assert -1.0 <= r.bucket_lo <= 0.9
        sums[r.subreddit] = sums.get(r.subreddit, 0) + r.n_posts
    assert sums == per_forum


def test_top_posts_are_the_extremes(spark, odd_dir):
    scored = sentiment.sentiment_score(spark, odd_dir).join(
        tables.post_store(spark, odd_dir).select("id", "subreddit"), "id"
    ).collect()
    by_forum: dict[str, list] = {}
    for r in scored:
        by_forum.setdefault(r.subreddit, []).append((r.compound, r.id))
    got = {}
    for r in sentiment.top_posts_by_score(spark, odd_dir, k=3).collect():
        got.setdefault((r.subreddit, r.side), []).append((r.rank, r.id))
    for forum, rows in by_forum.items():
        top = [i for _c, i in sorted(rows, key=lambda x: (-x[0], x[1]))[:3]]
        bottom = [i for _c, i in sorted(rows, key=lambda x: (x[0], x[1]))[:3]]
        assert [i for _r, i in sorted(got[(forum, "top")])] == top
        assert [i for _r, i in sorted(got[(forum, "bottom")])] == bottom


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_word_tables_plan_equals_embedded_plan(spark, data_root, scale):
    from postpulse.functions.sentiment import WordTables
    from postpulse.plans.common import load_lexicon

    tables_dir = f"{data_root}/{scale}"
    assert isinstance(load_lexicon(spark, tables_dir, max_words=10), WordTables)
    posts = tables.post_store(spark, tables_dir)
    small = load_lexicon(spark, tables_dir, max_words=10)
    big = load_lexicon(spark, tables_dir)
    a = {r.id: r.compound for r in with_compound(posts, "selftext", small, key=["id"]).collect()}
    b = {r.id: r.compound for r in with_compound(posts, "selftext", big, key=["id"]).collect()}
    assert a == b


def test_word_tables_without_a_key_score_each_text_alike(spark, small_dir):
    from postpulse.plans.common import load_lexicon

    posts = tables.post_store(spark, small_dir).select("id", "selftext")
    posts = posts.union(posts.limit(5)).union(spark.createDataFrame([("none", None)], posts.schema))
    embedded = with_compound(posts, "selftext", load_lexicon(spark, small_dir)).collect()
    joined = with_compound(posts, "selftext", load_lexicon(spark, small_dir, max_words=10)).collect()
    assert sorted(joined, key=repr) == sorted(embedded, key=repr)
