"""Property tests over generated text: encoding, word counts, ingest idempotence."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.payload import encode_post
from postpulse.functions.text import naive_word_count
from postpulse.operators.messages import with_post_fields
from postpulse.sources.tables import ENVELOPE

# Any Unicode text except lone surrogates, which UTF-8 cannot carry.
texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=60)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(texts, st.one_of(st.none(), texts), texts, texts), min_size=1, max_size=6))
def test_encode_then_parse_is_identity(spark, posts):
    rows = [(str(i) + pid, body, title, created) for i, (pid, body, title, created) in enumerate(posts)]
    df = spark.createDataFrame(rows, "id string, selftext string, title string, created string")
    enc = df.select("id", encode_post(F.col("id"), F.col("selftext"), F.col("title"), F.col("created")).alias("value"))
    for r in enc.collect():
        assert json.loads(bytes(r.value).decode("utf-8"))["id"] == r.id
    envelopes = enc.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    parsed = {r.id: (r.status, r.selftext, r.title, r.created) for r in with_post_fields(envelopes).collect()}
    for pid, body, title, created in rows:
        assert parsed[pid] == ("ok", body, title, created)


@settings(max_examples=15, deadline=None)
@given(st.lists(texts, min_size=1, max_size=8))
def test_word_count_is_spaces_plus_one(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, t string")
    got = {r.i: r.wc for r in df.select("i", naive_word_count(F.col("t")).alias("wc")).collect()}
    for i, b in enumerate(bodies):
        assert got[i] == b.count(" ") + 1 == len(b.split(" "))
