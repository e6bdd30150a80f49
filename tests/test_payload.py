"""Payload decoding and parsing: fixed cases plus a brute-force comparison."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postpulse.operators.messages import with_lenient_body, with_post_fields
from postpulse.plans import messages
from postpulse.sources import tables
from postpulse.sources.tables import ENVELOPE
from tests import brute_force as B

# Message values made up for the test: well-formed, odd and broken payloads.
CASES = [
    (b'{"id":"a1","selftext":"a b","title":"t","created":"1.0"}', "a b", 2, "ok"),
    (b'{"id":"a2","selftext":"","title":"t","created":"1.0"}', "", 1, "ok"),
    (b'{"id":"a3","selftext":null,"title":"t","created":"1.0"}', " ", 2, "ok"),
    ('{"id":"a4","selftext":"café","title":"t","created":"1.0","x":1}'.encode(), "café", 1, "ok"),
    (b'{"id":"a5","title":"t","created":"1.0"}', " ", 2, "missing_field"),
    (b'{"id":"a6","SelfText":"a","title":"t","created":"1.0"}', " ", 2, "missing_field"),
    (b'{"selftext":"a","selftext":"b"}', "b", 1, "missing_id"),
    (b"Hello world!", " ", 2, "malformed_json"),
    (b"{'selftext':'a'}", " ", 2, "malformed_json"),
    (b'{"selftext":"a",', " ", 2, "malformed_json"),
    (b'[{"selftext":"a"}]', " ", 2, "malformed_json"),
    (None, " ", 2, "malformed_json"),
    (b"", " ", 2, "malformed_json"),
    (b'{"id":"x","selftext":"a","title":"t","created":"1"} trailing', " ", 2, "malformed_json"),
    (b'{"id":"x","selftext":"a","title":"t","created":"1"}}', " ", 2, "malformed_json"),
    (b'{"id":"x","selftext":"a","title":"t","created":"1"}{"id":"y"}', " ", 2, "malformed_json"),
    (b'{"id":"x","selftext":"a","title":"t","created":"1"},{"id":"y"}', " ", 2, "malformed_json"),
    (b'  {"id":"x","selftext":"a b","title":"t","created":"1"}\r\n', "a b", 2, "ok"),
    (b'{"id":"x","selftext":NaN,"title":"t","created":"1"}', " ", 2, "malformed_json"),
    (b'{"id":"x","selftext":"a\tb","title":"t","created":"1"}', " ", 2, "malformed_json"),
    (b'{"id":7,"selftext":"a","title":"t","created":1772323200.0}', "a", 1, "ok"),
    (b'{"id":null,"selftext":"a","title":"t","created":"1"}', "a", 1, "missing_id"),
    (b'{"id":"x","selftext":"a\xffb","title":"t","created":"1"}', "a�b", 1, "invalid_utf8"),
    (b'\xef\xbb\xbf{"id":"x","selftext":"a","title":"t","created":"1"}', " ", 2, "malformed_json"),
]


@pytest.fixture(scope="module")
def cases_df(spark):
    rows = [(None, v, "t", 0, i, None, 0) for i, (v, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_lenient_body_and_word_count(spark, cases_df):
    from postpulse.functions.text import naive_word_count

    out = with_lenient_body(cases_df).select("offset", "selftext", naive_word_count(F.col("selftext")).alias("wc"))
    got = {r.offset: (r.selftext, r.wc) for r in out.collect()}
    for i, (_v, body, wc, _s) in enumerate(CASES):
        assert got[i] == (body, wc), (i, CASES[i])


def test_strict_status(spark, cases_df):
    got = {r.offset: r.status for r in with_post_fields(cases_df).collect()}
    for i, (_v, _b, _wc, status) in enumerate(CASES):
        assert got[i] == status, (i, CASES[i])


def test_numbers_keep_their_spelling(spark, cases_df):
    row = with_post_fields(cases_df).where(F.col("offset") == 20).first()
    assert (row.id, row.created) == ("7", "1772323200.0")


def test_invalid_utf8_is_replaced_per_maximal_subpart(spark):
    from postpulse.functions.payload import decode, is_valid_utf8

    df = spark.createDataFrame([(b"a\xffb",), (b"\xff\xfe",), (b"\xe2\x82",), (b"",), (None,)], "v binary")
    got = [(r.t, r.ok) for r in df.select(decode(F.col("v")).alias("t"), is_valid_utf8(F.col("v")).alias("ok")).collect()]
    assert got == [("a�b", False), ("��", False), ("�", False), ("", True), (None, None)]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_parse_matches_brute_force(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    raw = {(r.topic, r.partition, r.offset): r.value for r in tables.topic_messages(spark, tables_dir).collect()}
    for r in messages.post_parse(spark, tables_dir).collect():
        want = B.post_parse(raw[(r.topic, r.partition, r.offset)])
        assert (r.status, r.id, r.title, r.selftext, r.created) == want
    for r in messages.selftext_extract(spark, tables_dir).collect():
        assert r.selftext == B.lenient_selftext(raw[(r.topic, r.partition, r.offset)])


def test_encode_round_trips(spark, odd_dir):
    import json

    posts = {r.id: r for r in tables.post_store(spark, odd_dir).collect()}
    from postpulse.plans import store

    for r in store.post_encode(spark, odd_dir).collect():
        obj = json.loads(bytes(r.value).decode("utf-8"))
        p = posts[r.id]
        assert set(obj) == {"id", "selftext", "title", "created"}
        assert (obj["id"], obj["selftext"], obj["title"], obj["created"]) == (p.id, p.selftext, p.title, p.created)


def test_repeated_and_nested_numbers(spark):
    # Made-up payloads: a repeated numeric key, and a nested key of the same name.
    values = [
        b'{"id":"x","selftext":"a","title":"t","created":1,"created":2.50}',
        b'{"id":"x","selftext":"a","title":"t","created":1.50,"meta":{"created":2}}',
        b'{"meta":{"id":5},"id":-0.0,"selftext":"a","title":"t","created":"c"}',
        b'{"id":"x","selftext":{"k":[1,true,null,"s"]},"title":false,"created":"c"}',
    ]
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    got = {r.offset: (r.id, r.selftext, r.title, r.created) for r in with_post_fields(spark.createDataFrame(rows, ENVELOPE)).collect()}
    assert got[0] == ("x", "a", "t", "2.50")
    assert got[1] == ("x", "a", "t", "1.50")
    assert got[2] == ("-0.0", "a", "t", "c")
    assert got[3] == ("x", '{"k":[1,true,null,"s"]}', "false", "c")


def test_numbers_as_written_at_any_depth(spark):
    # Made-up payloads: numbers inside nested values, next to texts that look like numbers, and in places where none may stand.
    escapes = r'\u4e2d\"' * 30_000
    values = [
        '{"id":"x","selftext":{"b":1,"a":2.50},"title":"t","created":"c"}',
        '{"id":"x","selftext":"a 1.50, \\"2.0\\": 3","title":[1.0,-2E+3,{"n":0.10}],"created":1.0,"m":{"created":1.00}}',
        '{1:2,"id":"x","selftext":"a","title":"t","created":"c"}',
        '{"id":01,"selftext":"a","title":"t","created":"c"}',
        '{"id":1.,"selftext":"a","title":"t","created":"c"}',
        '{"id":"x","selftext":"' + escapes + '","title":1e999,"created":123456789012345678901234567890.10}',
    ]
    rows = [(None, v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, ENVELOPE)
    got = {r.offset: (r.status, r.selftext, r.title, r.created) for r in with_post_fields(table).collect()}
    assert got[0] == ("ok", '{"b":1,"a":2.50}', "t", "c")
    assert got[1] == ("ok", 'a 1.50, "2.0": 3', '[1.0,-2E+3,{"n":0.10}]', "1.0")
    assert [got[i][0] for i in (2, 3, 4)] == ["malformed_json"] * 3
    assert got[5] == ("ok", '中"' * 30_000, "1e999", "123456789012345678901234567890.10")
    assert with_lenient_body(table.where("offset = 0")).first().selftext == '{"b":1,"a":2.50}'
