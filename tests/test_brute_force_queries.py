"""Message, ingest and statistics queries against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from postpulse.plans import messages, sentiment, store
from postpulse.sources import tables
from tests import brute_force as B


@pytest.fixture(scope="module")
def msgs(spark, odd_dir):
    """Distinct messages of the odd tables, parsed in Python, in arrival order."""
    seen = {}
    for r in tables.topic_messages(spark, odd_dir).collect():
        seen[(r.topic, r.partition, r.offset)] = r
    out = []
    for key, r in seen.items():
        status, pid, title, body, created = B.post_parse(r.value)
        out.append(dict(topic=r.topic, partition=r.partition, offset=r.offset, ts=r.timestamp, key=r.key,
                        value=r.value, status=status, id=pid, title=title, selftext=body, created=created))
    out.sort(key=lambda m: (m["ts"], m["topic"], m["partition"], m["offset"]))
    return out


@pytest.fixture(scope="module")
def posts(spark, odd_dir):
    return tables.post_store(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def words(spark, odd_dir):
    lex = {r.token: r.valence for r in tables.sentiment_lexicon(spark, odd_dir).collect()}
    roles = {r.token: r.role for r in tables.modifier_words(spark, odd_dir).collect()}
    return lex, roles


def _ok(msgs):
    return [m for m in msgs if m["status"] == "ok"]


def test_outcomes(spark, odd_dir, msgs, posts):
    stored_ids = {p.id for p in posts}
    seen, want = set(), {}
    for m in msgs:
        if m["status"] != "ok":
            want[(m["topic"], m["partition"], m["offset"])] = m["status"]
        elif m["id"] in stored_ids or m["id"] in seen:
            want[(m["topic"], m["partition"], m["offset"])] = "duplicate_id"
        else:
            seen.add(m["id"])
            want[(m["topic"], m["partition"], m["offset"])] = "stored"
    got = {(r.topic, r.partition, r.offset): r.outcome for r in messages.ingest_outcomes(spark, odd_dir).collect()}
    assert got == want
    counts = Counter((k[0], v) for k, v in want.items())
    assert {(r.topic, r.outcome): r.n_messages for r in messages.ingest_outcome_counts(spark, odd_dir).collect()} == counts


def test_duplicate_ids(spark, odd_dir, msgs):
    by_id = defaultdict(list)
    for m in _ok(msgs):
        by_id[m["id"]].append(m)
    want = {}
    for pid, ms in by_id.items():
        if len(ms) >= 2:
            bodies = {m["selftext"] for m in ms}
            want[pid] = (len(ms), len({m["topic"] for m in ms}), len(bodies), ms[0]["topic"],
                         min(m["ts"] for m in ms), max(m["ts"] for m in ms))
    got = {r.id: (r.n_messages, r.n_topics, r.n_bodies, r.first_topic, r.first_at, r.last_at)
           for r in messages.duplicate_ids(spark, odd_dir).collect()}
    assert got == want


def test_edited_and_crossposted(spark, odd_dir, msgs):
    by_id = defaultdict(list)
    for m in _ok(msgs):
        if m["selftext"] is not None:
            by_id[m["id"]].append(m)
    want = {pid: (len({m["selftext"] for m in ms}), ms[0]["selftext"], ms[-1]["selftext"], len(ms))
            for pid, ms in by_id.items() if len({m["selftext"] for m in ms}) >= 2}
    got = {r.id: (r.n_versions, r.first_selftext, r.last_selftext, r.n_messages)
           for r in messages.edited_posts(spark, odd_dir).collect()}
    assert got == want
    topics = defaultdict(list)
    for m in _ok(msgs):
        topics[m["id"]].append(m["topic"])
    want = {pid: (sorted(set(ts)), len(ts)) for pid, ts in topics.items() if len(set(ts)) >= 2}
    got = {r.id: (r.topics, r.n_messages) for r in messages.crosspost_ids(spark, odd_dir).collect()}
    assert got == want


def test_keys_and_hours(spark, odd_dir, msgs):
    want = sorted((m["topic"], m["partition"], m["offset"], B.decode(m["key"]), m["id"]) for m in _ok(msgs)
                  if m["key"] is not None and B.decode(m["key"]) != m["id"])
    got = sorted(tuple(r) for r in messages.key_id_mismatch(spark, odd_dir).collect())
    assert got == want
    hours = defaultdict(lambda: [0, 0, 0])
    for m in msgs:
        h = hours[(m["topic"], m["ts"].replace(minute=0, second=0, microsecond=0))]
        h[0] += 1
        h[1] += len(m["value"]) if m["value"] is not None else 0
        h[2] += m["status"] == "ok"
    got = {(r.topic, r.hour): [r.n_messages, r.n_bytes, r.n_ok] for r in messages.hourly_message_volume(spark, odd_dir).collect()}
    assert got == dict(hours)


def test_distinct_ids_estimate_within_error(spark, odd_dir, msgs):
    exact = defaultdict(set)
    count = Counter()
    for m in _ok(msgs):
        exact[m["topic"]].add(m["id"])
        count[m["topic"]] += 1
    for r in messages.distinct_ids_approx(spark, odd_dir).collect():
        assert r.n_messages == count[r.topic]
        assert abs(r.n_ids_est - len(exact[r.topic])) <= 0.05 * len(exact[r.topic])


def test_latest_versions(spark, odd_dir, msgs, posts, words):
    versions = defaultdict(list)
    for p in posts:
        versions[p.id].append((p.title, p.selftext, p.subreddit, p.created))
    for m in _ok(msgs):
        versions[m["id"]].append((m["title"], m["selftext"], m["topic"], m["created"]))
    want = {pid: (*vs[-1], len(vs)) for pid, vs in versions.items()}
    got = {r.id: (r.title, r.selftext, r.subreddit, r.created, r.n_versions)
           for r in messages.post_latest_rows(spark, odd_dir).collect()}
    assert got == want
    lex, roles = words
    changes = {}
    for pid, vs in versions.items():
        if len(vs) >= 2:
            a, b = B.compound(vs[0][1], lex, roles), B.compound(vs[-1][1], lex, roles)
            if B.label(a) != B.label(b):
                changes[pid] = (B.label(a), B.label(b), a, b)
    got = {r.id: (r.first_label, r.last_label, r.first_compound, r.last_compound)
           for r in messages.edit_label_changes(spark, odd_dir).collect()}
    assert got == changes


def test_token_statistics(spark, odd_dir, posts, words):
    lex, _roles = words
    per_forum = defaultdict(Counter)
    hits = Counter()
    for p in posts:
        if p.selftext is None:
            continue
        for t in B.tokens(p.selftext):
            per_forum[p.subreddit][t.lower()] += 1
            if t.lower() in lex:
                hits[t.lower()] += 1
    got = defaultdict(list)
    for r in sentiment.top_tokens_by_subreddit(spark, odd_dir, k=5).collect():
        got[r.subreddit].append((r.rank, r.token, r.n))
    for forum, c in per_forum.items():
        want = sorted(c.items(), key=lambda x: (-x[1], x[0].encode()))[:5]
        assert [(t, n) for _r, t, n in sorted(got[forum])] == want
    rates = {r.subreddit: (r.n_tokens, r.n_hits) for r in sentiment.lexicon_hit_rate(spark, odd_dir).collect()}
    for forum, c in per_forum.items():
        assert rates[forum] == (sum(c.values()), sum(n for t, n in c.items() if t in lex))
    top = [(r.rank, r.token, r.n) for r in sentiment.top_sentiment_words(spark, odd_dir, k=10).collect()]
    want = sorted(hits.items(), key=lambda x: (-x[1], x[0].encode()))[:10]
    assert [(t, n) for _r, t, n in sorted(top)] == want


def test_daily_and_rolling(spark, odd_dir, posts, words):
    lex, roles = words
    day_of = {}
    for p in posts:
        c = p.created
        import re

        if c is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", c):
            whole, _, frac = c.lstrip("-").partition(".")
            micros = int(whole) * 1_000_000 + int((frac[:6]).ljust(6, "0"))
            micros = -micros if c.startswith("-") else micros
            day_of[p.id] = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).date()
    daily = defaultdict(list)
    for p in posts:
        if p.id in day_of:
            daily[(p.subreddit, day_of[p.id])].append(B.compound(p.selftext, lex, roles))
    got = {(r.subreddit, r.day): (r.n_posts, r.n_good, r.n_bad, r.n_neutral, r.mean_compound)
           for r in sentiment.daily_sentiment_by_subreddit(spark, odd_dir).collect()}
    assert set(got) == set(daily)
    for k, cs in daily.items():
        labels = Counter(B.label(c) for c in cs)
        n, g, b, ne, mean = got[k]
        assert (n, g, b, ne) == (len(cs), labels["good"], labels["bad"], labels["neutral"])
        assert mean == pytest.approx(sum(cs) / len(cs), abs=1e-12)
    for r in sentiment.sentiment_rolling_7d(spark, odd_dir).collect():
        window = [c for (f, d), cs in daily.items() if f == r.subreddit and 0 <= (r.day - d).days <= 6 for c in cs]
        assert r.n_posts_7d == len(window)
        assert r.mean_compound_7d == pytest.approx(sum(window) / len(window), abs=1e-12)


def test_quantiles_within_error(spark, odd_dir, posts):
    wcs = defaultdict(list)
    for p in posts:
        wcs[p.subreddit].append(B.word_count(p.selftext))
    for r in sentiment.word_count_quantiles_approx(spark, odd_dir).collect():
        vals = wcs[r.subreddit]
        n = len(vals)
        assert r.n_posts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_batch_sentiment_page(spark, odd_dir, posts, words):
    lex, roles = words
    ids = sorted(p.id for p in posts)
    after = ids[10]
    page = [r.id for r in store.post_page(spark, odd_dir, after, 7).collect()]
    assert page == [i for i in ids if i > after][:7]
    body = {p.id: p.selftext for p in posts}
    got = {r.id: r._sentiment for r in store.batch_sentiment(spark, odd_dir, after, 7).collect()}
    assert got == {i: B.label(B.compound(body[i], lex, roles)) for i in page}


def test_mood_shift(spark, odd_dir, posts, words):
    lex, roles = words
    got = {(r.subreddit, r.day): r for r in sentiment.daily_sentiment_by_subreddit(spark, odd_dir).collect()}
    daily = {k: (r.n_posts, r.mean_compound * r.n_posts) for k, r in got.items()}
    want = {}
    for (forum, day), (n, s) in daily.items():
        prev = [(pn, ps) for (f, d), (pn, ps) in daily.items() if f == forum and 1 <= (day - d).days <= 7]
        if prev:
            pn = sum(x for x, _ in prev)
            shift = s / n - sum(y for _, y in prev) / pn
            if abs(shift) >= 0.2:
                want[(forum, day)] = (n, pn, shift)
    rows = sentiment.subreddit_mood_shift(spark, odd_dir).collect()
    assert {(r.subreddit, r.day) for r in rows} == set(want)
    for r in rows:
        n, pn, shift = want[(r.subreddit, r.day)]
        assert (r.n_posts, r.n_prev_7d) == (n, pn)
        assert r.shift == pytest.approx(shift, abs=1e-9)


def test_partition_skew(spark, odd_dir, msgs):
    per = defaultdict(Counter)
    for m in msgs:
        per[m["topic"]][m["partition"]] += 1
    got = {r.topic: (r.n_messages, r.n_partitions, r.largest_partition, r.largest_share)
           for r in messages.topic_partition_skew(spark, odd_dir).collect()}
    for topic, c in per.items():
        total = sum(c.values())
        part, n = min(c.items(), key=lambda x: (-x[1], x[0]))
        assert got[topic] == (total, len(c), part, pytest.approx(n / total))


def test_latest_version_merge_matches_and_is_idempotent(spark, odd_dir, scratch):
    from postpulse.plans import jobs
    from postpulse.plans.common import ok_messages

    table = jobs.LatestTable(spark, f"{scratch}/latest")
    table.seed(tables.post_store(spark, odd_dir))
    merged = sorted(tuple(r) for r in jobs.post_latest_version(spark, odd_dir, table.path).collect())
    want = sorted(tuple(r)[:6] for r in messages.post_latest_rows(spark, odd_dir).select(
        "id", "title", "selftext", "subreddit", "created", "n_versions").collect())
    assert merged == want
    again = table.merge(ok_messages(spark, odd_dir)).select("id", "title", "selftext", "subreddit", "created", "n_versions")
    assert sorted(tuple(r) for r in again.collect()) == merged


def test_rebuild_from_nothing(spark, odd_dir, scratch, msgs):
    from postpulse.streaming import jobs as stream_jobs

    want = {}
    for m in msgs:
        if m["status"] == "ok" and m["id"] not in want:
            want[m["id"]] = (m["title"], m["selftext"], m["topic"], m["created"])
    got = {r.id: (r.title, r.selftext, r.subreddit, r.created)
           for r in stream_jobs.post_table_rebuild(spark, odd_dir, work=scratch).collect()}
    assert got == want
    rejects = spark.read.parquet(f"{scratch}/state/rejects").where("reason IS NOT NULL").count()
    assert rejects + len(want) == len(msgs)


def test_topic_publish_round_trip(spark, odd_dir, scratch, posts):
    import json

    from postpulse.plans import jobs

    complete = {p.id: p for p in posts if None not in (p.id, p.title, p.selftext, p.created)}
    sent = jobs.topic_publish(spark, odd_dir, store=scratch).collect()
    assert sorted(r.id for r in sent) == sorted(complete)
    for r in sent:
        p = complete[r.id]
        assert r.topic == p.subreddit
        assert json.loads(bytes(r.value).decode("utf-8")) == {
            "id": p.id, "selftext": p.selftext, "title": p.title, "created": p.created}


def test_payload_decode(spark, odd_dir, msgs):
    want = {}
    for m in msgs:
        raw = m["value"]
        if raw is None:
            want[(m["topic"], m["partition"], m["offset"])] = (None, None)
            continue
        try:
            bytes(raw).decode("utf-8")
            ok = True
        except UnicodeDecodeError:
            ok = False
        want[(m["topic"], m["partition"], m["offset"])] = (bytes(raw).decode("utf-8", "replace"), ok)
    got = {(r.topic, r.partition, r.offset): (r.text, r.valid) for r in messages.payload_decode(spark, odd_dir).collect()}
    assert got == want


def test_reject_samples(spark, odd_dir, msgs, posts):
    stored_ids = {p.id for p in posts}
    seen, groups = set(), defaultdict(list)
    for m in msgs:
        if m["status"] != "ok":
            groups[(m["topic"], m["status"])].append(m)
        elif m["id"] in stored_ids or m["id"] in seen:
            groups[(m["topic"], "duplicate_id")].append(m)
        else:
            seen.add(m["id"])
    got = {(r.topic, r.reason): (r.n_rejects, r.first_offset, r.first_value, r.last_offset, r.last_value)
           for r in messages.reject_samples_by_reason(spark, odd_dir).collect()}
    want = {k: (len(v), v[0]["offset"], v[0]["value"], v[-1]["offset"], v[-1]["value"]) for k, v in groups.items()}
    assert got == want


def test_stream_label_messages(spark, odd_dir, scratch, msgs, words):
    from postpulse.streaming import jobs as stream_jobs

    lex, roles = words
    want = {}
    for m in msgs:
        obj = B.strict_object(B.decode(m["value"]))
        pid = B.member_text(obj["id"]) if obj is not None and obj.get("id") is not None else None
        body = B.lenient_selftext(m["value"])
        want[(m["topic"], m["partition"], m["offset"])] = (
            m["ts"], pid, body, B.label(B.compound(body, lex, roles)), B.word_count(body))
    got = {(r.topic, r.partition, r.offset): (r.timestamp, r.id, r.selftext, r._sentiment, r._wc)
           for r in stream_jobs.stream_label_messages(spark, odd_dir, work=scratch).collect()}
    assert got == want


def test_stream_enrich_multiset(spark, odd_dir, scratch, words):
    from postpulse.streaming import jobs as stream_jobs

    lex, roles = words
    want = Counter()
    for r in tables.topic_messages(spark, odd_dir).collect():
        body = B.lenient_selftext(r.value)
        want[(body, B.label(B.compound(body, lex, roles)), B.word_count(body))] += 1
    got = Counter(tuple(r) for r in stream_jobs.stream_enrich(spark, odd_dir, work=scratch).collect())
    assert got == want
