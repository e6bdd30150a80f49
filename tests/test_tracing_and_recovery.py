"""Latency, outages, traces, words and recovered posts against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from postpulse.plans import  tracing, vocabulary
from postpulse.sources import tables
from tests import brute_force as B
from tests.test_brute_force_queries import msgs, posts, words

MICRO = dt.timedelta(microseconds=1)


@pytest.fixture(scope="module")
def handled(spark, odd_dir):
    first: dict = {}
    for r in tables.ingest_log(spark, odd_dir).collect():
        key = (r.topic, r.partition, r.offset)
        first[key] = min(first.get(key, r.handled_at), r.handled_at)
    return first


def _key(m):
    return m["topic"], m["partition"], m["offset"]


def test_latency(spark, odd_dir, msgs, handled):
    groups = defaultdict(list)
    for m in msgs:
        at = handled.get(_key(m))
        hour = m["ts"].replace(minute=0, second=0, microsecond=0)
        groups[m["topic"], hour].append(None if at is None else (at - m["ts"]) // MICRO)
    got = {(r.topic, r.hour): tuple(r)[2:] for r in tracing.ingest_latency(spark, odd_dir).collect()}
    assert got.keys() == groups.keys()
    for key, all_delays in groups.items():
        delays = sorted(d for d in all_delays if d is not None)
        n = len(delays)
        least = lambda percent: delays[-(-percent * n // 100) - 1]
        want = (min(delays), pytest.approx(sum(delays) / n), max(delays), least(50), least(95)) if n else (None,) * 5
        assert got[key] == (len(all_delays), n, *want)


def test_outages(spark, odd_dir, msgs, handled):
    by_part = defaultdict(list)
    for m in msgs:
        by_part[m["topic"], m["partition"]].append(m)
    want = set()
    for part, own in by_part.items():
        arrived, spans = dt.datetime.min, []
        for m in sorted(own, key=lambda m: m["offset"]):
            arrived = max(arrived, m["ts"])
            if _key(m) in handled and handled[_key(m)] - arrived >= dt.timedelta(minutes=10):
                spans.append((arrived, handled[_key(m)]))
        periods: list[list] = []
        for start, end in sorted(spans):
            if periods and start <= periods[-1][1]:
                periods[-1][1:] = [max(periods[-1][1], end), periods[-1][2] + 1]
            else:
                periods.append([start, end, 1])
        want |= {(*part, *p) for p in periods}
    assert want and {tuple(r) for r in tracing.ingest_outages(spark, odd_dir).collect()} == want


def test_trace(spark, odd_dir, msgs, posts):
    listed, sent = defaultdict(list), defaultdict(list)
    for r in tables.listing_snapshots(spark, odd_dir).collect():
        listed[r.id].append((r.snapshot_id, r.fetched_at))
    for m in msgs:
        if m["status"] == "ok":
            sent[m["id"]].append(m["ts"])
    stored = {p.id for p in posts}
    want = {
        i: (len({s for s, _ in listed[i]}), min((t for _, t in listed[i]), default=None), len(sent[i]), min(sent[i], default=None), i in stored)
        for i in {*listed, *sent, *stored}
    }
    assert {r.id: tuple(r)[1:] for r in tracing.post_trace(spark, odd_dir).collect()} == want


def test_trending_words(spark, small_dir):
    days = defaultdict(Counter)
    for p in tables.post_store(spark, small_dir).collect():
        if p.selftext is not None and p.created and p.created.replace(".", "", 1).isdigit():
            day = dt.datetime.fromtimestamp(float(p.created), dt.UTC).date()
            days[p.subreddit, day].update(t.lower() for t in B.tokens(p.selftext))
    want = set()
    for (forum, day), counts in days.items():
        before = sum((days.get((forum, day - dt.timedelta(d)), Counter()) for d in range(1, 8)), Counter())
        if not before.total():
            continue
        rises = {t: Fraction(n, counts.total()) - Fraction(before[t], before.total()) for t, n in counts.items()}
        best = sorted((t for t in rises if rises[t] > 0), key=lambda t: (-rises[t], t.encode()))[:10]
        want |= {(forum, day, rank, t, counts[t], before[t], round(float(rises[t]), 12)) for rank, t in enumerate(best, 1)}
    got = {(*tuple(r)[:6], round(r.rise, 12)) for r in vocabulary.trending_words(spark, small_dir).collect()}
    assert want and got == want


def test_lexicon_candidates(spark, odd_dir, posts, words):
    lexicon, roles = words
    n, compounds = Counter(), defaultdict(list)
    for p in posts:
        if p.selftext is not None:
            tokens = [t.lower() for t in B.tokens(p.selftext)]
            n.update(tokens)
            score = B.compound(p.selftext, lexicon, roles)
            for t in set(tokens):
                compounds[t].append(score)
    got = {r.token: r for r in vocabulary.lexicon_candidates(spark, odd_dir).collect()}
    assert got.keys() == {t for t in n if t not in lexicon and t not in roles}
    for t, r in got.items():
        assert (r.n, r.n_posts) == (n[t], len(compounds[t]))
        assert r.mean_compound == pytest.approx(sum(compounds[t]) / len(compounds[t]), abs=1e-4)
