"""Near-duplicate bodies against exact Jaccard similarity on made-up posts."""

from __future__ import annotations

import random

from postpulse.plans import store
from postpulse.sources.tables import POST
from tests import brute_force as B

WORDS = ("river stone lamp quiet orbit garden maple copper violet harbor meadow signal thunder "
         "pepper candle marble window forest rocket silver planet hollow ember").split()


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _shingles(text):
    toks = [t.lower() for t in B.tokens(text)]
    if len(toks) < 3:
        return {" ".join(toks)} if toks else set()
    return {" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)}


def _jaccard(a, b):
    x, y = _shingles(a), _shingles(b)
    return len(x & y) / len(x | y)


def test_clusters_light_edits_not_copies_or_strangers(spark, tmp_path):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        base = _text(rng, 120)
        words = base.split()
        edited = " ".join(words[:60] + ["EDITED"] + words[61:])
        rows += [(f"g{g}a", base), (f"g{g}b", edited), (f"g{g}c", base)]
    rows += [(f"u{i}", _text(rng, 80)) for i in range(20)]
    rows += [("copy1", "the same words here"), ("copy2", "the same words here"), ("blank", "  \n ")]
    # Posts made up for the test.
    df = spark.createDataFrame([(i, "t", body, "forum", "1.0") for i, body in rows], POST)
    folder = str(tmp_path / "tables")
    df.write.parquet(f"{folder}/post_store.parquet")
    got = {r.id: r for r in store.near_duplicate_bodies(spark, folder).collect()}
    for g in range(6):
        members = {f"g{g}a", f"g{g}b", f"g{g}c"}
        assert members <= set(got)
        assert {got[m].cluster_id for m in members} == {f"g{g}a"}
        assert got[f"g{g}a"].n_posts == 3 and got[f"g{g}a"].n_bodies == 2
    assert not any(k.startswith("u") or k.startswith("copy") or k == "blank" for k in got)
    bodies = dict(rows)
    for r in got.values():
        root = bodies[r.cluster_id]
        assert _jaccard(bodies[r.id], root) >= 0.5
