from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm.hard_negatives import HardNegatives, exact_products, moduli

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score string"


def expected(rows: dict[int, tuple[list[float], int]], method: HardNegatives, every: int) -> set[tuple]:
    whole = {i: np.floor(method.scale * np.array(v, np.float32).astype(float)).astype(int) for i, (v, _) in rows.items()}
    found = set()
    for anchor in (i for i in rows if i % every == 0):
        n = len(whole[anchor])
        best = sorted((-int(np.pad(v, (0, n))[:n] @ whole[anchor]), i) for i, v in whole.items() if i != anchor)
        same = [(-s, i) for s, i in best if rows[i][1] == rows[anchor][1]][: method.positives]
        for mark, positive in same:
            others = [(-s, i) for s, i in best if rows[i][1] != rows[anchor][1]]
            inside = [(s, i) for s, i in others if method.least_percent * mark <= 100 * s <= method.most_percent * mark]
            found |= {(anchor, positive, r, i, mark, s) for r, (s, i) in enumerate(inside[: method.negatives], 1)}
    return found


def test_mined_equals_all_scores(spark):
    rng = np.random.default_rng(3)
    rows = {i: (rng.normal(size=6).round(1).tolist(), int(rng.integers(3))) for i in range(300)}
    rows |= {400 + i: (rows[5][0], i % 3) for i in range(30)}  # ties
    rows[500] = ([1.0, -1.0], 1)  # shorter
    odd = [(600, None, 1), (620, [1.0, None], 1), (640, [float("inf")] * 6, 1), (660, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    table = spark.createDataFrame([(*r, 1, "x") for r in [*((i, *r) for i, r in rows.items()), *odd, (20, *rows[20])]], SCHEMA)
    method = HardNegatives(positives=3, negatives=4)
    got = [tuple(r) for r in method.mined(table, F.col("vec_id") % 20 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, method, 20)
    assert method.mined(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(4)
    for largest, width in ((3, 1), (300, 64), (40_000, 1000), (1_000_000, 70)):
        left, right = (rng.integers(-largest, largest, (n, width), endpoint=True) for n in (5, 7))
        left[0], right[0], right[1] = largest, largest, -largest
        assert (exact_products(left, right, moduli(largest, width)) == left @ right.T).all()
    with pytest.raises(OverflowError):
        moduli(2**30, 10)
