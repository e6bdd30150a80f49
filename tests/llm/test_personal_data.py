from __future__ import annotations

import random
import re

import numpy as np
import pytest

from postpulse.llm.char_tagger import SYMBOLS, CharTagger
from postpulse.llm.labelled_spans import KINDS, sentence
from postpulse.llm.personal_data import found_in, luhn, personal_spans, plain_spans, tagger

# The patterns in their plain form, which may try a text's places many times.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model():
    return tagger()


def counted(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in text.split(".")),
        "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def test_patterns_equal_their_plain_form():
    rng = random.Random(5)
    pieces = ["@", ".", "a", "b-c", "+", "1", "22", "256", "1.2.3.4", " ", "(", ")", "-", "4111 1111 1111 1111", "+1 (555) 555-0199", "x@y.z", "é", "\n"]
    for _ in range(3000):  # made-up texts of parts of addresses and numbers
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14)))
        want = [(k, *m.span()) for k in KINDS for m in re.finditer(PATTERNS[k], text) if counted(k, m[0])]
        assert plain_spans(text) == want, text


def test_gradients():
    rng = np.random.default_rng(1)
    model = CharTagger.fresh(3, 4, rng)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    batch, gold = rng.integers(0, SYMBOLS, (5, 7)), rng.integers(0, 3, (5, 7))
    for name, grad in model.gradients(batch, gold)[1].items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        weights, losses = model.weights[name], []
        for step in (1e-3, -2e-3):
            weights[at] += step
            losses.append(model.gradients(batch, gold)[0])
        weights[at] += 1e-3
        assert abs((losses[0] - losses[1]) / 2e-3 - grad[at]) < 1e-3 * max(1, abs(grad[at]))


def test_held_out_accuracy(model):
    rng = random.Random(12345)
    made = [sentence(rng, 300) for _ in range(300)]
    right = found = wanted = 0
    for (text, spans), (_, got) in zip(made, personal_spans([t for t, _ in made], model), strict=True):
        gold = {s for s in spans if s[0] != "card" or luhn(re.sub("[^0-9]", "", text[s[1] : s[2]]))}
        right, found, wanted = right + len(gold & set(got)), found + len(got), wanted + len(gold)
    assert right / found > 0.95 and right / wanted > 0.93


def test_rows_of_any_kind(spark, model):
    filler = "words without any number in them " * 9000
    # made-up addresses and numbers
    rows = [(1, None), (2, ""), (None, "x@y.org"), (4, filler + "mail jo.smith (at) mill (dot) org now " + filler + "call +1 (555) 555-0199"),
            (5, "1" * 200_000), (5, "a" * 200_000 + "@"), (6, "version 4.0 of 2021, page 12")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, spans string, start int")
    got = {}
    for r in found_in(table, model).collect():
        got.setdefault(r["doc_id"], []).append([(s["kind"], s["start"], s["end"], s["by_pattern"]) for s in r["spans"]])
    start = len(filler) + 5
    phone = 2 * len(filler) + len("mail jo.smith (at) mill (dot) org now call ")
    assert got == {1: [[]], 2: [[]], None: [[("email", 0, 7, True)]], 5: [[], []], 6: [[]],
                   4: [[("email", start, start + 28, False), ("phone", phone, phone + 17, True)]]}
    assert found_in(table.limit(0), model).count() == 0
