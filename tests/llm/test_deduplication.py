from __future__ import annotations

import random

from postpulse.llm import line_dedup
from postpulse.llm.components import smallest_reachable
from postpulse.llm.line_dedup import repeated_passages, without_repeats
from postpulse.llm.near_dedup import NearDuplicates, keep_one_of_each

from .rows import SCHEMA, frame, sentence, texts


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(found: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    """Every pair compared."""
    sets = {i: shingles(t, width) for i, t in sorted(found.items())}
    owner = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(owner[a], owner[b]), min(owner[a], owner[b])
                owner = {i: new if o == old else o for i, o in owner.items()}
    return owner


def edited_copies(rng: random.Random, count: int, edits: int) -> list[str]:
    base = sentence(rng, 80).split()
    out = []
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randrange(edits)):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice(([], ["new" + str(rng.random())], [words[at], "more"]))
        out.append(" ".join(words))
    return out


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    found = texts()
    for k, (count, edits) in enumerate(((40, 3), (40, 9), (6, 2))):
        found |= {200 + 50 * k + i: t for i, t in enumerate(edited_copies(rng, count, edits))}
    for width, percent in ((3, 85), (5, 80)):
        rows = NearDuplicates(width, percent).grouped(frame(spark, found, repeat=(3, 103))).collect()
        assert {r["doc_id"]: r["component_id"] for r in rows} == components(found, width, percent)
        assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(shingles(t, width)) for i, t in found.items()}
        assert len(rows) == len(found) + 2 and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark, texts())
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(texts()) - {104}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_repeated_passages_go_and_short_lines_stay(spark):
    rng = random.Random(2)
    long, first, second = sentence(rng, 60), sentence(rng, 30), sentence(rng, 30)
    found = texts() | {
        300: f"start é\n{long}\nend",
        301: f"All rights reserved\n{long.upper()} \nother",
        302: f"{first}\n\n{second}\nAll rights reserved",
        303: f"a\n{first}\n\n{second}",
        304: f"{first}\nnothing else",
    }
    docs = frame(spark, found, repeat=(300,))
    spans = {r["doc_id"]: r for r in repeated_passages(docs).collect()}
    assert set(spans) == {301, 303}
    assert found[301][spans[301]["start"] :][: spans[301]["length"]] == long.upper() + " "
    assert found[303][spans[303]["start"] :][: spans[303]["length"]] == f"{first}\n\n{second}"
    assert (spans[301]["first_doc_id"], spans[301]["first_start"]) == (300, 8)
    cut = without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    left = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert left[301] == "All rights reserved\nother"
    assert all(left[i] == t for i, t in found.items() if i not in (301, 303))


def test_passages_inside_lines_equal_a_search_of_all_places(spark):
    rng = random.Random(11)
    passages = [sentence(rng, rng.randint(44, 90)) for _ in range(12)]
    found = {}
    for i in range(120):
        # a word of its own on either side, so that no copy is longer by chance
        parts = [f"{sentence(rng, rng.randint(1, 80))} {i}x", passages[i % 12], f"{i}y {sentence(rng, rng.randint(1, 80))}"]
        found[i] = parts[0] + rng.choice(" \n") + parts[1] + rng.choice(" \n") + parts[2]
    want, seen = set(), {}
    for i, text in found.items():  # the longest run of words that an earlier text holds
        words = text.split()
        runs = {tuple(words[a : a + 50]): a for a in range(len(words) - 49)}
        if shared := sorted(a for run, a in runs.items() if run in seen):
            assert shared == list(range(shared[0], shared[-1] + 1))
            want.add((i, " ".join(words[shared[0] : shared[-1] + 50])))
        seen |= {run: i for run in runs}
    got = [(r["doc_id"], " ".join(found[r["doc_id"]][r["start"] :][: r["length"]].split()), r["n_words"]) for r in repeated_passages(frame(spark, found)).collect()]
    assert want and len(got) == len(want) and {g[:2] for g in got} == want
    assert all(len(text.split()) == n for _, text, n in got)
    left = {r["doc_id"]: r["text"].split() for r in without_repeats(frame(spark, found)).collect()}
    assert all(len(left[i]) == len(found[i].split()) - sum(n for j, _, n in got if j == i) for i in found)


def test_a_passage_goes_whole_whatever_else_shares_its_edges(spark):
    rng = random.Random(13)
    edge, middle, long_words = sentence(rng, 24), sentence(rng, 12), " ".join(f"{'made-up' * 20}{i}" for i in range(20))
    # the first text holds only the edge; the words of the last passage are over a hundred characters long
    found = {
        0: f"{edge} {sentence(rng, 40)}",
        1: f"a {middle} {edge} {middle} {middle[::-1]} {long_words} b",
        2: f"c {middle} {edge} {middle} {middle[::-1]} {long_words} d".replace(" river", "\nriver"),
        3: "lol " * 120,
    }
    left = {r["doc_id"]: r["text"].split() for r in without_repeats(frame(spark, found)).collect()}
    assert left == {0: found[0].split(), 1: found[1].split(), 2: ["c", "d"], 3: ["lol"]}


def test_copies_of_a_whole_text_are_compared_as_one_run(spark, monkeypatch):
    rng, rows = random.Random(14), {}

    def counted(df, purpose, staged=line_dedup.staged):
        out = staged(df, purpose)
        rows[purpose] = out.count()
        return out

    monkeypatch.setattr(line_dedup, "staged", counted)
    text = sentence(rng, 200)
    found = {i: f"\n é {text}\t\n\n" for i in range(5)} | {5: text.upper(), 6: sentence(rng, 200)}
    got = sorted(tuple(r) for r in repeated_passages(frame(spark, found)).collect())
    assert got == [(i, 1, len(text) + 4, 201, 0, 1) for i in range(1, 5)] + [(5, 0, len(text), 200, 0, 4)]
    # without the text that lacks a word, no run of 50 words is needed
    del found[5]
    assert repeated_passages(frame(spark, found)).count() == 4
    assert rows["word-runs"] == len(found)


def test_a_passage_stays_in_other_texts_of_the_same_id(spark):
    rng = random.Random(12)
    long, other = sentence(rng, 60), sentence(rng, 60)
    rows = [(1, f"a\n{long}"), (2, f"b\n{long}"), (2, f"b\n{other}"), (None, f"c\n{long}")]
    left = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in left) == sorted(["a", "b", f"b\n{other}", f"c\n{long}"])


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert NearDuplicates().grouped(none).count() == repeated_passages(none).count() == without_repeats(none).count() == 0
