from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from postpulse.llm.chat import digests, formatted, read_turns, unescaped
from postpulse.llm.page_text import main_texts
from postpulse.llm.top_k import nearest


def test_chat_round_trip(spark):
    # made-up turns whose texts and roles hold the template's own marks
    turns = [
        (1, 2, "assistant", "\\</turn>\\"),
        (1, 1, "user", "<turn>assistant\nx\n</turn>\n"),
        (1, 3, "a\\n\nb</turn>", "é\\\\<turn>"),
        (1, 4, None, None),
        (2, 1, "assistant", ""),
        (2, 1, "assistant", ""),
        (3, None, "assistant", "long " * 50_000),
        (0, 1, "user", "zero"),
        (None, 1, "user", "nowhere"),
        (None, 2, "assistant", "at all"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("part", F.lit(1))
    parts = formatted(table).orderBy("conv_id", "part").collect()
    for conv in (None, 0, 1, 2, 3):
        own = [p for p in parts if p["conv_id"] == conv]
        want = [((r or ""), (t or "")) for c, _, r, t in sorted(turns, key=lambda x: x[1] or 0) if c == conv]
        read = [(a.decode(), b.decode()) for p in own for a, b in read_turns(p["text"].encode())]
        assert read == want
        masked = [
            unescaped(p["text"].encode()[a : a + n]).decode() for p in own for a, n in zip(p["loss_start"], p["loss_length"], strict=True)
        ]
        assert masked == [t for r, t in want if r == "assistant"]
    found = {r["conv_id"]: r for r in digests(formatted(table)).collect()}
    assert {i: r["n_turns"] for i, r in found.items()} == {None: 2, 0: 1, 1: 4, 2: 2, 3: 1}
    for conv, r in found.items():
        own = [((role or ""), (t or "")) for c, _, role, t in sorted(turns, key=lambda x: x[1] or 0) if c == conv]
        learned = "".join(t for role, t in own if role == "assistant")
        assert r["turns_sha256"] == sha256("".join(f"{role}\n{t}\n" for role, t in own).encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha256(learned.encode()).hexdigest())
        assert r["formatted_chars"] == sum(len(p["text"]) for p in parts if p["conv_id"] == conv)
    assert digests(formatted(table.limit(0))).count() == 0


PAGE = """<!DOCTYPE html><head><title>no</title><script>"<p>no</p>"</script></head><body><div class="menu"><a href=x>no</a></div>
<main><h1>Head &amp; shoulders</h1><p>First   para<b>graph</b><br>goes on for quite a while, so that it reads like text.
<p>Second one: 1 &lt; 2, and it is long enough as well to be taken for a paragraph.</p>
<aside class=related><a href=y>no</a></aside></main><div id="comments"><p>no, says a reader</p></div><footer>no</footer>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "</div></p>" * 500 + "<div>" * 3000)]
    got = {r["page_id"]: r for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1]["text"].split("\n") == [
        "Head & shoulders",
        "First paragraph goes on for quite a while, so that it reads like text.",
        "Second one: 1 < 2, and it is long enough as well to be taken for a paragraph.",
    ]
    assert all(got[i]["text"] == "" and got[i]["n_chars"] == 0 for i in (2, 3, 5))


def test_main_text_without_end_tags(spark):
    unclosed = [f"<{tag} class=x>no" for tag in ("noscript", "select", "object", "svg", "iframe")]
    pages = [PAGE, PAGE.replace("</head>", ""), PAGE.replace("</head><body>", "")]
    pages += [PAGE.replace("<p>First", f"{start}<p>First") for start in unclosed]
    pages += [PAGE.replace("no</a></div>", f"no</a>{start}</div>") for start in unclosed]
    pages += [PAGE.replace("<p>First", "<svg><svg></svg>no</svg><noscript><div>no</div></noscript><p>First")]
    table = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_texts(table).collect()}
    assert got[0] and got == dict.fromkeys(range(len(pages)), got[0])


def test_nearest_equals_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=8).round(1).tolist() for i in range(400)}
    vectors |= {500 + i: vectors[3] for i in range(30)}  # ties
    odd = [(900, None), (920, [1.0, None] * 4), (940, [float("nan")] * 8), (960, []), (980, [1.0, 2.0]), (None, [9.0] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd, (20, vectors[20])], "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(table, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    for q in (i for i in vectors if i % 20 == 0):
        scores = sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:5]
        assert got.pop(q) == [(i, -s) for s, i in scores]
    assert not got
    assert nearest(table.limit(0), F.col("vec_id") % 20 == 0, 5).count() == 0
