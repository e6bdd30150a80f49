"""Small made-up documents with odd rows: null, empty, white, repeated and long texts."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns of the documents table, and others with names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, n long, key string, part long, kept boolean, "
SCHEMA += "row_key long, row string, spans string, dropped_id long, kept_id long, mix_id long, mix_times long"
WORDS = "river mill bridge water road night morning rain stone field sheep market letter winter garden window".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def texts(seed: int = 1, count: int = 30) -> dict[int, str | None]:
    rng = random.Random(seed)
    found: dict[int, str | None] = {i: "\n".join(sentence(rng, rng.randrange(5, 60)) for _ in range(3)) for i in range(count)}
    found |= {100: None, 101: "", 102: " \t\n ", 103: "two words", 104: "two words", 105: "Éa ß 你好 <|endoftext|>  x\u00a0y\n\nz"}
    found[106] = sentence(rng, 6000)
    return found


def frame(spark: SparkSession, found: dict[int, str | None], repeat: tuple[int, ...] = ()) -> DataFrame:
    rows = [
        (i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 5}", len(t or ""), 1, 2, "k", 3, True, 4, "r", "s", 5, 6, 7, 8)
        for i, t in [*found.items(), *((i, found[i]) for i in repeat)]
    ]
    return spark.createDataFrame(rows, SCHEMA)
