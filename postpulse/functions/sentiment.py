"""Lexicon- and rule-based sentiment: compound polarity and labels.

The scorer follows the rules of Hutto and Gilbert, "VADER: A Parsimonious
Rule-based Model for Sentiment Analysis of Social Media Text" (ICWSM 2014),
restated as Spark array expressions so that it runs inside the JVM, in the
task that reads the row, with no shuffle and no Python worker:

1. tokens as in :func:`postpulse.functions.text.tokens`; the lexicon and the
   modifier words match ``lower(token)``;
2. a token's valence is its lexicon value, else 0; boosters and dampeners
   score 0;
3. when some but not all tokens are upper case, an upper-case word's non-zero
   valence moves ``CAPS_BOOST`` away from 0;
4. each of the three preceding tokens that is not itself a lexicon word acts
   on it, nearest first, weighted 1, 0.95 and 0.9: a booster moves the valence
   ``BOOST`` away from 0 and a dampener ``BOOST`` towards 0 (plus
   ``CAPS_BOOST`` away from 0 when that modifier is upper case); a negator
   multiplies by ``NEGATION``, except "never so"/"never this", which
   multiply by 1.5 when adjacent to the word and by 1.25 one token further;
5. a "least" just before the word negates it, unless "at" or "very" precedes;
6. valences before the first "but" are halved, those after it grow by half;
7. a non-zero sum moves away from 0 by 0.292 per "!" (at most four) and by
   0.18 per "?" for two or three of them, 0.96 for more;
8. compound = s / sqrt(s * s + 15), rounded half-even to 4 decimals.

The lexicon is a table (token, valence) and the modifiers a table (token,
role). Both are small, fixed word lists, so they are checked for size and
then embedded in the plan as a hash-bucketed map literal: a lookup costs one
hash and a scan of a handful of keys, and the same expression works in a
stateless append-mode stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import tokens

# Rule constants of the published scorer.
BOOST = 0.293             # booster / dampener step
CAPS_BOOST = 0.733        # emphasis of an upper-case word
NEGATION = -0.74          # negator scalar
NEVER_SO_NEAR = 1.5       # "never so <word>"
NEVER_SO_FAR = 1.25       # "never so <x> <word>"
DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18
QUESTION_MANY = 0.96
NORMALIZE_ALPHA = 15.0

# Label thresholds; both are +0.05, so only a compound of exactly 0.05 is
# neutral and a compound of 0 is bad. Pass bad_below=-0.05 for a neutral band.
GOOD_ABOVE = 0.05
BAD_BELOW = 0.05

BOOSTER, DAMPENER, NEGATOR = 1, 2, 3
ROLE_CODES = {"booster": BOOSTER, "dampener": DAMPENER, "negator": NEGATOR}

# Word lists larger than this are not embedded in a plan.
MAX_EMBEDDED_WORDS = 50_000
_KEYS_PER_BUCKET = 8
_ENTRY_TYPE = "struct<v:double,r:int>"


class LexiconTooLarge(ValueError):
    """The word lists exceed the size that may be embedded in a plan."""


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(v) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else f"CAST({float(v)!r} AS DOUBLE)"


def _sql_int(v) -> str:
    return "CAST(NULL AS INT)" if v is None else f"CAST({int(v)} AS INT)"


@dataclass(frozen=True)
class Lexicon:
    """The word lists of the scorer, as a literal that lookups hash into.

    ``buckets`` is the number of hash buckets; ``literal`` is a SQL
    ``array<map<string, struct<v double, r int>>>`` whose bucket ``b`` holds
    the words with ``pmod(xxhash64(word), buckets) = b``.
    """

    buckets: int
    literal: str
    n_words: int

    @classmethod
    def from_frames(cls, lexicon: DataFrame, modifiers: DataFrame, max_words: int = MAX_EMBEDDED_WORDS) -> "Lexicon":
        """Build from a (token, valence) and a (token, role) DataFrame.

        The combined size is counted first; lists above ``max_words`` raise
        :class:`LexiconTooLarge` instead of being pulled to the driver.
        """
        words = _word_rows(lexicon, modifiers)
        n = words.count()
        if n > max_words:
            raise LexiconTooLarge(f"{n} words exceed the embedding limit of {max_words}")
        buckets = 1
        while buckets * _KEYS_PER_BUCKET < n:
            buckets *= 2
        rows = words.select(
            "token", "v", "r", F.pmod(F.xxhash64("token"), F.lit(buckets)).alias("b")
        ).collect()
        per_bucket: list[list[str]] = [[] for _ in range(buckets)]
        for row in rows:
            per_bucket[row["b"]].append(
                f"{_sql_string(row['token'])}, named_struct('v', {_sql_double(row['v'])}, 'r', {_sql_int(row['r'])})"
            )
        maps = [
            f"map({', '.join(entries)})" if entries else f"CAST(map() AS map<string,{_ENTRY_TYPE}>)"
            for entries in per_bucket
        ]
        return cls(buckets=buckets, literal=f"array({', '.join(maps)})", n_words=n)

    def lookup(self, lower_token: Column) -> Column:
        """struct(v = valence or NULL, r = role code or NULL), NULL for other words."""
        table = F.expr(self.literal)
        bucket = (F.pmod(F.xxhash64(lower_token), F.lit(self.buckets)) + 1).cast("int")
        return F.try_element_at(F.try_element_at(table, bucket), lower_token)


def _is_upper(t: Column, lw: Column) -> Column:
    # Python's str.isupper(): at least one upper-case character, none lower or title case.
    # Beyond ASCII some capitals have no lower-case partner, so their property decides.
    by_property = t.rlike(r"\p{IsUppercase}") & ~t.rlike(r"[\p{IsLowercase}\p{Lt}]")
    return F.when(F.octet_length(t) == F.char_length(t), (t == F.upper(t)) & (t != lw)).otherwise(by_property)


def _count_char(text: Column, ch: str) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(ch), F.lit("")))


# The rules below are functions of Columns so that both scoring plans share
# them. A token is a struct (lw: lower-cased token, up: upper case?,
# e: struct(v: valence or NULL, r: role code or NULL)).


def _scores_zero(x: Column) -> Column:
    """Tokens outside the lexicon, and boosters and dampeners, add 0."""
    return x["e"]["v"].isNull() | x["e"]["r"].isin(BOOSTER, DAMPENER)


def _start(x: Column, caps: Column) -> Column:
    """A word's valence with its own upper-case emphasis."""
    v0 = x["e"]["v"]
    return v0 + F.when(x["up"] & caps & (v0 != 0), F.signum(v0) * CAPS_BOOST).otherwise(0.0)


def _step(v: Column, p: Column, nxt: Column, d, present: Column, caps: Column) -> Column:
    """Valence after the context token ``p`` at distance ``d`` (``nxt`` follows it)."""
    role = p["e"]["r"]
    boost = (
        F.when(role == BOOSTER, BOOST).otherwise(-BOOST) * F.when(v < 0, -1.0).otherwise(1.0)
        + F.when(p["up"] & caps, F.when(v > 0, CAPS_BOOST).otherwise(-CAPS_BOOST)).otherwise(0.0)
    )
    d = F.lit(d) if isinstance(d, int) else d
    weight = F.when(d == 1, DISTANCE_WEIGHTS[0]).when(d == 2, DISTANCE_WEIGHTS[1]).otherwise(DISTANCE_WEIGHTS[2])
    never_so = (d >= 2) & (p["lw"] == "never") & nxt["lw"].isin("so", "this")
    return (
        F.when(~present | p["e"]["v"].isNotNull(), v)
        .when(role.isin(BOOSTER, DAMPENER), v + boost * weight)
        .when(never_so, v * F.when(d == 2, NEVER_SO_NEAR).otherwise(NEVER_SO_FAR))
        .when(role == NEGATOR, v * NEGATION)
        .otherwise(v)
    )


def _finish(v: Column, i: Column, p1: Column, p2: Column, but: Column) -> Column:
    """"least" negation and the "but" weights; ``i`` is 0-based, ``but`` 1-based (0: none)."""
    least = (i >= 1) & (p1["lw"] == "least") & p1["e"]["v"].isNull() & ((i == 1) | ~p2["lw"].isin("at", "very"))
    v = F.when(least, v * NEGATION).otherwise(v)
    return F.when(but == 0, v).when(i + 1 < but, v * BEFORE_BUT).when(i + 1 > but, v * AFTER_BUT).otherwise(v)


def _compound(total: Column, text: Column) -> Column:
    """Punctuation emphasis, normalisation and rounding of a summed valence."""
    n_excl = _count_char(text, "!")
    n_q = _count_char(text, "?")
    emphasis = F.least(n_excl, F.lit(EXCLAMATION_MAX)) * EXCLAMATION_STEP + F.when(n_q > 3, QUESTION_MANY).when(
        n_q > 1, n_q * QUESTION_STEP
    ).otherwise(0.0)
    adjusted = F.when(total > 0, total + emphasis).when(total < 0, total - emphasis).otherwise(F.lit(0.0))
    norm = adjusted / F.sqrt(adjusted * adjusted + NORMALIZE_ALPHA)
    return F.coalesce(F.bround(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), norm)), 4), F.lit(0.0))


def with_compound(
    df: DataFrame, text: str, lexicon: "Lexicon | WordTables", out: str = "compound", key: list[str] | None = None
) -> DataFrame:
    """Add ``out``: the 4-decimal compound polarity of column ``text`` (NULL scores 0).

    With an embedded :class:`Lexicon` everything happens inside the row, in
    one task, for batch and stream alike. With :class:`WordTables` (word lists
    too large to embed) the tokens are joined to the lists, by the columns
    ``key`` that identify a row; without a key each distinct text is scored
    once and joined back by its digest. That plan shuffles and suits batch
    jobs and ``foreachBatch``.
    """
    if not isinstance(lexicon, WordTables):
        return _with_compound_embedded(df, text, lexicon, out)
    if key is not None:
        return _with_compound_joined(df, text, lexicon, out, key)
    digest = "__pp_digest"
    marked = df.withColumn(digest, F.sha2(F.col(text), 256))
    texts = marked.where(F.col(digest).isNotNull()).select(digest, text).dropDuplicates([digest])
    scores = _with_compound_joined(texts, text, lexicon, out, [digest]).select(digest, out)
    return marked.drop(out).join(scores, digest, "left").withColumn(out, F.coalesce(out, F.lit(0.0))).drop(digest)


def _with_compound_embedded(df: DataFrame, text: str, lexicon: Lexicon, out: str) -> DataFrame:
    # The token array is bound to a column once, so the per-token rules index
    # it instead of re-splitting the text.
    info, cap_diff, but_pos, s = "__pp_info", "__pp_capdiff", "__pp_butpos", "__pp_sum"
    staged = df.withColumn(
        info,
        F.transform(
            tokens(F.col(text)),
            lambda t: F.struct(
                F.lower(t).alias("lw"),
                _is_upper(t, F.lower(t)).alias("up"),
                lexicon.lookup(F.lower(t)).alias("e"),
            ),
        ),
    )
    n_up = F.size(F.filter(F.col(info), lambda x: x["up"]))
    staged = staged.withColumn(cap_diff, (n_up > 0) & (n_up < F.size(F.col(info)))).withColumn(
        but_pos, F.array_position(F.transform(F.col(info), lambda x: x["lw"]), "but")
    )
    I, caps, but = F.col(info), F.col(cap_diff), F.col(but_pos)

    def token_valence(x: Column, i: Column) -> Column:
        def at(d):
            return F.try_element_at(I, i + 1 - d)

        scored = F.aggregate(
            F.array(F.lit(1), F.lit(2), F.lit(3)),
            _start(x, caps),
            lambda v, d: _step(v, at(d), at(d - 1), d, d <= i, caps),
            lambda v: _finish(v, i, at(1), at(2), but),
        )
        return F.when(_scores_zero(x), F.lit(0.0)).otherwise(scored)

    total = F.aggregate(F.transform(I, token_valence), F.lit(0.0), lambda acc, v: acc + v)
    staged = staged.withColumn(s, total)
    return staged.withColumn(out, _compound(F.col(s), F.col(text))).drop(info, cap_diff, but_pos, s)


@dataclass(frozen=True)
class WordTables:
    """Word lists kept as tables, for lists too large to embed in a plan.

    ``words`` has one row per word: token, v (valence or NULL), r (role code
    or NULL).
    """

    words: DataFrame

    @classmethod
    def from_frames(cls, lexicon: DataFrame, modifiers: DataFrame) -> "WordTables":
        return cls(_word_rows(lexicon, modifiers))


def _word_rows(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    return (
        lexicon.select("token", F.col("valence").cast("double").alias("v"))
        .join(
            modifiers.select(
                "token",
                F.when(F.col("role") == "booster", BOOSTER)
                .when(F.col("role") == "dampener", DAMPENER)
                .when(F.col("role") == "negator", NEGATOR)
                .cast("int")
                .alias("r"),
            ),
            "token",
            "full_outer",
        )
        .where(F.col("token").isNotNull())
    )


def _with_compound_joined(df: DataFrame, text: str, tables: WordTables, out: str, key: list[str]) -> DataFrame:
    """Score by joining exploded tokens to the word tables.

    Tokens are exploded with their position; the distinct lower-cased tokens
    (a partial aggregate, so frequent words collapse map-side) are matched to
    the word table, and the matches joined back. Context comes from ``lag``
    over each row's tokens, the rules are applied one step per column, and
    the valences are summed in token order per row.
    """
    toks = df.select(*key, F.posexplode(tokens(F.col(text))).alias("i", "t")).select(
        *key, "i", F.lower("t").alias("lw"), _is_upper(F.col("t"), F.lower("t")).alias("up")
    )
    vocab = toks.select("lw").distinct()
    hits = vocab.join(tables.words.withColumnRenamed("token", "lw"), "lw").select(
        "lw", F.struct("v", "r").alias("e")
    )
    toks = toks.join(hits, "lw", "left").withColumn("x", F.struct("lw", "up", "e"))
    row = Window.partitionBy(*key)
    ordered = row.orderBy("i")
    n_up = F.sum(F.col("up").cast("int")).over(row)
    staged = (
        toks.withColumn("p1", F.lag("x", 1).over(ordered))
        .withColumn("p2", F.lag("x", 2).over(ordered))
        .withColumn("p3", F.lag("x", 3).over(ordered))
        .withColumn("caps", (n_up > 0) & (n_up < F.count(F.lit(1)).over(row)))
        .withColumn("but", F.coalesce(F.min(F.when(F.col("lw") == "but", F.col("i") + 1)).over(row), F.lit(0)))
    )
    caps = F.col("caps")
    staged = staged.withColumn("v", _start(F.col("x"), caps))
    staged = staged.withColumn("v", _step(F.col("v"), F.col("p1"), F.col("x"), 1, F.col("p1").isNotNull(), caps))
    staged = staged.withColumn("v", _step(F.col("v"), F.col("p2"), F.col("p1"), 2, F.col("p2").isNotNull(), caps))
    staged = staged.withColumn("v", _step(F.col("v"), F.col("p3"), F.col("p2"), 3, F.col("p3").isNotNull(), caps))
    staged = staged.withColumn("v", _finish(F.col("v"), F.col("i"), F.col("p1"), F.col("p2"), F.col("but")))
    staged = staged.withColumn("v", F.when(_scores_zero(F.col("x")), F.lit(0.0)).otherwise(F.col("v")))
    sums = staged.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("i", "v"))).alias("vs")).select(
        *key, F.aggregate("vs", F.lit(0.0), lambda acc, e: acc + e["v"]).alias("__pp_sum")
    )
    scored = df.join(sums, key, "left")
    return scored.withColumn(out, _compound(F.coalesce(F.col("__pp_sum"), F.lit(0.0)), F.col(text))).drop("__pp_sum")


def label(compound: Column, good_above: float = GOOD_ABOVE, bad_below: float = BAD_BELOW) -> Column:
    """'good' above ``good_above``, 'bad' below ``bad_below``, else 'neutral'."""
    return F.when(compound > good_above, "good").when(compound < bad_below, "bad").otherwise("neutral")
