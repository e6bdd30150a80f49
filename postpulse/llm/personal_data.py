"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns find the usual spellings. A character-level bidirectional LSTM with
CRF transitions, trained on made-up labelled sentences, adds what they miss, such
as ``name (at) host dot org`` or phone numbers without a country code.

The tagger reads overlapping windows. Every span holds a digit, an ``@`` or the word
"at", so windows lie around these. Each window is decoded on its own; then
each character takes the tag of the window in which it stands furthest from an
edge, and spans are read from the tags of the whole text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.char_tagger import BLANK, CharTagger, symbols, trained
from postpulse.llm.labelled_spans import KINDS, sentence
from postpulse.llm.staging import documents
from postpulse.llm.words import slices

Span = tuple[str, int, int]

#: Characters of a window, and of its overlap with the next.
WINDOW, OVERLAP = 96, 48
_WINDOWS_AT_ONCE = 2048
_REACH = 40

_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number's parts are tried from its first digit only: a later start can't match where that fails.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# An address in words needs "dot" as well as "at": "look at this. Then" is none.
_SPELLED_OUT = re.compile(
    r"[\w.%+-]+(?:\s?(?:@|[(\[]at[)\]])\s?\w[\w-]*(?:\s?(?:\.|[(\[]?dot[)\]]?)\s?\w[\w-]*)+|\sat\s\w[\w-]*(?:\sdot\s\w[\w-]*)+)", re.IGNORECASE
)
_SIGN = re.compile(r"[0-9@]|\b[Aa][Tt]\b")


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * d - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_card(text: str) -> bool:
    digits = _only_digits(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (host := _HOST.match(text, at + 1)):
            end = host.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[Span]:
    """What the exact patterns find, leftmost first and without overlap within a kind.

    An IP address has four parts up to 255, a card number 13 to 19 digits with a
    right check digit, a phone number a plus sign and 9 to 15 digits.
    """
    spans = list(_emails(text))
    spans += (("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")))
    spans += (("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0]))
    spans += (("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_only_digits(m[0])) <= 15)
    return spans


def _tags(length: int, spans: list[Span]) -> np.ndarray:
    """0 outside of spans, 1 + 2 k where a span of kind k begins, 2 + 2 k within it."""
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start : start + 1] -= 1
    return tags


def _spans(tags: np.ndarray) -> Iterator[Span]:
    kinds = (tags + 1) // 2
    opens = np.flatnonzero((kinds > 0) & ((tags % 2 == 1) | (np.append(0, kinds[:-1]) != kinds)))
    closed = np.append(np.flatnonzero(kinds == 0), len(tags))
    nexts = np.append(opens, len(tags))[1:]
    for start, following in zip(opens.tolist(), nexts.tolist(), strict=True):
        yield KINDS[kinds[start] - 1], start, min(following, int(closed[np.searchsorted(closed, start)]))


@lru_cache(2)
def tagger(steps: int = 700, rows: int = 64, seed: int = 7) -> CharTagger:
    """A tagger trained on ``steps`` batches of ``rows`` made-up sentences."""
    rng = random.Random(seed)

    def batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _ in range(steps):
            batch, gold = np.full((rows, WINDOW), BLANK), np.zeros((rows, WINDOW), np.int64)
            for row in range(rows):
                text, spans = sentence(rng, WINDOW + 40)
                cut = rng.choice((0, rng.randrange(40)))
                size = rng.choice((WINDOW, WINDOW, rng.randint(10, WINDOW)))
                batch[row, :size] = symbols(text)[cut : cut + size]
                gold[row, :size] = _tags(len(text), spans)[cut : cut + size]
            yield batch, gold

    return trained(batches(), 1 + 2 * len(KINDS), seed=seed)


def _trimmed(text: str, span: Span) -> Span:
    """The span from and to the edges of words; a plus sign or bracket before a number stays."""
    kind, start, end = span
    while end > start and not text[end - 1].isalnum():
        end -= 1
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end < len(text) and text[end].isalnum() and text[end - 1].isalnum():
        end += 1
    while 0 < start < end and text[start].isalnum() and text[start - 1].isalnum():
        start -= 1
    return kind, start, end


def _regions(text: str) -> list[tuple[int, int]]:
    """Parts of the text that lie around a sign of personal data."""
    found: list[list[int]] = []
    for m in _SIGN.finditer(text):
        if found and m.start() - _REACH <= found[-1][1]:
            found[-1][1] = m.end() + _REACH
        else:
            found.append([m.start() - _REACH, m.end() + _REACH])
    return [(max(0, a), min(len(text), b)) for a, b in found]


def tagged_spans(texts: list[str], model: CharTagger) -> list[list[Span]]:
    """What the tagger finds in each text."""
    places = []  # (text, region's start, region's end, window's start)
    for number, text in enumerate(texts):
        for a, b in _regions(text):
            places += ((number, a, b, at) for at in range(a, max(a + 1, b - OVERLAP), WINDOW - OVERLAP))
    found: list[list[Span]] = [[] for _ in texts]
    whole = np.zeros(0, np.int64)
    for begin in range(0, len(places), _WINDOWS_AT_ONCE):
        some = places[begin : begin + _WINDOWS_AT_ONCE]
        batch = np.full((len(some), WINDOW), BLANK)
        for row, (number, _, b, at) in enumerate(some):
            part = symbols(texts[number][at : min(b, at + WINDOW)])
            batch[row, : len(part)] = part
        for (number, a, b, at), tags in zip(some, model.tags(batch), strict=True):
            if at == a:
                whole = np.zeros(b - a, np.int64)
            # the first half of the overlap with the window before is nearer to that window's middle
            skip = OVERLAP // 2 if at > a else 0
            size = min(WINDOW, b - at)
            whole[at - a + skip : at - a + size] = tags[skip:size]
            if at + WINDOW >= b:
                    found[number] += (_trimmed(texts[number], (kind, a + start, a + end)) for kind, start, end in _spans(whole))
    return found


def _plausible(kind: str, text: str) -> bool:
    digits = len(_only_digits(text))
    if kind == "card":
        return _is_card(text)
    if kind == "phone":
        return 7 <= digits <= 15
    if kind == "ip":
        parts = re.findall(r"[0-9]+", text)
        return text.count(":") >= 2 or (len(parts) == 4 and all(len(p) < 4 and int(p) <= 255 for p in parts))
    return bool(_SPELLED_OUT.fullmatch(text))


def personal_spans(texts: list[str], model: CharTagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text what the patterns find, and all spans; of those added none overlaps another."""
    signs = [text if _SIGN.search(text) else "" for text in texts]
    result = []
    for text, tagged in zip(signs, tagged_spans(signs, model), strict=True):
        plain = plain_spans(text)
        taken = bytearray(len(text) if tagged else 0)
        for _, start, end in plain if tagged else ():
            taken[start:end] = b"x" * (end - start)
        added = [s for s in tagged if not any(taken[s[1] : s[2]]) and _plausible(s[0], text[s[1] : s[2]])]
        result.append((plain, sorted(plain + added, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return result


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])
_FOUND = "doc_id long, spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"


def found_in(docs: DataFrame, model: CharTagger | None = None) -> DataFrame:
    """(doc_id, spans) for every row of (doc_id, text): personal data by kind, then place.

    Spans count code points, the end exclusive. Null and empty texts have none.
    Rows that repeat a doc_id, and null ids, are rows of the result too. Other
    columns are left out. ``by_pattern`` tells the exact patterns' spans from the
    tagger's.
    """
    weights = (model or tagger()).weights

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = CharTagger(weights)
        for batch in slices(batches):
            rows = [
                [{"kind": k, "start": a, "end": b, "by_pattern": (k, a, b) in known} for k, a, b in spans]
                for plain, spans in personal_spans([t or "" for t in batch.column("text").to_pylist()], own)
                for known in [set(plain)]
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(_SPAN))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, _FOUND)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans in the ``documents`` table: counts and a digest of those by exact patterns, and all as ``kind:start:end``."""
    found = found_in(documents(spark, tables_dir))
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(by_pattern, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(by_pattern), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
