"""Plain-Python versions of the parsing and scoring rules, row by row.

They are deliberately written without Spark so that tests can compare the
Spark expressions with an independent, obviously-sequential implementation.
"""

from __future__ import annotations

import json
import math
import string

FALLBACK = " "


class _Number(str):
    """A JSON number kept exactly as written."""


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def _compact(v) -> str:
    if isinstance(v, _Number):
        return str(v)
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v.items()) + "}"


def member_text(v):
    if v is None:
        return None
    if isinstance(v, str) and not isinstance(v, _Number):
        return v
    return _compact(v)


def strict_object(text):
    """The parsed dict when text is exactly one strict JSON object, else None."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def decode(raw):
    return None if raw is None else bytes(raw).decode("utf-8", "replace")


def lenient_selftext(raw):
    obj = strict_object(decode(raw))
    if obj is None or obj.get("selftext") is None:
        return FALLBACK
    return member_text(obj["selftext"])


def post_parse(raw):
    """(status, id, title, selftext, created) of a payload."""
    if raw is not None:
        try:
            bytes(raw).decode("utf-8")
        except UnicodeDecodeError:
            return ("invalid_utf8", None, None, None, None)
    obj = strict_object(decode(raw))
    if obj is None:
        return ("malformed_json", None, None, None, None)
    if obj.get("id") is None:
        return ("missing_id", None, None, None, None)
    pid = member_text(obj["id"])
    if not all(k in obj for k in ("title", "selftext", "created")):
        return ("missing_field", pid, None, None, None)
    return ("ok", pid, member_text(obj["title"]), member_text(obj["selftext"]), member_text(obj["created"]))


def word_count(text):
    return len((FALLBACK if text is None else text).split(" "))


def tokens(text):
    out = []
    for piece in text.split():
        if len(piece) <= 1:
            continue
        core = piece.strip(string.punctuation)
        out.append(piece if len(core) < 3 else core)
    return out


def compound(text, lexicon: dict, roles: dict) -> float:
    """The scorer's rules applied token by token (see postpulse.functions.sentiment)."""
    if text is None:
        return 0.0
    toks = tokens(text)
    lw = [t.lower() for t in toks]
    up = [t.isupper() for t in toks]
    n_up = sum(up)
    cap_diff = 0 < n_up < len(toks)
    but = lw.index("but") if "but" in lw else None
    total = 0.0
    for i, w in enumerate(lw):
        if w not in lexicon or roles.get(w) in ("booster", "dampener"):
            total += 0.0
            continue
        v = lexicon[w]
        if up[i] and cap_diff and v != 0:
            v = v + (0.733 if v > 0 else -0.733)
        for d, weight in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i < d:
                break
            p = lw[i - d]
            if p in lexicon:
                continue
            role = roles.get(p)
            if role in ("booster", "dampener"):
                s = 0.293 if role == "booster" else -0.293
                s = s * (-1.0 if v < 0 else 1.0)
                s = s + ((0.733 if v > 0 else -0.733) if (up[i - d] and cap_diff) else 0.0)
                v = v + s * weight
            elif d >= 2 and p == "never" and lw[i - d + 1] in ("so", "this"):
                v = v * (1.5 if d == 2 else 1.25)
            elif role == "negator":
                v = v * -0.74
        if i >= 1 and lw[i - 1] == "least" and lw[i - 1] not in lexicon and (i == 1 or lw[i - 2] not in ("at", "very")):
            v = v * -0.74
        if but is not None:
            if i < but:
                v = v * 0.5
            elif i > but:
                v = v * 1.5
        total += v
    n_excl = text.count("!")
    n_q = text.count("?")
    emphasis = min(n_excl, 4) * 0.292 + (0.96 if n_q > 3 else (n_q * 0.18 if n_q > 1 else 0.0))
    if total > 0:
        total = total + emphasis
    elif total < 0:
        total = total - emphasis
    score = total / math.sqrt(total * total + 15.0)
    return round(max(-1.0, min(1.0, score)), 4)


def label(c: float, good_above: float = 0.05, bad_below: float = 0.05) -> str:
    return "good" if c > good_above else ("bad" if c < bad_below else "neutral")
