"""Message payloads: UTF-8 decoding, strict JSON parsing and JSON encoding.

A payload is meant to be UTF-8 JSON ``{"id","selftext","title","created"}``
with string values. Producers are not that tidy, so parsing is strict:

* bytes are decoded with each ill-formed UTF-8 sequence replaced by U+FFFD;
* the text must be exactly one JSON object: double-quoted names and strings,
  no NaN or Infinity, no raw control characters inside strings and nothing but
  JSON white space around it;
* a repeated key takes its last value;
* a string value is returned decoded, JSON null as SQL NULL, and any other
  value as its compact JSON text, with numbers exactly as written.

Everything here is a built-in Spark expression, so parsing runs inside the
JVM for both streams and tables. The parse itself is ``from_json`` with
VARIANT fields, which tells a missing key (SQL NULL) from a JSON null and
keeps each value's type.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

POST_KEYS = ("id", "title", "selftext", "created")

# Jackson options for strict JSON: no single quotes, no NaN/Infinity literals.
# Unquoted names, comments, leading zeros, trailing commas and raw control
# characters are already refused by default.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

_JSON_WS = "[ \\t\\n\\r]*"
_JSON_STRING = r'"(?:[^"\\]|\\.)*+"'
# A JSON number as the grammar defines it.
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def decode(value: Column) -> Column:
    """Payload bytes as text; each ill-formed UTF-8 sequence becomes one U+FFFD.

    NULL stays NULL, empty bytes give ''. No trimming or normalisation, and a
    leading byte-order mark is kept.
    """
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    """True when the bytes are well-formed UTF-8, NULL for a NULL payload."""
    return F.is_valid_utf8(value.cast("string"))


def parse_object(text: Column, keys=POST_KEYS) -> Column:
    """Parse text as one JSON object, returning ``array<struct<key variant...>>``.

    The text is wrapped in an array, followed by an object that holds the text's
    hash. Anything after the payload's own object then moves or hides that last
    element (``is_single_object``) instead of being ignored. The result is NULL
    when the text is not valid strict JSON.
    """
    fields = ", ".join(f"`{k}`: variant" for k in keys)
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{keys[0]}":"'), _seal(text), F.lit('"}]'))
    return F.from_json(wrapped, f"array<struct<{fields}>>", STRICT_JSON_OPTIONS)


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _mark(text: Column) -> Column:
    """A mark for the numbers of this text, which its own strings can't hold."""
    return F.concat(F.lit("#"), F.hex(F.xxhash64(text, F.lit(1))), F.lit("#"))


def with_numbers_quoted(text: Column) -> Column:
    """JSON text with every number made a string between two marks.

    A parser keeps a number's value, not its spelling (``1772323200.0`` would come
    back as ``1772323200``, ``2.50`` as ``2.5``). As strings numbers stay as they
    are written, at any depth; :func:`value_text` takes the marks away again. Text that
    is not valid JSON stays invalid: a number in place of a key is left alone.
    """
    before = r'\G((?:[^"0-9-]|' + _JSON_STRING + ")*+)"
    mark = _mark(text)
    quoted = F.concat(F.lit('$1"'), mark, F.lit("$2"), mark, F.lit('"'))
    return F.regexp_replace(text, F.lit(f"(?s){before}({_JSON_NUMBER})(?!{_JSON_WS}:)"), quoted)


def is_single_object(text: Column, parsed: Column, keys=POST_KEYS) -> Column:
    """True when ``text`` is exactly one JSON object, given ``parse_object(text, keys)``.

    The parse must end with the seal as its second element, and the first and
    last non-white characters must be the object's braces; that rules out bare
    values, arrays and text after the closing brace.
    """
    seal = F.try_element_at(parsed, F.lit(2))[keys[0]]
    return (
        parsed.isNotNull()
        & (F.size(parsed) == 2)
        & F.coalesce(F.try_variant_get(seal, "$", "string") == _seal(text), F.lit(False))
        & text.rlike("^" + _JSON_WS + r"\{")
        & text.rlike(r"\}" + _JSON_WS + "$")
    )


def raw_member(text: Column, key: str) -> Column:
    """A member as JSON text with nested keys in their order and repeats kept; NULL if missing or null.

    VARIANT sorts nested keys and refuses an object that repeats one.
    """
    return F.from_json(text, f"`{key}` string", STRICT_JSON_OPTIONS)[key]


def value_text(text: Column, quoted: Column, value: Column, key: str) -> Column:
    """A parsed member as text: strings decoded, JSON null as NULL, numbers as
    written, and booleans, objects and arrays as compact JSON text.

    ``value`` is the VARIANT member of the object parsed from ``quoted``, which is
    ``text`` with its numbers quoted; a missing member (SQL NULL) gives NULL too.
    """
    kind = F.schema_of_variant(value)
    nested = value.isNull() | kind.startswith("OBJECT") | kind.startswith("ARRAY")
    member = F.when(nested, raw_member(quoted, key)).when(~F.is_variant_null(value), value.cast("string"))
    mark, quote = _mark(text), F.lit('"')
    for sign in (F.concat(quote, mark), F.concat(mark, quote), mark):
        member = F.replace(member, sign, F.lit(""))
    return member


def encode_post(id_: Column, selftext: Column, title: Column, created: Column) -> Column:
    """UTF-8 JSON bytes of a post with exactly the keys id, selftext, title,
    created; a NULL field is written as JSON null, never dropped."""
    obj = F.struct(
        id_.cast("string").alias("id"),
        selftext.cast("string").alias("selftext"),
        title.cast("string").alias("title"),
        created.cast("string").alias("created"),
    )
    return F.encode(F.to_json(obj, {"ignoreNullFields": "false"}), "UTF-8")
