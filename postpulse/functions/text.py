"""Text helpers: the stream's naive word count and the scorer's tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: ASCII white space, the
# information separators 1C-1F, NEL, no-break space and the Unicode spaces.
WHITESPACE = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)

# ASCII punctuation, stripped from both ends of a token: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# The body the live stream uses when a message has no usable selftext.
FALLBACK_BODY = " "


def naive_word_count(text: Column) -> Column:
    """Number of U+0020 spaces plus one: ``len(text.split(" "))``.

    Tabs, newlines and other white space do not split; an empty string gives
    1 and the one-space fallback gives 2.
    """
    spaces = F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))
    return (spaces + 1).cast("int")


def body_or_fallback(selftext: Column) -> Column:
    """The stream's body: selftext, or one space when it is NULL."""
    return F.coalesce(selftext, F.lit(FALLBACK_BODY))


def tokens(text: Column) -> Column:
    """Scorer tokens of a text, in order.

    Split on white space, drop one-character pieces, then strip ASCII
    punctuation from both ends of a piece unless fewer than three characters
    would remain, which keeps emoticons such as ``:)`` and ``<3`` whole.
    """
    pieces = F.filter(F.split(text, WHITESPACE, -1), lambda t: F.char_length(t) > 1)
    return F.transform(pieces, strip_punctuation)


def strip_punctuation(token: Column) -> Column:
    """The token without edge ASCII punctuation, unless under 3 characters remain."""
    core = F.btrim(token, F.lit(PUNCTUATION))
    return F.when(F.char_length(core) < 3, token).otherwise(core)


def lower_tokens(text: Column) -> Column:
    """Scorer tokens, lower-cased, as the lexicon matches them."""
    return F.transform(tokens(text), lambda t: F.lower(t))
