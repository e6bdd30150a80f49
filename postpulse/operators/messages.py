"""Topic messages: deduplication, decoding and strict or lenient parsing.

A message is named by (topic, partition, offset); rows that agree on those
three are copies of one delivery, so every job first keeps one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import payload
from postpulse.functions.text import FALLBACK_BODY

MESSAGE_KEY = ["topic", "partition", "offset"]
# Arrival order of messages: broker time, then the message's coordinates.
ARRIVAL = ["timestamp", "topic", "partition", "offset"]

OK = "ok"
INVALID_UTF8 = "invalid_utf8"
MALFORMED_JSON = "malformed_json"
MISSING_ID = "missing_id"
MISSING_FIELD = "missing_field"
DUPLICATE_ID = "duplicate_id"
STORED = "stored"
# Reject reasons in the order they are tested.
REASONS = [INVALID_UTF8, MALFORMED_JSON, MISSING_ID, MISSING_FIELD, DUPLICATE_ID]

_TEXT, _VALID, _JSON, _OBJ, _ONE = "__pp_text", "__pp_valid", "__pp_json", "__pp_obj", "__pp_one"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); repeated deliveries count once.

    Rows sharing (topic, partition, offset) are copies of one delivery, so
    the whole row is the dedup key. That plans as a hash aggregate with no
    buffers; keeping the first row per key instead would sort every payload.
    Hash-partitioning on the message key first satisfies the aggregate and
    leaves the rows partitioned for later joins on that key.
    """
    return messages.repartition(*MESSAGE_KEY).distinct()


def emitted(df: DataFrame) -> DataFrame:
    """The same rows, produced by a one-row generator.

    A filter on a parsed column (``status == 'ok'``) would otherwise be pushed
    below the parsing projections and parse every payload a second time; it
    cannot pass a generator's output, so parsing runs once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def arrival_key():
    """Struct that orders messages by arrival: (timestamp, topic, partition, offset)."""
    return F.struct(*[F.col(c) for c in ARRIVAL])


def _with_object(df: DataFrame, keys) -> DataFrame:
    staged = df.withColumn(_TEXT, payload.decode(F.col("value"))).withColumn(
        _VALID, payload.is_valid_utf8(F.col("value"))
    )
    staged = staged.withColumn(_JSON, payload.with_numbers_quoted(F.col(_TEXT)))
    staged = staged.withColumn(_OBJ, payload.parse_object(F.col(_JSON), keys))
    return staged.withColumn(_ONE, payload.is_single_object(F.col(_JSON), F.col(_OBJ), keys))


def _member(key: str):
    return F.try_element_at(F.col(_OBJ), F.lit(1))[key]


def with_post_fields(df: DataFrame) -> DataFrame:
    """Add the strict parse of ``value``: status, id, title, selftext, created.

    status is the first that applies of invalid_utf8, malformed_json (NULL or
    empty payload, or not exactly one strict JSON object), missing_id (id
    absent or null), missing_field (title, selftext or created absent) and
    ok. id is kept for ok and missing_field rows; the other three only for ok.
    Existing columns with these names are replaced.
    """
    staged = _with_object(df.drop("status", "id", "title", "selftext", "created"), payload.POST_KEYS)
    texts = {k: f"__pp_{k}" for k in payload.POST_KEYS}
    for k, c in texts.items():
        staged = staged.withColumn(c, F.when(F.col(_ONE), payload.value_text(F.col(_TEXT), F.col(_JSON), _member(k), k)))
    present = {k: _member(k).isNotNull() | F.col(texts[k]).isNotNull() for k in payload.POST_KEYS}
    status = (
        F.when(F.col(_VALID) == F.lit(False), INVALID_UTF8)
        .when(~F.coalesce(F.col(_ONE), F.lit(False)), MALFORMED_JSON)
        .when(F.col(texts["id"]).isNull(), MISSING_ID)
        .when(~(present["title"] & present["selftext"] & present["created"]), MISSING_FIELD)
        .otherwise(OK)
    )
    staged = staged.withColumn("status", status)
    ok = F.col("status") == OK
    out = staged.withColumn("id", F.when(ok | (F.col("status") == MISSING_FIELD), F.col(texts["id"])))
    for k in ("title", "selftext", "created"):
        out = out.withColumn(k, F.when(ok, F.col(texts[k])))
    return emitted(out.drop(_TEXT, _VALID, _JSON, _OBJ, _ONE, *texts.values()))


def with_readable_fields(df: DataFrame) -> DataFrame:
    """Add id, title, selftext and created as far as ``value`` can be read.

    Damaged characters are replaced and absent members are NULL; all four are NULL
    unless the payload is exactly one strict JSON object.
    """
    staged = _with_object(df.drop(*payload.POST_KEYS), payload.POST_KEYS)
    for k in payload.POST_KEYS:
        staged = staged.withColumn(k, F.when(F.col(_ONE), payload.value_text(F.col(_TEXT), F.col(_JSON), _member(k), k)))
    return emitted(staged.drop(_TEXT, _VALID, _JSON, _OBJ, _ONE))


def with_lenient_body(df: DataFrame, out: str = "selftext", with_id: bool = False) -> DataFrame:
    """Add the live stream's body of ``value``.

    It is the 'selftext' member when the payload is exactly one strict JSON
    object and that member is present and not null (a non-string value as its
    JSON text); one space in every other case. With ``with_id`` the 'id'
    member is added as well, NULL unless the payload is one object with a
    non-null id.
    """
    keys = ("id", "selftext") if with_id else ("selftext",)
    staged = _with_object(df, keys)
    body = payload.value_text(F.col(_TEXT), F.col(_JSON), _member("selftext"), "selftext")
    staged = staged.withColumn(out, F.when(F.col(_ONE) & body.isNotNull(), body).otherwise(F.lit(FALLBACK_BODY)))
    if with_id:
        staged = staged.withColumn("id", F.when(F.col(_ONE), payload.value_text(F.col(_TEXT), F.col(_JSON), _member("id"), "id")))
    return emitted(staged.drop(_TEXT, _VALID, _JSON, _OBJ, _ONE))


def with_decoded_text(df: DataFrame) -> DataFrame:
    """Add ``text`` (payload decoded, invalid bytes replaced) and ``valid``."""
    return df.withColumn("text", payload.decode(F.col("value"))).withColumn(
        "valid", payload.is_valid_utf8(F.col("value"))
    )
