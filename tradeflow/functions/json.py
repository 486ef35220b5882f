"""JSON column expressions for change feeds.

Values are parsed with declared schemas in ``FAILFAST`` mode: a non-null value
that is not valid JSON, or a field of the wrong type, stops the job instead of
turning into a row of nulls.  A value may be wrapped as
``{"schema": ..., "payload": {...}}``; the payload is then the flat row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAILFAST = {"mode": "FAILFAST"}

# to_json options for published documents: nulls written out, timestamps as
# ISO-8601 UTC with microseconds, dates as ISO dates.
DOCUMENT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


def text(col: str | Column) -> Column:
    """UTF-8 text of a binary key or value column."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def is_json_object(value: Column) -> Column:
    """Whether ``value`` is one whole JSON object (null: false).  As the only
    entry of an array it can have no text before or after it."""
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.coalesce(alone & value.rlike(r"^\s*\{"), F.lit(False))


def json_object(value: Column) -> Column:
    """``value``, or an error that stops the job where it is not null and not
    one whole JSON object (empty, blank, cut off or followed by other text)."""
    broken = value.isNotNull() & ~is_json_object(value)
    return F.when(broken, F.raise_error(F.concat(F.lit("not a JSON object: "), value))).otherwise(value)


def parse_wrapped(value: Column, flat: T.StructType, failfast: bool = True) -> Column:
    """Parse a change value into ``flat`` plus a ``payload`` field of the same
    type, which holds the row when the value is a ``{schema, payload}``
    wrapper.  Fields outside ``flat`` are ignored; a missing field gives null;
    names are case-sensitive.  Use :func:`unwrap_payload` on the result."""
    wrapped = T.StructType(list(flat.fields) + [T.StructField("payload", flat)])
    return F.from_json(value, wrapped, FAILFAST if failfast else {})


def unwrap_payload(parsed: Column) -> Column:
    """The flat row of a :func:`parse_wrapped` result: the payload of a
    wrapper, else the value itself."""
    return F.when(parsed["payload"].isNotNull(), parsed["payload"]).otherwise(parsed.dropFields("payload"))


def parse_flat_row(value: Column, flat: T.StructType, failfast: bool = True) -> Column:
    """:func:`parse_wrapped` and :func:`unwrap_payload` in one expression."""
    return unwrap_payload(parse_wrapped(value, flat, failfast))


def unwrapped_object(value: Column) -> Column:
    """The JSON text of the flat row: the payload of a wrapper, else the value."""
    payload = F.get_json_object(value, "$.payload")
    return F.when(payload.isNotNull() & payload.startswith("{"), payload).otherwise(value)


def unknown_fields(obj_text: Column, known: Sequence[str]) -> Column:
    """Top-level field names of a JSON object text that are not in ``known``."""
    known_arr = F.array(*[F.lit(k) for k in known])
    return F.filter(F.json_object_keys(obj_text), lambda k: ~F.array_contains(known_arr, k))


def bigint_key_bytes(col: Column) -> Column:
    """A BIGINT as 8 big-endian two's-complement bytes (a Kafka long key)."""
    return F.unhex(F.lpad(F.hex(col), 16, "0"))


def to_document_json(doc: Column) -> Column:
    """Serialize a document struct; a null struct gives a null value."""
    return F.to_json(doc, DOCUMENT_JSON_OPTIONS)
