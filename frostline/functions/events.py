"""Column expressions shared by the decoders and the metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Event time text as producers send it: a space or a T between date and time.
_EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_event_time(text: Column) -> Column:
    """Zoneless ``yyyy-MM-dd HH:mm:ss`` (or with ``T``) read as UTC; other text gives null."""
    return F.when(
        text.rlike(_EVENT_TIME_TEXT),
        F.try_to_timestamp(F.regexp_replace(text, "T", " "), F.lit(EVENT_TIME_FORMAT)),
    )


def format_event_time(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text in the session time zone (UTC)."""
    return F.date_format(ts, EVENT_TIME_FORMAT)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(ts)


def _quoted(raw: Column, field: str) -> Column:
    # True when the JSON text carries the field as a quoted string.
    return raw.rlike(rf'"{field}"\s*:\s*"')


def strict_double(value: Column, raw: Column, field: str) -> Column:
    """A decoded double, nulled when the JSON sent a quoted special value.

    Spark's JSON reader turns the strings "NaN" and "Infinity" into doubles;
    a quoted value is text, not a number, so it is null. Unquoted NaN stays
    NaN. The regex only runs on the rare NaN or infinite values.
    """
    special = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    return F.when(special & _quoted(raw, field), F.lit(None).cast("double")).otherwise(value)


def variant_text(value: Column) -> Column:
    """A JSON string as text; any other JSON type gives null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def variant_text_id(value: Column) -> Column:
    """A JSON string or number as text; other JSON types give null."""
    kind = F.schema_of_variant(value)
    return F.when((kind == "STRING") | (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL"),
                  F.try_variant_get(value, "$", "string"))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else, whatever its fields hold."""
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<vehicle_id: variant>>",
                         {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull(), F.lit(False))
