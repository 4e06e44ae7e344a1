"""Typing of text and JSON values into prices and times.

Every function returns a Column built from Spark built-ins, so typing stays in
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in plain or exponent notation, with an optional sign.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO-8601 date and time: 'T' or one space between, up to six fraction
# digits, then nothing (UTC), 'Z' (UTC) or a numeric offset.
ISO_TIMESTAMP = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
_OFFSET = r"^([+-])([0-9]{2}):?([0-9]{2})?$"


def strip_white(text: Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks included)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def price_from_text(text: Column) -> Column:
    """The trimmed text as a double when it is a decimal number or ``NaN``; else NULL."""
    trimmed = strip_white(text)
    return (
        F.when(trimmed == F.lit("NaN"), F.lit(float("nan")))
        .when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double"))
    )


def timestamp_from_text(text: Column) -> Column:
    """An ISO-8601 text as a UTC TIMESTAMP_NTZ, NULL when it is not one.

    No suffix and ``Z`` mean UTC; a numeric offset is subtracted to give UTC.
    Microseconds are kept exactly.
    """
    valid = text.rlike(ISO_TIMESTAMP)
    local = F.concat_ws(
        " ",
        F.regexp_extract(text, ISO_TIMESTAMP, 1),
        F.regexp_extract(text, ISO_TIMESTAMP, 2),
    ).try_cast("timestamp_ntz")
    suffix = F.regexp_extract(text, ISO_TIMESTAMP, 4)
    sign = F.when(F.regexp_extract(suffix, _OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(suffix, _OFFSET, 2)
    minutes = F.regexp_extract(suffix, _OFFSET, 3)
    offset_seconds = sign * (
        F.when(hours == "", F.lit(0)).otherwise(hours.cast("int")) * 3600
        + F.when(minutes == "", F.lit(0)).otherwise(minutes.cast("int")) * 60
    )
    utc = F.when(
        (suffix == "") | (suffix == "Z"), local
    ).otherwise(local - F.make_dt_interval(secs=offset_seconds.cast("decimal(18,6)")))
    return F.when(valid, utc)


def timestamp_has_offset(text: Column) -> Column:
    """True when a valid ISO-8601 text carries 'Z' or a numeric offset."""
    return text.rlike(ISO_TIMESTAMP) & (F.regexp_extract(text, ISO_TIMESTAMP, 4) != "")


# ---------------------------------------------------------------- JSON quotes

# Follows each payload when it is parsed; drawn anew by each process, so no payload can hold it.
_AFTER = uuid.uuid4().hex


def parse_payload(payload: Column) -> Column:
    """The payload as a VARIANT in an array with what follows it, NULL when it is not JSON.

    The parser stops after the first value and ignores the rest.  So the payload becomes the first of two
    elements: ``payload_value`` accepts it only when the second one is what was put there.
    """
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{_AFTER}"]')))


def payload_value(parsed: Column) -> Column:
    """The payload's value from what ``parse_payload`` returns, NULL when it is not exactly one JSON value."""
    follows = F.try_variant_get(parsed, "$[1]", "string") == _AFTER
    return F.when(follows, F.variant_get(parsed, "$[0]", "variant"))


def json_type(variant: Column, path: str | None = None) -> Column:
    """Type name of a JSON value ('OBJECT<...>', 'STRING', 'BIGINT', 'DOUBLE',
    'DECIMAL(p,s)', 'VOID' for null), NULL when the key is absent."""
    value = variant if path is None else F.variant_get(variant, path, "variant")
    return F.schema_of_variant(value)


def is_json_object(variant: Column, text: Column) -> Column:
    """True when ``text`` parsed (``variant`` not NULL) and is a JSON object;
    valid JSON whose first character is '{' can only be an object."""
    return variant.isNotNull() & F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))


def _is_number_type(type_name: Column) -> Column:
    return (
        type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
        | type_name.startswith("DECIMAL")
    )


def payload_has_key(variant: Column, key: str) -> Column:
    """True when the JSON object has ``key`` (whatever its value, null included)."""
    return F.variant_get(variant, f"$.{key}", "variant").isNotNull()


def payload_symbol(variant: Column) -> Column:
    """The 'symbol' of a JSON object when it is a non-empty string; else NULL."""
    is_text = F.coalesce(json_type(variant, "$.symbol") == "STRING", F.lit(False))
    text = F.try_variant_get(variant, "$.symbol", "string")
    return F.when(is_text & (F.length(text) > 0), text)


def payload_price(variant: Column) -> Column:
    """The 'price' of a JSON object as a double when it is a JSON number or a
    string holding a decimal number (surrounding spaces ignored); else NULL."""
    kind = json_type(variant, "$.price")
    as_text = strip_white(F.try_variant_get(variant, "$.price", "string"))
    return (
        F.when(_is_number_type(kind), F.try_variant_get(variant, "$.price", "double"))
        .when((kind == "STRING") & as_text.rlike(DECIMAL_NUMBER), as_text.try_cast("double"))
    )
