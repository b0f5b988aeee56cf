"""Column expressions that validate and type raw ticker frames.

A frame is parsed once into Spark's VARIANT type, which keeps the JSON type of
every value: an integer stays apart from a fraction, a quoted number from a
bare one, and an explicit ``null`` from an absent key. All checks below read
that one parsed value, so decoding runs inside generated code, with no Python.

A frame is good when it is a JSON object with ``type`` "ticker", carries
``time``, has no explicit null and no key beyond ``type`` and the 16 tick
fields, and every field present converts:

* ``sequence`` and ``trade_id``: JSON integers from 0 to 2^63-1;
* the eleven price and size fields: finite decimal numbers, quoted or bare;
* ``time``: an ISO-8601 instant with a zone, converted to UTC and truncated to
  the whole second;
* ``product_id`` and ``side``: JSON strings, kept exactly.

Absent fields other than ``time`` take 0 or the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticktape.config import DECIMAL_FIELDS, INTEGER_FIELDS, STRING_FIELDS, TICK_COLUMNS

# Quoted decimal numbers: optional sign, digits with an optional fraction, an
# optional exponent. "NaN", "Infinity" and suffixed forms such as "1.5d" fail.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# ISO-8601 date and time with seconds, optional fraction and a zone.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

ALLOWED_KEYS = ["type"] + TICK_COLUMNS

# Every known key read as VARIANT, which keeps its JSON type, and as text: the
# content of a JSON string, or the JSON text of any other value.
FIELDS_AS_VARIANT = T.StructType([T.StructField(n, T.VariantType()) for n in ALLOWED_KEYS])
FIELDS_AS_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in ALLOWED_KEYS])

#: Parser options under which strings stand in double quotes only.
STRICT = {"allowSingleQuotes": "false"}

_NUMERIC_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"


def is_json(text: Column) -> Column:
    """True when the whole text is one valid JSON value.

    The parsers stop after the first value, so the text is put inside an array
    and inside an object: what follows a value breaks at least one of them.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.from_json(F.concat(F.lit('{"f":'), text, F.lit("}")), "f string", STRICT)["f"].isNotNull()
    return F.coalesce(in_array & (in_object | (F.trim(text, F.lit(" \t\n\r")) == "null")), F.lit(False))


def variant_kind(x: Column) -> Column:
    """JSON type name of a VARIANT, such as OBJECT<...>, STRING, BIGINT or VOID."""
    return F.schema_of_variant(x)


def string_value(text: Column, kind: Column) -> Column:
    """The text of a JSON string; NULL for any other JSON type."""
    return F.when(kind == "STRING", text)


def integer_value(text: Column, kind: Column) -> Column:
    """A JSON integer that fits a signed long; NULL for fractions, strings, overflow."""
    return F.when(kind == "BIGINT", text.try_cast("long"))


def decimal_double(text: Column, kind: Column) -> Column:
    """A decimal number, bare or quoted, as double; NULL when it does not convert.

    Overflow gives infinity; ``finite`` removes it.
    """
    return F.when(
        kind.rlike(_NUMERIC_VARIANT) | ((kind == "STRING") & text.rlike(DECIMAL_TEXT)), text.try_cast("double")
    )


def finite(d: Column) -> Column:
    """The value when finite, else NULL."""
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def instant_value(text: Column, kind: Column) -> Column:
    """An ISO-8601 instant in UTC, truncated to the second; NULL otherwise."""
    ts = F.when((kind == "STRING") & text.rlike(ISO_INSTANT), text.try_cast("timestamp"))
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(1_000_000)))


def rejection_checks(keys: Column, field_kinds: dict[str, Column], type_text: Column,
                     values: dict[str, Column]) -> list[tuple[str, Column]]:
    """The frame rules in order, as (label, broken) pairs.

    ``keys`` are the frame's top-level keys (NULL unless it is a JSON object),
    ``field_kinds`` the JSON type of each allowed key (NULL when absent),
    ``type_text`` the string value of ``type`` and ``values`` the converted
    tick fields. Each test is small and cheap.
    """
    present = {name: kind.isNotNull() for name, kind in field_kinds.items()}
    known = sum(present[name].cast("int") for name in ALLOWED_KEYS)
    explicit_null = F.greatest(*[F.coalesce(k == "VOID", F.lit(False)) for k in field_kinds.values()])
    checks: list[tuple[str, Column]] = [
        ("not a json object", keys.isNull()),
        ("no type", ~present["type"]),
        ("not a ticker", F.coalesce(type_text, F.lit("")) != "ticker"),
        ("missing time", ~present["time"]),
        ("null field", explicit_null),
    ]
    for name in TICK_COLUMNS:
        bad = present[name] & values[name].isNull()
        if name in INTEGER_FIELDS:
            bad = present[name] & F.coalesce(values[name] < 0, F.lit(True))
        checks.append((f"bad {name}", bad))
    checks.append(("unknown key", F.size(F.array_distinct(keys)) > known))
    return checks


def first_broken(checks: list[tuple[str, Column]]) -> Column:
    """Label of the first broken rule; NULL when none is broken."""
    (label, cond), rest = checks[0], checks[1:]
    reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(label))
    for label, cond in rest:
        reason = reason.when(F.coalesce(cond, F.lit(False)), F.lit(label))
    return reason


def tick_row(values: dict[str, Column]) -> list[Column]:
    """The 16 tick columns of a good frame, absent fields defaulted."""
    cols = []
    for name in TICK_COLUMNS:
        c = values[name]
        if name in INTEGER_FIELDS:
            c = F.coalesce(c, F.lit(0).cast("long"))
        elif name in DECIMAL_FIELDS:
            c = F.coalesce(c, F.lit(0.0))
        elif name in STRING_FIELDS:
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(name))
    return cols


def frame_kind(valid: Column, keys: Column, type_text: Column) -> Column:
    """Message type of a frame, or no_type, not_object or not_json."""
    return (
        F.when(~valid, F.lit("not_json"))
        .when(keys.isNull(), F.lit("not_object"))
        .otherwise(F.coalesce(type_text, F.lit("no_type")))
    )
