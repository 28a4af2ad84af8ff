"""Column-level codecs: JSON values in and out, keys, clocks and headers.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation. JSON is parsed once per
record into a VARIANT and the declared fields are read from it. Strictness
(double quotes only, no NaN, no leading zeros, no duplicate keys) comes from
the variant parser; text after the first value is rejected by parsing the
value wrapped in brackets (see ``with_parsed_value``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.schemas import (BOOKING_ID_SUFFIX, NULL_TEXT, STATUS_NAMES,
                                TYPE_HEADER)

# JSON insignificant white space.
JSON_SPACE = " \t\r\n"
# Variant type names a JSON integer parses to.
INTEGRAL_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def text_of(col: Column) -> Column:
    """Bytes reinterpreted as text, byte for byte (validity is checked separately)."""
    return col.cast("string")


def lenient_text(col: Column) -> Column:
    """Bytes as UTF-8 text with invalid bytes replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(col.cast("string"))


def epoch_ms(ts: Column) -> Column:
    """A timestamp as epoch milliseconds, truncated."""
    return F.unix_millis(ts)


def now_ms() -> Column:
    """The current time in epoch milliseconds, the default clock for built records."""
    return F.unix_millis(F.current_timestamp())


def booking_id_of(payment_uid: Column) -> Column:
    """paymentUID followed by -b; a null id prints as the text null, as Java concatenation does."""
    return F.concat(F.coalesce(payment_uid, F.lit(NULL_TEXT)), F.lit(BOOKING_ID_SUFFIX))


def text_or_null(col: Column) -> Column:
    """A value as Java string concatenation prints it."""
    return F.coalesce(col, F.lit(NULL_TEXT))


def strip_header(headers: Column, name: str = TYPE_HEADER) -> Column:
    """Drop every header entry whose key is exactly ``name``; order and repeats of the rest kept."""
    return F.filter(headers, lambda h: ~(h["key"] == F.lit(name)).eqNullSafe(True))


def _kind(v: Column, field: str) -> Column:
    """Variant type name of one top-level field: STRING, BIGINT, OBJECT<...>, VOID for null, null if absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _is_nested(kind: Column) -> Column:
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def with_parsed_value(df: DataFrame, value: Column, name: str = "_v") -> DataFrame:
    """Add ``name``: the record value parsed once into a VARIANT, null unless it is exactly one JSON value.

    The parser stops after the first complete value and ignores what follows,
    so the text is parsed as the first element of an array whose second and
    last element is the text's own hash. Text that holds more than one value, or
    closes the array itself, leaves something else there. Of repeated keys the
    last counts, which the parser does under a session setting made here. The parse
    and the extraction of the single value sit in one-row generators, which
    the optimizer does not push filters through, so a later filter on the decoding verdict reads the parsed value
    instead of parsing the text again for every field it checks.
    """
    text = text_of(value)
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    own = F.xxhash64(text)
    wrapped = F.try_parse_json(F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit(","), own, F.lit("]"))))
    staged = df.select("*", F.inline(F.array(F.struct(wrapped.alias("_wrapped")))))
    w = F.col("_wrapped")
    one = (F.try_variant_get(w, "$[1]", "bigint") == own) & F.variant_get(w, "$[2]", "variant").isNull()
    element = F.when(one, F.variant_get(w, "$[0]", "variant"))
    return staged.select("*", F.inline(F.array(F.struct(element.alias(name))))).drop("_wrapped")


def value_verdict(value: Column, v: Column) -> dict[str, Column]:
    """``is_null_value`` and ``is_object`` of a record value and its parsed VARIANT ``v``.

    A value is a null value when it is null, empty, only white space or the
    JSON literal null. It is an object when it parsed as exactly one value
    (valid UTF-8, strict JSON) and its text opens and closes an object.
    """
    text = text_of(value)
    blank = F.is_valid_utf8(text) & (F.trim(text, F.lit(JSON_SPACE)) == F.lit(""))
    null_value = value.isNull() | blank | F.coalesce(F.is_variant_null(v), F.lit(False))
    core = F.trim(text, F.lit(JSON_SPACE))
    is_object = v.isNotNull() & core.startswith("{") & core.endswith("}")
    return {"is_null_value": null_value, "is_object": is_object}


def string_field(v: Column, field: str) -> tuple[Column, Column]:
    """A declared string field: (value, fits). Numbers and booleans give their text; objects and arrays do not fit."""
    kind = _kind(v, field)
    fits = kind.isNull() | ~_is_nested(kind)
    val = F.when(kind.isNull() | (kind == "VOID"), F.lit(None).cast("string")) \
        .otherwise(F.try_variant_get(v, f"$.{field}", "string"))
    return val, fits


def epoch_field(v: Column, field: str) -> tuple[Column, Column]:
    """A declared epoch-ms field: (value, fits).

    Integers as they are; numeric text and fractions truncated toward zero;
    missing or null give 0; booleans, objects, arrays and other text do not fit.
    """
    kind = _kind(v, field)
    dec = F.try_variant_get(v, f"$.{field}", "decimal(38,9)")
    # The digits before the point, as a cast to a decimal would round long fractions up.
    whole = F.regexp_extract(F.trim(F.try_variant_get(v, f"$.{field}", "string")), r"^([+-]?[0-9]+)([.][0-9]*)?$", 1)
    number = F.when(kind.isin(*INTEGRAL_KINDS), F.try_variant_get(v, f"$.{field}", "bigint")) \
        .when(whole != "", whole.try_cast("bigint")).otherwise(dec.try_cast("bigint"))
    absent = kind.isNull() | (kind == "VOID")
    bad_kind = (kind == "BOOLEAN") | _is_nested(kind)
    val = F.when(absent, F.lit(0).cast("bigint")).when(bad_kind, F.lit(None).cast("bigint")).otherwise(number)
    fits = absent | (~bad_kind & number.isNotNull())
    return val, fits


def status_field(v: Column, field: str = "status") -> tuple[Column, Column]:
    """The booking status: (name, known).

    SUCCESS and FAIL exactly as written, the ordinals 0 and 1 as those names,
    missing or null as null; anything else is unknown.
    """
    kind = _kind(v, field)
    as_text = F.try_variant_get(v, f"$.{field}", "string")
    as_num = F.try_variant_get(v, f"$.{field}", "bigint")
    success, fail = STATUS_NAMES
    name = (F.when(kind == "STRING", F.when(as_text.isin(success, fail), as_text))
            .when(kind.isin(*INTEGRAL_KINDS),
                  F.when(as_num == 0, F.lit(success)).when(as_num == 1, F.lit(fail))))
    absent = kind.isNull() | (kind == "VOID")
    known = absent | name.isNotNull()
    return F.when(known, name), known


def to_json_value(fields: list[tuple[str, Column]]) -> Column:
    """One JSON object with exactly these fields in this order, nulls written as JSON null, as UTF-8 bytes."""
    body = F.to_json(F.struct(*[c.alias(n) for n, c in fields]), {"ignoreNullFields": "false"})
    return F.encode(body, "UTF-8")


def utf8_bytes(col: Column) -> Column:
    """Text as UTF-8 bytes; null stays null."""
    return F.encode(col, "UTF-8")


def be_long(prefix: Column) -> Column:
    """The first 8 bytes of a binary value read as a big-endian signed integer."""
    return F.conv(F.hex(F.substring(prefix, 1, 8)), 16, -10).cast("bigint")
