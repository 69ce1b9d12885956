"""Parsing of event payloads written as one JSON object per message or line.

One ``from_json`` call reads the four event fields as VARIANT values, so that
each field keeps its JSON type. The parser stops after the first value and would
pass over anything that follows it, so the text is read as the first element of
an array that a marker ends: text after the object moves or breaks the marker,
which holds a hash of the text, so no text can contain its own.
Single-quoted strings are accepted; truncated text, text after the object, a
leading byte-order mark, unquoted values, ``NaN`` and anything that is not an
object (``[1]``, ``42``, ``null``) are not.

* The strict reading takes integers only from JSON integers and strings only
  from JSON strings; anything else becomes null.
* The lenient reading follows a forgiving object mapper: field names may be
  unquoted, integers may be sent as text, missing numbers become 0 and
  numbers are accepted as strings. A value it could not map marks the record
  as not ok.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_FIELDS = ("unix_time", "category_id", "ip", "event")
_INT_FIELDS = ("unix_time", "category_id")
_STR_FIELDS = ("ip", "event")
_END = "_end_of_event_text"
_VARIANT_SCHEMA = f"ARRAY<STRUCT<{', '.join(f'{f}: VARIANT' for f in EVENT_FIELDS)}, {_END}: BIGINT>>"


def _marked_parse(text: Column, unquoted_names: bool) -> Column:
    """What the parser finds in the text and in the marker after it, as an array."""
    options = {
        "allowNonNumericNumbers": "false",
        "allowSingleQuotes": "true",
        "allowUnquotedFieldNames": "true" if unquoted_names else "false",
    }
    ended = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    return F.from_json(ended, _VARIANT_SCHEMA, options)


def _only_object(text: Column, parts: Column) -> Column:
    """The text's fields as VARIANT values; null unless it is exactly one JSON object."""
    return F.when((F.size(parts) == 2) & (F.get(parts, 1)[_END] == F.xxhash64(text)), F.get(parts, 0))


def _parse(text: Column, unquoted_names: bool) -> Column:
    return _only_object(text, _marked_parse(text, unquoted_names))


def _kind(v: Column) -> Column:
    """JSON type name of a variant value, e.g. BIGINT, STRING, VOID (JSON null)."""
    return F.schema_of_variant(v)


def _strict_int(v: Column) -> Column:
    return F.when(_kind(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def _strict_str(v: Column) -> Column:
    return F.when(_kind(v) == "STRING", F.variant_get(v, "$", "string"))


def _whole(d: Column) -> Column:
    return F.when(d == F.floor(d), d.cast("bigint"))


def _lenient_str(v: Column) -> Column:
    kind = _kind(v)
    return (
        F.when(v.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"),
              F.lit(None).cast("string"))
        .otherwise(F.try_variant_get(v, "$", "string"))
    )


def _lenient_str_ok(v: Column) -> Column:
    kind = _kind(v)
    return v.isNull() | ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))


def parse_event(text: Column, parsed: Column | None = None) -> Column:
    """Strict parse of a cleaned payload text.

    Returns ``struct<ok, unix_time, category_id, ip, event>``. ``ok`` is false
    for null or blank text and for text that is not exactly one JSON object;
    the fields are then null. ``parsed`` may pass in the text's fields as VARIANT
    values, so that the text is parsed once (see :func:`with_event`).
    """
    p = parsed if parsed is not None else _parse(text, unquoted_names=False)
    ok = text.isNotNull() & (text != "") & p.isNotNull()
    fields = [F.when(ok, _strict_int(p[f])).alias(f) for f in _INT_FIELDS]
    fields += [F.when(ok, _strict_str(p[f])).alias(f) for f in _STR_FIELDS]
    return F.struct(ok.alias("ok"), *fields)


def with_event(df, text: str, out: str = "e", lenient: bool = False):
    """Add column ``out`` with the parsed event of column ``text``.

    The JSON text is parsed once for each row and the fields are derived from
    that result. The parse is exploded from an array of one, as Spark would
    otherwise repeat it for each field that a later filter looks at.
    """
    raw = f"_{out}_raw"
    parsed = df.select("*", F.explode(F.array(_marked_parse(F.col(text), unquoted_names=lenient))).alias(raw))
    staged = parsed.withColumn(raw, _only_object(F.col(text), F.col(raw)))
    parse = parse_event_lenient if lenient else parse_event
    return staged.withColumn(out, parse(F.col(text), F.col(raw))).drop(raw)


def parse_event_lenient(text: Column, parsed: Column | None = None) -> Column:
    """Lenient parse of a cleaned payload text.

    Returns ``struct<ok, unix_time, category_id, ip, event>``. Missing or null
    numbers become 0; a number sent as integer text is read as that integer.
    ``ok`` is false, with all fields null, when the text is not one loose JSON
    object or a field cannot be mapped (a fraction or word for a number, an
    object or array for a string).
    """
    p = parsed if parsed is not None else _parse(text, unquoted_names=True)
    syntax_ok = text.isNotNull() & (text != "") & p.isNotNull()
    ints = {f: _lenient_int_value(p[f]) for f in _INT_FIELDS}
    ok = syntax_ok
    for f in _INT_FIELDS:
        ok = ok & ints[f].isNotNull()
    for f in _STR_FIELDS:
        ok = ok & _lenient_str_ok(p[f])
    ok = F.coalesce(ok, F.lit(False))
    fields = [F.when(ok, ints[f]).alias(f) for f in _INT_FIELDS]
    fields += [F.when(ok, _lenient_str(p[f])).alias(f) for f in _STR_FIELDS]
    return F.struct(ok.alias("ok"), *fields)


def _lenient_int_value(v: Column) -> Column:
    kind = _kind(v)
    as_text = F.try_variant_get(v, "$", "string")
    return (
        F.when(v.isNull() | (kind == "VOID"), F.lit(0).cast("bigint"))
        .when(kind == "BIGINT", F.variant_get(v, "$", "bigint"))
        .when(kind.startswith("DECIMAL") | (kind == "DOUBLE"),
              _whole(F.try_variant_get(v, "$", "double")))
        .when(kind == "STRING",
              F.coalesce(
                  F.when(as_text.rlike(r"^[+-]?[0-9]+$"), as_text.try_cast("bigint")),
                  _whole(as_text.try_cast("double")),
              ))
    )
