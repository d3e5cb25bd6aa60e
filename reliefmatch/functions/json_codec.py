"""JSON payload decoding and encoding as Spark column expressions.

Decoding has to tell apart things a plain ``from_json`` merges:

* an absent key (the text field defaults to ``''``) versus an explicit JSON
  null (the field stays null) -- a VARIANT field is SQL null when absent and
  a variant null for JSON null;
* a JSON string versus a number, boolean, object or array in the same field --
  each field is parsed as a VARIANT and ``schema_of_variant`` names its type.

``from_json`` keeps the last value of a repeated key, and unknown keys are
simply not in the schema. Everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import schemas as S

# Every payload field the decoder reads, each kept as a VARIANT until typed.
PAYLOAD_FIELDS = ("affected_id", "volunteer_id", *S.TEXT_FIELDS, *S.KEY_FIELDS,
                  "latitude", "longitude", "processed")
PAYLOAD_DDL = "struct<" + ", ".join(f"`{f}`: variant" for f in PAYLOAD_FIELDS) + ">"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_TYPES = ("FLOAT", "DOUBLE")

# Only JSON as the standard defines it: no single quotes, NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

REASONS = ("bad_utf8", "bad_json", "bad_key", "bad_field")


def _vget(parsed: Column, field: str, ddl: str) -> Column:
    return F.call_function("try_variant_get", parsed[field], F.lit("$"), F.lit(ddl))


def _as_text(parsed: Column, field: str, json_type: Column) -> Column:
    """A field as text: strings as they are, numbers as the payload writes them.

    A parsed number has lost its spelling (``12.50``, ``1e3``, forty digits).
    It is taken from the payload: the last number behind the field's name that
    has the parsed value.
    """
    value = _vget(parsed, field, "string")
    named = F.regexp_extract_all(F.col("value").cast("string"),
                                 F.lit(rf'(?<!\\)"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(named, lambda x: x.try_cast("double") == value.try_cast("double"))
    return F.when(_is_number(json_type), F.coalesce(F.try_element_at(same, F.lit(-1)), value)).otherwise(value)


def _is_container(t: Column) -> Column:
    return t.startswith("OBJECT") | t.startswith("ARRAY")


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")


def json_type(t: Column) -> Column:
    """The JSON name of a type that ``schema_of_variant`` gives."""
    return (F.when(t == "STRING", "text").when(t == "BOOLEAN", "boolean").when(t == "VOID", "null")
            .when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array").otherwise("number"))


def _absent_or_null(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


def parse_stage(side: Column, value: Column, ddl: str = PAYLOAD_DDL) -> dict[str, Column]:
    """First stage: validate UTF-8 and parse once.

    The payload is parsed wrapped in ``[`` and ``]`` as an array of objects:
    text after a complete object then becomes a syntax error inside the
    array (Spark ignores text after the top-level value), and exactly one
    JSON object gives an array of one non-null element of type ``ddl``. Fields are VARIANTs,
    which tell an absent key (SQL null) from an explicit JSON null (a variant
    null); a repeated key keeps its last value.

    A payload holding ``]`` could close the array early (``{..}],[{..}``
    parses as one object followed by ignored text). Those payloads are also
    parsed as the value of a one-key object: after the first value, the array
    reading needs ``]`` or ``,`` and the object reading needs ``}`` or ``,``,
    so both succeed with one element only when the payload is one value.
    """
    text = value.cast("string")
    utf8_ok = value.isNotNull() & F.call_function("is_valid_utf8", text)
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    as_member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "struct<v: string>", STRICT)
    whole = ~text.contains("]") | as_member["v"].isNotNull()
    return {"__utf8_ok": utf8_ok,
            "__objects": F.when(utf8_ok & whole, F.from_json(wrapped, f"array<{ddl}>", STRICT))}


def extract_stage() -> dict[str, Column]:
    """Second stage: how many values the payload held, and the first one."""
    objects = F.col("__objects")
    return {"__n": F.size(objects), "__first": F.try_element_at(objects, F.lit(1))}


def type_stage() -> dict[str, Column]:
    """Third stage: the one parsed object, whether there is exactly one, and each field's JSON type.

    Types are ``VOID`` for a JSON null and null for an absent key.
    """
    first = F.col("__first")
    single = F.coalesce((F.col("__n") == 1) & first.isNotNull(), F.lit(False))
    cols = {"__parsed": F.when(single, first), "__is_object": F.col("__utf8_ok") & single}
    for f in PAYLOAD_FIELDS:
        cols[f"__t_{f}"] = F.call_function("schema_of_variant", first[f])
    return cols


def value_stage(side: Column) -> dict[str, Column]:
    """Last stage: the record fields and the reject ``reason`` (null when usable).

    ``reason`` is the first failing check: ``bad_utf8``, ``bad_json`` (not
    exactly one JSON object), ``bad_key`` (a match field absent, null or not a
    string) or ``bad_field`` (a text field holding an object or array, a
    non-numeric coordinate, a non-integer ``processed``).
    """
    parsed = F.col("__parsed")
    types = {f: F.col(f"__t_{f}") for f in PAYLOAD_FIELDS}

    key_ok = F.lit(True)
    for f in S.KEY_FIELDS:
        key_ok = key_ok & F.coalesce(types[f] == "STRING", F.lit(False))

    field_ok = F.lit(True)
    for f in S.TEXT_FIELDS:
        field_ok = field_ok & ~F.coalesce(_is_container(types[f]), F.lit(False))
    for f in ("latitude", "longitude"):
        field_ok = field_ok & (_absent_or_null(types[f]) | _is_number(types[f]))
    field_ok = field_ok & (_absent_or_null(types["processed"]) | types["processed"].isin(*_INTEGER_TYPES))

    reason = (F.when(~F.col("__utf8_ok"), "bad_utf8")
              .when(~F.col("__is_object"), "bad_json")
              .when(~key_ok, "bad_key")
              .when(~field_ok, "bad_field"))

    cols: dict[str, Column] = {}
    cols["record_id"] = F.when(side == S.AFFECTED, _as_text(parsed, "affected_id", types["affected_id"])).otherwise(
        _as_text(parsed, "volunteer_id", types["volunteer_id"]))
    for f in S.TEXT_FIELDS:
        # An absent key is a SQL null field; an explicit JSON null is a variant null.
        cols[f] = F.when(parsed[f].isNull(), F.lit("")).otherwise(_as_text(parsed, f, types[f]))
    for f in S.KEY_FIELDS:
        cols[f] = _vget(parsed, f, "string")
    cols["latitude"] = _vget(parsed, "latitude", "double")
    cols["longitude"] = _vget(parsed, "longitude", "double")
    cols["processed"] = F.coalesce(_vget(parsed, "processed", "bigint"), F.lit(0).cast("bigint"))
    cols["reason"] = reason
    return cols


_TEXT_OUT = ("timestamp", "name", "phone", "category", "message", "necessity", "city", "disponibility")


def encode_payload(side: Column, record_id: Column, processed: Column, latitude: Column,
                   longitude: Column, fields: dict[str, Column]) -> Column:
    """JSON text of a record as it is republished: explicit nulls are kept.

    The always-present keys (type, the eight text fields, processed) are
    written with ``ignoreNullFields=false``. The side's id and the coordinates
    appear only when not null, so they are written by a second ``to_json`` that
    drops nulls, and the two objects are merged.
    """
    base = F.to_json(
        F.struct(side.alias("type"), *[fields[f].alias(f) for f in _TEXT_OUT], processed.alias("processed")),
        {"ignoreNullFields": "false"})
    optional = F.to_json(
        F.struct(F.when(side == S.AFFECTED, record_id).alias("affected_id"),
                 F.when(side == S.VOLUNTEER, record_id).alias("volunteer_id"),
                 latitude.alias("latitude"), longitude.alias("longitude")),
        {"ignoreNullFields": "true"})
    return merge_json_objects(base, optional)


def merge_json_objects(first: Column, second: Column) -> Column:
    """Merge two JSON object texts with disjoint keys into one (``second`` may be ``{}``)."""
    return F.when(second == "{}", first).otherwise(
        F.concat(F.regexp_replace(first, r"\}$", ""),
                 F.lit(","), F.regexp_replace(second, r"^\{", "")))
