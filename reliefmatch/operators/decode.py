"""Decode raw feed rows into typed, side-tagged records, with a quarantine for the rest.

Input: ``(side, msg_id, arrival_ts, value)`` rows from one or both feeds, batch
or streaming. Decoding is a pure projection (no shuffle), so it runs map-side
and unchanged inside a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.json_codec import encode_payload, extract_stage, parse_stage, type_stage, value_stage

REJECT_COLUMNS = ("side", "msg_id", "arrival_ts", "value", "reason")


def decode_feeds(feeds: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every feed row with its decoded fields and ``reason`` (null when usable).

    ``carry`` names further columns of ``feeds`` to keep.

    Four projections: parse once, take the object, type each field, then derive values. Spark
    keeps them apart rather than inlining the parse into every reference; use
    ``records_of`` / ``rejects_of`` (not a ``where`` on ``reason``) to split.
    """
    base = ["msg_id", "side", "arrival_ts", "value", *carry]
    parsed = feeds.select(*base, *[c.alias(n) for n, c in parse_stage(F.col("side"), F.col("value")).items()])
    extracted = parsed.select(*base, "__utf8_ok", *[c.alias(n) for n, c in extract_stage().items()])
    typed = extracted.select(*base, "__utf8_ok", *[c.alias(n) for n, c in type_stage().items()])
    cols = value_stage(F.col("side"))
    return typed.select(
        *base,
        *[cols[c].alias(c) for c in S.RECORD_COLUMNS if c not in ("msg_id", "side", "arrival_ts")],
        cols["reason"].alias("reason"))


def _keep(decoded: DataFrame, condition, columns) -> DataFrame:
    """Rows meeting ``condition``, as a generator rather than a filter.

    A plain ``where`` on ``reason`` is pushed below the decoding projections
    and inlines the parse into every field check; ``inline`` of a one-row array
    (or of null, giving no rows) keeps the decode evaluated once per row.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return decoded.select(F.inline(F.when(condition, F.array(row))))


def records_of(decoded: DataFrame, columns: tuple[str, ...] = S.RECORD_COLUMNS) -> DataFrame:
    """The usable records: all their columns, or only those a job needs."""
    return _keep(decoded, F.col("reason").isNull(), columns)


def rejects_of(decoded: DataFrame, columns: tuple[str, ...] = REJECT_COLUMNS) -> DataFrame:
    """The quarantined rows: raw payload unchanged, with the first failing reason."""
    return _keep(decoded, F.col("reason").isNotNull(), columns)


def decode_records(feeds: DataFrame) -> DataFrame:
    return records_of(decode_feeds(feeds))


def payload_column():
    """The JSON text of a record row, as its side republishes it (explicit nulls kept)."""
    fields = {f: F.col(f) for f in ("timestamp", "name", "phone", "category", "message",
                                    "necessity", "city", "disponibility")}
    return encode_payload(F.col("side"), F.col("record_id"), F.col("processed"),
                          F.col("latitude"), F.col("longitude"), fields)


def encode_records(records: DataFrame) -> DataFrame:
    """``(side, msg_id, payload)``: each record as the JSON its side republishes."""
    return records.select("side", "msg_id", payload_column().alias("payload"))
