"""Declared schemas for every table the library reads or writes.

Nothing is inferred: raw feeds, form submissions, town centres and both result
tables are read with these types, so a malformed file fails loudly instead of
silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw broker deliveries, one table (or folder) per side.
FEED = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# Both feeds as one log, in the order a live job pulled them.
LIVE_DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("side", T.StringType()),
    *FEED.fields,
])

# Raw form submissions.
REGISTRATIONS = T.StructType([
    T.StructField("reg_id", T.LongType()),
    T.StructField("submitted_ts", T.TimestampType()),
    T.StructField("user_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("necessity", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("disponibility", T.StringType()),
    T.StructField("message", T.StringType()),
])

# Town centres.
PLACES = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# Phone searches typed into the lookup box.
PHONE_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("asked_ts", T.TimestampType()),
    T.StructField("phone_input", T.StringType()),
])

# The matched result table: one row per affected x volunteer pair.
MATCHED = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("necessity", T.StringType()),
    T.StructField("disponibility", T.StringType()),
    T.StructField("affected_name", T.StringType()),
    T.StructField("affected_phone", T.StringType()),
    T.StructField("volunteer_name", T.StringType()),
    T.StructField("volunteer_phone", T.StringType()),
    T.StructField("affected_latitude", T.DoubleType()),
    T.StructField("affected_longitude", T.DoubleType()),
])
MATCHED_REQUIRED = ("city", "necessity", "disponibility")

# The unmatched result table: one row per record that used its last attempt.
UNMATCHED = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("necessity", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("disponibility", T.StringType()),
    T.StructField("processed", T.LongType()),
    T.StructField("affected_latitude", T.DoubleType()),
    T.StructField("affected_longitude", T.DoubleType()),
])
UNMATCHED_REQUIRED = ("type",)

# A decoded help message, tagged with the feed it came from.
RECORD_COLUMNS = (
    "msg_id", "side", "arrival_ts", "record_id", "timestamp", "name", "phone", "category",
    "message", "necessity", "city", "disponibility", "latitude", "longitude", "processed",
)
# Stored shape of decoded records (the output of decoding, in that column order).
RECORD = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("record_id", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in ("timestamp", "name", "phone", "category", "message",
                                                  "necessity", "city", "disponibility")],
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("processed", T.LongType()),
])
TEXT_FIELDS = ("timestamp", "name", "phone", "category", "message")
KEY_FIELDS = ("city", "necessity", "disponibility")
MATCH_KEY = list(KEY_FIELDS)

AFFECTED = "affected"
VOLUNTEER = "volunteer"
SIDES = (AFFECTED, VOLUNTEER)
