"""Ingest jobs over the two raw feeds: decoding, quarantine, export and feed monitoring.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the
stored tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .. import schemas as S
from ..operators.classifier import consistent_per_id, fit_need_model, has_text, predict_need
from ..operators.common import materialize, with_scalars
from ..functions.json_codec import json_type, parse_stage
from ..functions.text import format_utc_seconds, utc_day, utc_hour
from ..operators.decode import decode_feeds, encode_records, records_of, rejects_of
from ..operators.forecast import forecast_by_mean
from ..operators.sessions import sessions
from ..operators.windows import window_end, window_index, window_start
from ..sources.tables import read_feeds

K = S.MATCH_KEY


def decoded_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_feeds(read_feeds(spark, base_dir))


def records(spark: SparkSession, base_dir: str, columns: tuple[str, ...] = S.RECORD_COLUMNS) -> DataFrame:
    """Usable records of both feeds, redeliveries kept as separate records."""
    return records_of(decoded_feeds(spark, base_dir), columns)


def records_once(spark: SparkSession, base_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """The named columns of the decoded records, computed once, for jobs that read them more than once.

    Decoding parses every payload; a plan that joins the records with
    themselves (pairing, replay) would otherwise parse each payload once per
    branch. Only the columns a job uses are stored.
    """
    return materialize(records(spark, base_dir, columns))


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return records(spark, base_dir)


def decode_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejects_of(decoded_feeds(spark, base_dir))


def encode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode_records(records(spark, base_dir))


def format_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    r = records(spark, base_dir)
    return r.select("msg_id", "side", "arrival_ts", format_utc_seconds(spark, F.col("arrival_ts")).alias("arrival_text"))


def tumbling_window(spark: SparkSession, base_dir: str) -> DataFrame:
    r = records(spark, base_dir).withColumn("w", window_index(F.col("arrival_ts")))
    return r.select("msg_id", "side", "arrival_ts", window_start(F.col("w")).alias("window_start"),
                    window_end(F.col("w")).alias("window_end"))


def redelivered_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """msg_ids delivered more than once per feed, and whether all copies agree byte for byte."""
    feeds = read_feeds(spark, base_dir)
    return (feeds.groupBy("side", "msg_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("arrival_ts", "value").alias("variants"))
            .where(F.col("copies") >= 2)
            .select("side", "msg_id", "copies", (F.col("variants") == 1).alias("identical")))


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows per side and reason, and their share of the side's rows; one pass over the feeds."""
    rejected = F.col("reason").isNotNull()
    per_reason = decoded_feeds(spark, base_dir).groupBy("side", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.when(rejected, F.col("msg_id"))).alias("distinct_msg_ids"),
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("side"))
    return per_reason.withColumn("share", share).where(rejected).select(
        "side", "reason", "rows", "distinct_msg_ids", "first_arrival", "last_arrival", "share")


def hourly_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = decoded_feeds(spark, base_dir)
    valid = F.col("reason").isNull()
    phone = F.when(valid & F.col("phone").isNotNull() & (F.col("phone") != ""), F.col("phone"))
    return (decoded.groupBy(utc_hour(F.col("arrival_ts")).alias("hour"), "side")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(valid).alias("valid"),
                 F.count_if(~valid).alias("rejected"), F.count_distinct(phone).alias("distinct_phones")))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per town and need expected in each hour from the hours before it, and those that came.

    The last rows are for the hour to come. Redeliveries count once: copies of a
    message share its hour, town and need.
    """
    requests = records(spark, base_dir, ("side", "msg_id", "arrival_ts", "city", "necessity")).filter(
        F.col("side") == S.AFFECTED)
    hourly = requests.groupBy(utc_hour(F.col("arrival_ts")).alias("hour"), "city", "necessity").agg(
        F.count_distinct("msg_id").alias("n"))
    return forecast_by_mean(materialize(hourly, "hourly-requests"), ["city", "necessity"])


def vocabulary_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every exact value of the three match fields with per-side counts.

    The three fields are unpivoted with ``stack`` and counted in one aggregate.
    """
    r = records(spark, base_dir)
    long = r.select("side", F.expr("stack(3, 'city', city, 'necessity', necessity, "
                                   "'disponibility', disponibility) as (field, value)"))
    agg = long.groupBy("field", "value").agg(
        F.count_if(F.col("side") == S.AFFECTED).alias("affected_records"),
        F.count_if(F.col("side") == S.VOLUNTEER).alias("volunteer_records"))
    return agg.withColumn("one_sided", (F.col("affected_records") == 0) | (F.col("volunteer_records") == 0))


def _key_counts(r: DataFrame) -> DataFrame:
    return r.groupBy(*K).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("side") == S.AFFECTED).alias("affected_records"),
        F.count_if(F.col("side") == S.VOLUNTEER).alias("volunteer_records"))


def hot_keys(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` keys by record count, ties broken by the key in binary order.

    A top-k over the aggregated keys: Spark plans ``orderBy().limit()`` as a
    per-partition top-k followed by one merge of at most ``top`` rows per task.
    """
    counts = materialize(_key_counts(records(spark, base_dir)))
    order = [F.col("records").desc(), *[F.col(c).asc() for c in K]]
    top_rows = counts.orderBy(*order).limit(top)
    ranked = top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return with_scalars(ranked, counts.agg(F.sum("records").alias("total"))).select(
        "rank", *K, "records", "affected_records", "volunteer_records",
        (F.col("records") / F.col("total")).alias("share"))


def need_demand_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    r = records(spark, base_dir)
    return (r.groupBy(utc_day(spark, F.col("arrival_ts")).alias("day"), "city", "necessity")
            .agg(F.count_if(F.col("side") == S.AFFECTED).alias("affected_records"),
                 F.count_if(F.col("side") == S.VOLUNTEER).alias("volunteer_records"))
            .withColumn("gap", F.col("affected_records") - F.col("volunteer_records")))


def need_classifier(spark: SparkSession, base_dir: str, holdout_modulus: int = 5) -> DataFrame:
    """Predict each message's need code from its text.

    Trained on simulator-made records (those with an id) whose msg_id is not
    a multiple of ``holdout_modulus``; the multiples are held out to measure
    accuracy. Every record with a non-empty message is scored; without any to
    train on there are no predictions.
    """
    r = materialize(records(spark, base_dir).where(has_text())
                    .select("msg_id", "side", "record_id", "message", "necessity"))
    training = r.where(F.col("record_id").isNotNull() & (F.col("msg_id") % holdout_modulus != 0))
    if training.isEmpty():
        return r.select("msg_id", "side", F.lit(None).cast("string").alias("predicted_necessity")).where(F.lit(False))
    model = fit_need_model(training)
    scored = predict_need(model, r).select("msg_id", "side", "predicted_necessity")
    return consistent_per_id(scored, "msg_id", "predicted_necessity")


def retry_inflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and match key: fresh records against records republished by an earlier round.

    A record with ``processed > 0`` has already failed to match at least once
    and came back through its feed; a high share of them on a key means the
    retry loop, not new demand or supply, is filling its pool.
    """
    r = records(spark, base_dir)
    retried = F.col("processed") > 0
    return (r.groupBy(utc_day(spark, F.col("arrival_ts")).alias("day"), *K)
            .agg(F.count_if(~retried).alias("fresh_records"), F.count_if(retried).alias("retried_records"),
                 F.count_if(retried & (F.col("side") == S.AFFECTED)).alias("retried_affected"),
                 F.count_if(retried & (F.col("side") == S.VOLUNTEER)).alias("retried_volunteers"))
            .withColumn("retried_share", F.col("retried_records") / (F.col("fresh_records") + F.col("retried_records"))))


# What senders are expected to put into a payload, by JSON type.
EXPECTED_FIELDS = {
    "text": ("affected_id", "volunteer_id", "timestamp", "type", "name", "phone", "category", "message", "necessity",
             "city", "disponibility"),
    "number": ("latitude", "longitude", "processed"),
}


def payload_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and feed, every unknown payload field and every known one that came with another type.

    Covers all payloads that are one JSON object, usable or not. Each is read
    once as a map of VARIANT values, so that fields nobody asked for show up
    too. Of a repeated field the last value counts; null is a value that any
    known field may have.
    """
    feeds = read_feeds(spark, base_dir)
    parsed = feeds.select("side", "arrival_ts", *[c.alias(n) for n, c in parse_stage(
        F.col("side"), F.col("value"), "map<string, variant>").items()])
    first = F.when((F.size("__objects") == 1) & F.col("__utf8_ok"), F.try_element_at("__objects", F.lit(1)))
    fields = parsed.select("side", "arrival_ts", F.map_entries(first).alias("fields"))
    names = F.col("fields.key")
    last = F.filter("fields", lambda field, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), field["key"]))
    once = F.when(F.size(F.array_distinct(names)) == F.size(names), F.col("fields")).otherwise(last)
    found = fields.select("side", "arrival_ts", F.explode(once).alias("field")).select(
        "side", "arrival_ts", F.col("field.key").alias("field"),
        json_type(F.coalesce(F.schema_of_variant("field.value"), F.lit("VOID"))).alias("json_type"))
    expected = F.lit(None).cast("string")
    for kind, known in EXPECTED_FIELDS.items():
        expected = F.when(F.col("field").isin(*known), F.lit(kind)).otherwise(expected)
    departs = F.col("expected_type").isNull() | ~F.col("json_type").isin("null") & (F.col("json_type") != F.col("expected_type"))
    return (found.withColumn("expected_type", expected).where(departs)
            .groupBy(utc_day(spark, F.col("arrival_ts")).alias("day"), "side", "field", "json_type", "expected_type")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("arrival_ts").alias("first_arrival")))


SESSION_GAP_SECONDS = 420  # as long as a message stays in matching: seven windows of a minute


def request_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages of one phone that follow each other within seven minutes, as one call for help or offer."""
    deliveries = records(spark, base_dir, ("side", "msg_id", "arrival_ts", "phone", *K))
    return sessions(deliveries.dropDuplicates(["side", "msg_id"]), SESSION_GAP_SECONDS)
