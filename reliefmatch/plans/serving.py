"""Serving jobs over the two result tables: the alert map and phone search.

Phone search answers a whole table of searches at once. Each result table is
first reduced to counts per phone (one partial aggregate), and the searches
are equi-joined to those counts, so a search never scans a table. The typed
phone is always a value in a join condition, never query text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.text import strip_ws
from ..functions.text import ISO_SECONDS_Z
from ..operators.common import materialize
from ..operators.components import components
from ..operators.sharing import coded, grid_cell
from ..sources.tables import read_table
from .registration import strip_sql

MATCHED_COLS = [f.name for f in S.MATCHED.fields]
UNMATCHED_COLS = [f.name for f in S.UNMATCHED.fields]


def _located() -> F.Column:
    return F.col("affected_latitude").isNotNull() & F.col("affected_longitude").isNotNull()


def _real_phone(c: str) -> F.Column:
    return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))


# Alert map ------------------------------------------------------------------

def geolocated_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "expired_log").where(_located())


def alert_center(alerts: DataFrame) -> DataFrame:
    """One row ``(n_alerts, center_latitude, center_longitude)``, or none without alerts."""
    return (alerts.agg(F.count(F.lit(1)).alias("n_alerts"),
                       F.avg("affected_latitude").alias("center_latitude"),
                       F.avg("affected_longitude").alias("center_longitude"))
            .where(F.col("n_alerts") > 0))


def alert_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_center(geolocated_alerts(spark, base_dir))


def alert_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    a = geolocated_alerts(spark, base_dir)
    return (a.groupBy(F.floor(F.col("affected_latitude") * 100).cast("bigint").alias("lat_cell"),
                      F.floor(F.col("affected_longitude") * 100).cast("bigint").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_if(F.col("type") == S.AFFECTED).alias("affected_alerts"),
                 F.count_distinct(_real_phone("phone")).alias("distinct_phones")))


def alert_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where alerts gather: grid cells with alerts that touch, in any number of steps, with their common centre.

    A cluster is named by its first cell, by latitude and then longitude. Alerts
    outside the range of coordinates are left out. Only cells are linked, never
    alerts, so the work depends on the area covered and not on how many alerts share a cell.
    """
    a = geolocated_alerts(spark, base_dir).where(
        F.col("affected_latitude").between(-90, 90) & F.col("affected_longitude").between(-180, 180))
    row, column = (F.floor(F.col(f"affected_{axis}") * 100) for axis in ("latitude", "longitude"))
    # One number per cell, in the order of latitude and longitude: 100,000 numbers to a row.
    cells = materialize(a.groupBy(((row + 9_000) * 100_000 + column + 18_000).cast("bigint").alias("cell")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("affected_latitude").alias("lat"), F.sum("affected_longitude").alias("lon")))
    neighbours = cells.select("cell", F.explode(F.array(*[F.col("cell") + step for step in (1, 99_999, 100_000, 100_001)]))
                              .alias("b"))
    links = neighbours.join(cells.select(F.col("cell").alias("b")), "b").select(F.col("cell").alias("a"), "b")
    roots = components(links).withColumnRenamed("node", "cell")
    clusters = cells.join(roots, "cell", "left").groupBy(F.coalesce("root", "cell").alias("root")).agg(
        F.count(F.lit(1)).alias("cells"), F.sum("n").alias("n_alerts"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"))
    return clusters.select(
        (F.floor(F.col("root") / 100_000) - 9_000).cast("bigint").alias("lat_cell"),
        (F.col("root") % 100_000 - 18_000).cast("bigint").alias("lon_cell"), "cells", "n_alerts",
        (F.col("lat") / F.col("n_alerts")).alias("center_latitude"), (F.col("lon") / F.col("n_alerts")).alias("center_longitude"))


def geolocate_form_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expired requests placed on the map, at their town's centre when they carry no position."""
    e = read_table(spark, base_dir, "expired_log").where(F.col("type") == S.AFFECTED)
    places = read_table(spark, base_dir, "places").select(
        F.col("city").alias("__place"), F.col("latitude").alias("__lat"), F.col("longitude").alias("__lon"))
    keyed = e.withColumn("__place", F.lower(strip_ws(F.col("city"))))
    j = keyed.join(places, "__place", "left")
    own = _located()
    found = F.col("__lat").isNotNull()
    zero = F.lit(0.0)
    return j.select(
        *[c for c in UNMATCHED_COLS if c not in ("affected_latitude", "affected_longitude")],
        F.when(own, F.col("affected_latitude")).when(found, F.col("__lat")).otherwise(zero).alias("affected_latitude"),
        F.when(own, F.col("affected_longitude")).when(found, F.col("__lon")).otherwise(zero).alias("affected_longitude"),
        F.when(own, F.lit("payload")).when(found, F.lit("places")).otherwise(F.lit("default")).alias("coord_source"),
    ).select(*UNMATCHED_COLS, "coord_source")


def unserved_needs(spark: SparkSession, base_dir: str) -> DataFrame:
    e = read_table(spark, base_dir, "expired_log").where(F.col("type") == S.AFFECTED)
    return e.groupBy("city", "necessity").agg(
        F.count(F.lit(1)).alias("expired"),
        F.count_distinct(_real_phone("phone")).alias("distinct_phones"),
        F.count_if(_located()).alias("located"))


def missed_pairings(spark: SparkSession, base_dir: str) -> DataFrame:
    e = read_table(spark, base_dir, "expired_log")
    return (e.groupBy("city", "necessity", "disponibility")
            .agg(F.count_if(F.col("type") == S.AFFECTED).alias("affected_expired"),
                 F.count_if(F.col("type") == S.VOLUNTEER).alias("volunteer_expired"))
            .where((F.col("affected_expired") > 0) & (F.col("volunteer_expired") > 0)))


# Phone search ---------------------------------------------------------------

def _matched_phones(match_log: DataFrame, keep: list[str]) -> DataFrame:
    """match_log rows once per distinct phone on them (a phone on both sides counts once)."""
    phones = F.array_distinct(F.array("affected_phone", "volunteer_phone"))
    return match_log.select(*keep, F.explode(phones).alias("__phone")).where(F.col("__phone").isNotNull())


def search_counts(lookups: DataFrame, match_log: DataFrame, expired_log: DataFrame) -> DataFrame:
    """Per search: matched and expired row counts for the typed phone and a status."""
    return phone_counts(lookups, _matched_phones(match_log, []), expired_log.select(F.col("phone").alias("__phone")))


def phone_counts(lookups: DataFrame, matched_phones: DataFrame, expired_phones: DataFrame) -> DataFrame:
    """The counts of ``search_counts`` from the phones of the result tables.

    The result tables come as one column ``__phone``, a row for each phone in
    each of their rows. They are cut down to the searched phones before anything
    is counted, so a few searches never aggregate a whole table.
    """
    wanted = lookups.select(F.col("phone_input").alias("__phone")).where("__phone != ''").distinct()
    m = (matched_phones.join(wanted, "__phone", "left_semi")
         .groupBy("__phone").agg(F.count(F.lit(1)).alias("__nm")))
    u = (expired_phones.join(wanted, "__phone", "left_semi")
         .groupBy("__phone").agg(F.count(F.lit(1)).alias("__nu")))
    q = lookups.withColumn("__phone", F.col("phone_input"))
    j = q.join(m, "__phone", "left").join(u, "__phone", "left")
    refused = F.col("phone_input") == ""
    nm = F.when(refused, F.lit(None)).otherwise(F.coalesce(F.col("__nm"), F.lit(0))).cast("bigint")
    nu = F.when(refused, F.lit(None)).otherwise(F.coalesce(F.col("__nu"), F.lit(0))).cast("bigint")
    status = (F.when(refused, F.lit("refused"))
              .when((nm > 0) & (nu > 0), F.lit("both"))
              .when(nm > 0, F.lit("matched"))
              .when(nu > 0, F.lit("unmatched"))
              .otherwise(F.lit("neither")))
    return j.select("lookup_id", "phone_input", status.alias("status"), nm.alias("n_matched"),
                    nu.alias("n_unmatched"))


def phone_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_counts(read_table(spark, base_dir, "phone_lookups"),
                         read_table(spark, base_dir, "match_log"),
                         read_table(spark, base_dir, "expired_log"))


def phone_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored numbers for searches that found nothing: written differently, or one digit off.

    Only the last nine digits count. Each number is filed nine times, with one
    digit masked at a time: numbers that differ in one digit share exactly the
    entry that masks it, and equal numbers share all nine, of which one counts.
    """
    def filed(df: DataFrame, phone: str, name: str) -> DataFrame:
        digits = F.regexp_replace(phone, "[^0-9]", "")
        masks = F.array(*[F.struct(F.lit(i).alias("masked"), F.concat(
            F.col(name).substr(1, i - 1), F.lit("*"), F.col(name).substr(i + 1, 9 - i)).alias("entry")) for i in range(1, 10)])
        return (df.where(F.length(digits) >= 9).withColumn(name, F.right(digits, F.lit(9)))
                .select("*", F.inline(masks)))

    searches = phone_search(spark, base_dir).where("status = 'neither'").select("lookup_id", "phone_input")
    phones = (_matched_phones(read_table(spark, base_dir, "match_log"), []).unionByName(
        read_table(spark, base_dir, "expired_log").select(F.col("phone").alias("__phone")))
        .distinct().withColumnRenamed("__phone", "suggested_phone"))
    met = filed(searches, "phone_input", "typed").join(filed(phones, "suggested_phone", "stored"), ["masked", "entry"])
    differs = F.col("typed") != F.col("stored")
    return met.where(differs | (F.col("masked") == 1)).select("lookup_id", "suggested_phone",
                                                              differs.cast("bigint").alias("differing_digits"))


def _searches(spark: SparkSession, base_dir: str) -> DataFrame:
    return (read_table(spark, base_dir, "phone_lookups").where(F.col("phone_input") != "")
            .select("lookup_id", F.col("phone_input").alias("__phone")))


def matched_by_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _matched_phones(read_table(spark, base_dir, "match_log"), MATCHED_COLS)
    return _searches(spark, base_dir).join(rows, "__phone").select("lookup_id", *MATCHED_COLS)


def unmatched_by_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = read_table(spark, base_dir, "expired_log").withColumn("__phone", F.col("phone"))
    return _searches(spark, base_dir).join(rows, "__phone").select("lookup_id", *UNMATCHED_COLS)


def phone_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per phone, its pairs by side, expiries by type and distinct match keys."""
    m = read_table(spark, base_dir, "match_log")
    e = read_table(spark, base_dir, "expired_log")
    key = F.struct("city", "necessity", "disponibility")
    zero = F.lit(0)
    one = F.lit(1)
    events = (m.select(F.col("affected_phone").alias("phone"), one.alias("pa"), zero.alias("pv"),
                       zero.alias("ea"), zero.alias("ev"), key.alias("key"))
              .unionByName(m.select(F.col("volunteer_phone").alias("phone"), zero.alias("pa"), one.alias("pv"),
                                    zero.alias("ea"), zero.alias("ev"), key.alias("key")))
              .unionByName(e.select("phone", zero.alias("pa"), zero.alias("pv"),
                                    (F.col("type") == S.AFFECTED).cast("int").alias("ea"),
                                    (F.col("type") == S.VOLUNTEER).cast("int").alias("ev"), key.alias("key"))))
    return (events.where(F.col("phone").isNotNull() & (F.col("phone") != ""))
            .groupBy("phone")
            .agg(F.sum("pa").cast("bigint").alias("pairs_as_affected"),
                 F.sum("pv").cast("bigint").alias("pairs_as_volunteer"),
                 F.sum("ea").cast("bigint").alias("expired_as_affected"),
                 F.sum("ev").cast("bigint").alias("expired_as_volunteer"),
                 F.count_distinct("key").alias("distinct_keys")))


SHARING_SECRET = "spark.reliefmatch.sharingSecret"  # Spark hides settings with "secret" in their names in its logs


def shareable_results(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Both result tables for people outside: no names, phones, messages or exact positions.

    Phones become codes that are the same in both tables and in every run with
    the same ``secret`` (by default the session's ``spark.reliefmatch.sharingSecret``); without one the
    job refuses to start. Positions become cells of the alert grid. Identical rows are kept.
    """
    secret = secret or spark.conf.get(SHARING_SECRET, None)
    if not secret:
        raise ValueError(f"no secret for the phone codes: set {SHARING_SECRET}")
    none = F.lit(None).cast("string")

    def shared(table: str, kind: Column, affected: Column, volunteer: Column, person: Column) -> DataFrame:
        return read_table(spark, base_dir, table).select(
            F.lit(table).alias("table_name"), kind.alias("type"), *S.MATCH_KEY, affected.alias("affected_code"),
            volunteer.alias("volunteer_code"), person.alias("person_code"),
            grid_cell(F.col("affected_latitude"), 90).alias("lat_cell"),
            grid_cell(F.col("affected_longitude"), 180).alias("lon_cell"))

    matched = shared("match_log", none, coded(F.col("affected_phone"), secret),
                     coded(F.col("volunteer_phone"), secret), none)
    return matched.unionByName(shared("expired_log", F.col("type"), none, none, coded(F.col("phone"), secret)))


def volunteer_load(spark: SparkSession, base_dir: str) -> DataFrame:
    m = read_table(spark, base_dir, "match_log").where(
        F.col("volunteer_phone").isNotNull() & (F.col("volunteer_phone") != ""))
    return m.groupBy("volunteer_phone").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("affected_phone").alias("distinct_affected_phones"),
        F.count_distinct(F.struct("city", "necessity", "disponibility")).alias("distinct_keys"),
        F.count_distinct("city").alias("distinct_cities"))


def _identical_rows(df: DataFrame, name: str) -> DataFrame:
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return copies.agg(F.lit(name).alias("table_name"),
                      F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows"),
                      F.count(F.lit(1)).alias("distinct_rows"),
                      F.coalesce(F.max("__copies"), F.lit(0)).cast("bigint").alias("max_copies"))


def identical_result_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [_identical_rows(read_table(spark, base_dir, t), t) for t in ("match_log", "expired_log")]
    both = parts[0].unionByName(parts[1])
    return both.select("table_name", "rows", "distinct_rows",
                       (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "max_copies")


# What a row of each result table must satisfy; a null answer is a failure.
PHONE = r"^\+34-[0-9]{9}\z"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def result_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of both result tables that break a rule, per table and rule; one pass over each table."""
    latitude, longitude = F.col("affected_latitude"), F.col("affected_longitude")
    position = {"half_position": latitude.isNull() == longitude.isNull(),
                "failed_geocode": ~F.coalesce(latitude.between(-0.005, 0.005) & longitude.between(-0.005, 0.005), F.lit(False))}
    written = F.col("timestamp").rlike(TIMESTAMP) & F.try_to_timestamp("timestamp", F.lit(ISO_SECONDS_Z)).isNotNull()
    rules = {
        "match_log": position | {
            "phone_format": F.col("affected_phone").rlike(PHONE) & F.col("volunteer_phone").rlike(PHONE),
            "missing_key": F.col("city").isNotNull() & F.col("necessity").isNotNull() & F.col("disponibility").isNotNull()},
        "expired_log": position | {
            "phone_format": F.col("phone").rlike(PHONE), "bad_type": F.col("type").isin(*S.SIDES),
            "too_few_attempts": F.col("processed") >= 7,
            "timestamp_format": F.col("timestamp").isNull() | (F.col("timestamp") == "") | written},
    }
    parts = []
    for table, kept in rules.items():
        failures = [F.struct(F.lit(name).alias("check_name"), F.count_if(~F.coalesce(rule, F.lit(False))).alias("failures"))
                    for name, rule in kept.items()]
        counted = read_table(spark, base_dir, table).agg(F.count(F.lit(1)).alias("rows_checked"), F.array(*failures).alias("f"))
        parts.append(counted.select(F.lit(table).alias("table_name"), "rows_checked", F.inline("f"))
                     .select("table_name", "check_name", "rows_checked", "failures"))
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.

GEOLOCATED_ALERTS_SQL = """
SELECT * FROM expired_log WHERE affected_latitude IS NOT NULL AND affected_longitude IS NOT NULL
"""

ALERT_MAP_SQL = """
SELECT COUNT(*) AS n_alerts, AVG(affected_latitude) AS center_latitude, AVG(affected_longitude) AS center_longitude
FROM expired_log WHERE affected_latitude IS NOT NULL AND affected_longitude IS NOT NULL
HAVING COUNT(*) > 0
"""

ALERT_GRID_SQL = """
SELECT CAST(floor(affected_latitude * 100) AS BIGINT) AS lat_cell,
       CAST(floor(affected_longitude * 100) AS BIGINT) AS lon_cell,
       COUNT(*) AS alerts, COUNT(*) FILTER (WHERE type = 'affected') AS affected_alerts,
       COUNT(DISTINCT CASE WHEN phone <> '' THEN phone END) AS distinct_phones
FROM expired_log WHERE affected_latitude IS NOT NULL AND affected_longitude IS NOT NULL
GROUP BY 1, 2
"""

UNSERVED_NEEDS_SQL = """
SELECT city, necessity, COUNT(*) AS expired,
       COUNT(DISTINCT CASE WHEN phone <> '' THEN phone END) AS distinct_phones,
       COUNT(*) FILTER (WHERE affected_latitude IS NOT NULL AND affected_longitude IS NOT NULL) AS located
FROM expired_log WHERE type = 'affected' GROUP BY city, necessity
"""

MISSED_PAIRINGS_SQL = """
SELECT city, necessity, disponibility,
       COUNT(*) FILTER (WHERE type = 'affected') AS affected_expired,
       COUNT(*) FILTER (WHERE type = 'volunteer') AS volunteer_expired
FROM expired_log GROUP BY city, necessity, disponibility
HAVING COUNT(*) FILTER (WHERE type = 'affected') > 0 AND COUNT(*) FILTER (WHERE type = 'volunteer') > 0
"""

PHONE_SEARCH_SQL = """
SELECT l.lookup_id, l.phone_input,
  CASE WHEN l.phone_input = '' THEN 'refused'
       WHEN m.n > 0 AND u.n > 0 THEN 'both' WHEN m.n > 0 THEN 'matched' WHEN u.n > 0 THEN 'unmatched'
       ELSE 'neither' END AS status,
  CASE WHEN l.phone_input = '' THEN NULL ELSE m.n END AS n_matched,
  CASE WHEN l.phone_input = '' THEN NULL ELSE u.n END AS n_unmatched
FROM phone_lookups l,
  LATERAL (SELECT COUNT(*) AS n FROM match_log
           WHERE affected_phone = l.phone_input OR volunteer_phone = l.phone_input) m,
  LATERAL (SELECT COUNT(*) AS n FROM expired_log WHERE phone = l.phone_input) u
"""

MATCHED_BY_PHONE_SQL = """
SELECT l.lookup_id, m.* FROM phone_lookups l JOIN match_log m
  ON l.phone_input <> '' AND (m.affected_phone = l.phone_input OR m.volunteer_phone = l.phone_input)
"""

UNMATCHED_BY_PHONE_SQL = """
SELECT l.lookup_id, e.* FROM phone_lookups l JOIN expired_log e
  ON l.phone_input <> '' AND e.phone = l.phone_input
"""

VOLUNTEER_LOAD_SQL = """
SELECT volunteer_phone, COUNT(*) AS pairs, COUNT(DISTINCT affected_phone) AS distinct_affected_phones,
       COUNT(DISTINCT (city, necessity, disponibility)) AS distinct_keys, COUNT(DISTINCT city) AS distinct_cities
FROM match_log WHERE volunteer_phone IS NOT NULL AND volunteer_phone <> '' GROUP BY volunteer_phone
"""

IDENTICAL_RESULT_ROWS_SQL = """
WITH m AS (SELECT COUNT(*) AS c FROM match_log GROUP BY ALL_COLUMNS_M),
     e AS (SELECT COUNT(*) AS c FROM expired_log GROUP BY ALL_COLUMNS_E)
SELECT 'match_log' AS table_name, SUM(c)::BIGINT AS rows, COUNT(*) AS distinct_rows,
       (SUM(c) - COUNT(*))::BIGINT AS repeated_rows, MAX(c)::BIGINT AS max_copies FROM m
UNION ALL
SELECT 'expired_log', SUM(c)::BIGINT, COUNT(*), (SUM(c) - COUNT(*))::BIGINT, MAX(c)::BIGINT FROM e
""".replace("ALL_COLUMNS_M", ", ".join(MATCHED_COLS)).replace("ALL_COLUMNS_E", ", ".join(UNMATCHED_COLS))

PHONE_HISTORY_SQL = """
WITH events AS (
  SELECT affected_phone AS phone, 1 AS pa, 0 AS pv, 0 AS ea, 0 AS ev, city, necessity, disponibility FROM match_log
  UNION ALL
  SELECT volunteer_phone, 0, 1, 0, 0, city, necessity, disponibility FROM match_log
  UNION ALL
  SELECT phone, 0, 0, CASE WHEN type = 'affected' THEN 1 ELSE 0 END, CASE WHEN type = 'volunteer' THEN 1 ELSE 0 END,
         city, necessity, disponibility FROM expired_log)
SELECT phone, SUM(pa)::BIGINT AS pairs_as_affected, SUM(pv)::BIGINT AS pairs_as_volunteer,
       SUM(ea)::BIGINT AS expired_as_affected, SUM(ev)::BIGINT AS expired_as_volunteer,
       COUNT(DISTINCT {'c': city, 'n': necessity, 'd': disponibility}) AS distinct_keys
FROM events WHERE phone IS NOT NULL AND phone <> '' GROUP BY phone
"""


def _geolocate_form_alerts_sql() -> str:
    own = "e.affected_latitude IS NOT NULL AND e.affected_longitude IS NOT NULL"
    return f"""
SELECT e.type, e.timestamp, e.name, e.phone, e.category, e.message, e.necessity, e.city, e.disponibility, e.processed,
       CASE WHEN {own} THEN e.affected_latitude WHEN p.city IS NOT NULL THEN p.latitude ELSE 0.0 END AS affected_latitude,
       CASE WHEN {own} THEN e.affected_longitude WHEN p.city IS NOT NULL THEN p.longitude ELSE 0.0 END
         AS affected_longitude,
       CASE WHEN {own} THEN 'payload' WHEN p.city IS NOT NULL THEN 'places' ELSE 'default' END AS coord_source
FROM expired_log e LEFT JOIN places p ON p.city = lower({strip_sql('e.city')})
WHERE e.type = 'affected'
"""


GEOLOCATE_FORM_ALERTS_SQL = _geolocate_form_alerts_sql()
