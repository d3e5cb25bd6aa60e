"""Jobs over raw form submissions: validation, intake, funnel, repeat registrants, name folding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import fold_accents, strip_ws, utc_day
from ..operators import registration as R
from ..sources.tables import read_table


def registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "registrations")


def validate_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.validate(registrations(spark, base_dir)).select("reg_id", "accepted", "reason")


def registration_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    accepted, _ = R.intake(registrations(spark, base_dir))
    return accepted.select(*R.INTAKE_COLUMNS)


def registration_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    checked = R.validate(registrations(spark, base_dir))
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    return (checked.groupBy(utc_day(spark, F.col("submitted_ts")).alias("day"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.count_if(F.col("user_type") == "Afectado").alias("affected"),
                 F.count_if(F.col("user_type") == "Voluntario").alias("volunteer")))


def repeat_registrants(spark: SparkSession, base_dir: str) -> DataFrame:
    checked = R.validate(registrations(spark, base_dir)).where(F.col("accepted"))
    return (checked.groupBy(strip_ws(F.col("phone")).alias("phone"))
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.count_if(F.col("user_type") == "Afectado").alias("as_affected"),
                 F.count_if(F.col("user_type") == "Voluntario").alias("as_volunteer"),
                 F.count_distinct("necessity").alias("distinct_needs"),
                 F.min("submitted_ts").alias("first_ts"), F.max("submitted_ts").alias("last_ts"))
            .where(F.col("registrations") >= 2))


def fold_names(spark: SparkSession, base_dir: str) -> DataFrame:
    r = registrations(spark, base_dir)
    return r.select("reg_id", "name", fold_accents(F.col("name")).alias("name_folded"))


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.

# Leading and trailing white space as the form strips it (the same characters as ``functions.text``).
WS_CLASS = "[\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{b}]"


def strip_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


REASON_SQL = f"""CASE
    WHEN name IS NULL OR {strip_sql('name')} = '' THEN 'blank_name'
    WHEN phone IS NULL OR {strip_sql('phone')} = '' THEN 'blank_phone'
    WHEN phone = '+34 ' THEN 'default_phone'
    WHEN user_type IS NULL OR user_type NOT IN ('Afectado', 'Voluntario') THEN 'bad_role'
    WHEN category IS NULL OR necessity IS NULL OR category || '|' || necessity NOT IN (
        'Suministros|Productos de limpieza', 'Suministros|Comida y bebida', 'Botas|Botas',
        'Limpieza|Palas', 'Limpieza|Escobas', 'Medicinas|Medicinas',
        'Transporte|Transporte', 'Refugio|Refugio') THEN 'bad_label'
    WHEN disponibility IS NULL OR lower(disponibility) NOT IN ('manana', 'tarde') THEN 'bad_slot'
    END"""

VALIDATE_REGISTRATIONS_SQL = f"""
SELECT reg_id, reason IS NULL AS accepted, reason FROM (SELECT reg_id, {REASON_SQL} AS reason FROM registrations)
"""

REGISTRATION_FUNNEL_SQL = f"""
SELECT CAST(submitted_ts AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(reason, 'accepted') AS outcome,
       COUNT(*) AS registrations,
       COUNT(*) FILTER (WHERE user_type = 'Afectado') AS affected,
       COUNT(*) FILTER (WHERE user_type = 'Voluntario') AS volunteer
FROM (SELECT *, {REASON_SQL} AS reason FROM registrations)
GROUP BY ALL
"""

REPEAT_REGISTRANTS_SQL = f"""
SELECT {strip_sql('phone')} AS phone, COUNT(*) AS registrations,
       COUNT(*) FILTER (WHERE user_type = 'Afectado') AS as_affected,
       COUNT(*) FILTER (WHERE user_type = 'Voluntario') AS as_volunteer,
       COUNT(DISTINCT necessity) AS distinct_needs, MIN(submitted_ts) AS first_ts, MAX(submitted_ts) AS last_ts
FROM (SELECT *, {REASON_SQL} AS reason FROM registrations) WHERE reason IS NULL
GROUP BY 1 HAVING COUNT(*) >= 2
"""
