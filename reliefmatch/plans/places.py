"""Enrichment jobs joining records to town centres: coverage, positions, jitter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.geo import jitter
from ..sources.tables import read_table
from .feeds import records

DEFAULT_SEED = 17


def _places(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "places").select(
        "city", F.col("latitude").alias("__lat"), F.col("longitude").alias("__lon"))


def place_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    per_city = records(spark, base_dir).groupBy("city").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("side") == S.AFFECTED).alias("affected_records"))
    j = per_city.join(_places(spark, base_dir), "city", "left")
    found = F.col("__lat").isNotNull()
    return j.select("city", "records", "affected_records", found.alias("in_places"),
                    (found & (F.col("__lat") == 0.0) & (F.col("__lon") == 0.0)).alias("failed_geocode"))


def positioned_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record with a position: its own, else its town's centre, else (0, 0)."""
    r = records(spark, base_dir).select("msg_id", "side", "city", "latitude", "longitude")
    j = r.join(_places(spark, base_dir), "city", "left")
    own = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    found = F.col("__lat").isNotNull()
    zero = F.lit(0.0)
    return j.select(
        "msg_id", "side", "city",
        F.when(own, F.col("latitude")).when(found, F.col("__lat")).otherwise(zero).alias("latitude"),
        F.when(own, F.col("longitude")).when(found, F.col("__lon")).otherwise(zero).alias("longitude"),
        F.when(own, F.lit("payload")).when(found, F.lit("places")).otherwise(F.lit("default")).alias("coord_source"))


def city_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    return positioned_records(spark, base_dir)


def jitter_coordinates(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    p = positioned_records(spark, base_dir).where(F.col("coord_source").isin("places", "default"))
    return p.select("msg_id", "city",
                    jitter(F.col("latitude"), F.col("msg_id"), seed, "lat").alias("latitude"),
                    jitter(F.col("longitude"), F.col("msg_id"), seed, "lon").alias("longitude"))
