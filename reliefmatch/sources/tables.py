"""Batch and streaming readers for the stored tables, always with a declared schema.

A table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of part
files). Readers never infer a schema, so a producer that changes a type breaks
the read instead of the results.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S

TABLE_SCHEMAS = {
    "affected_feed": S.FEED,
    "volunteer_feed": S.FEED,
    "registrations": S.REGISTRATIONS,
    "places": S.PLACES,
    "match_log": S.MATCHED,
    "expired_log": S.UNMATCHED,
    "phone_lookups": S.PHONE_LOOKUPS,
    "live_deliveries": S.LIVE_DELIVERIES,
}

FEED_TABLES = {S.AFFECTED: "affected_feed", S.VOLUNTEER: "volunteer_feed"}


def table_path(base_dir: str, name: str) -> str:
    if not base_dir:
        raise ValueError(f"no input location given for table {name!r}")
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_path(spark: SparkSession, path: str, schema) -> DataFrame:
    if not path:
        raise ValueError("no input location given")
    return spark.read.schema(schema).parquet(path)


def read_if_stored(spark: SparkSession, path: str, schema, reader: DataFrameReader | None = None) -> DataFrame:
    """The table at ``path``, or no rows before anything was written there."""
    try:
        return (reader or spark.read).schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# Session setting: deal the feeds over so many partitions before decoding. For feeds stored as a few
# large files, which Parquet can only split by row group; feeds of many files need no such shuffle.
FEED_PARTITIONS = "spark.reliefmatch.feedPartitions"


def _dealt(feeds: DataFrame) -> DataFrame:
    partitions = feeds.sparkSession.conf.get(FEED_PARTITIONS, None)
    return feeds.repartition(int(partitions)) if partitions else feeds


def read_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both raw feeds as one DataFrame ``(side, msg_id, arrival_ts, value)``."""
    parts = [read_table(spark, base_dir, table).select(F.lit(side).alias("side"), "*")
             for side, table in FEED_TABLES.items()]
    return _dealt(parts[0].unionByName(parts[1]))


def read_feed_paths(spark: SparkSession, affected_path: str, volunteer_path: str) -> DataFrame:
    """Both raw feeds from explicit locations (for republished or exported feeds)."""
    a = read_path(spark, affected_path, S.FEED).select(F.lit(S.AFFECTED).alias("side"), "*")
    v = read_path(spark, volunteer_path, S.FEED).select(F.lit(S.VOLUNTEER).alias("side"), "*")
    return a.unionByName(v)


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``, file or folder.

    The streaming file source takes a folder or a glob, not a single file; a
    one-character class on the last character turns any path into a glob
    that matches only itself.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table (file or folder of files) read as a stream, in stored order."""
    if not path:
        raise ValueError("no input location given for the stream")
    return stream_folder(spark, exact_glob(path), schema, max_files_per_trigger)


def stream_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder read as a stream as it is.

    For a folder written by a streaming file sink this reads only the files
    the sink committed (its metadata log), never a half-written one.
    """
    if not path:
        raise ValueError("no input location given for the stream")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_feeds(spark: SparkSession, affected_path: str, volunteer_path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds as one stream ``(side, msg_id, arrival_ts, value)``."""
    a = stream_table(spark, affected_path, S.FEED, max_files_per_trigger)
    v = stream_table(spark, volunteer_path, S.FEED, max_files_per_trigger)
    return _dealt(a.select(F.lit(S.AFFECTED).alias("side"), "*")
                  .unionByName(v.select(F.lit(S.VOLUNTEER).alias("side"), "*")))
