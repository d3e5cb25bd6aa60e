"""The archive of raw deliveries: one folder per UTC day, every message held once.

Loading is a merge that only ever adds files. Of the archive it reads the
message ids of the days that the load touches; what is missing there joins the
same day folders. A load can therefore be repeated, split, or started again
after it broke off half-way: whatever had arrived counts as archived, and
nothing stored is rewritten. One load runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..functions.text import utc_day
from .tables import read_if_stored

ARCHIVE = T.StructType([T.StructField("side", T.StringType()), *S.FEED.fields, T.StructField("day", T.DateType())])
MESSAGE = ("day", "side", "msg_id")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived messages; none before the first load."""
    return read_if_stored(spark, path, ARCHIVE).select(ARCHIVE.names)


def merge_into_archive(deliveries: DataFrame, path: str) -> None:
    """Add the messages of ``(side, msg_id, arrival_ts, value)`` rows that the archive does not hold yet.

    Rows of one side with equal ``msg_id`` are deliveries of one message and
    agree in arrival time and payload. Payloads are kept byte for byte, whether
    or not they can be decoded.

    Archived ids and deliveries meet in one shuffle by day and id, which also
    gives every task whole files of one or two days to write, however many
    messages a single day has.
    """
    spark = deliveries.sparkSession
    incoming = deliveries.select(utc_day(spark, F.col("arrival_ts")).alias("day"), "side", "msg_id", "arrival_ts", "value",
                                 F.lit(False).alias("archived"))
    days = [row["day"] for row in incoming.select("day").distinct().collect()]  # a row per calendar day
    known = read_archive(spark, path).where(F.col("day").isin(days)).select(*MESSAGE, F.lit(True).alias("archived"))
    messages = (incoming.unionByName(known, allowMissingColumns=True)
                .repartitionByRange(*MESSAGE).groupBy(*MESSAGE)
                .agg(F.min("arrival_ts").alias("arrival_ts"), F.min("value").alias("value"),
                     F.bool_or("archived").alias("archived")))
    (messages.where(~F.col("archived")).select(ARCHIVE.names)
     .write.mode("append").partitionBy("day").parquet(path))
