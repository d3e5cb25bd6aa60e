"""The result tables filed by phone, so that a search opens only the drawers of its phones.

Rows go to one of ``DRAWERS`` folders by a hash of their phone, a pair under each
of its two phones, and are sorted by phone within their files. Every run of a
matching job is filed as a run of its own (``sources.results``): filing it again
adds nothing, and nothing filed before is touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .results import RESULT_TABLES, Run, conform, table_of
from .tables import read_if_stored

DRAWERS = 256
PHONES = {"matched": ("affected_phone", "volunteer_phone"), "unmatched": ("phone",)}


def _drawer(phone: Column) -> Column:
    return F.pmod(F.xxhash64(phone), F.lit(DRAWERS)).cast("int")


def by_phone(rows: DataFrame, name: str) -> DataFrame:
    """The rows of a result table with ``filed_phone``, once for each phone in them; none for empty phones."""
    phones = F.array_distinct(F.array(*[F.col(c) for c in PHONES[name]]))
    return rows.select(F.explode(phones).alias("filed_phone"), "*").where("filed_phone != ''")


def file_by_phone(spark: SparkSession, out_dir: str, run_id: str, matched: DataFrame, unmatched: DataFrame) -> None:
    """File the pairs and expiries of the run ``run_id``, unless they are filed already."""
    run = Run(spark, out_dir, run_id)
    if run.stored:
        return
    for name, rows in (("matched", matched), ("unmatched", unmatched)):
        filed = by_phone(conform(rows, RESULT_TABLES[name][0]), name).withColumn("drawer", _drawer(F.col("filed_phone")))
        run.write(name, filed.hint("rebalance", "drawer").sortWithinPartitions("drawer", "filed_phone"), ("drawer",))
    run.publish()


def rows_of_phones(spark: SparkSession, out_dir: str, name: str, phones: DataFrame) -> DataFrame:
    """The filed rows of table ``name`` from the drawers that the phones in ``phones`` belong to.

    These hold other phones too, so the result is meant to be joined to the
    search. ``phones`` has one column; at most ``DRAWERS`` numbers reach the driver.
    """
    drawers = [str(r[0]) for r in phones.select(_drawer(F.col(phones.columns[0]))).distinct().collect()]
    schema = T.StructType([T.StructField("filed_phone", T.StringType()), *RESULT_TABLES[name][0].fields])
    if not drawers:
        return spark.createDataFrame([], schema)
    return read_if_stored(spark, f"{table_of(out_dir, name)}/drawer={{{','.join(drawers)}}}", schema)
