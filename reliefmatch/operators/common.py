"""Small shared building blocks."""

from __future__ import annotations

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import fresh_location


def with_scalars(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate ``total`` to every row of ``df``.

    Each column becomes a scalar subquery: Spark computes the aggregate once
    and uses the value as a constant, so no join (and no cross join) is
    planned and ``df`` is not moved.
    """
    for name in total.columns:
        df = df.withColumn(name, total.select(name).scalar())
    return df


def observed(seen: Observation, **without_rows) -> dict:
    """What a finished query observed, or ``without_rows`` if it had no input.

    Spark drops an observation together with a part of the plan that turns out
    to be empty, and PySpark then fails to read it.
    """
    try:
        return seen.get
    except Py4JError:
        return without_rows


def materialize(df: DataFrame, purpose: str = "intermediate") -> DataFrame:
    """Compute ``df`` once and cut its lineage, for plans that read it more than once.

    The rows are written as Parquet below the session's checkpoint folder
    (``spark.checkpoint.dir``, shared on a cluster) and read back: a lost
    executor costs a re-read, each reader takes only the columns it uses, and
    the compressed columns take less room than a checkpoint of whole rows.
    """
    path = fresh_location(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, group: list[str], order: list[str], number: str, parts: int = 64) -> DataFrame:
    """Number the rows of each group from 0, with no task sorting a whole group.

    Each group is dealt over ``parts`` by a hash of ``order``. Rows are
    numbered within their part, after all rows of the parts before it. The
    numbers are gapless and depend only on the rows, provided that ``order``
    tells the rows of a group apart. ``rows`` is read twice, so it should be stored.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        *group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order)) - 1
    return (dealt.withColumn("_place", place).join(starts, [*group, "_part"])
            .withColumn(number, F.col("_start") + F.col("_place")).drop("_part", "_place", "_start"))
