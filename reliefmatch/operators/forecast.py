"""Forecasts of the next hour's demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import with_scalars


def forecast_by_mean(counts: DataFrame, group: list[str]) -> DataFrame:
    """Forecast each group's next count as its mean over all earlier hours, hours without it counting 0.

    ``counts`` has ``(hour, *group, n)``, one row per hour and group with
    ``n > 0``; it is read several times, so it should be stored. Hours in which no group has a row
    are skipped. Returns ``hour, *group, expected, actual`` for every hour after a group's first,
    and for the hour that follows the last, whose ``actual`` is null.

    The hours are numbered in one task: there is one row for each, whatever the number of requests.
    """
    hours = counts.select("hour").distinct()
    coming = hours.agg((F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour")).filter("hour IS NOT NULL")
    numbered = hours.unionByName(coming).withColumn("earlier", F.row_number().over(Window.orderBy("hour")) - 1)
    counted = counts.join(numbered, "hour").select(*group, "earlier", "n")
    spans = with_scalars(counted.groupBy(*group).agg(F.min("earlier").alias("first")),
                         numbered.agg(F.max("earlier").alias("last")))
    every = spans.select("*", F.explode(F.sequence("first", "last")).alias("earlier"))
    came = F.coalesce("n", F.lit(0))
    before = Window.partitionBy(*group).orderBy("earlier").rowsBetween(Window.unboundedPreceding, -1)
    return (every.join(counted, [*group, "earlier"], "left")
            .withColumn("expected", F.sum(came).over(before) / F.col("earlier"))
            .filter(F.col("earlier") > F.col("first")).join(numbered, "earlier")
            .select("hour", *group, "expected", F.when(F.col("earlier") < F.col("last"), came).alias("actual")))
