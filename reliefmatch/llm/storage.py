"""Intermediate tables on the shared checkpoint folder."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

from ..session import fresh_location


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back.

    Cuts the lineage at files every executor sees, so a lost executor costs a
    re-read, and the compressed columns take less room than a checkpoint of
    whole rows.
    """
    path = fresh_location(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fetched(df: DataFrame) -> pd.DataFrame:
    """A result of bounded size on the driver, moved in columns rather than as Python rows."""
    return df.toArrow().to_pandas()
