"""Epoch-aligned tumbling windows over arrival time.

Windows are numbered ``w = floor(epoch microseconds / window length)``, so they
are half-open: 59.999 s and 60.000 s past a boundary fall in different
windows. Working with the integer number keeps joins and window arithmetic
(``w + 1``, ``m - w``) exact; ``window_start`` turns it back into a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WINDOW_SECONDS = 60
DEFAULT_MAX_ATTEMPTS = 7


def window_index(ts: Column, window_seconds: int | Column = DEFAULT_WINDOW_SECONDS) -> Column:
    """The number of the window holding ``ts``."""
    length = window_seconds if isinstance(window_seconds, Column) else F.lit(window_seconds)
    return F.floor(F.unix_micros(ts) / (length.cast("bigint") * 1_000_000)).cast("bigint")


def window_start(w: Column, window_seconds: int | Column = DEFAULT_WINDOW_SECONDS) -> Column:
    length = window_seconds if isinstance(window_seconds, Column) else F.lit(window_seconds)
    return F.timestamp_seconds(w * length.cast("bigint"))


def window_end(w: Column, window_seconds: int | Column = DEFAULT_WINDOW_SECONDS) -> Column:
    return window_start(w + 1, window_seconds)
