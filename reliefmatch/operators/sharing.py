"""Codes that stand for phone numbers in tables given to others."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def coded(phone: Column, secret: str) -> Column:
    """A code for each phone number, which only holders of ``secret`` can compute; null for null and ``''``.

    The code is the keyed SHA-256 hash (HMAC) of the number exactly as written.
    A plain hash would not do: all phone numbers can be tried in minutes. The
    secret travels inside the function, since a literal would show up in query
    plans and event logs.
    """
    if not secret:
        raise ValueError("a secret is needed to code phone numbers")
    key = secret.encode("utf-8")

    @F.pandas_udf("string")
    def code(phones: pd.Series) -> pd.Series:
        return phones.map(lambda p: hmac.new(key, p.encode("utf-8"), hashlib.sha256).hexdigest() if p else None)

    return code(phone)


def grid_cell(degrees: Column, limit: int) -> Column:
    """The 0.01-degree cell of a coordinate; null beyond ``limit`` degrees either way."""
    return F.when(degrees.between(-limit, limit), F.floor(degrees * 100).cast("bigint"))
