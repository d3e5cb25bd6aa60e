"""Column functions for text: stripping, accent folding and timestamp rendering.

All of them are built-in Spark expressions (regexp_replace, translate,
date_format), so they run inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _java_class(chars: list[str]) -> str:
    """A Java regex character class holding exactly ``chars``."""
    return "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in chars) + "]"


# Unicode white space as the form strips it: every character for which
# Python's str.isspace() is true, which adds U+001C..U+001F to Java's \s.
WHITESPACE_CHARS = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
_WS = _java_class(WHITESPACE_CHARS)
_STRIP_PATTERN = f"^{_WS}+|{_WS}+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def _foldable_letters() -> tuple[str, str]:
    """Precomposed characters whose canonical decomposition is an ASCII letter
    followed only by combining marks, paired with that letter.

    Derived from the Unicode database rather than listed by hand.
    """
    src, dst = [], []
    for ch in map(chr, range(sys.maxunicode + 1)):
        if not unicodedata.decomposition(ch):
            continue
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) < 2:
            continue
        base, marks = nfd[0], nfd[1:]
        if base.isascii() and base.isalpha() and all(unicodedata.combining(m) for m in marks):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _foldable_letters()
# Combining diacritical marks, the block a decomposed spelling carries.
_COMBINING_MARKS = "[\\x{0300}-\\x{036f}]"


def fold_accents(col: Column) -> Column:
    """Fold accented Latin letters to ASCII letters of the same case.

    Composed letters are translated to their base letter and combining marks
    are dropped, so composed and decomposed spellings fold alike. Every other
    character, white space included, is kept.
    """
    return F.regexp_replace(F.translate(col, _FOLD_SRC, _FOLD_DST), _COMBINING_MARKS, "")


ISO_SECONDS_Z = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def format_utc_seconds(spark: SparkSession, ts: Column) -> Column:
    """Render a timestamp in UTC as ``YYYY-MM-DDTHH:MM:SSZ``, dropping fractions."""
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    shifted = ts if tz in ("UTC", "Etc/UTC", "GMT", "Z") else F.to_utc_timestamp(ts, tz)
    return F.date_format(shifted, ISO_SECONDS_Z)


def utc_day(spark: SparkSession, ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    shifted = ts if tz in ("UTC", "Etc/UTC", "GMT", "Z") else F.to_utc_timestamp(ts, tz)
    return F.to_date(shifted)


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour (hours are epoch-aligned)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3600)
