"""The archive of raw deliveries: repeatable loads, late messages, interrupted loads."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reliefmatch import schemas as S
from reliefmatch.sources.archive import merge_into_archive, read_archive
from reliefmatch.sources.tables import read_feeds

from conftest import data_dir

DELIVERY = f"side string, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in S.FEED.fields)}"


def _messages(df):
    return sorted((r.side, r.msg_id, r.arrival_ts, bytes(r.value), r.day) for r in df.collect())


def _expected():
    found = set()
    for side in ("affected", "volunteer"):
        for m in pq.read_table(f"{data_dir('odd')}/{side}_feed.parquet").to_pylist():
            at = m["arrival_ts"].replace(tzinfo=None)
            found.add((side, m["msg_id"], at, m["value"], at.date()))
    return sorted(found)


def _files(path):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
            for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_loads_in_parts_and_repeats_give_one_archive(spark, scratch):
    feeds = read_feeds(spark, data_dir("odd"))
    merge_into_archive(feeds, f"{scratch}/once")
    want = _expected()
    assert _messages(read_archive(spark, f"{scratch}/once")) == want
    stored = _files(f"{scratch}/once")
    merge_into_archive(feeds, f"{scratch}/once")
    assert _files(f"{scratch}/once") == stored

    part = F.pmod(F.xxhash64("value", "arrival_ts"), F.lit(3))
    for i in (2, 0, 1):
        merge_into_archive(feeds.where(part <= i), f"{scratch}/parts")
    assert _messages(read_archive(spark, f"{scratch}/parts")) == want


def test_late_messages_join_their_day(spark, scratch):
    def load(*rows):
        merge_into_archive(spark.createDataFrame(list(rows), DELIVERY), scratch)

    first, late = dt.datetime(2026, 10, 28, 23, 59, 59), dt.datetime(2026, 10, 28, 0, 0)
    assert read_archive(spark, f"{scratch}/none").count() == 0
    load(("affected", 1, first, b"{bad"), ("affected", 1, first, b"{bad"), ("volunteer", 1, first, b""))
    kept = _files(scratch)
    load(("affected", 2, late, b"\xff\x00"), ("affected", 3, first + dt.timedelta(seconds=1), b"x"))
    load(("affected", 2, late, b"\xff\x00"))
    day = dt.date(2026, 10, 28)
    assert _messages(read_archive(spark, scratch)) == [
        ("affected", 1, first, b"{bad", day), ("affected", 2, late, b"\xff\x00", day),
        ("affected", 3, dt.datetime(2026, 10, 29), b"x", dt.date(2026, 10, 29)), ("volunteer", 1, first, b"", day)]
    assert kept.items() <= _files(scratch).items()  # nothing stored was rewritten


def test_load_goes_on_after_it_broke_off(spark, scratch):
    """A load that stopped between two of its files has stored some of its messages; the next adds the rest."""
    feeds = read_feeds(spark, data_dir("odd"))
    merge_into_archive(feeds.where("msg_id % 5 = 0"), scratch)
    merge_into_archive(feeds, scratch)
    assert _messages(read_archive(spark, scratch)) == _expected()


def test_only_touched_days_are_read(spark, scratch):
    rows = [("affected", i, dt.datetime(2026, 11, 1) + dt.timedelta(days=i), b"x") for i in range(6)]
    merge_into_archive(spark.createDataFrame(rows, DELIVERY), scratch)
    one_day = read_archive(spark, scratch).where(F.col("day").isin([dt.date(2026, 11, 3)])).select("msg_id")
    assert len(one_day.inputFiles()) == 6 and one_day.collect()[0].msg_id == 2
    assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().executedPlan().toString()
