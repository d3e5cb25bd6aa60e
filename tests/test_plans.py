"""Physical plans: no all-pairs joins, filters and column pruning reach the parquet scan."""

from __future__ import annotations

import datetime as dt

import pytest

from reliefmatch import schemas as S
from reliefmatch.plans import feeds, matching, serving, tuning

from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [matching.window_match, matching.single_round, matching.unmatched_affected,
                                   serving.phone_search, serving.matched_by_phone, serving.phone_history,
                                   feeds.hot_keys, tuning.approx_hot_keys, matching.pending_at_end],
                         ids=lambda f: f.__name__)
def test_no_all_pairs_joins(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_replay_pairs_by_equi_join(spark):
    plan = _plan(matching.replay_match(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


@pytest.mark.parametrize("query", [tuning.attempt_limit_sweep, matching.match_rate_by_key], ids=lambda f: f.__name__)
def test_firing_windows_stay_out_of_the_driver(spark, scratch, query):
    """They grow with the records, however small the compressed files look that they come from."""
    payload = b'{"city": "albal", "necessity": "palas", "disponibility": "morning"}'
    for side in S.SIDES:
        rows = [(i, dt.datetime(2026, 10, 28, 0, i), bytearray(payload)) for i in range(3)]
        spark.createDataFrame(rows, S.FEED).write.parquet(f"{scratch}/{side}_feed.parquet")
    plan = _plan(query(spark, scratch))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    alerts = _plan(serving.geolocated_alerts(spark, data_dir("sf0.001")))
    assert "isnotnull(affected_latitude" in alerts.lower()
    search = _plan(serving.phone_search(spark, data_dir("sf0.001")))
    # match_log is read for its two phone columns only
    assert "ReadSchema: struct<affected_phone:string,volunteer_phone:string>" in search
    hourly = _plan(feeds.hourly_arrivals(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<arrival_ts:timestamp,value:binary>" in hourly
