"""Values that parsers, clocks and time zones get wrong. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickguard.functions.json import parse_event, parse_event_lenient
from clickguard.functions.text import strip_control
from clickguard.operators.events import project_events
from clickguard.operators.gaps import click_view_gaps
from clickguard.plans import quality, reports
from tests.helpers import EVENTS, UTC, events

NOT_ONE_OBJECT = [
    '{"ip":"a","event":"view"} xyz', '{"ip":"a"}{"ip":"b"}', '{"ip":"a"},{"ip":"b"}', '{"ip":"a"}]',
    '{"ip":"a","unix_time":NaN}', '{"ip":"a"', "[]", "", '{"ip":"a"},',
]


@pytest.mark.parametrize("parse", [parse_event, parse_event_lenient])
def test_only_a_single_json_object_is_an_event(spark, parse):
    texts = spark.createDataFrame([(t,) for t in [*NOT_ONE_OBJECT, '{"ip":"a"}', '{"ip":"a"} ']], "t STRING")
    ok = [r["ok"] for r in texts.select("t", parse(F.col("t"))["ok"].alias("ok")).collect()]
    assert ok == [False] * len(NOT_ONE_OBJECT) + [True, True]


def test_only_control_characters_are_stripped(spark):
    rows = spark.createDataFrame([("\t a \x85",), ("a \n",)], "t STRING")
    assert [r[0] for r in rows.select(strip_control("t")).collect()] == ["a \x85", "a"]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_projected_times_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        # 02:30 on this day does not exist in Los Angeles.
        rows = spark.sql("SELECT 1L event_id, TIMESTAMP_NTZ'2024-03-10 02:30:00.5' ts, 7L user_id, "
                         "'view' event_type, 1D value, '{\"k\": 3}' props")
        row = project_events(rows).select("unix_time", F.unix_micros("timestamp"), "category_id").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=UTC).timestamp())
    assert tuple(row) == (expected, expected * 1_000_000 + 500_000, 3)


def test_times_in_nanoseconds_are_quarantined_and_in_no_report(spark, tmp_path):
    now = dt.datetime(2024, 1, 1, tzinfo=UTC)
    seconds = int(now.timestamp())
    times = [seconds, seconds * 10**9, seconds + 300, seconds + 301, seconds - 7 * 86_400 - 1]
    spark.createDataFrame([(i, t, 1, "192.0.2.1", "view", now) for i, t in enumerate(times)], EVENTS) \
        .write.parquet(str(tmp_path / "click_events.parquet"))
    reasons = dict(quality.landed_events_validation(spark, str(tmp_path)).collect())
    assert reasons == {0: None, 1: "future_time", 2: None, 3: "future_time", 4: "old_time"}
    assert sum(r["events"] for r in reports.late_events_by_event_window(spark, str(tmp_path)).collect()) == 4
    assert sum(r["views"] for r in reports.category_click_through(spark, str(tmp_path)).collect()) == 4


def test_gaps_at_time_zero_span_their_groups(spark):
    rows = events(spark, [(1, 5, 1, "a", "view", 0)]).where("false").union(spark.createDataFrame(
        [(1, 0, 1, "a", "click", None), (250_000, 0, 1, "a", "view", None), (3, 9, 1, "a", "view", None),
         (2, None, 1, "a", "click", None)], EVENTS))
    assert {r["seq"]: r["gap"] for r in click_view_gaps(rows).collect()} == {250_000: 0, 3: 9}
