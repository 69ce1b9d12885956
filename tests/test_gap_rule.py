"""The click-to-view gap rule on hand-made event sequences."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickguard.operators.gaps import click_view_gaps, gap_rule, max_gaps
from clickguard.plans.detection import sliced_gaps
from tests.helpers import events, gap_events

# (events, largest gap, flagged) with a 250 s limit.
CASES = [
    ("c0 v250", 250, False),      # the limit is strict
    ("c0 v251", 251, True),
    ("c0", None, True),           # click only
    ("v0", None, True),           # view only
    ("v0 c10", None, True),       # no view after a click
    ("c0 v10 v300", 300, True),   # a view does not consume the click
    ("c0 c290 v300", 10, False),  # the latest click wins
    ("c0 v10 c900", 10, False),   # a trailing click is harmless
    ("v10 c0", 10, False),        # input is sorted first
    ("c0 v0", 0, False),          # same second, click first by seq
    ("v0 c0", None, True),        # same second, view first by seq
]


@pytest.mark.parametrize("spec,gap,flagged", CASES)
@pytest.mark.parametrize("bucket", [None, 60, 1])
def test_gap_cases(spark, spec, gap, flagged, bucket):
    row = gap_rule(gap_events(spark, spec), 250, bucket).collect()
    assert len(row) == 1
    assert row[0]["max_gap"] == gap
    assert row[0]["flagged"] is flagged


def test_sliced_gap_splits_a_prompt_pair(spark):
    # click at 29 s and view at 31 s of arrival time fall into two 30 s slices
    df = events(spark, [(0, 29, 1, "a", "click", 29), (1, 31, 1, "a", "view", 31)])
    rows = sorted(sliced_gaps(df).collect(), key=lambda r: r["slice_start"])
    assert [r["flagged"] for r in rows] == [True, True]
    assert gap_rule(df).collect()[0]["max_gap"] == 2


def test_null_times_are_ignored_but_the_address_is_kept(spark):
    df = events(spark, [(0, None, 1, "a", "click", 0), (1, None, 1, "a", "view", 1),
                        (2, 5, 1, "b", "click", 0), (3, None, 1, "b", "view", 0),
                        (4, 9, 1, "b", "view", 0)])
    got = {r["ip"]: (r["max_gap"], r["flagged"]) for r in gap_rule(df).collect()}
    assert got == {"a": (None, True), "b": (4, False)}
    views = {r["seq"]: r["gap"] for r in click_view_gaps(df).collect()}
    assert views == {4: 4}


def _brute(rows):
    """Largest gap per ip by direct replay of the definition."""
    out = {}
    for ip in {r[3] for r in rows}:
        evs = sorted((r for r in rows if r[3] == ip and r[1] is not None), key=lambda r: (r[1], r[0]))
        last, best = None, None
        for r in evs:
            if r[4] == "click":
                last = r[1]
            elif last is not None:
                best = r[1] - last if best is None else max(best, r[1] - last)
        out[ip] = best
    return out


event_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 400)),
        st.sampled_from(["a", "b", "c"]),
        st.sampled_from(["click", "view"]),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=15, deadline=None)
@given(event_rows, st.sampled_from([None, 1, 7, 60]))
def test_bucketed_gaps_equal_the_definition(spark, rows, bucket):
    full = [(i, t, 1, ip, ev, 0) for i, (t, ip, ev) in enumerate(rows)]
    df = events(spark, full)
    got = {r["ip"]: r["max_gap"] for r in max_gaps(df, (), bucket).collect()}
    assert got == _brute([(r[0], r[1], r[2], r[3], r[4]) for r in full])


@settings(max_examples=5, deadline=None)
@given(event_rows, st.integers(1, 6))
def test_result_does_not_depend_on_input_partitioning(spark, rows, parts):
    full = [(i, t, 1, ip, ev, 0) for i, (t, ip, ev) in enumerate(rows)]
    df = events(spark, full)
    a = sorted(map(tuple, gap_rule(df).collect()), key=str)
    b = sorted(map(tuple, gap_rule(df.repartition(parts)).collect()), key=str)
    assert a == b


def test_hot_address_split_by_minute_matches_whole_history(spark):
    from pyspark.sql import functions as F

    # Made-up traffic: address "hot" sends a third of 30,000 events over six
    # hours with gaps of up to several minutes; the rest is spread thinly.
    ids = spark.range(30_000)
    hot = F.col("id") % 3 == 0
    df = ids.select(
        F.col("id").alias("seq"),
        (F.lit(1_704_067_200) + F.pmod(F.xxhash64("id"), F.lit(6 * 3600))).alias("unix_time"),
        F.lit(1).cast("bigint").alias("category_id"),
        F.when(hot, F.lit("hot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 997).cast("string"))).alias("ip"),
        F.when(F.pmod(F.xxhash64("id", F.lit("e")), F.lit(5)) == 0, "click").otherwise("view").alias("event"),
        F.lit(None).cast("timestamp").alias("timestamp"),
    )
    whole = {r["seq"]: r["gap"] for r in click_view_gaps(df, (), None).collect()}
    split = {r["seq"]: r["gap"] for r in click_view_gaps(df, (), 60).collect()}
    assert whole == split
    assert max(g for g in whole.values() if g is not None) > 60


def test_largest_gaps_come_from_one_pass(spark):
    rows = events(spark, [(0, 0, 1, "a", "click", 0), (1, 10, 1, "a", "view", 0), (2, 300, 1, "a", "view", 0),
                          (3, 5, 1, "b", "view", 0)])
    found = max_gaps(rows, (), None)
    assert {r["ip"]: r["max_gap"] for r in found.collect()} == {"a": 300, "b": None}
    assert "Union" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_largest_gaps_of_whole_histories_sort_the_events_once(spark):
    rows = events(spark, [(0, 0, 1, "a", "click", 0), (1, 70, 1, "a", "view", 0), (2, 110, 1, "a", "view", 0),
                          (3, 115, 1, "a", "click", 0), (4, 400, 1, "a", "view", 0), (5, 5, 1, "b", "view", 0)])
    found = max_gaps(rows, (), 60)
    assert {r["ip"]: r["max_gap"] for r in found.collect()} == {"a": 285, "b": None}
    assert max_gaps(rows.where("seq < 4"), (), 60).where("ip = 'a'").first()["max_gap"] == 110
    assert "Union" not in found._jdf.queryExecution().optimizedPlan().toString()
