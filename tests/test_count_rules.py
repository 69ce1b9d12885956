"""Rate and category rules, tumbling and sliding, on hand-made events."""

from __future__ import annotations

import pytest

from clickguard.operators import rules
from clickguard.operators.events import detector_events
from tests.helpers import BASE, events


def _one_ip(spark, spec):
    """Events of address 'a': (arrival second, category) pairs, all views."""
    return events(spark, [(i, t, c, "a", "view", t) for i, (t, c) in enumerate(spec)])


CASES = {
    "5 categories at 0-4": [(i, i) for i in range(5)],
    "6 categories at 0-5": [(i, i) for i in range(6)],
    "6 categories at 597-602": [(597 + i, i) for i in range(6)],
    "1 category every 30 s": [(30 * i, 7) for i in range(6)],
    "6 identical events at 0": [(0, 7)] * 6,
    "5 categories and a null": [(i, i) for i in range(5)] + [(5, None)],
}
# Expected flags for (tumbling rate, sliding rate, tumbling categories, sliding pairs)
EXPECTED = {
    "5 categories at 0-4": (False, False, False, False),
    "6 categories at 0-5": (True, True, True, True),
    "6 categories at 597-602": (False, True, False, True),
    "1 category every 30 s": (True, True, False, True),
    "6 identical events at 0": (True, True, False, False),
    "5 categories and a null": (True, True, True, True),
}


@pytest.mark.parametrize("name", list(CASES))
def test_count_rule_flags(spark, name):
    df = _one_ip(spark, CASES[name])
    got = (
        rules.request_rate(df, 5).count() > 0,
        rules.request_rate(df, 5, 600, 30).count() > 0,
        rules.category_spread(df, 5).count() > 0,
        rules.category_spread_sliding(df, 5).count() > 0,
    )
    assert got == EXPECTED[name]


def test_exact_sliding_categories_count_distinct_values(spark):
    df = _one_ip(spark, [(30 * i, 7) for i in range(6)] + [(0, 1), (31, 2), (62, None)])
    exact = {r["window_start"]: r["categories"] for r in
             rules.category_spread_sliding_exact(df, 0).collect()}
    pairs = {r["window_start"]: r["pairs"] for r in rules.category_spread_sliding(df, 0).collect()}
    # window starting at the base holds categories 7, 1, 2 and null
    assert max(exact.values()) == 4
    assert set(exact) == set(pairs)
    assert all(pairs[w] >= exact[w] for w in exact)


def test_sliding_windows_cover_each_event_twenty_times(spark):
    df = _one_ip(spark, [(0, 1)])
    rows = rules.request_rate(df, 0, 600, 30).collect()
    assert len(rows) == 20
    assert all(r["events"] == 1 for r in rows)


def test_repeated_deliveries_count_once(spark):
    rows = [(1, 0, 1, "a", "view", 0)] * 3 + [(2, 1, 2, "a", "click", 1)]
    df = detector_events(events(spark, rows))
    assert rules.request_rate(df, 1).collect()[0]["events"] == 2


def test_copies_go_whichever_columns_keep_rows_together(spark):
    rows = events(spark, [(1, None, None, "a", "view", 0)] * 3 + [(1, None, 5, "a", "view", 0), (2, 1, 2, "a", "click", 1)])
    apart = detector_events(rows).collect()
    together = detector_events(rows, together=["ip", "timestamp"]).collect()
    assert len(together) == 3 and set(together) == set(apart)


def test_detector_events_filter_types_exactly(spark):
    rows = [(1, 0, 1, "a", "click", 0), (2, 0, 1, "a", "Click", 0), (3, 0, 1, "a", "view ", 0),
            (4, 0, 1, None, "view", 0), (5, 0, 1, "a", None, 0), (6, 0, 1, " a", "view", 0)]
    got = sorted(r["seq"] for r in detector_events(events(spark, rows)).collect())
    assert got == [1, 6]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("flags", [
    lambda df: rules.request_rate(df, 5, 600, 30),
    lambda df: rules.category_spread_sliding(df, 5),
    lambda df: rules.category_spread_sliding_exact(df, 5),
])
def test_only_sliding_windows_over_the_limit_become_rows(spark, flags):
    made_rows_from = _plan(flags(_one_ip(spark, [(0, 1)]))).split("Generate explode(sequence")
    assert len(made_rows_from) == 2
    assert "Filter" not in made_rows_from[0] and "> 5" in made_rows_from[1]


def test_sliding_sums_equal_a_count_of_each_window(spark):
    spec = [(t * 7 % 2000 + (4000 if t % 5 == 0 else 0), t % 9 or None) for t in range(300)]
    found = {r["w_us"] // 1_000_000 - BASE: (r["events"], r["pairs"])
             for r in rules.sliding_measures(_one_ip(spark, spec)).collect()}
    expected = {}
    for start in range(-570, 6000, 30):
        inside = [(t // 30, c) for t, c in spec if start <= t < start + 600]
        if inside:
            expected[start] = (len(inside), len(set(inside)))
    assert found == expected
