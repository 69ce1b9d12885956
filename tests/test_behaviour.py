"""Sessions, rule agreement and block lengths against plain Python over the stored tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from clickguard.plans import behaviour
from tests.helpers import EVENTS, planned, ts
from tests.helpers import events as made_events


@pytest.fixture(scope="module")
def events(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "click_events.parquet")).selectExpr(
        "seq", "ip", "category_id", "event", "unix_micros(timestamp) us").where(
        "event in ('click', 'view') and ip is not null").distinct().collect()
    found = defaultdict(list)
    for r in rows:
        found[r["ip"]].append((r["us"], r["category_id"]))
    return {ip: sorted(x, key=lambda e: e[0]) for ip, x in found.items()}


def windows_of(rows, slide):
    """Events and (slice, category) pairs, or plain categories, by window start in seconds."""
    count, seen = defaultdict(int), defaultdict(set)
    for us, category in rows:
        at = us // (slide * 10**6) * slide
        for start in range(at - 600 + slide, at + 1, slide):
            count[start] += 1
            seen[start].add((at if slide < 600 else None, category))
    return {w for w in count if count[w] > 200 or len(seen[w]) > 5}


def test_sessions(spark, sf001, events):
    expected = set()
    for ip, rows in events.items():
        session = [rows[0]]
        for row in [*rows[1:], None]:
            if row is None or row[0] - session[-1][0] >= 1800 * 10**6:
                first, last = session[0][0], session[-1][0]
                expected.add((ip, first, last, len(session), len({c for _, c in session}), (last - first) // 10**6))
                session = []
            session.append(row)
    got = behaviour.ip_sessions(spark, sf001).selectExpr(
        "ip", "unix_micros(session_start)", "unix_micros(session_end)", "events", "categories", "duration_seconds")
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_sessions_of_odd_rows(spark, tmp_path):
    rows = made_events(spark, [
        (1, 0, 7, "a", "view", 599.5), (1, 0, 7, "a", "view", 599.5), (2, 0, None, "a", "click", 600),
        (3, None, None, "a", "view", 2399), (4, 0, 7, "a", "view", 4199), (4, 0, 7, "a", "view", 4199),
        (5, 0, 7, None, "view", 0), (6, 0, 7, "b", "View", 0), (7, 0, 7, "", "view", 0)])
    timeless = spark.createDataFrame([(8, 0, 7, "a", "view", None), (9, 0, 7, "c", "view", None)], EVENTS)
    rows.union(timeless).write.parquet(f"{tmp_path}/click_events.parquet")
    got = behaviour.ip_sessions(spark, str(tmp_path)).collect()
    assert {(r["ip"], r["session_start"].timestamp(), r["events"], r["categories"], r["duration_seconds"])
            for r in got} == {("a", ts(599.5).timestamp(), 3, 2, 1799), ("a", ts(4199).timestamp(), 1, 1, 0),
                              ("", ts(0).timestamp(), 1, 1, 0)}
    assert len(got) == 3


def test_sessions_read_and_shuffle_events_once(spark, sf0001):
    assert planned(spark, lambda: behaviour.ip_sessions(spark, sf0001)).count("FileScan") == 1


def test_rule_agreement(spark, sf001, events):
    hours = defaultdict(lambda: (set(), set()))
    for ip, rows in events.items():
        for kind, slide in enumerate((600, 30)):
            for start in windows_of(rows, slide):
                hours[start // 3600 * 3600][kind].add(ip)
    got = {r[0]: tuple(r[1:]) for r in behaviour.rule_agreement_by_hour(spark, sf001).selectExpr(
        "unix_seconds(hour_start)", "tumbling", "sliding", "sliding_only").collect()}
    assert got == {h: (len(t), len(s), len(s - t)) for h, (t, s) in hours.items()}


def test_block_lengths(spark, sf001, events):
    labels = {}
    for r in spark.read.parquet(os.path.join(sf001, "ip_labels.parquet")).collect():
        labels[r["ip"]] = max(labels.get(r["ip"], (r["labeled_at"], False)), (r["labeled_at"], r["is_bot"]))
    total, stopped = defaultdict(int), defaultdict(int)
    for ip, rows in events.items():
        if ip in labels:
            bot = labels[ip][1]
            ends = [(w + 600) * 10**6 for w in windows_of(rows, 600)]
            total[bot] += len(rows)
            for seconds in behaviour.LIFETIMES:
                stopped[bot, seconds] += sum(any(e <= us < e + seconds * 10**6 for e in ends) for us, _ in rows)
    assert {tuple(r) for r in behaviour.block_lifetime_tradeoff(spark, sf001).collect()} == {
        (s, total[True], stopped[True, s], total[False], stopped[False, s]) for s in behaviour.LIFETIMES}


def test_sliding_detector(spark, sf001, events):
    from clickguard.plans.detection import detect_bots_sliding

    got = {r["ip"]: r for r in detect_bots_sliding(spark, sf001).collect()}
    for ip, rows in events.items():
        starts = windows_of(rows, 30)
        found = got.get(ip)
        assert bool(starts) == bool(found and (found["by_rate"] or found["by_categories"]))
        if starts and not found["by_gap"]:
            assert found["first_flag"].timestamp() == min(starts)


def test_sliding_detector_on_odd_rows(spark, tmp_path):
    from clickguard.plans.detection import detect_bots_sliding

    pair = [(1, 0, 1, "calm", "click", 0), (2, 1, 1, "calm", "view", 1)]
    rows = made_events(spark, [
        *pair * 150,
        *((n, 0, None, "busy", "click", 29) for n in range(10, 210)), (210, 5, None, "busy", "view", 29), (210, 5, None, "busy", "view", 29),
        *((300 + n, n % 2, n // 2, "wide", ("click", "view")[n % 2], 30) for n in range(12)),
        (400, None, 1, "late", "click", 60), (401, 9, 1, "late", "view", 61), (402, 9, 1, None, "view", 61)])
    timeless = spark.createDataFrame([(500, 0, 7, "none", "view", None)], EVENTS)
    rows.union(timeless).write.parquet(f"{tmp_path}/click_events.parquet")
    got = {r[0]: tuple(r[1:]) for r in detect_bots_sliding(spark, str(tmp_path)).selectExpr(
        "ip", "by_rate", "by_categories", "by_gap", "unix_seconds(first_flag)").collect()}
    start = int(ts(0).timestamp())
    assert got == {"busy": (True, False, False, start - 570), "wide": (False, True, False, start - 540),
                   "late": (False, False, True, start + 60), "none": (False, False, True, None)}


def test_sliding_detector_shuffles_events_once(spark, sf0001):
    from clickguard.plans.detection import detect_bots_sliding

    # Once by slice for the events, then slices and flags by address.
    plan = planned(spark, lambda: detect_bots_sliding(spark, sf0001))
    assert plan.count("- Exchange hashpartitioning") == 3 and plan.count("FileScan") == 1
