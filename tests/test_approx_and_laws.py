"""Approximate measures against exact ones, the classifier, and result laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clickguard.operators.events import dedup_deliveries, detector_events
from clickguard.operators.gaps import click_view_gaps
from clickguard.plans import approx, classifier, detection, labels, reports
from clickguard.sources.tables import click_events
from tests.helpers import events


def _events(spark, d, *cols):
    return detector_events(click_events(spark, d), cols)


def test_distinct_ips_within_bounds(spark, sf001):
    got = {r["window_start"]: r["distinct_ips"] for r in
           approx.approx_distinct_ips_per_window(spark, sf001).collect()}
    ev = _events(spark, sf001, "ip", "timestamp")
    exact = {r[0]: r[1] for r in ev.groupBy(F.window("timestamp", "600 seconds")["start"])
             .agg(F.count_distinct("ip")).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[w] - exact[w]) / exact[w] for w in exact]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(got[w] == exact[w] for w in exact if exact[w] <= 100)


def test_category_estimates_keep_clear_cases(spark, sf001):
    got = {(r["ip"], r["window_start"]): r["categories"] for r in
           approx.approx_category_spread(spark, sf001).collect()}
    exact = {(r["ip"], r["window_start"]): r["categories"] for r in
             detection.category_spread_tumbling(spark, sf001, limit=0).collect()}
    for key, n in exact.items():
        if n >= 7:
            assert key in got
        if n <= 4:
            assert key not in got
    assert all(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in got)


def test_heavy_hitters_within_bounds(spark, sf001):
    ev = _events(spark, sf001, "ip")
    exact = {r["ip"]: r["count"] for r in ev.groupBy("ip").count().collect()}
    n = sum(exact.values())
    got = {r["ip"]: r["events"] for r in approx.approx_heavy_hitter_ips(spark, sf001).collect()}
    assert all(ip in got for ip, c in exact.items() if c > 0.01 * n)
    assert all(exact[ip] >= 0.005 * n for ip in got)
    assert all(abs(got[ip] - exact[ip]) <= 0.001 * n for ip in got)


def test_heavy_hitters_among_many_addresses(spark, tmp_path):
    # Made-up traffic: one address with 1 in 50 events, one just under 1 in 100, and 30,000 others.
    ips = F.when(F.col("id") % 50 == 0, "hot").when(
        (F.col("id") % 101 == 1) & (F.col("id") < 29_000), "near").otherwise(F.col("id").cast("string"))
    spark.range(31_000).select(
        F.col("id").alias("seq"), F.lit(1).cast("bigint").alias("unix_time"),
        F.lit(1).cast("bigint").alias("category_id"), ips.alias("ip"), F.lit("view").alias("event"),
        F.timestamp_seconds(F.lit(0)).alias("timestamp"),
    ).write.parquet(str(tmp_path / "click_events.parquet"))
    got = approx.approx_heavy_hitter_ips(spark, str(tmp_path)).collect()
    assert [(r["ip"], r["events"]) for r in got] == [("hot", 620)]


def test_gap_quantile_ranks(spark, sf001):
    gaps = sorted(r["gap"] for r in click_view_gaps(_events(spark, sf001, "ip", "unix_time", "event"))
                  .where("gap is not null").collect())
    rows = approx.approx_gap_quantiles(spark, sf001).collect()
    assert [r["q"] for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert r["gaps"] == len(gaps)
        lo = sum(g < r["gap"] for g in gaps)
        hi = sum(g <= r["gap"] for g in gaps)
        target = r["q"] * len(gaps)
        assert lo - 0.01 * len(gaps) <= target <= hi + 0.01 * len(gaps)


def test_classifier_is_deterministic_and_reports(spark, sf001, tmp_path):
    report = {}
    a = classifier.bot_classifier(spark, sf001, model_path=str(tmp_path / "model"), report=report)
    b = classifier.bot_classifier(spark, sf001)
    ra = {r["ip"]: (r["bot_score"], r["is_bot"]) for r in a.collect()}
    rb = {r["ip"]: (r["bot_score"], r["is_bot"]) for r in b.collect()}
    assert ra == rb
    assert all(0.0 <= s <= 1.0 and flag == (s >= 0.5) for s, flag in ra.values())
    assert {"precision", "recall", "tp", "fp", "fn", "tn"} <= set(report)
    assert (tmp_path / "model").exists()
    ips = _events(spark, sf001, "ip").select("ip").distinct().count()
    assert len(ra) == ips


def test_raising_the_limit_only_removes_rows(spark, sf001):
    low = {(r["ip"], r["window_start"]) for r in detection.request_rate_tumbling(spark, sf001, 20).collect()}
    high = {(r["ip"], r["window_start"]) for r in detection.request_rate_tumbling(spark, sf001, 60).collect()}
    assert high <= low


def test_exact_sliding_rows_appear_in_pair_counts(spark, sf001):
    exact = {(r["ip"], r["window_start"]): r["categories"]
             for r in detection.category_spread_sliding_exact(spark, sf001).collect()}
    pairs = {(r["ip"], r["window_start"]): r["pairs"]
             for r in detection.category_spread_sliding(spark, sf001).collect()}
    assert all(k in pairs and pairs[k] >= v for k, v in exact.items())


def test_threshold_sweep_is_monotone(spark, sf001):
    rows = labels.rule_threshold_sweep(spark, sf001).collect()
    for rule in ("rate", "categories"):
        seq = sorted((r["limit"], r["tp"], r["fp"]) for r in rows if r["rule"] == rule)
        assert all(a[1] >= b[1] and a[2] >= b[2] for a, b in zip(seq, seq[1:]))


def test_overlap_counts_sum_to_addresses(spark, sf001):
    total = sum(r["addresses"] for r in detection.rule_overlap_counts(spark, sf001).collect())
    assert total == _events(spark, sf001, "ip").select("ip").distinct().count()


def test_delay_profile_laws(spark, sf001):
    for r in reports.arrival_delay_profile(spark, sf001).collect():
        assert r["late_1d"] <= r["late_10m"] <= r["late_1m"] <= r["rows"] - r["no_time"] - r["ahead"]


def test_timelines_keep_every_event_in_order(spark, sf001):
    rows = detection.ip_timelines(spark, sf001).collect()
    total = sum(len(r["timeline"]) for r in rows)
    assert total == _events(spark, sf001, "ip").count()
    for r in rows:
        keys = [(-math.inf if e["unix_time"] is None else e["unix_time"], e["seq"]) for e in r["timeline"]]
        assert keys == sorted(keys)


def test_sketched_categories_count_null_once(spark):
    from clickguard.operators.sketches import approx_distinct_with_null
    from tests.helpers import events

    rows = [(i, i, c, "a", "view", i) for i, c in enumerate([1, 2, 2, None, None, 3])]
    got = events(spark, rows).agg(approx_distinct_with_null("category_id").alias("n")).first()["n"]
    assert got == 4


def test_repeats_are_looked_for_after_the_shuffle(spark):
    rows = events(spark, [(1, 0, 1, "a", "click", 0), (1, 0, 1, "a", "click", 0), (2, None, None, None, None, 0)])
    found = dedup_deliveries(rows)
    assert sorted(r["seq"] for r in found.collect()) == [1, 2]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    # A plan lists its last step first.
    assert plan.rindex("Aggregate") < plan.index("REPARTITION_BY_COL")


def _compares_after_shuffle(found):
    plan = found._jdf.queryExecution().sparkPlan().toString()
    return plan.rindex("Aggregate") < plan.index("REPARTITION_BY_COL")


def test_estimated_categories_shuffle_events_before_repeats_go(spark, sf0001):
    assert _compares_after_shuffle(approx.approx_category_spread(spark, sf0001))
