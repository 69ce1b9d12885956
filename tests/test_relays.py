"""Relay jobs against plain Python over the stored tables."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from clickguard.plans import relays

HOUR = 3600 * 10**6


@pytest.fixture(scope="module")
def deliveries(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "relay_events.parquet")).selectExpr(
        "*", "unix_micros(timestamp) us").collect()


def _firsts(deliveries, order):
    found = {}
    for d in sorted(deliveries, key=order, reverse=True):
        found[d["seq"]] = d
    return [d for d in found.values() if d["event"] in ("click", "view")]


@pytest.mark.parametrize("step", [20, 100])
def test_hourly_table(spark, sf0001, deliveries, tmp_path, step):
    expected = defaultdict(lambda: [0, 0, set(), 0])
    for d in _firsts(deliveries, lambda d: (d["fetch_id"], d["us"])):
        row = expected[d["us"] // HOUR * 3600, d["category_id"]]
        row[d["event"] == "view"] += 1
        row[2] |= {d["ip"]} - {None}
        row[3] = max(row[3], d["fetch_id"])
    expected = {(*key, c, v, len(ips), last) for key, (c, v, ips, last) in expected.items()}
    for _ in range(2):  # the second run finds nothing new
        got = relays.hourly_traffic_table(spark, sf0001, str(tmp_path), step).selectExpr(
            "unix_seconds(hour_start)", "category_id", "clicks", "views", "addresses", "last_fetch").collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_suspicion_solves_the_walk(spark, sf0001, deliveries):
    events = [d for d in _firsts(deliveries, lambda d: d["us"])
              if d["ip"] is not None and d["category_id"] is not None]
    ips = {ip: i for i, ip in enumerate(sorted({d["ip"] for d in events}))}
    cats = {c: i for i, c in enumerate({d["category_id"] for d in events})}
    visits = np.zeros((len(ips), len(cats)))
    for d in events:
        visits[ips[d["ip"]], cats[d["category_id"]]] += 1
    bots = {r["ip"] for r in spark.read.parquet(os.path.join(sf0001, "relay_labels.parquet")).collect() if r["is_bot"]}
    seeds = np.array([float(ip in bots) for ip in ips])
    seeds /= seeds.sum()
    n = visits.sum(axis=1)
    two = (visits / visits.sum(axis=0)) @ (visits / n[:, None]).T
    share = np.linalg.solve(np.eye(len(ips)) - 0.85**2 * two, 0.15 * seeds)
    got = {r["ip"]: r for r in relays.suspicion_ranking(spark, sf0001).collect()}
    assert got.keys() == ips.keys()
    np.testing.assert_allclose([got[ip]["suspicion"] for ip in ips], share / (n / (2 * n.sum())), rtol=1e-7, atol=1e-7)
    assert all(got[ip]["events"] == n[i] for ip, i in ips.items())


def test_early_warning_on_held_out_addresses(spark, data_root):
    report = {}
    scores = relays.early_bot_warning(spark, os.path.join(data_root, "sf0.1"), report=report)
    assert report["tp"] + report["fn"] >= 30
    assert report["precision"] >= 0.75 and report["recall"] >= 0.75
    assert scores.where("bot_score NOT BETWEEN 0 AND 1 OR early_events < 1").count() == 0
