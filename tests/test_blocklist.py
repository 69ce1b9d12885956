"""Block-list upsert, expiry, unit repair, replay and block periods."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd
import pytest

from clickguard.operators import blocklist as bl
from clickguard.plans.blocklist import blocklist_replay, blocklist_sweep, expired_blocks

LIST = "ip STRING, block_date BIGINT"


def test_upsert_then_sweep(spark):
    old = spark.createDataFrame([("a", 399_999), ("c", 100_000)], LIST)
    new = spark.createDataFrame([("b", 400_000), ("c", 900_000), ("c", None)], LIST)
    merged = bl.upsert(old, new)
    kept = {r["ip"]: r["block_date"] for r in bl.sweep(merged, 1_000_000, 600).collect()}
    assert kept == {"b": 400_000, "c": 900_000}
    gone = {r["ip"] for r in bl.expired(merged, 1_000_000, 600).collect()}
    assert gone == {"a"}


def test_upsert_is_order_free_and_idempotent(spark):
    old = spark.createDataFrame([("a", 5), ("null", 1), ("x", None)], LIST)
    ups = [("a", 7), ("b", 3), ("a", 6), ("null", 2)]
    one = bl.upsert(old, spark.createDataFrame(ups, LIST))
    twice = bl.upsert(one, spark.createDataFrame(ups[::-1], LIST))
    split = bl.upsert(bl.upsert(old, spark.createDataFrame(ups[:2], LIST)),
                      spark.createDataFrame(ups[2:], LIST))
    def as_set(df):
        return sorted(map(tuple, df.collect()), key=str)

    assert as_set(one) == as_set(twice) == as_set(split)
    assert dict(as_set(one))["x"] is None


def test_expired_and_kept_partition_the_list(spark, sf001):
    now = 1_772_496_000_000
    total = spark.read.parquet(os.path.join(sf001, "block_list.parquet")).count()
    kept = blocklist_sweep(spark, sf001, now)
    gone = expired_blocks(spark, sf001, now)
    assert kept.count() + gone.count() == total
    assert kept.join(gone, "ip").count() == 0
    assert bl.sweep(kept, now).count() == kept.count()


def test_unit_repair_twice_changes_nothing(spark):
    df = spark.createDataFrame([("a", 1_772_000_000), ("b", 1_772_000_000_000), ("c", None)], LIST)
    once = bl.repair_units(df)
    twice = bl.repair_units(once.select("ip", "block_date"))
    assert sorted(map(tuple, once.select("ip", "block_date").collect()), key=str) == \
        sorted(map(tuple, twice.select("ip", "block_date").collect()), key=str)
    assert {r["ip"]: r["repaired"] for r in once.collect()} == {"a": True, "b": False, "c": False}


def test_block_periods_merge_touching_stamps(spark):
    rows = [("a", 0), ("a", 600_000), ("a", 600_000), ("a", 1_300_000), ("b", 5)]
    df = spark.createDataFrame(rows, LIST)
    got = sorted(map(tuple, bl.block_periods(df, cutoff=1).collect()))
    assert got == [("a", 0, 1_200_000, 2), ("a", 1_300_000, 1_900_000, 1), ("b", 5, 600_005, 1)]


def _replay_by_hand(blocks: pd.DataFrame, updates: pd.DataFrame) -> pd.DataFrame:
    state = {r.ip: (None if pd.isna(r.block_date) else int(r.block_date)) for r in blocks.itertuples()}
    out = []
    for bid, g in sorted(updates.groupby("batch_id"), key=lambda x: x[0]):
        end = int(pd.Timestamp(g.batch_time.max()).value // 10**6) + 30_000
        ins = ren = 0
        for ip, gg in g.groupby("ip"):
            m = gg.block_date.dropna()
            m = int(m.max()) if len(m) else None
            if ip in state:
                ren += 1
                old = state[ip]
                state[ip] = m if old is None else (old if m is None else max(old, m))
            else:
                ins += 1
                state[ip] = m
        gone = [ip for ip, v in state.items() if v is None or v < end - 600_000]
        for ip in gone:
            del state[ip]
        out.append((bid, ins, ren, len(gone), len(state)))
    return pd.DataFrame(out, columns=["batch_id", "inserted", "renewed", "expired", "entries"])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_replay_matches_a_batch_by_batch_replay(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    want = _replay_by_hand(pd.read_parquet(f"{d}/block_list.parquet"),
                           pd.read_parquet(f"{d}/block_updates.parquet"))
    got = blocklist_replay(spark, d).toPandas().sort_values("batch_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(got.astype("int64"), want.astype("int64"))


def test_replay_small_case(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def at(b):
        return t0 + dt.timedelta(seconds=30 * b)

    def ms(b):
        return int(at(b).timestamp() * 1000)

    blocks = spark.createDataFrame([("old", ms(0) - 10_000_000), ("nul", None), ("keep", ms(0))], LIST)
    ups = [(0, at(0), "a", ms(0)), (0, at(0), "a", ms(0)), (1, at(1), "sec", 1_772_409_600),
           (30, at(30), "a", ms(30)), (60, at(60), "b", ms(60)), (61, at(61), "a", ms(61))]
    updates = spark.createDataFrame(ups, "batch_id BIGINT, batch_time TIMESTAMP, ip STRING, block_date BIGINT")
    got = bl.replay(blocks, updates).toPandas().sort_values("batch_id").reset_index(drop=True)
    want = _replay_by_hand(blocks.toPandas(), updates.toPandas())
    pd.testing.assert_frame_equal(got.astype("int64"), want.astype("int64"))


def test_replay_with_batch_ends_out_of_order(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    start = int(t0.timestamp() * 1000)
    ups = []
    for batch in range(3000):
        late = rng.choice([0, 0, 0, 0, -900, 1500])
        at = t0 + dt.timedelta(seconds=30 * batch + late)
        for _ in range(rng.randrange(1, 4)):
            stamp = rng.choice([None, start + 30_000 * batch + rng.randrange(-1_500_000, 1_500_000)])
            ups.append((batch, at, f"ip{rng.randrange(40)}", stamp))
    # One entry that only a far later batch removes, and one that stays.
    ups += [(3, t0, "far", start + 70_000_000), (3, t0, "stays", start + 10**12)]
    updates = spark.createDataFrame(ups, "batch_id BIGINT, batch_time TIMESTAMP, ip STRING, block_date BIGINT")
    blocks = spark.createDataFrame([("ip1", start), ("ip2", None), ("other", start + 10**6)], LIST)
    got = bl.replay(blocks, updates).toPandas().sort_values("batch_id").reset_index(drop=True)
    hand = pd.DataFrame(ups, columns=["batch_id", "batch_time", "ip", "block_date"])
    hand["batch_time"] = pd.to_datetime(hand["batch_time"]).astype("datetime64[ns, UTC]")
    hand["block_date"] = hand["block_date"].astype("Int64")
    pd.testing.assert_frame_equal(got.astype("int64"), _replay_by_hand(
        pd.DataFrame([tuple(r) for r in blocks.collect()], columns=["ip", "block_date"]), hand).astype("int64"))


def test_blocked_traffic_at_period_and_bucket_edges(spark):
    base = 1_772_409_600_000  # 2026-03-02 00:00 UTC in ms, a bucket boundary

    def at(ms):
        return dt.datetime.fromtimestamp((base + ms) / 1000, tz=dt.timezone.utc)

    updates = spark.createDataFrame(
        [(0, at(0), "a", base + 100_000), (1, at(0), "b", (base + 900_000) // 1000)],
        "batch_id BIGINT, batch_time TIMESTAMP, ip STRING, block_date BIGINT")
    events = spark.createDataFrame(
        [("a", at(99_999)), ("a", at(100_000)), ("a", at(650_000)), ("a", at(699_999)),
         ("a", at(700_000)), ("b", at(900_000)), ("b", at(1_499_999)), ("b", at(1_500_000)),
         ("c", at(100_000))],
        "ip STRING, timestamp TIMESTAMP")
    got = {r["ip"]: (r["events"], r["blocked_events"]) for r in bl.blocked_traffic(events, updates).collect()}
    assert got == {"a": (5, 3), "b": (3, 2)}


def test_jobs_store_their_result_without_a_folder(spark, sf001):
    from clickguard.plans.blocklist import blocklist_upsert

    assert any("blocklist-upsert" in f for f in blocklist_upsert(spark, sf001).inputFiles())
