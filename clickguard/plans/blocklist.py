"""Block-list jobs over the stored list, the detectors' output and the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import run_folder
from clickguard.operators import blocklist as ops
from clickguard.operators.events import detector_events
from clickguard.operators.measures import ip_rule_flags
from clickguard.sources import store
from clickguard.sources.tables import BLOCK_LIST, block_list, block_updates, click_events, ip_labels

# A fixed evaluation time for the expiry jobs: 2026-03-03 00:00 UTC, in epoch
# milliseconds, inside the span of the stored detector output.
DEFAULT_NOW_MS = 1_772_496_000_000


def _stored(spark: SparkSession, data_dir: str, root: str | None) -> DataFrame:
    """The current block list under ``root``; the seed table before the first write."""
    if root is None or store.current_path(spark, root) is None:
        return block_list(spark, data_dir)
    return store.read_current(spark, root, BLOCK_LIST)


def _replace(df: DataFrame, root: str | None, name: str) -> DataFrame:
    """Store ``df`` as the new list, under a folder of its own run if ``root`` is not given."""
    spark = df.sparkSession
    return spark.read.schema(BLOCK_LIST).parquet(store.replace(df, root or run_folder(spark, name)))


def blocklist_upsert(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Merge the detectors' output into the stored list (largest stamp per address)."""
    merged = ops.upsert(_stored(spark, data_dir, output_root), block_updates(spark, data_dir))
    return _replace(merged, output_root, "blocklist-upsert")


def expired_blocks(
    spark: SparkSession, data_dir: str, now_ms: int = DEFAULT_NOW_MS
) -> DataFrame:
    """Entries of the stored list that have expired at ``now_ms``."""
    return ops.expired(block_list(spark, data_dir), now_ms)


def blocklist_sweep(
    spark: SparkSession,
    data_dir: str,
    now_ms: int = DEFAULT_NOW_MS,
    output_root: str | None = None,
) -> DataFrame:
    """Replace the stored list with its entries still valid at ``now_ms``."""
    kept = ops.sweep(_stored(spark, data_dir, output_root), now_ms)
    return _replace(kept, output_root, "blocklist-sweep")


def blocklist_unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stamps written in epoch seconds, scaled back to milliseconds."""
    return ops.repair_units(block_list(spark, data_dir))


def blocklist_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the list changes when the detectors' micro-batches are replayed in order."""
    return ops.replay(block_list(spark, data_dir), block_updates(spark, data_dir))


def block_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous periods during which each address stood blocked."""
    return ops.block_periods(block_updates(spark, data_dir)).select(
        "ip", "episode_start", "episode_end", "stamps"
    )


def unblock_cleared_ips(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Replace the stored list with it less the addresses analysts cleared as human."""
    kept = ops.unblock_cleared(_stored(spark, data_dir, output_root), ip_labels(spark, data_dir))
    return _replace(kept, output_root, "blocklist-unblock")


def traffic_from_blocked_ips(spark: SparkSession, data_dir: str, bucket_seconds: int = 600) -> DataFrame:
    """Events that arrived from an address while it stood blocked, per address."""
    events = detector_events(click_events(spark, data_dir), ["ip", "timestamp"])
    return ops.blocked_traffic(events, block_updates(spark, data_dir), bucket_seconds)


def blocklist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored block list."""
    return block_list(spark, data_dir)


def blocklist_delete(
    spark: SparkSession, data_dir: str, now_ms: int = DEFAULT_NOW_MS
) -> DataFrame:
    """The stored list with the expired keys deleted (an anti join on ``ip``)."""
    blocks = block_list(spark, data_dir)
    return ops.delete_keys(blocks, ops.expired(blocks, now_ms).select("ip"))


def stamp_block_records(
    spark: SparkSession, data_dir: str, now_ms: int = DEFAULT_NOW_MS
) -> DataFrame:
    """Addresses flagged by a tumbling rule, stamped as block records at ``now_ms``."""
    events = detector_events(
        click_events(spark, data_dir), ["ip", "unix_time", "category_id", "event", "timestamp"]
    )
    flags = ip_rule_flags(events)
    flagged = flags.where(F.col("by_rate") | F.col("by_categories") | F.col("by_gap"))
    return ops.stamp(flagged, F.lit(now_ms))
