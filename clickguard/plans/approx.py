"""Approximate measures: distinct counts, heavy hitters and gap quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import DEFAULTS
from clickguard.functions.time import bucket_start_us
from clickguard.operators.events import detector_events
from clickguard.operators.gaps import click_view_gaps
from clickguard.operators.sketches import approx_distinct, approx_distinct_with_null
from clickguard.sources.tables import click_events

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return detector_events(click_events(spark, data_dir), columns)


def approx_distinct_ips_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tumbling window: exact events and estimated distinct addresses."""
    events = _events(spark, data_dir, "ip", "timestamp")
    w = bucket_start_us("timestamp", DEFAULTS.window_seconds)
    return events.groupBy(w.alias("w_us")).agg(
        F.count(F.lit(1)).alias("events"), approx_distinct("ip").alias("distinct_ips")
    ).select(F.timestamp_micros("w_us").alias("window_start"), "events", "distinct_ips")


def approx_category_spread(
    spark: SparkSession, data_dir: str, limit: int = DEFAULTS.category_limit
) -> DataFrame:
    """Category rule with sketched distinct counts (null a category of its own)."""
    events = _events(spark, data_dir, "ip", "category_id", "timestamp")
    w = bucket_start_us("timestamp", DEFAULTS.window_seconds)
    est = events.groupBy("ip", w.alias("w_us")).agg(
        approx_distinct_with_null("category_id").alias("categories")
    )
    return est.where(F.col("categories") > limit).select(
        "ip", F.timestamp_micros("w_us").alias("window_start"), "categories"
    )


def approx_heavy_hitter_ips(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Addresses sending at least ``share`` of all events, with their counts.

    Spark counts each address's events before the shuffle, so one row for each
    address and task is exchanged whatever the skew. The total is the sum of the
    same counts, and both come out exact.
    """
    counts = _events(spark, data_dir, "ip").groupBy("ip").agg(F.count(F.lit(1)).alias("events"))
    total = counts.agg(F.sum("events")).scalar()
    return counts.where(F.col("events") >= F.lit(share) * total)


def approx_gap_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated quantiles of the click-to-view gap, with the exact number of gaps."""
    events = _events(spark, data_dir, "ip", "unix_time", "event")
    gaps = click_view_gaps(events).where(F.col("gap").isNotNull())
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    summary = gaps.agg(
        F.percentile_approx("gap", qs, accuracy).alias("values"),
        F.count(F.lit(1)).alias("gaps"),
    )
    return summary.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("gap"))).alias("z"), "gaps"
    ).select(F.col("z.q").alias("q"), F.col("z.gap").cast("bigint").alias("gap"), "gaps")
