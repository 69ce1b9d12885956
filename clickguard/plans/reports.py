"""Reports over landed events: flagged traffic, rankings, delays and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.config import DEFAULTS
from clickguard.functions.network import subnet
from clickguard.functions.time import bucket_start, bucket_start_us, epoch_bucket, is_calendar_time
from clickguard.operators.events import dedup_deliveries, detector_events
from clickguard.operators.gaps import max_gaps
from clickguard.operators.measures import window_measures
from clickguard.operators.ranking import top_k_per_group
from clickguard.sources.tables import click_events

_US = 1_000_000


def _events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return detector_events(click_events(spark, data_dir), columns)


def _flag(limit_rate: int = DEFAULTS.request_limit, limit_cat: int = DEFAULTS.category_limit):
    return (F.col("events") > limit_rate) | (F.col("categories") > limit_cat)


def _window_flags(events: DataFrame) -> DataFrame:
    """``ip, w_us, events, clicks, views, categories, flagged`` per tumbling window."""
    return window_measures(events).withColumn("flagged", _flag())


def flagged_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: all events, events of addresses flagged in it, and their share."""
    per_window = _window_flags(_events(spark, data_dir, "ip", "category_id", "event", "timestamp"))
    out = per_window.groupBy("w_us").agg(
        F.sum("events").alias("events"),
        F.sum(F.when(F.col("flagged"), F.col("events")).otherwise(0)).alias("flagged_events"),
    )
    return out.select(
        F.timestamp_micros("w_us").alias("window_start"),
        "events",
        "flagged_events",
        (F.col("flagged_events") / F.col("events")).alias("share"),
    )


def _flagged_ips(per_window: DataFrame) -> DataFrame:
    """``ip, events, flagged`` per address: flagged in any window."""
    return per_window.groupBy("ip").agg(
        F.sum("events").alias("events"), F.max("flagged").alias("flagged")
    )


def flagged_clicks_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: clicks and views, and those from addresses flagged in any window.

    Events are first reduced to one row per (ip, category), which bounds what
    a hot address contributes, and only then joined with the per-address
    verdicts.
    """
    events = _events(spark, data_dir, "ip", "category_id", "event", "timestamp")
    verdicts = _flagged_ips(_window_flags(events)).select("ip", "flagged")
    per_ip_cat = events.groupBy("ip", "category_id").agg(
        F.count(F.when(F.col("event") == "click", 1)).alias("c"),
        F.count(F.when(F.col("event") == "view", 1)).alias("v"),
    )
    joined = per_ip_cat.join(verdicts, "ip")
    return joined.groupBy("category_id").agg(
        F.sum("c").alias("clicks"),
        F.sum("v").alias("views"),
        F.sum(F.when(F.col("flagged"), F.col("c")).otherwise(0)).alias("flagged_clicks"),
        F.sum(F.when(F.col("flagged"), F.col("v")).otherwise(0)).alias("flagged_views"),
    )


def flagged_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Networks (/24 or /48) of flagged addresses, with their addresses and events."""
    events = _events(spark, data_dir, "ip", "category_id", "event", "timestamp")
    per_ip = _flagged_ips(_window_flags(events)).where("flagged")
    return per_ip.groupBy(subnet("ip").alias("subnet")).agg(
        F.count(F.lit(1)).alias("flagged_ips"), F.sum("events").alias("events")
    )


def repeat_offender_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive flagged windows per address.

    Consecutive windows have starts 600 s apart, so ``start - 600 s * rank``
    is constant within a run and identifies it.
    """
    events = _events(spark, data_dir, "ip", "category_id", "event", "timestamp")
    size_us = DEFAULTS.window_seconds * _US
    flagged = _window_flags(events).where("flagged").select("ip", "w_us")
    rank = F.row_number().over(Window.partitionBy("ip").orderBy("w_us"))
    runs = flagged.withColumn("run", F.col("w_us") - rank.cast("bigint") * size_us)
    return runs.groupBy("ip", "run").agg(
        F.timestamp_micros(F.min("w_us")).alias("streak_start"),
        F.timestamp_micros(F.max("w_us") + size_us).alias("streak_end"),
        F.count(F.lit(1)).alias("windows"),
    ).drop("run")


def top_ips_per_window(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest addresses of each tumbling window, ties by address."""
    events = _events(spark, data_dir, "ip", "timestamp")
    counts = events.groupBy(
        "ip", bucket_start_us("timestamp", DEFAULTS.window_seconds).alias("w_us")
    ).agg(F.count(F.lit(1)).alias("events"))
    ranked = top_k_per_group(counts, "w_us", [F.desc("events"), F.asc("ip")], k, "ip")
    return ranked.select(
        F.timestamp_micros("w_us").alias("window_start"), "rank", "ip", "events"
    )


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events per arrival hour and event type exactly as stored."""
    rows = dedup_deliveries(click_events(spark, data_dir).select("seq", "event", "timestamp"))
    return rows.groupBy(bucket_start("timestamp", 3600).alias("hour_start"), "event").agg(
        F.count(F.lit(1)).alias("events")
    )


def late_events_by_event_window(
    spark: SparkSession, data_dir: str, watermark_seconds: int = DEFAULTS.window_seconds
) -> DataFrame:
    """Per client-time window: events, and those arriving after it closed.

    Events without a client time, or with one outside the years 1 to 9999, are in no window.
    """
    events = _events(spark, data_dir, "unix_time", "timestamp").where(
        is_calendar_time("unix_time")
    )
    size = DEFAULTS.window_seconds
    w = epoch_bucket("unix_time", size)
    ts_us = F.unix_micros("timestamp")
    close_us = (w + size) * _US
    return events.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(ts_us > close_us + watermark_seconds * _US, 1)).alias("late"),
        F.count(F.when(ts_us > close_us + 86_400 * _US, 1)).alias("very_late"),
    ).select(F.timestamp_seconds("w").alias("window_start"), "events", "late", "very_late")


def category_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, views and click-through ratio per category and hour of client time.

    Events without a client time, or with one outside the years 1 to 9999, are in no hour.
    """
    events = _events(spark, data_dir, "unix_time", "category_id", "event").where(
        is_calendar_time("unix_time")
    )
    hour = epoch_bucket("unix_time", 3600)
    out = events.groupBy("category_id", hour.alias("h")).agg(
        F.count(F.when(F.col("event") == "click", 1)).alias("clicks"),
        F.count(F.when(F.col("event") == "view", 1)).alias("views"),
    )
    return out.select(
        "category_id",
        F.timestamp_seconds("h").alias("hour_start"),
        "clicks",
        "views",
        F.when(F.col("views") > 0, F.col("clicks") / F.col("views")).alias("ctr"),
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: rows by delay between client time and arrival."""
    rows = dedup_deliveries(click_events(spark, data_dir).select("seq", "unix_time", "timestamp"))
    delay = F.unix_seconds("timestamp") - F.col("unix_time")
    return rows.groupBy(bucket_start("timestamp", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("unix_time").isNull(), 1)).alias("no_time"),
        F.count(F.when(delay < 0, 1)).alias("ahead"),
        F.count(F.when(delay > 60, 1)).alias("late_1m"),
        F.count(F.when(delay > 600, 1)).alias("late_10m"),
        F.count(F.when(delay > 86_400, 1)).alias("late_1d"),
        F.max(delay).alias("max_delay"),
    )


def ip_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-address behaviour measures over the whole input."""
    events = _events(spark, data_dir, "ip", "unix_time", "category_id", "event", "timestamp")
    return ip_features(events)


def ip_features(events: DataFrame) -> DataFrame:
    """``ip, events, clicks, views, categories, windows, max_window_events,
    max_window_categories, max_gap, click_share`` for every address."""
    per_window = window_measures(events)
    per_ip = per_window.groupBy("ip").agg(
        F.sum("events").alias("events"),
        F.sum("clicks").alias("clicks"),
        F.sum("views").alias("views"),
        F.count(F.lit(1)).alias("windows"),
        F.max("events").alias("max_window_events"),
        F.max("categories").alias("max_window_categories"),
    )
    categories = (
        events.select("ip", "category_id").distinct().groupBy("ip")
        .agg(F.count(F.lit(1)).alias("categories"))
    )
    gaps = max_gaps(events)
    return (
        per_ip.join(categories, "ip")
        .join(gaps, "ip")
        .select(
            "ip", "events", "clicks", "views", "categories", "windows",
            "max_window_events", "max_window_categories", "max_gap",
            (F.col("clicks") / F.col("events")).alias("click_share"),
        )
    )
