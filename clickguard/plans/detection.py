"""Detection jobs over the landed event table.

Each job takes a session and the folder of stored tables and returns a lazy
DataFrame. All of them start from :func:`clickguard.operators.events.detector_events`:
clicks and views with an address, one row per ingest sequence number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import DEFAULTS
from clickguard.functions.time import bucket_start_us
from clickguard.operators import gaps as gap_ops
from clickguard.operators import rules
from clickguard.operators.events import detector_events, in_slices
from clickguard.operators.measures import ip_rule_flags, window_measures
from clickguard.operators.timelines import ip_timelines as build_timelines
from clickguard.sources.tables import click_events


def _events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return detector_events(click_events(spark, data_dir), columns)


def request_rate_tumbling(
    spark: SparkSession, data_dir: str, limit: int = DEFAULTS.request_limit
) -> DataFrame:
    """Addresses with more than ``limit`` events in a tumbling 10-minute window."""
    return rules.request_rate(_events(spark, data_dir, "ip", "timestamp"), limit)


def request_rate_sliding(
    spark: SparkSession, data_dir: str, limit: int = DEFAULTS.request_limit
) -> DataFrame:
    """Addresses with more than ``limit`` events in a 10-minute window sliding by 30 s."""
    return rules.request_rate(
        _events(spark, data_dir, "ip", "timestamp"), limit,
        DEFAULTS.window_seconds, DEFAULTS.slide_seconds,
    )


def distinct_visits_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (address, category) pairs per tumbling 10-minute window."""
    return rules.distinct_visits(_events(spark, data_dir, "ip", "category_id", "timestamp"))


def distinct_visits_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (address, category) pairs per 30-second slice."""
    return rules.distinct_visits_slice(
        _events(spark, data_dir, "ip", "category_id", "timestamp")
    )


def category_spread_tumbling(
    spark: SparkSession, data_dir: str, limit: int = DEFAULTS.category_limit
) -> DataFrame:
    """Addresses with more than ``limit`` distinct categories in a tumbling window."""
    return rules.category_spread(
        _events(spark, data_dir, "ip", "category_id", "timestamp"), limit
    )


def category_spread_sliding(
    spark: SparkSession, data_dir: str, limit: int = DEFAULTS.category_limit
) -> DataFrame:
    """Sliding category rule counting distinct (slice, category) pairs."""
    return rules.category_spread_sliding(
        _events(spark, data_dir, "ip", "category_id", "timestamp"), limit
    )


def category_spread_sliding_exact(
    spark: SparkSession, data_dir: str, limit: int = DEFAULTS.category_limit
) -> DataFrame:
    """Sliding category rule counting truly distinct categories."""
    return rules.category_spread_sliding_exact(
        _events(spark, data_dir, "ip", "category_id", "timestamp"), limit
    )


def click_view_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each view with the seconds since the address's latest earlier click."""
    events = _events(spark, data_dir, "ip", "unix_time", "event")
    return gap_ops.click_view_gaps(events).select(
        "seq", "ip", "unix_time", "click_time", "gap"
    )


def gap_rule(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = DEFAULTS.max_gap_seconds
) -> DataFrame:
    """Whole-history gap rule per address."""
    events = _events(spark, data_dir, "ip", "unix_time", "event")
    return gap_ops.gap_rule(events, max_gap_seconds)


def sliced_gaps(
    events: DataFrame,
    max_gap_seconds: int = DEFAULTS.max_gap_seconds,
    slice_seconds: int = DEFAULTS.slide_seconds,
) -> DataFrame:
    """Gap rule within each (ip, arrival slice): ``ip, slice_start, max_gap, flagged``."""
    return gap_ops.slice_gap_rule(events, max_gap_seconds, slice_seconds).select(
        "ip", F.timestamp_micros("s_us").alias("slice_start"), "max_gap", "flagged"
    )


def gap_rule_sliced(
    spark: SparkSession,
    data_dir: str,
    max_gap_seconds: int = DEFAULTS.max_gap_seconds,
    slice_seconds: int = DEFAULTS.slide_seconds,
) -> DataFrame:
    """Gap rule applied to each address within each 30-second arrival slice."""
    events = _events(spark, data_dir, "ip", "unix_time", "event", "timestamp")
    return sliced_gaps(events, max_gap_seconds, slice_seconds)


def ip_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's events as one list ordered by (unix_time, seq)."""
    events = _events(spark, data_dir, "ip", "unix_time", "category_id", "event")
    return build_timelines(events)


def detect_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses blocked by any tumbling rule, and by which rules."""
    events = _events(spark, data_dir, "ip", "unix_time", "category_id", "event", "timestamp")
    flags = ip_rule_flags(events)
    return flags.where(F.col("by_rate") | F.col("by_categories") | F.col("by_gap")).select(
        "ip", "by_rate", "by_categories", "by_gap"
    )


def detect_bots_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses blocked by the sliding rules or the per-slice gap rule, and when first.

    The rate and category rules share one pass over each address's slices, and
    all offending windows and slices are reduced to one row per address. Events are
    shuffled by address and slice once, for removing copies, counting and finding gaps;
    as these steps share tasks, each gets half as many rows as usual.
    """
    events = detector_events(
        in_slices(click_events(spark, data_dir)), ["ip", "s_us", "unix_time", "seq", "category_id", "event"],
        together=["ip", "s_us"], partitions=2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    by_rate = F.col("events") > DEFAULTS.request_limit
    by_categories = F.col("pairs") > DEFAULTS.category_limit
    windows = rules.trailing_measures(events).where(by_rate | by_categories).select(
        "ip", by_rate.alias("by_rate"), by_categories.alias("by_categories"),
        F.lit(False).alias("by_gap"), F.timestamp_micros("w_us").alias("start"))
    gaps = sliced_gaps(events).where("flagged").select(
        "ip", F.lit(False).alias("by_rate"), F.lit(False).alias("by_categories"),
        F.lit(True).alias("by_gap"), F.col("slice_start").alias("start"))
    return windows.unionByName(gaps).groupBy("ip").agg(
        *(F.max(c).alias(c) for c in ("by_rate", "by_categories", "by_gap")),
        F.min("start").alias("first_flag"))


def ip_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address and tumbling window: the measures behind each rule and the verdicts."""
    events = _events(spark, data_dir, "ip", "unix_time", "category_id", "event", "timestamp")
    measures = window_measures(events)
    windowed = events.withColumn(
        "w_us", bucket_start_us("timestamp", DEFAULTS.window_seconds)
    )
    # A hot address can fill a 10-minute window, so gaps inside a window are
    # still split by minute of client time.
    window_gaps = gap_ops.max_gaps(windowed, ["w_us"])
    return measures.join(window_gaps, ["ip", "w_us"]).select(
        "ip",
        F.timestamp_micros("w_us").alias("window_start"),
        "events",
        "clicks",
        "views",
        "categories",
        "max_gap",
        (F.col("events") > DEFAULTS.request_limit).alias("by_rate"),
        (F.col("categories") > DEFAULTS.category_limit).alias("by_categories"),
        gap_ops.gap_verdict(F.col("max_gap")).alias("by_gap"),
    )


def rule_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses and their events per combination of the three tumbling rules."""
    events = _events(spark, data_dir, "ip", "unix_time", "category_id", "event", "timestamp")
    return (
        ip_rule_flags(events)
        .groupBy("by_rate", "by_categories", "by_gap")
        .agg(F.count(F.lit(1)).alias("addresses"), F.sum("events").alias("events"))
    )
