"""Per-window and per-address measures shared by the rules and the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.config import DEFAULTS
from clickguard.functions.time import bucket_start_us
from clickguard.operators.gaps import DEFAULT_GAP_BUCKET_SECONDS, gap_verdict, max_gaps


def window_measures(
    events: DataFrame, window_seconds: int = DEFAULTS.window_seconds
) -> DataFrame:
    """``ip, w_us, events, clicks, views, categories`` per tumbling window.

    One pass with two aggregation levels: (ip, window, category) first, which
    spreads a hot address over its categories and combines map-side, then
    (ip, window). A null category is its own group and counts once.
    """
    per_category = events.groupBy(
        "ip", bucket_start_us("timestamp", window_seconds).alias("w_us"), "category_id"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("event") == "click", 1)).alias("c"),
        F.count(F.when(F.col("event") == "view", 1)).alias("v"),
    )
    return per_category.groupBy("ip", "w_us").agg(
        F.sum("n").alias("events"),
        F.sum("c").alias("clicks"),
        F.sum("v").alias("views"),
        F.count(F.lit(1)).alias("categories"),
    )


def ip_rule_flags(
    events: DataFrame,
    request_limit: int = DEFAULTS.request_limit,
    category_limit: int = DEFAULTS.category_limit,
    max_gap_seconds: int = DEFAULTS.max_gap_seconds,
    window_seconds: int = DEFAULTS.window_seconds,
    gap_bucket_seconds: int | None = DEFAULT_GAP_BUCKET_SECONDS,
) -> DataFrame:
    """The three tumbling rules per address, for every address with events.

    Returns ``ip, events, by_rate, by_categories, by_gap, max_gap``: the rate
    and category rules fire when some tumbling window is over its limit, the
    gap rule over the address's whole history.
    """
    per_window = window_measures(events, window_seconds)
    per_ip = per_window.groupBy("ip").agg(
        F.sum("events").alias("events"),
        F.max(F.col("events") > request_limit).alias("by_rate"),
        F.max(F.col("categories") > category_limit).alias("by_categories"),
    )
    gaps = max_gaps(events, (), gap_bucket_seconds)
    return per_ip.join(gaps, "ip").select(
        "ip",
        "events",
        "by_rate",
        "by_categories",
        gap_verdict(F.col("max_gap"), max_gap_seconds).alias("by_gap"),
        "max_gap",
    )
