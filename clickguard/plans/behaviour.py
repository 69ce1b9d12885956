"""Longer views of addresses: sessions, agreement of the rules, and what a block's length costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.config import DEFAULTS
from clickguard.functions.time import bucket_start_us
from clickguard.operators import rules
from clickguard.operators.blocklist import latest_verdicts
from clickguard.operators.events import detector_events
from clickguard.operators.measures import window_measures
from clickguard.sources.tables import click_events, ip_labels

_US = 1_000_000
#: Block lengths to compare, in seconds; whole windows each.
LIFETIMES = (600, 1800, 3600, 21_600, 86_400)


def ip_sessions(spark: SparkSession, data_dir: str, idle_seconds: int = 1800) -> DataFrame:
    """Sessions of each address, split where it is silent for ``idle_seconds``.

    Events fall into buckets shorter than that silence, so no session can end
    within one. Only buckets are put in order, and an address has no more of them
    than its time span allows, however much it sends. Events are shuffled by address
    and bucket once, for removing copies, finding each bucket's span and joining its session.
    """
    bucketed = click_events(spark, data_dir).withColumn("bucket", bucket_start_us("timestamp", idle_seconds // 3))
    events = detector_events(
        bucketed.where(F.col("bucket").isNotNull()), ["ip", "bucket", "category_id", "timestamp"],
        together=["ip", "bucket"])
    us = F.unix_micros("timestamp")
    spans = events.groupBy("ip", "bucket").agg(F.min(us).alias("first"), F.max(us).alias("last"))
    by_time = Window.partitionBy("ip").orderBy("bucket")
    silent = F.col("first") - F.lag("last").over(by_time) >= idle_seconds * _US
    begun = spans.withColumn("begin", F.when(F.coalesce(silent, F.lit(True)), F.col("first")))
    sessions = begun.select("ip", "bucket", F.max("begin").over(by_time).alias("session"))
    categories = events.join(sessions, ["ip", "bucket"]).groupBy("ip", "session", "category_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(us).alias("last"))
    return categories.groupBy("ip", "session").agg(
        F.max("last").alias("last"), F.sum("n").alias("events"), F.count(F.lit(1)).alias("categories"),
    ).select(
        "ip", F.timestamp_micros("session").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"), "events", "categories",
        F.floor((F.col("last") - F.col("session")) / _US).cast("bigint").alias("duration_seconds"))


def rule_agreement_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, addresses flagged by tumbling windows, by sliding ones, and by sliding ones alone.

    The rate and category rules count; a flag belongs to the hour in which its
    window starts.
    """
    events = detector_events(click_events(spark, data_dir), ["ip", "category_id", "event", "timestamp"])
    rate = F.col("events") > DEFAULTS.request_limit
    hour = F.col("w_us") - F.pmod("w_us", F.lit(3600 * _US))
    tumbling = window_measures(events).where(rate | (F.col("categories") > DEFAULTS.category_limit))
    sliding = rules.sliding_measures(events).where(rate | (F.col("pairs") > DEFAULTS.category_limit))
    merged = tumbling.select(hour.alias("hour"), "ip", F.lit(True).alias("tumbling"), F.lit(False).alias("sliding")).union(
        sliding.select(hour.alias("hour"), "ip", F.lit(False).alias("tumbling"), F.lit(True).alias("sliding")))
    by_ip = merged.groupBy("hour", "ip").agg(F.max("tumbling").alias("tumbling"), F.max("sliding").alias("sliding"))
    return by_ip.groupBy("hour").agg(
        F.count_if("tumbling").alias("tumbling"), F.count_if("sliding").alias("sliding"),
        F.count_if(F.col("sliding") & ~F.col("tumbling")).alias("sliding_only"),
    ).select(F.timestamp_micros("hour").alias("hour_start"), "tumbling", "sliding", "sliding_only")


def block_lifetime_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot and human events that blocks of different lengths would stop.

    Blocks begin at the end of a flagged window and last whole windows, so all
    events of a window are stopped or none. One row for each address and window
    is enough to tell, whatever the traffic.
    """
    events = detector_events(click_events(spark, data_dir), ["ip", "category_id", "event", "timestamp"])
    size = DEFAULTS.window_seconds * _US
    flagged = (F.col("events") > DEFAULTS.request_limit) | (F.col("categories") > DEFAULTS.category_limit)
    earlier = Window.partitionBy("ip").orderBy("w_us").rowsBetween(Window.unboundedPreceding, -1)
    windows = window_measures(events).join(latest_verdicts(ip_labels(spark, data_dir)), "ip").withColumn(
        "blocked", F.max(F.when(flagged, F.col("w_us") + size)).over(earlier))
    sums = []
    for who, chosen in (("bot", F.col("is_bot")), ("human", ~F.col("is_bot"))):
        sums.append(F.sum(F.when(chosen, F.col("events"))).alias(f"{who}_events"))
        for seconds in LIFETIMES:
            stopped = chosen & (F.col("w_us") - F.col("blocked") < seconds * _US)
            sums.append(F.sum(F.when(stopped, F.col("events"))).alias(f"{who}_{seconds}"))

    def total(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    rows = F.array(*(F.struct(
        F.lit(seconds).cast("bigint").alias("lifetime_seconds"),
        total("bot_events").alias("bot_events"), total(f"bot_{seconds}").alias("bot_stopped"),
        total("human_events").alias("human_events"), total(f"human_{seconds}").alias("human_stopped"),
    ) for seconds in LIFETIMES))
    return windows.agg(*sums).select(F.inline(rows))
