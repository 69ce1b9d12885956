"""Analysts' verdicts: conflicts between sources and scoring of the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators.blocklist import latest_verdicts
from clickguard.operators.events import detector_events
from clickguard.operators.measures import ip_rule_flags, window_measures
from clickguard.sources.tables import click_events, ip_labels

# Limits tried by the threshold sweep, per rule.
RATE_LIMITS = (50, 100, 150, 200, 300, 400)
CATEGORY_LIMITS = (3, 4, 5, 6, 8, 10)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with both bot and human verdicts, their votes and the latest verdict."""
    labels = ip_labels(spark, data_dir)
    out = labels.groupBy("ip").agg(
        F.count(F.when(F.col("is_bot"), 1)).alias("bot_votes"),
        F.count(F.when(~F.col("is_bot"), 1)).alias("human_votes"),
        F.max(F.struct("labeled_at", "is_bot"))["is_bot"].alias("verdict"),
    )
    return out.where((F.col("bot_votes") > 0) & (F.col("human_votes") > 0))


def _confusion(flag: F.Column, truth: F.Column) -> list[F.Column]:
    tp = F.count(F.when(flag & truth, 1))
    fp = F.count(F.when(flag & ~truth, 1))
    fn = F.count(F.when(~flag & truth, 1))
    tn = F.count(F.when(~flag & ~truth, 1))
    return [tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn")]


def _ratios(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "precision",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))),
    ).withColumn(
        "recall",
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))),
    )


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of each tumbling rule and their union."""
    events = detector_events(
        click_events(spark, data_dir),
        ["ip", "unix_time", "category_id", "event", "timestamp"],
    )
    flags = ip_rule_flags(events)
    scored = flags.join(latest_verdicts(ip_labels(spark, data_dir)), "ip")
    per_rule = scored.select(
        "is_bot",
        F.explode(
            F.array(
                F.struct(F.lit("rate").alias("rule"), F.col("by_rate").alias("flag")),
                F.struct(F.lit("categories").alias("rule"), F.col("by_categories").alias("flag")),
                F.struct(F.lit("gap").alias("rule"), F.col("by_gap").alias("flag")),
                F.struct(
                    F.lit("any").alias("rule"),
                    (F.col("by_rate") | F.col("by_categories") | F.col("by_gap")).alias("flag"),
                ),
            )
        ).alias("r"),
    ).select("r.rule", "r.flag", "is_bot")
    counts = per_rule.groupBy("rule").agg(*_confusion(F.col("flag"), F.col("is_bot")))
    return _ratios(counts).select("rule", "tp", "fp", "fn", "tn", "precision", "recall")


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the rate and category rules over a grid of limits."""
    events = detector_events(click_events(spark, data_dir), ["ip", "category_id", "timestamp"])
    peaks = window_measures(events.withColumn("event", F.lit(None).cast("string"))).groupBy("ip").agg(
        F.max("events").alias("peak_events"), F.max("categories").alias("peak_categories")
    )
    scored = peaks.join(latest_verdicts(ip_labels(spark, data_dir)), "ip")
    grid = [F.struct(F.lit("rate").alias("rule"), F.lit(n).cast("bigint").alias("limit"))
            for n in RATE_LIMITS]
    grid += [F.struct(F.lit("categories").alias("rule"), F.lit(n).cast("bigint").alias("limit"))
             for n in CATEGORY_LIMITS]
    tried = scored.select("is_bot", "peak_events", "peak_categories",
                          F.explode(F.array(*grid)).alias("g"))
    flag = F.when(F.col("g.rule") == "rate", F.col("peak_events") > F.col("g.limit")).otherwise(
        F.col("peak_categories") > F.col("g.limit")
    )
    counts = tried.groupBy(F.col("g.rule").alias("rule"), F.col("g.limit").alias("limit")).agg(
        *_confusion(flag, F.col("is_bot"))
    )
    return _ratios(counts).select("rule", "limit", "tp", "fp", "fn", "precision", "recall")

