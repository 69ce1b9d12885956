"""Data-quality jobs: de-duplication, validation and quarantine, topic checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import run_folder
from clickguard.functions.network import is_valid_ip
from clickguard.functions.text import message_text
from clickguard.operators.events import dedup_deliveries
from clickguard.sources import logs
from clickguard.sources.tables import CLICK_EVENTS, click_events, log_lines, topic_messages

# Client clocks may run this far ahead of arrival, or this far behind it.
FUTURE_SECONDS = 300
OLD_SECONDS = 7 * 86_400


def dedup_replayed_events(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The landed events with one row per ingest sequence number, written to ``output``.

    Without ``output``, here and below, the rows go to a new folder under the
    session's checkpoint folder.
    """
    output = output or run_folder(spark, "events")
    dedup_deliveries(click_events(spark, data_dir)).write.mode("overwrite").parquet(output)
    return spark.read.schema(CLICK_EVENTS).parquet(output)


def event_reason() -> F.Column:
    """First check a landed event fails, null when it is fit for detection."""
    ip, t = F.col("ip"), F.col("unix_time")
    # Whole seconds: a broken clock's time may be too large to be multiplied.
    arrival = F.unix_seconds("timestamp")
    begun = (F.timestamp_seconds(arrival) < F.col("timestamp")).cast("bigint")
    return (
        F.when(ip.isNull(), F.lit("null_ip"))
        .when(~is_valid_ip(ip), F.lit("bad_ip"))
        .when(~F.coalesce(F.col("event").isin("click", "view"), F.lit(False)), F.lit("bad_event"))
        .when(t.isNull(), F.lit("null_time"))
        .when(t > arrival + FUTURE_SECONDS, F.lit("future_time"))
        .when(t < arrival + begun - OLD_SECONDS, F.lit("old_time"))
        .when(F.col("category_id").isNull(), F.lit("null_category"))
    )


def landed_events_validation(
    spark: SparkSession,
    data_dir: str,
    quarantine: str | None = None,
    clean: str | None = None,
) -> DataFrame:
    """``seq, reason`` per distinct seq; the events are split into quarantine and clean tables."""
    quarantine = quarantine or run_folder(spark, "events-quarantine")
    clean = clean or run_folder(spark, "events-clean")
    checked = dedup_deliveries(click_events(spark, data_dir)).withColumn("reason", event_reason())
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine)
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean)
    failed = spark.read.schema(f"{CLICK_EVENTS}, reason STRING").parquet(quarantine)
    passed = spark.read.schema(CLICK_EVENTS).parquet(clean)
    return failed.select("seq", "reason").unionByName(
        passed.select("seq", F.lit(None).cast("string").alias("reason")))


def log_line_quarantine(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """``file_name, line_no, reason`` for every collector line; failing ones are written to ``quarantine``."""
    parsed = logs.cleaned(log_lines(spark, data_dir))
    checked = parsed.select(
        "file_name", "line_no", logs.line_reason(F.col("text"), F.col("e")).alias("reason")
    )
    failing = parsed.withColumn("reason", logs.line_reason(F.col("text"), F.col("e")))
    failing.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    ).write.mode("overwrite").parquet(quarantine or run_folder(spark, "lines-quarantine"))
    return checked


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offsets present, missing count and time range."""
    records = topic_messages(spark, data_dir)
    out = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return out.select(
        "topic", "partition", "first_offset", "last_offset", "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        "first_time", "last_time",
    )


def repeated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload texts sent more than once across the topics, as producer retries leave them."""
    texts = topic_messages(spark, data_dir).select(
        message_text("value").alias("payload"), "timestamp"
    ).where(F.col("payload").isNotNull() & (F.col("payload") != ""))
    out = texts.groupBy("payload").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return out.where(F.col("copies") > 1)
