"""Stored tables of the service, read with explicit schemas.

Each reader returns a lazy DataFrame; Catalyst prunes columns and pushes
filters into the Parquet scan, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickguard.config import table_path

CLICK_EVENTS = (
    "seq BIGINT, unix_time BIGINT, category_id BIGINT, ip STRING, event STRING, "
    "timestamp TIMESTAMP"
)
TOPIC_MESSAGES = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
LOG_LINES = "file_name STRING, modified_at TIMESTAMP, line_no BIGINT, line STRING"
BLOCK_LIST = "ip STRING, block_date BIGINT"
BLOCK_UPDATES = "batch_id BIGINT, batch_time TIMESTAMP, ip STRING, block_date BIGINT"
IP_LABELS = "ip STRING, is_bot BOOLEAN, source STRING, labeled_at TIMESTAMP"
RELAY_EVENTS = f"fetch_id BIGINT, {CLICK_EVENTS}"
RELAY_LABELS = "ip STRING, is_bot BOOLEAN"
SHARED_EVENTS = (
    "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
    "value DOUBLE, props STRING"
)

SCHEMAS = {
    "click_events": CLICK_EVENTS,
    "topic_messages": TOPIC_MESSAGES,
    "log_lines": LOG_LINES,
    "block_list": BLOCK_LIST,
    "block_updates": BLOCK_UPDATES,
    "ip_labels": IP_LABELS,
    "relay_events": RELAY_EVENTS,
    "relay_labels": RELAY_LABELS,
    "events": SHARED_EVENTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_events")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def block_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "block_list")


def block_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "block_updates")


def ip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_labels")


def relay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "relay_events")


def relay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "relay_labels")


def shared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")
