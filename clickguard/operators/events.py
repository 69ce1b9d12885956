"""Event cleanup shared by every detector.

Landed events may be delivered more than once; a re-delivered row repeats
whole, with its ingest sequence number. Detectors look at clicks and views
only, with the type compared exactly and the address as stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.config import DEFAULTS
from clickguard.functions.time import bucket_start_us

EVENT_COLUMNS = ("seq", "unix_time", "category_id", "ip", "event", "timestamp")


def keep_detector_types(df: DataFrame, types: Sequence[str] = DEFAULTS.event_types) -> DataFrame:
    """Clicks and views (exact, case-sensitive match) with a non-null address."""
    return df.where(F.col("event").isin(*types) & F.col("ip").isNotNull())


def in_slices(events: DataFrame, slice_seconds: int = DEFAULTS.slide_seconds) -> DataFrame:
    """Adds ``s_us``, the start of each event's arrival slice in epoch microseconds, unless it is there.

    Events that were shuffled by their slices bring it along.
    """
    return events if "s_us" in events.columns else events.withColumn("s_us", bucket_start_us("timestamp", slice_seconds))


def dedup_deliveries(df: DataFrame, together: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """One row per ingest sequence number.

    Copies of a delivery are identical in every column, so removing
    duplicate rows keeps exactly one row per sequence number. Grouping on
    all columns keeps it a hash aggregate (a ``first()`` per column, as
    de-duplicating on ``seq`` alone plans it, forces a sort-based one).

    Few rows are copies, so rows are shuffled before they are compared: a table of
    all rows that a task reads would take much memory and save next to no
    shuffle. The shuffle is hashed over the whole row, which includes the sequence
    number, so it is spread evenly whatever the address skew.

    Jobs that go on to group or join rows by some columns name these in ``together``.
    Rows are then shuffled by them alone, which serves the later steps too, so the
    columns have to bound a group, such as an address within a span of time. Each task
    sorts its rows to find copies: later steps keep tables of their own in memory, and
    they can use the order, which is that of ``together`` and the other columns. With many
    such steps, more ``partitions`` than the session's keep a task's memory down.
    """
    if not together:
        return df.repartition(*df.columns).distinct()
    others = [c for c in df.columns if c not in together]
    copies = Window.partitionBy(*together, *others).orderBy(others[0])
    dealt = df.repartition(partitions, *together) if partitions else df.repartition(*together)
    return dealt.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def detector_events(
    click_events: DataFrame,
    columns: Sequence[str] = EVENT_COLUMNS,
    types: Sequence[str] = DEFAULTS.event_types,
    together: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """The detectors' input: clicks and views with an address, once per seq.

    The type filter runs before the de-duplication (copies share their type),
    so it reaches the Parquet scan and shrinks the shuffle; only ``columns``
    (plus ``seq``) are carried through it. Jobs that feed several rules from
    one input pass the same ``columns`` to every branch, so Spark runs the
    scan and the de-duplication once and reuses the exchange. ``together`` and
    ``partitions`` are passed on to :func:`dedup_deliveries`.
    """
    cols = columns if "seq" in columns else ["seq", *columns]
    return dedup_deliveries(keep_detector_types(click_events, types).select(*cols), together, partitions)


def project_events(events: DataFrame) -> DataFrame:
    """Adapt the shared ``events`` table to the detectors' event columns.

    ``seq`` is the event id, ``ip`` the user id as decimal text, ``unix_time``
    the whole epoch seconds of ``ts`` read as UTC, ``event`` the event type
    unchanged and ``category_id`` the integer field ``k`` of the JSON text
    ``props`` (null when absent or not an integer). Rows are not filtered.
    """
    # A plain cast would read the wall-clock time in the session's time zone.
    ts = F.concat(F.col("ts").cast("string"), F.lit("+00:00")).cast("timestamp")
    props = F.from_json(
        F.col("props"), "k VARIANT, _corrupt_record STRING",
        {"columnNameOfCorruptRecord": "_corrupt_record"},
    )
    k = props["k"]
    category = F.when(
        props["_corrupt_record"].isNull() & (F.schema_of_variant(k) == "BIGINT"),
        F.variant_get(k, "$", "bigint"),
    )
    return events.select(
        F.col("event_id").alias("seq"),
        F.unix_seconds(ts).alias("unix_time"),
        category.alias("category_id"),
        F.col("user_id").cast("string").alias("ip"),
        F.col("event_type").alias("event"),
        ts.alias("timestamp"),
    )
