"""The keyed block list: upsert, expiry, unit repair, replay and block periods.

The block list holds one row per address, ``(ip, block_date)``, with
``block_date`` in epoch milliseconds. Files cannot be updated in place, so
every operation is a pure DataFrame function; :mod:`clickguard.sources.store`
saves a result as a new version of the stored list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.config import DEFAULTS
from clickguard.functions.time import as_millis, epoch_millis

_MS = 1000


def upsert(blocks: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge flagged rows into the list: per address the largest non-null stamp.

    The merge is a max per key, so it is idempotent and order-free: replayed
    or re-split batches give the same list.
    """
    return (
        blocks.select("ip", "block_date")
        .unionByName(updates.select("ip", "block_date"))
        .groupBy("ip")
        .agg(F.max("block_date").alias("block_date"))
    )


def stamp(flagged: DataFrame, now_ms: F.Column | None = None) -> DataFrame:
    """Block records ``ip, block_date`` for flagged rows, one per address.

    ``now_ms`` defaults to the current time in epoch milliseconds.
    """
    now = now_ms if now_ms is not None else F.unix_millis(F.current_timestamp())
    return flagged.select("ip").distinct().select("ip", now.cast("bigint").alias("block_date"))


def delete_keys(blocks: DataFrame, keys: DataFrame) -> DataFrame:
    """The list without the entries whose address is in ``keys``."""
    return blocks.join(keys.select("ip"), "ip", "left_anti")


def _expiry_cutoff(now_ms: int | F.Column, ttl_seconds: int) -> F.Column:
    now = now_ms if isinstance(now_ms, F.Column) else F.lit(now_ms)
    return now - F.lit(ttl_seconds * _MS)


def expired(blocks: DataFrame, now_ms: int, ttl_seconds: int = DEFAULTS.block_seconds) -> DataFrame:
    """Entries older than ``ttl_seconds`` at ``now_ms``, or without a stamp."""
    d = F.col("block_date")
    return blocks.where(d.isNull() | (d < _expiry_cutoff(now_ms, ttl_seconds)))


def sweep(blocks: DataFrame, now_ms: int, ttl_seconds: int = DEFAULTS.block_seconds) -> DataFrame:
    """Entries still valid at ``now_ms``; an entry exactly ``ttl_seconds`` old stays.

    The predicate compares the bare column with a constant, so it reaches the
    Parquet scan as a pushed filter.
    """
    return blocks.where(F.col("block_date") >= _expiry_cutoff(now_ms, ttl_seconds))


def repair_units(blocks: DataFrame, cutoff: int = DEFAULTS.seconds_cutoff) -> DataFrame:
    """Stamps below ``cutoff`` are epoch seconds: scale them to milliseconds."""
    d = F.col("block_date")
    seconds = d.isNotNull() & (d < cutoff)
    return blocks.select(
        "ip",
        F.when(seconds, d * _MS).otherwise(d).alias("block_date"),
        F.coalesce(seconds, F.lit(False)).alias("repaired"),
    )


def latest_verdicts(labels: DataFrame) -> DataFrame:
    """One verdict per address: the latest label, a bot verdict winning a tie."""
    latest = F.max(F.struct("labeled_at", "is_bot"))
    return labels.groupBy("ip").agg(latest["is_bot"].alias("is_bot"))


def unblock_cleared(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """Remove entries whose address analysts have cleared as human."""
    cleared = latest_verdicts(labels).where(~F.col("is_bot")).select("ip")
    return blocks.join(cleared, "ip", "left_anti")


def block_periods(
    updates: DataFrame,
    ttl_seconds: int = DEFAULTS.block_seconds,
    cutoff: int = DEFAULTS.seconds_cutoff,
) -> DataFrame:
    """Merge block stamps into continuous periods per address.

    Each stamp blocks ``[d, d + ttl)`` milliseconds (second stamps are scaled
    first). Overlapping or touching intervals merge. Returns ``ip,
    episode_start, episode_end, stamps`` (distinct stamps in the period).
    The number of stamps of one address is bounded by the number of
    micro-batches, so each address is ordered in one task.
    """
    ttl = ttl_seconds * _MS
    stamps = (
        updates.select("ip", as_millis("block_date", cutoff).alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    order = Window.partitionBy("ip").orderBy("d")
    reach = F.max(F.col("d") + ttl).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = stamps.withColumn(
        "_new", F.when(reach.isNull() | (F.col("d") > reach), 1).otherwise(0)
    ).withColumn("_episode", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("ip", "_episode").agg(
        F.min("d").alias("episode_start"),
        (F.max("d") + ttl).alias("episode_end"),
        F.count(F.lit(1)).alias("stamps"),
    ).drop("_episode")


def blocked_traffic(
    events: DataFrame,
    updates: DataFrame,
    bucket_seconds: int = 600,
    ttl_seconds: int = DEFAULTS.block_seconds,
) -> DataFrame:
    """``ip, events, blocked_events`` for addresses with an event inside a block.

    Block periods are merged per address first, so they do not overlap; an
    event then lies in at most one period. The range condition is joined on
    (ip, time bucket): each period is listed under every bucket it touches,
    and a bucket of ``bucket_seconds`` (no longer than a block) meets at most
    two periods of an address, so the join fans out by at most two. Keying on
    the bucket also spreads a hot address over many tasks.
    """
    bucket_ms = bucket_seconds * _MS
    periods = block_periods(updates, ttl_seconds)
    listed = periods.select(
        "ip",
        "episode_start",
        "episode_end",
        F.explode(
            F.sequence(
                F.floor(F.col("episode_start") / bucket_ms),
                F.floor((F.col("episode_end") - 1) / bucket_ms),
            )
        ).alias("b"),
    )
    stamped = events.select("ip", epoch_millis("timestamp").alias("t"))
    stamped = stamped.withColumn("b", F.floor(F.col("t") / bucket_ms))
    hits = stamped.join(
        listed,
        (stamped["ip"] == listed["ip"])
        & (stamped["b"] == listed["b"])
        & (stamped["t"] >= listed["episode_start"])
        & (stamped["t"] < listed["episode_end"]),
        "left",
    ).select(stamped["ip"], listed["episode_start"].isNotNull().alias("blocked"))
    per_ip = hits.groupBy("ip").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("blocked"), 1)).alias("blocked_events"),
    )
    return per_ip.where(F.col("blocked_events") > 0)


# Batches in a block of the expiry lookup.
_BLOCK = 1024
_NEVER = 2**62


def replay(
    blocks: DataFrame,
    updates: DataFrame,
    ttl_seconds: int = DEFAULTS.block_seconds,
    batch_seconds: int = DEFAULTS.slide_seconds,
) -> DataFrame:
    """Replay micro-batches against the list: upsert, then sweep, batch by batch.

    Returns ``batch_id, inserted, renewed, expired, entries`` per batch, in
    order of ``batch_id``; a batch may end before one with a lower id.

    Sequential semantics without a sequential loop. Each stamp by itself would
    keep its address on the list until the first sweep whose cutoff passes it. An
    address is on the list as long as any of its stamps would keep it there, so
    its periods are the union of those spans, and a running maximum finds them.
    """
    ttl = ttl_seconds * _MS
    # One row per micro-batch; its size follows the time span, not the traffic.
    batches = updates.groupBy("batch_id").agg(
        (F.max(F.unix_millis("batch_time")) + batch_seconds * _MS).alias("end_ms"))
    batches = batches.select("batch_id", "end_ms", (F.row_number().over(Window.orderBy("batch_id")) - 1).alias("at"))

    stamps = updates.groupBy("ip", "batch_id").agg(F.max("block_date").alias("stamp")).join(
        batches.select("batch_id", "at"), "batch_id").select("ip", "at", "stamp")
    start = blocks.groupBy("ip").agg(F.max("block_date").alias("stamp")).select("ip", F.lit(-1).alias("at"), "stamp")
    spans = _first_sweep_past(stamps.unionByName(start), batches, ttl)

    per_ip = Window.partitionBy("ip").orderBy("at")
    kept_until = F.max("gone").over(per_ip.rowsBetween(Window.unboundedPreceding, 0))
    rows = spans.withColumn("until", kept_until).withColumn(
        "inserted", F.coalesce(F.lag("until").over(per_ip), F.lit(-2)) < F.col("at")
    ).withColumn("ends", F.coalesce(F.lead("inserted").over(per_ip), F.lit(True)))
    changes = rows.where("at >= 0").select(
        "at", F.col("inserted").cast("int").alias("inserted"), (~F.col("inserted")).cast("int").alias("renewed"),
        F.lit(0).alias("expired"),
    ).union(rows.where(F.col("ends") & (F.col("until") < _NEVER)).select(
        "until", F.lit(0), F.lit(0), F.lit(1)))
    counts = changes.groupBy("at").agg(*(F.sum(c).alias(c) for c in ("inserted", "renewed", "expired")))
    per_batch = batches.join(counts, "at", "left").na.fill(0, ["inserted", "renewed", "expired"])
    size = F.sum(F.col("inserted") - F.col("expired")).over(
        Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0))
    return per_batch.select(
        "batch_id", "inserted", "renewed", "expired",
        (blocks.agg(F.count_distinct(F.struct("ip"))).scalar() + size).alias("entries"))


def _first_sweep_past(stamps: DataFrame, batches: DataFrame, ttl_ms: int) -> DataFrame:
    """``ip, at, gone``: the first batch from ``at`` on whose sweep removes the stamp.

    Batches lie in blocks. A stamp looks in its own block and else in the next
    one that has a late enough end, so each lookup joins one row.
    """
    blocks = batches.groupBy(F.floor(F.col("at") / _BLOCK).alias("block")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("at", "end_ms"))), lambda b: b["end_ms"]).alias("ends"))
    # About a thousand numbers for a year of batches.
    found = blocks.orderBy("block").select(F.array_max("ends").alias("top")).collect()
    tops = F.lit([row["top"] for row in found]).cast("array<bigint>")

    def first_late(ends: F.Column, start: F.Column) -> F.Column:
        """Position of the first end after ``start`` that passes the stamp, null if none does."""
        late = F.transform(F.slice(ends, start + 1, F.size(ends)), lambda end: end > F.col("stamp") + ttl_ms)
        return F.nullif(F.array_position(late, True), F.lit(0)) - 1 + start

    start = F.greatest("at", F.lit(0))
    own = stamps.withColumn("block", F.floor(start / _BLOCK)).join(blocks, "block").select(
        "ip", "at", "stamp", "block",
        F.when(F.col("stamp").isNull(), start).otherwise(
            F.col("block") * _BLOCK + first_late(F.col("ends"), (start % _BLOCK).cast("int"))).alias("found"))
    later = own.withColumn("next", F.when(
        F.col("found").isNull(), first_late(tops, (F.col("block") + 1).cast("int"))))
    ends = blocks.select(F.col("block").alias("next"), "ends")
    return later.join(ends, "next", "left").select("ip", "at", F.coalesce(
        "found", F.col("next") * _BLOCK + first_late(F.col("ends"), F.lit(0)), F.lit(_NEVER)).alias("gone"))
