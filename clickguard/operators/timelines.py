"""Per-address event timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Chunk length, in seconds of client time, for building long timelines.
DEFAULT_CHUNK_SECONDS = 3600


def ip_timelines(events: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """One row per address with all its events ordered by (unix_time, seq).

    Returns ``ip, timeline`` where ``timeline`` is an array of
    ``struct<unix_time, seq, category_id, event>``; null times sort first.
    A timeline is one value, so the longest one must fit in one task. It is
    built in two steps to keep the sorting parallel: each (ip, hour) chunk is
    collected and sorted on its own (with map-side partial collection), and
    the sorted chunks of an address are then concatenated in chunk order.
    """
    element = F.struct("unix_time", "seq", "category_id", "event")
    chunk = F.col("unix_time") - F.pmod(F.col("unix_time"), F.lit(chunk_seconds))
    chunks = events.groupBy("ip", chunk.alias("chunk")).agg(
        F.array_sort(F.collect_list(element)).alias("part")
    )
    ordered = chunks.groupBy("ip").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "part"))).alias("parts")
    )
    return ordered.select(
        "ip", F.flatten(F.transform("parts", lambda p: p["part"])).alias("timeline")
    )
