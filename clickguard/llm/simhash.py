"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's 64-bit fingerprint is the majority vote of its shingles' hashes.
Fingerprints that differ in few bits are linked, and linked documents form
components. Equal fingerprints are compared once. The others are sorted into
classes by the population counts of their two halves: two fingerprints within
the radius lie in classes whose counts differ by no more than the radius, so all
other pairs of classes are skipped. Classes are cut into tiles of bounded size,
and each pair of tiles is compared in full with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.common import map_rows, stored

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE = 3
RADIUS = 3
#: Fingerprints in a tile, on average at most.
TILE = 4096

_SEED = 42


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The text's fingerprint as a signed 64-bit integer; 0 for a text without words.

    Words are runs without white space, with A-Z in lower case. A bit is set
    if it is set in over half of the shingles' hashes, repeats included; fewer
    words than a shingle are one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1)[:n].tolist()
    stops = (ends[-n:] - 1).tolist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(
        joined.__getitem__, map(slice, starts, stops)), repeat(_SEED)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 8192):
        block = hashes[at:at + 8192].astype("<u8").view(np.uint8)
        votes += np.unpackbits(block.reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > n, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``row_hash``, a hash of the text, of every document."""
    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, row_hash, text in texts:
            yield doc_id, simhash(text, shingle), row_hash

    return map_rows(docs.select("doc_id", F.xxhash64("text").alias("row_hash"), "text"), ["doc_id", "row_hash", "text"],
                    "doc_id BIGINT, fingerprint BIGINT, row_hash BIGINT", rows, 2048)


def _tiles(prints: DataFrame, tile: int) -> DataFrame:
    """Distinct fingerprints in tiles: ``high`` and ``low`` population counts, ``part``, ``parts``, ``members``.

    A class with many fingerprints is cut into ``parts`` tiles by hash. There
    are at most 33 x 33 classes, whatever the input.
    """
    distinct = prints.select("fingerprint").distinct().select(
        "fingerprint",
        F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("high"),
        F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))
    parts = distinct.groupBy("high", "low").agg(
        F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("parts"))
    return (distinct.join(F.broadcast(parts), ["high", "low"])
            .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
            .groupBy("high", "low", "part")
            .agg(F.first("parts").alias("parts"),
                 F.sort_array(F.collect_list("fingerprint")).alias("members")))


def links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints within ``radius`` bits, enough to connect all that are.

    Of each pair of tiles, links that would close a cycle are left out, so a
    large group of near copies gives a few links for each member instead of one
    for each pair.
    """
    tiles = stored(_tiles(prints, tile), "simhash-tiles")
    sizes = tiles.groupBy("high", "low").agg(F.first("parts").alias("other_parts")).select(
        F.col("high").alias("other_high"), F.col("low").alias("other_low"), "other_parts")
    # Each pair of classes once: the other class comes later in (high, low) order, or is the same.
    steps = [(h, l) for h in range(radius + 1) for l in range(-radius, radius + 1)
             if h + abs(l) <= radius and (h, l) >= (0, 0)]
    near = F.explode(F.array(*(F.struct(F.lit(h).alias("h"), F.lit(l).alias("l")) for h, l in steps)))
    pairs = (tiles.withColumn("step", near)
             .withColumn("other_high", F.col("high") + F.col("step.h"))
             .withColumn("other_low", F.col("low") + F.col("step.l"))
             .join(F.broadcast(sizes), ["other_high", "other_low"])
             .withColumn("same", (F.col("step.h") == 0) & (F.col("step.l") == 0))
             .withColumn("other_part", F.explode(F.sequence(
                 F.when(F.col("same"), F.col("part")).otherwise(F.lit(0)), F.col("other_parts") - 1)))
             .withColumn("same", F.col("same") & (F.col("part") == F.col("other_part")))
             .select("other_high", "other_low", "other_part", "same", F.col("members").alias("left")))
    others = tiles.select(
        F.col("high").alias("other_high"), F.col("low").alias("other_low"),
        F.col("part").alias("other_part"), F.col("members").alias("right"))

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        for left, right, same in found:
            yield from compare(np.array(left, np.int64), np.array(right, np.int64), same, radius)

    return map_rows(pairs.join(others, ["other_high", "other_low", "other_part"]),
                    ["left", "right", "same"], "a BIGINT, b BIGINT", rows, 4096)


def compare(left: np.ndarray, right: np.ndarray, same: bool, radius: int) -> Iterator[tuple]:
    """Compare two tiles in full and yield links that connect all fingerprints within the radius.

    ``same`` says that both are one tile, of which each pair is compared once.
    """
    # numpy counts the bits of a signed number's absolute value, so compare unsigned ones.
    plain_left, plain_right = left.view(np.uint64), right.view(np.uint64)
    labels = np.arange(len(left) + (0 if same else len(right)))
    offset = 0 if same else len(left)
    strip = max(1, 65536 // max(len(right), 1))
    for at in range(0, len(left), strip):
        differ = np.bitwise_count(plain_left[at:at + strip, None] ^ plain_right[None, :])
        near = differ <= radius
        for i in np.flatnonzero(near.any(axis=1)):
            js = np.flatnonzero(near[i])
            i += at
            js = js[js > i] if same else js
            groups, first = np.unique(labels[js + offset], return_index=True)
            for group, j in zip(groups.tolist(), js[first].tolist()):
                own = labels[i]
                if group != own:
                    labels[labels == max(group, own)] = min(group, own)
                    yield int(left[i]), int(right[j])


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``): the smallest node reachable.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to its smallest neighbour. Every round is
    stored, so no link is held outside Spark and a lost executor costs one round.
    """
    current = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        after = _to_smallest(both, larger=True)
        after = stored(_to_smallest(after, larger=False), "links")
        sums = tuple(after.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        current = after
        if sums == state:
            break
        state = sums
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours ``b`` of each ``a`` to the smallest of all and itself."""
    # ``center`` repeats the key, so that the join shuffles this side anew and
    # Spark can split the links of a node that has very many.
    least = edges.groupBy("a").agg(F.min("b").alias("low"), F.max("a").alias("center")).select(
        "center", F.least("center", "low").alias("smallest"))
    linked = edges.join(least, F.col("a") == F.col("center"))
    if larger:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        # A node keeps its own link to a smaller one.
        own = least.where("smallest < center").select(F.col("center").alias("a"), F.col("smallest").alias("b"))
        return moved.union(own).distinct()
    moved = linked.select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    own = least.select(F.col("center").alias("a"), F.col("smallest").alias("b"))
    return moved.union(own).where("a > b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    ``root`` names the component even where no document of it has an id, and
    ``row_hash``, a hash of the text, tells rows with the same id apart.

    Documents link when their fingerprints differ in ``radius`` bits or fewer;
    texts without words share fingerprint zero. Repeated rows come back once
    each, in the same component; a null ``doc_id`` is never a component's id,
    unless no document of the component has one.
    """
    prints = stored(fingerprints(docs, shingle), "simhash-fingerprints")
    roots = components(links(prints, radius))
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = smallest.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    grouped = stored(grouped, "simhash-roots")
    best = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"), F.max("root").alias("of")).select(
        "component_id", "of")
    named = stored(grouped.join(best, F.col("root") == F.col("of")).select(
        F.col("fingerprint").alias("known"), "component_id", "root"), "simhash-components")
    return prints.join(named, F.col("fingerprint") == F.col("known")).select(
        "doc_id", "fingerprint", "component_id", "root", "row_hash")
