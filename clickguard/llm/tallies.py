"""Corpus-wide sums of what blocks of documents count, handed back to each block.

A block counts its distinct items once and names them by 54-bit hashes. Hashes are
dealt by range to sections, each small enough for one task, which adds up the
counts of all blocks and answers each block in the order of its own items. An
item is sent once per block however often it occurs, so frequent ones are no
burden, and numbers travel compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of an item's hash. Two of n items share one with a chance of n / 2**54.
BITS = 54
#: Items that a section takes from all blocks together.
SECTION = 1 << 21
#: Columns in which a block sends its items.
SENT = "block BIGINT, section BIGINT, items BINARY, counts BINARY"


def squeeze(data: bytes) -> bytes:
    """The bytes compressed, after their length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def expand(squeezed: bytes) -> bytes:
    """The bytes that :func:`squeeze` was given."""
    return pa.decompress(squeezed[8:], int.from_bytes(squeezed[:8], "little"), "zstd", asbytes=True)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes: first the lowest byte of each, then the next, and so on."""
    return squeeze(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that :func:`pack` was given."""
    planes = expand(packed)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def sections(items: int) -> int:
    """Sections for this many items in all blocks together."""
    return 1 << max(0, items // SECTION).bit_length()


def send(block: int, items: np.ndarray, counts: np.ndarray, n_sections: int, kind: int = 0) -> Iterator[tuple]:
    """Rows of ``SENT`` for a block's distinct items, given in rising order. Kinds are kept apart."""
    width = (1 << BITS) // n_sections
    cuts = np.searchsorted(items, np.arange(n_sections + 1) * width)
    for section, (at, end) in enumerate(zip(cuts, cuts[1:])):
        if end > at:
            # Differences of neighbours have fewer digits than the hashes.
            yield (block, kind * n_sections + section, pack(np.diff(items[at:end], prepend=section * width)),
                   pack(counts[at:end]))


def add_up(sent: DataFrame, least: int | None = None) -> DataFrame:
    """For each row of ``SENT`` the ``totals`` of its items over all blocks, in their order.

    With ``least``, only whether each total reaches it (1 or 0), which takes less room.

    ``found`` is the number of distinct items of the section that were counted at
    all; one row of each section has it, the others have 0.
    """
    def add(rows: pa.Table) -> pa.Table:
        items = [np.cumsum(unpack(x)) for x in rows["items"].to_pylist()]
        ends = np.cumsum([len(x) for x in items])
        distinct, places = np.unique(np.concatenate(items), return_inverse=True)
        counts = np.concatenate([unpack(x) for x in rows["counts"].to_pylist()])
        # Sums of whole numbers are exact up to 2**53.
        totals = np.bincount(places, counts, len(distinct)).astype(np.int64)
        found = np.zeros(len(items), np.int64)
        found[0] = np.count_nonzero(totals)
        if least is not None:
            totals = (totals >= least).astype(np.int64)
        answers = [pack(x) for x in np.split(totals[places], ends[:-1])]
        return pa.table({"block": rows["block"], "section": rows["section"],
                         "totals": pa.array(answers, pa.binary()), "found": found})

    return sent.groupBy("section").applyInArrow(add, "block BIGINT, section BIGINT, totals BINARY, found BIGINT")


def answers() -> Column:
    """An aggregate over a block's rows of :func:`add_up`: its totals in the order of sections."""
    return F.transform(F.sort_array(F.collect_list(F.struct("section", "totals"))), lambda x: x["totals"])
