"""Document fingerprints by one-permutation MinHash, as native column expressions.

Every shingle of a text is hashed once. The hash's high bits choose a bin and
each bin keeps its smallest hash. Empty bins borrow from filled ones along a
fixed random order per bin, the same for all texts (optimal densification), so
that equal bins still estimate the similarity of the shingle sets. Only the low
bits of each bin's hash are stored, and the estimate is corrected for bits that
agree by chance.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickguard.llm.common import let
from clickguard.llm.rules import words

#: Words in a shingle.
SHINGLE = 5
#: Bins (a power of two) and stored bits for each.
BINS = 256
BITS = 8

_PER_LONG = 64 // BITS
_BIN_BITS = BINS.bit_length() - 1
#: Bins tried in turn by an empty bin before all filled bins are compared.
_PROBES = 12
_PRIME = 8191
_LOW_BITS = sum(1 << (BITS * k) for k in range(_PER_LONG))


def shingle_hashes(text: Column, size: int = SHINGLE) -> Column:
    """A 64-bit hash of each run of ``size`` words; a shorter text is one shingle, an empty one too."""
    def runs(hashes: Column) -> Column:
        joined = F.transform(hashes, lambda h, i: F.xxhash64(
            h, *(F.get(hashes, i + k) for k in range(1, size))))
        return F.slice(joined, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(1)))

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), lambda hashes: F.when(
        F.size(hashes) == 0, F.array(F.xxhash64(F.lit("")))).otherwise(runs(hashes)))


def _bin(hash_: Column) -> Column:
    return F.shiftright(hash_, 64 - _BIN_BITS) + BINS // 2


def bin_minima(hashes: Column) -> Column:
    """The smallest hash of each filled bin, by ascending bin: the first of each run once sorted."""
    return let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1)))))


def _scattered(minima: Column) -> Column:
    """An array with a slot for each bin, null where the bin is empty."""
    nothing = F.lit(None).cast("bigint")

    def after_gap(h: Column, i: Column) -> Column:
        gap = _bin(h) - F.when(i == 0, F.lit(-1)).otherwise(_bin(F.get(minima, i - 1))) - 1
        return F.concat(F.array_repeat(nothing, gap.cast("int")), F.array(h))

    rest = (BINS - 1 - _bin(F.element_at(minima, -1))).cast("int")
    return F.concat(F.flatten(F.transform(minima, after_gap)), F.array_repeat(nothing, rest))


def densified(minima: Column) -> Column:
    """A hash for every bin: its own, or that of the first filled bin in its order of bins.

    The order starts with a few draws from 2-universal hash functions; the
    bins after them are ordered by a hash of both bin numbers, which only
    sparsely filled texts get to.
    """
    draws = random.Random(1)
    steps = [(draws.randrange(1, _PRIME), draws.randrange(_PRIME)) for _ in range(_PROBES)]

    def filled(slots: Column) -> Column:
        def fill(own: Column, i: Column) -> Column:
            tried = [F.get(slots, ((i * a + b) % _PRIME % BINS).cast("int")) for a, b in steps]
            last = F.array_min(F.transform(minima, lambda h: F.struct(
                F.xxhash64(i, _bin(h)).alias("order"), h.alias("hash"))))["hash"]
            return F.coalesce(own, *tried, last)

        return F.transform(slots, fill)

    return F.when(F.size(minima) == BINS, minima).otherwise(let(_scattered(minima), filled))


def packed(values: Column) -> Column:
    """The low bits of all bins, packed into an array of 64-bit integers."""
    def pack(first: Column) -> Column:
        # Each step moves the bins so far down and puts the next one on top.
        out = F.shiftleft(F.get(values, first), 64 - BITS)
        for k in range(1, _PER_LONG):
            out = F.shiftrightunsigned(out, BITS).bitwiseOR(
                F.shiftleft(F.get(values, first + k), 64 - BITS))
        return out

    return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1), F.lit(_PER_LONG)), pack)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: an array of 32 integers holding 256 bins of 8 bits.

    Equal texts have equal fingerprints; a null text has that of an empty one.
    """
    return let(let(shingle_hashes(text), bin_minima), lambda minima: let(densified(minima), packed))


def as_text(fingerprint_: Column) -> Column:
    """A fingerprint as lowercase hexadecimal digits."""
    return F.lower(F.array_join(F.transform(
        fingerprint_, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """The estimated Jaccard similarity of two texts' shingles, from 0 to 1.

    Bins that differ are counted in the exclusive-or of the packed integers.
    Unequal hashes agree in their stored bits once in ``2 ** BITS`` times, which
    the estimate subtracts.
    """
    def differing(a: Column, b: Column) -> Column:
        # Gather each bin's differing bits in its lowest one, then count those.
        folded = let(a.bitwiseXOR(b), lambda x: let(
            x.bitwiseOR(F.shiftrightunsigned(x, 4)), lambda y: let(
                y.bitwiseOR(F.shiftrightunsigned(y, 2)),
                lambda z: z.bitwiseOR(F.shiftrightunsigned(z, 1)))))
        return F.bit_count(folded.bitwiseAND(F.lit(_LOW_BITS)))

    bins = F.aggregate(F.zip_with(one, other, differing), F.lit(0), lambda s, x: s + x)
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (1 - bins / BINS - chance) / (1 - chance))
