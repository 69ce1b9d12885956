"""Phrases whose words belong together, found with word indexes of shards of the corpus.

Each shard of a language's texts is indexed by its words, not its characters: the
words before all sorted suffixes, and the words after all sorted prefixes (the
Burrows-Wheeler transforms of the text and of its reverse). A phrase is a range of
rows in both. The words in its rows of one index extend it to the left, those in
the other to the right, with their counts, so phrases grow from words without
another look at the text.

Shards first report hashes of their words and pairs. Only words and pairs that are
frequent in the whole corpus are extended further and named in full; their exact
counts are then summed over the shards. Names travel in compressed lists, one for
each section of their hashes.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickguard.llm import tallies
from clickguard.llm.common import Numbers, map_blocks, map_rows, stored
from clickguard.operators.ranking import top_k_per_group

#: Words in a shard, and words of all languages that a task gathers.
SHARD = 1 << 20
GATHERED = 1 << 22
#: A phrase has to occur this often.
LEAST = 10
#: A phrase goes if a longer one around it has this share of its occurrences, in percent.
ABSORBED = 50

# A mark between pieces of text: a byte that UTF-8 never uses.
_END = b"\xff"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def read_words(text: str) -> list[bytes]:
    """The words of a text in lower case, with a mark after each piece between punctuation."""
    return text.encode().translate(_LOWER).replace(_END, b" \xff ").split() + [_END]


class Phrases(NamedTuple):
    """Phrases of one length: their words, and their rows in the index of each direction."""

    words: np.ndarray
    before: np.ndarray
    after: np.ndarray
    counts: np.ndarray

    def where(self, chosen: np.ndarray) -> Phrases:
        return Phrases(*(column[chosen] for column in self))


class Transform:
    """Words next to the sorted contexts of a text, sorted by the first ``depth`` words of each."""

    def __init__(self, text: np.ndarray, n_words: int, depth: int):
        keys = text
        for _ in range(depth - 1):
            # Word after word, contexts of one more word are put in order.
            keys = text * (int(keys.max()) + 1) + np.append(keys[1:], 0)
            if keys.max() >= 1 << 40:
                keys = np.unique(keys, return_inverse=True)[1]
        self.next = text[np.argsort(keys, kind="stable") - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_words))])
        self.n = len(text)
        self.places = np.sort(self.next * self.n + np.arange(self.n))

    def rank(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each word stands before its row."""
        return np.searchsorted(self.places, words * self.n + rows) - self.starts[words]

    def extend(self, rows: np.ndarray, counts: np.ndarray, n_words: int):
        """All extensions of phrases with these first rows and counts.

        For each: the phrase's number, the new word, the count, the new phrase's
        first row here, and how many of the phrase's rows have smaller words.
        """
        ends = np.cumsum(counts)
        taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(rows - ends + counts, counts)
        found, sizes = np.unique(np.repeat(np.arange(len(rows)), counts) * n_words + self.next[taken],
                                 return_counts=True)
        phrase, word = found // n_words, found % n_words
        smaller = np.cumsum(sizes) - sizes - (ends - counts)[phrase]
        return phrase, word, sizes, self.starts[word] + self.rank(word, rows[phrase]), smaller


class WordIndex:
    """Counts of phrases of up to ``longest`` words in a text of word numbers; 0 parts its pieces."""

    def __init__(self, text: np.ndarray, longest: int = 3):
        self.n_words = int(text.max()) + 1
        # A phrase's rows lie together if contexts are sorted by as many words as it has.
        self.before = Transform(text, self.n_words, longest - 1)
        self.after = Transform(text[::-1], self.n_words, longest - 1)

    def words(self) -> Phrases:
        """All single words."""
        words = np.arange(1, self.n_words)
        starts = self.before.starts
        return Phrases(words[:, None], starts[words], starts[words], np.diff(starts)[words])

    def to_the_right(self, phrases: Phrases) -> Phrases:
        """All phrases with one more word at the end."""
        phrase, word, counts, after, smaller = self.after.extend(phrases.after, phrases.counts, self.n_words)
        longer = Phrases(np.column_stack([phrases.words[phrase], word]), phrases.before[phrase] + smaller, after, counts)
        return longer.where(word > 0)

    def to_the_left(self, phrases: Phrases) -> Phrases:
        """All phrases with one more word at the beginning."""
        phrase, word, counts, before, smaller = self.before.extend(phrases.before, phrases.counts, self.n_words)
        longer = Phrases(np.column_stack([word, phrases.words[phrase]]), before, phrases.after[phrase] + smaller, counts)
        return longer.where(word > 0)


def _hashes(phrases: Phrases, words: np.ndarray) -> np.ndarray:
    """A hash of each phrase from the hashes of its words, which depends on their order."""
    out = words[phrases.words[:, 0]]
    for column in phrases.words.T[1:]:
        out = out * _STEP + words[column]
    return (out >> np.uint64(64 - tallies.BITS)).view(np.int64)


def _word_hashes(lang: str, vocabulary: list[bytes]) -> np.ndarray:
    seed = xxh3_64_intdigest(lang)
    return np.array([0, *(xxh3_64_intdigest(w, seed) for w in vocabulary)], np.uint64)


def count_phrases(docs: DataFrame, longest: int = 3, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words found at least ``least`` times, and all words counted.

    The first has ``lang``, ``phrase`` (words joined by spaces), ``size`` (its
    words) and ``count``; the second ``lang`` and ``n``.
    """
    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        block, held = TaskContext.get().partitionId() << 32, {}
        for lang, text in rows:
            lang = "und" if lang is None else lang
            numbers, words = held.setdefault(lang, (Numbers({_END: 0}), array("q")))
            words.extend(map(numbers.__getitem__, read_words(text or "")))
            if len(words) >= SHARD:
                yield made(block, lang, *held.pop(lang))
                block += 1
            elif len(held) > 1 and sum(len(words) for _, words in held.values()) >= GATHERED:
                yield from (made(block + k, lang, *found) for k, (lang, found) in enumerate(held.items()))
                block, held = block + len(held), {}
        yield from (made(block + k, lang, *found) for k, (lang, found) in enumerate(held.items()))

    def made(block: int, lang: str, numbers: Numbers, words: array) -> tuple:
        text = np.array(words, np.int64)
        vocabulary = tallies.squeeze(b" ".join(list(numbers)[1:]))
        return (block, lang, tallies.pack(text), vocabulary, len(text), int(np.count_nonzero(text)))

    shards = stored(map_rows(
        docs, ["lang", "text"], "block BIGINT, lang STRING, words BINARY, vocabulary BINARY, size BIGINT, n BIGINT",
        read, 1), "phrase-shards")
    n_sections = tallies.sections(shards.agg(F.sum("size")).first()[0] or 0)

    def indexed(words: bytes) -> tuple[WordIndex, Phrases, Phrases]:
        index = WordIndex(tallies.unpack(words), longest)
        single = index.words()
        return index, single, index.to_the_right(single)

    def send(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block, lang, words, vocabulary in rows:
            _, *found = indexed(words)
            own = _word_hashes(lang, tallies.expand(vocabulary).split())
            for kind, phrases in enumerate(found):
                # Phrases of one shard that share a hash are counted as one here.
                items, places = np.unique(_hashes(phrases, own), return_inverse=True)
                counts = np.bincount(places, phrases.counts, len(items)).astype(np.int64)
                yield from tallies.send(block, items, counts, n_sections, kind)

    sent = map_blocks(shards, ["block", "lang", "words", "vocabulary"], tallies.SENT, send, 16)
    totals = stored(tallies.add_up(sent, least), "phrase-counts").groupBy("block").agg(tallies.answers().alias("answers"))

    def name(rows: Iterator[tuple]) -> Iterator[tuple]:
        for lang, words, vocabulary, answers in rows:
            index, *found = indexed(words)
            vocabulary = tallies.expand(vocabulary).split()
            own = _word_hashes(lang, vocabulary)
            names = np.array(["", *(w.decode() for w in vocabulary)], object)
            frequent, at = np.concatenate([tallies.unpack(x) for x in answers]) > 0, 0
            for kind, phrases in enumerate(found):
                items, places = np.unique(_hashes(phrases, own), return_inverse=True)
                found[kind] = phrases.where(frequent[at:at + len(items)][places])
                at += len(items)
            pairs = found[1]
            known = np.sort(pairs.words[:, 0] * index.n_words + pairs.words[:, 1])
            while found[-1].words.shape[1] < longest and len(found[-1].counts):
                longer = index.to_the_left(found[-1])
                # All pairs in a frequent phrase are frequent; the first one is new.
                first = longer.words[:, 0] * index.n_words + longer.words[:, 1]
                found.append(longer.where(np.isin(first, known)))
            for phrases in found:
                section = _hashes(phrases, own) // ((1 << tallies.BITS) // n_sections)
                phrases = phrases.where(np.argsort(section, kind="stable"))
                ends = np.cumsum(np.bincount(section, minlength=n_sections))[:n_sections]
                columns = [pa.array(names[c], pa.string()) for c in phrases.words.T]
                lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32),
                                                 pc.binary_join_element_wise(*columns, " "))
                for k, (listed, counts) in enumerate(zip(pc.binary_join(lists, "\n"), np.split(phrases.counts, ends))):
                    if len(counts):
                        yield (lang, phrases.words.shape[1], k, tallies.squeeze(listed.as_py().encode()),
                               tallies.pack(counts))

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        lists = [pc.split_pattern(pa.scalar(tallies.expand(x).decode()), "\n").values for x in rows["phrases"].to_pylist()]
        counts = np.concatenate([tallies.unpack(x) for x in rows["counts"].to_pylist()])
        sums = pa.table({"phrase": pa.chunked_array(lists), "count": counts}).group_by("phrase").aggregate([("count", "sum")])
        sums = sums.filter(pc.greater_equal(sums["count_sum"], least))
        lang, size = (pa.repeat(k, len(sums)) for k in key[:2])
        return pa.table({"lang": lang, "phrase": sums["phrase"], "size": size, "count": sums["count_sum"]})

    found = map_blocks(shards.join(totals, "block"), ["lang", "words", "vocabulary", "answers"],
                       "lang STRING, size INT, section BIGINT, phrases BINARY, counts BINARY", name, 16)
    counts = found.groupBy("lang", "size", "section").applyInArrow(
        add, "lang STRING, phrase STRING, size INT, count BIGINT")
    return stored(counts, "phrases"), shards.groupBy("lang").agg(F.sum("n").alias("n"))


def strength(whole: Column, left: Column, right: Column) -> Column:
    """A million times ``whole * whole / (left * right)``, rounded down; exact for counts up to 10**15."""
    a, b, c = (x.cast("decimal(15,0)") for x in (whole, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), b * c)


def mine(docs: DataFrame, longest: int = 3, least: int = LEAST, absorbed: int = ABSORBED) -> DataFrame:
    """Phrases of two to ``longest`` words of each language, with how strongly their words belong together.

    ``lang`` (``und`` where null), ``phrase``, its count ``a``, and for its weakest
    cut the counts ``l`` and ``r`` of both parts and ``score``, a million times ``a * a
    / (l * r)`` rounded down. Of equally weak cuts the first counts. ``n`` is the
    number of words of the language. Phrases occur at least ``least`` times, within
    text without punctuation or line breaks, and overlap freely. One is left out if
    a longer one around it has ``absorbed`` percent of its occurrences. A to Z count
    as lower case. Null and empty texts have no words; repeated rows count each.
    """
    counts, n = count_phrases(docs, longest, least)
    words = F.split("phrase", " ")

    def part(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    long = counts.where("size > 1")
    parts = long.select(
        "lang", "phrase", "size", F.col("count").alias("a"),
        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "*", part(F.lit(1), F.col("cut")).alias("head"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    cuts = parts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn(
        "score", strength(F.col("a"), F.col("l"), F.col("r")))
    weakest = cuts.groupBy("lang", "phrase", "size", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest")).select("lang", "phrase", "a", "weakest.*")

    # Every shorter phrase inside a longer one, with the largest count of those around it.
    inside = long.where("size > 2").select("lang", "count", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: part(start, size))))).alias("phrase"))
    around = inside.groupBy("lang", "phrase").agg(F.max("count").alias("around"))
    return weakest.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < absorbed * F.col("a"), F.lit(True))).join(n, "lang").select(
        "lang", "phrase", "a", "l", "r", "n", "score")


def first_of_each_language(phrases: DataFrame, k: int) -> DataFrame:
    """The ``k`` phrases of :func:`mine` with the highest scores in each language, with their ``rank``."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return top_k_per_group(phrases, "lang", order, k, "phrase").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
