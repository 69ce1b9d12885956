"""Probabilities of texts by a smoothed n-gram model, read by a backoff automaton.

Sequences of up to three words are counted over the training documents. A
sequence's probability mixes its own count with the probability of its shorter
form: ``(count + m * shorter) / (count of its context + m)``. In the automaton each
context is a state. An arc for each counted word leads on and has its
probability; a failure arc leads to the shorter context and has the weight that
context gets. One pass over a text follows the arcs and adds up logarithms.

The model grows with the corpus, so no machine holds it whole. Documents are read
in blocks; each block gets the corpus-wide counts of the sequences it contains,
which are all that its part of the automaton needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickguard.llm import tallies
from clickguard.llm.common import Numbers, map_blocks, map_rows, stored

#: Words in a block of documents.
BLOCK = 1 << 19
#: Weight of the shorter context, in counts, for contexts of one and of two words.
WEIGHTS = (200.0, 5.0)
#: Multiplier that makes the hash of a sequence depend on the order of its words.
_STEP = np.uint64(0x9E3779B97F4A7C15)


def read_block(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts as numbers, each text ended by 0; the texts' sizes; and the words' hashes."""
    numbers = Numbers({b"": 0})
    found, sizes = [], []
    for text in texts:
        # Of bytes, only those of A to Z change, and only ASCII white space splits.
        words = (text or "").encode().lower().split()
        found += map(numbers.__getitem__, words)
        found.append(0)
        sizes.append(len(words) + 1)
    return (np.array(found, np.int64), np.array(sizes, np.int64),
            np.array([xxh3_64_intdigest(w) >> (64 - tallies.BITS) for w in numbers], np.int64))


class Sequences:
    """The distinct sequences of one to three words in a block, and which of them end at each word.

    Each text follows an end mark, as if another had come before it; longer
    sequences do not reach back across that mark.
    """

    def __init__(self, words: np.ndarray, hashes: np.ndarray):
        self.words = np.concatenate([[0], words])
        own = (hashes.view(np.uint64) * _STEP)[self.words]
        two = own[:-1] * _STEP + own[1:]
        three = two[:-1] * _STEP + own[2:]
        whole = np.flatnonzero(self.words[1:-1] != 0) + 2
        #: Where sequences of each length end.
        self.ends = np.arange(len(own)), np.arange(1, len(own)), whole
        shift = np.uint64(64 - tallies.BITS)
        self.items, self.places = [], []
        for keys in (own, two, three[whole - 2]):
            items, places = np.unique((keys >> shift).view(np.int64), return_inverse=True)
            self.items.append(items)
            self.places.append(places)

    def counts(self, counted: np.ndarray) -> list[np.ndarray]:
        """How often each sequence ends at a word of ``counted``, which has a flag for each word."""
        flags = np.concatenate([[False], counted])
        return [np.bincount(places, flags[ends], len(items)).astype(np.int64)
                for items, places, ends in zip(self.items, self.places, self.ends)]


class Automaton:
    """States, arcs and failure arcs for the words of one block.

    ``totals`` has the corpus-wide count of each of the block's sequences, by
    length. ``tokens`` and ``types`` are all words counted and the distinct ones.
    """

    def __init__(self, sequences: Sequences, totals: list[np.ndarray], tokens: int, types: int,
                 weights: tuple[float, float] = WEIGHTS):
        words, (one, two, three) = sequences.words, sequences.places
        n_words = int(words.max()) + 1
        c1, c2, c3 = totals
        # A place where each word, pair and triple ends; which one does not matter.
        at1, at2, at3 = (np.zeros(len(c), np.int64) for c in totals)
        at1[one], at2[two], at3[three] = sequences.ends

        p1 = (c1 + 1) / (tokens + types + 1)
        context = c1[one[at2 - 1]]
        p2 = (c2 + weights[0] * p1[one[at2]]) / (context + weights[0])
        pair, last = two[at3 - 2], two[at3 - 1]
        p3 = (c3 + weights[1] * p2[last]) / (c2[pair] + weights[1])

        # States: 0 has no context, then one for each word and one for each pair.
        word_state, pair_state = 1, 1 + len(c1)
        self.width = n_words
        seen2, seen3 = c2 > 0, c3 > 0
        reached = np.where(seen2, pair_state + np.arange(len(c2)), word_state + one[at2])
        states = np.concatenate([np.zeros(len(c1), np.int64), word_state + one[at2 - 1][seen2],
                                 pair_state + pair[seen3]])
        labels = np.concatenate([words[at1], words[at2][seen2], words[at3][seen3]])
        arcs = states * n_words + labels
        order = np.argsort(arcs)
        self.arcs = arcs[order]
        self.start = word_state + int(one[0])
        # After an end mark the next text starts anew.
        targets = np.concatenate([word_state + np.arange(len(c1)), reached[seen2], reached[last[seen3]]])
        self.targets = np.where(labels == 0, self.start, targets)[order]
        self.scores = np.log10(np.concatenate([p1, p2[seen2], p3[seen3]]))[order]
        self.failures = np.concatenate([np.zeros(word_state + len(c1), np.int64), word_state + one[at2]])
        self.failure_scores = np.log10(np.concatenate(
            [[1.0], weights[0] / (c1 + weights[0]), weights[1] / (c2 + weights[1])]))

    def read(self, words: np.ndarray, stretch: int = 256) -> np.ndarray:
        """The logarithm (base 10) of each word's probability after the words before it.

        Stretches of the text are traversed side by side, each from left to right.
        A state depends on two words at most, so each stretch is entered two words
        early.
        """
        n_rows = -(-len(words) // stretch)
        text = np.zeros(n_rows * stretch + 2, np.int64)
        text[2:2 + len(words)] = words
        found = np.zeros((stretch + 2, n_rows))
        state = np.full(n_rows, self.start)
        for step in range(stretch + 2):
            word = text[step::stretch][:n_rows]
            arc = np.searchsorted(self.arcs, state * self.width + word)
            while len(missed := np.flatnonzero(self.arcs[arc % len(self.arcs)] != state * self.width + word)):
                found[step, missed] += self.failure_scores[state[missed]]
                state[missed] = self.failures[state[missed]]
                arc[missed] = np.searchsorted(self.arcs, state[missed] * self.width + word[missed])
            found[step] += self.scores[arc]
            state = self.targets[arc]
        return found[2:].T.ravel()[:len(words)]


def score(docs: DataFrame, held_out: str, weights: tuple[float, float] = WEIGHTS) -> DataFrame:
    """Log probabilities of every document by a model of those that are not held out.

    ``held_out`` names a boolean column. Returns, for each row, ``doc_id``,
    ``held_out``, ``n_tokens`` (words and an end mark), ``n_known`` (tokens found in
    training documents), ``train_tokens`` (of all training documents),
    ``base_score`` (single words with one added to each count) and ``score`` (the
    automaton's), both to base 10. Words are compared with A to Z in lower case.
    Null and empty texts are an end mark alone. Repeated rows count each. Without
    training documents, both scores are 0.
    """
    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0

        def made() -> tuple:
            words, sizes, hashes = read_block([text for _, _, text in held])
            flags = [bool(flag) for _, flag, _ in held]
            trained = int(sizes[~np.array(flags)].sum())
            return (block, [i for i, _, _ in held], flags, sizes, tallies.pack(words),
                    tallies.pack(hashes), int(sizes.sum()), trained)

        for row in rows:
            held.append(row)
            size += 1 + len(row[2] or "") // 6
            if size >= BLOCK:
                yield made()
                block, held, size = block + 1, [], 0
        if held:
            yield made()

    blocks = stored(map_rows(
        docs.withColumn("held_out", F.col(held_out)), ["doc_id", "held_out", "text"],
        "block BIGINT, doc_ids ARRAY<BIGINT>, held_out ARRAY<BOOLEAN>, sizes ARRAY<BIGINT>, words BINARY, "
        "hashes BINARY, tokens BIGINT, trained BIGINT", read, 1), "word-blocks")
    # Two numbers for the whole corpus.
    tokens, trained = blocks.agg(F.sum("tokens"), F.sum("trained")).first()
    n_sections = tallies.sections(2 * (tokens or 0))

    def send(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block, flags, sizes, words, hashes in rows:
            sequences = Sequences(tallies.unpack(words), tallies.unpack(hashes))
            counts = sequences.counts(np.repeat(~np.array(flags, bool), sizes))
            for kind, (items, count) in enumerate(zip(sequences.items, counts)):
                yield from tallies.send(block, items, count, n_sections, kind)

    sent = map_blocks(blocks, ["block", "held_out", "sizes", "words", "hashes"], tallies.SENT, send, 16)
    totals = stored(tallies.add_up(sent), "sequence-counts")
    types = totals.where(F.col("section") < n_sections).agg(F.sum("found")).first()[0] or 0

    def traverse(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_ids, flags, sizes, words, hashes, answers in rows:
            words = tallies.unpack(words)
            sequences = Sequences(words, tallies.unpack(hashes))
            counts = np.concatenate([tallies.unpack(x) for x in answers])
            counts = np.split(counts, np.cumsum([len(x) for x in sequences.items])[:-1])
            automaton = Automaton(sequences, counts, trained, types, weights)
            own = counts[0][sequences.places[0][1:]]
            single = np.log10((own + 1) / (trained + types + 1))
            starts = np.cumsum(sizes) - sizes
            known, base, scores = (np.add.reduceat(x, starts).tolist() for x in (
                (own > 0).astype(np.int64), single, automaton.read(words)))
            for doc_id, flag, size, *found in zip(doc_ids, flags, sizes.tolist(), known, base, scores):
                yield doc_id, bool(flag), size, found[0], trained, *found[1:]

    return map_blocks(
        blocks.join(totals.groupBy("block").agg(tallies.answers().alias("answers")), "block"),
        ["doc_ids", "held_out", "sizes", "words", "hashes", "answers"],
        "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
        "base_score DOUBLE, score DOUBLE", traverse)
