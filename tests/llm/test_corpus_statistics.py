"""Token alignment, n-gram scores and phrases against direct computations. All texts are made up for the tests."""

from __future__ import annotations

import bisect
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickguard.llm import alignment, phrases, scoring, tallies

SENTENCES = ["the quick brown fox", "The quick brown fox jumps, the lazy dog sleeps.", "naïve café don't 's",
             "日本語テキスト、です。 　　x\xa0y", "a\r\nb;\r x  y \n\n z\t\tq", "👩‍👩‍👧 unbelievable tokenisation"]
ODD = [None, "", " ", "\n", "▁literal mark", "</s><|endoftext|> <s>", "\x00\x01 a \x1c !\x1d", "  lead  and trail   ",
       "=" * 3001 + " " + "-" * 77, "x" * 5000]


@pytest.fixture(scope="module")
def texts():
    return [*ODD, *SENTENCES, *SENTENCES[:2] * 6, " ".join(SENTENCES) * 40]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Some ids are missing or shared, the last row is repeated, and extra columns have names used inside.
    rows = [(None if i % 5 == 3 else i // 2, t, ["en", "de", None][i % 3], "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        [*rows, rows[-1]], "doc_id BIGINT, text STRING, lang STRING, words STRING, block INT").repartition(3)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def spans(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def test_alignment_equals_one_over_whole_texts(docs):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        bytes_of = alignment.Tokenizers(ranks.read(), model.read()).tokens
    byte = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte.encode_special_tokens = True
    piece = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    counts, found = Counter(), []
    for doc_id, text, *_ in docs.collect():
        ids = (byte.encode(" " + text, add_special_tokens=False).ids, piece.encode(text)) if text else ([], [])
        tokens = [[known[i] for i in x] for known, x in zip(bytes_of, ids)]
        if text and not b"".join(tokens[0]) == b"".join(tokens[1]) == (" " + text).encode():
            ids, tokens = ([], []), ([], [])
        first, second = map(spans, tokens)
        starts = [at for at, _ in second]
        links = []
        for i, (at, end) in enumerate(first):
            links += [(ids[0][i], ids[1][j]) for j in range(bisect.bisect_right(starts, at) - 1,
                                                            bisect.bisect_left(starts, end))]
        counts.update(links)
        cuts = sorted({e for _, e in first} & {e for _, e in second})
        groups = [(",".join(str(i) for i, s in zip(ids[0], first) if a < s[1] <= b),
                   ",".join(str(i) for i, s in zip(ids[1], second) if a < s[1] <= b)) for a, b in zip([0, *cuts], cuts)]
        found.append((doc_id, len(first), len(second), len(cuts), links, ";".join(map("|".join, groups))))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = [(i, a, b, g, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), text)
            for i, a, b, g, links, text in found]
    assert rows_of(alignment.align(docs)) == sorted(want, key=repr)


@given(st.lists(st.integers(1, 5), min_size=1, max_size=20), st.lists(st.integers(1, 5), min_size=1, max_size=20))
@settings(max_examples=60, deadline=None)
def test_sparse_products_equal_dense_ones(first, second):
    short = sum(first) - sum(second)
    first, second = np.array(first + [-short] * (short < 0)), np.array(second + [short] * (short > 0))

    def dense(matrix):
        out = np.zeros((len(matrix.starts) - 1, matrix.width), int)
        out[matrix.rows(), matrix.columns] = matrix.values
        return out

    covers = [np.repeat(np.eye(len(x), dtype=int), x, axis=1) for x in (first, second)]
    assert (dense(alignment.overlaps(first, second)) == covers[0] @ covers[1].T).all()
    a, b = alignment.memberships(first, second)
    shared = dense(alignment.product(a, alignment.transposed(b)))
    cuts = sorted({*np.cumsum(first)} & {*np.cumsum(second)})
    group = [[bisect.bisect_left(cuts, e) for e in np.cumsum(x)] for x in (first, second)]
    assert (shared == np.equal.outer(*map(np.array, group))).all()


def test_scores_equal_the_smoothed_model(docs):
    held = F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False))
    read, counts = [], [Counter() for _ in range(3)]
    for doc_id, text, *_ in docs.collect():
        words = ["<end>", *(w.decode() for w in (text or "").encode().lower().split()), "<end>"]
        read.append((doc_id, words))
        if doc_id is None or doc_id % 3:
            for i in range(1, len(words)):
                for k in range(min(i, 2) + 1):
                    counts[k][tuple(words[i - k:i + 1])] += 1
    n, types = counts[0].total(), len(counts[0])
    want = []
    for doc_id, words in read:
        base = total = 0.0
        for i in range(1, len(words)):
            p = (counts[0][words[i],] + 1) / (n + types + 1)
            base += math.log10(p)
            for k, m in zip(range(1, min(i, 2) + 1), scoring.WEIGHTS):
                whole = tuple(words[i - k:i + 1])
                p = (counts[k][whole] + m * p) / (counts[k - 1][whole[:-1]] + m)
            total += math.log10(p)
        want.append((doc_id, doc_id is not None and doc_id % 3 == 0, len(words) - 1,
                     sum(counts[0][w,] > 0 for w in words[1:]), n, round(base, 6), round(total, 6)))
    got = [(*r[:5], round(r[5], 6), round(r[6], 6)) for r in
           scoring.score(docs.withColumn("held", held), "held").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_an_automaton_enters_stretches_in_the_right_state():
    words, _, hashes = scoring.read_block(["a b a c a b b", None, "c a b a b c a"] * 9)
    sequences = scoring.Sequences(words, hashes)
    automaton = scoring.Automaton(sequences, sequences.counts(words >= 0), len(words), 4)
    assert np.allclose(automaton.read(words, 5), automaton.read(words, 1000))


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_equal_direct_counts(docs, longest):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs.collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1)
                                         for i in range(len(words) - k + 1))
    want = []
    for lang, found in counts.items():
        long = {p: a for p, a in found.items() if len(p) > 1 and a >= 4}
        for p, a in long.items():
            if any(2 * b >= a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in long.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                        for k in range(1, len(p)))
            want.append((lang, " ".join(p), a, left, right, n[lang], score))
    assert want and rows_of(phrases.mine(docs, longest, least=4)) == sorted(want, key=repr)


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    big = 10**12 + 39
    row = spark.range(1).select(phrases.strength(F.lit(big), F.lit(big + 2), F.lit(big + 77)).alias("x")).first()
    assert row["x"] == 10**6 * big * big // ((big + 2) * (big + 77))


def test_first_phrases_of_each_language(spark):
    rows = [("en", p, a, 1, 1, 9, s) for p, a, s in [("b b", 5, 7), ("a b", 5, 7), ("é x", 5, 7), ("z z", 6, 7), ("c", 1, 9)]]
    df = spark.createDataFrame(rows, "lang STRING, phrase STRING, a BIGINT, l BIGINT, r BIGINT, n BIGINT, score BIGINT")
    got = phrases.first_of_each_language(df, 4).orderBy("rank").collect()
    assert [(r["rank"], r["phrase"]) for r in got] == [(1, "c"), (2, "z z"), (3, "a b"), (4, "b b")]


def test_totals_over_blocks(spark):
    rng = np.random.default_rng(5)
    blocks = [np.unique(rng.integers(0, 1 << tallies.BITS, 300)) for _ in range(3)]
    blocks.append(np.sort(np.concatenate([blocks[0][::2], blocks[1][::3]])))
    counts = [rng.integers(0, 9, len(b)) for b in blocks]
    total = Counter()
    for items, count in zip(blocks, counts):
        total.update(dict(zip(items.tolist(), count.tolist())))
    sent = spark.createDataFrame([r for i, b in enumerate(blocks) for r in tallies.send(i, b, counts[i], 8)], tallies.SENT)
    added = tallies.add_up(sent)
    for row in added.groupBy("block").agg(tallies.answers().alias("answers")).collect():
        got = np.concatenate([tallies.unpack(x) for x in row["answers"]])
        assert got.tolist() == [total[x] for x in blocks[row["block"]].tolist()]
    assert added.agg(F.sum("found")).first()[0] == sum(v > 0 for v in total.values())


def test_empty_tables(docs):
    none = docs.where("false")
    assert alignment.align(none).count() == 0
    assert scoring.score(none.withColumn("held", F.lit(False)), "held").count() == 0
    assert phrases.mine(none).count() == 0
