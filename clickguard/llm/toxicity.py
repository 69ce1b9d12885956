"""Toxicity by learning from confirmed toxic examples and unlabelled text only.

Unlabelled text holds some toxic documents too, so it can't stand for the clean
class. The risk of a classifier is instead estimated from the positives, the
unlabelled documents and the share of toxic ones among them (the class prior),
with the clean part of the estimate kept from turning negative. Words that occur
clearly more often in toxic examples are the inputs.

All documents outside the held-out fold are the unlabelled text. They are dealt
into parts of bounded size; each part's task trains linear classifiers with numpy,
and the weights are averaged over all parts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.common import fold, map_rows, stored

#: Confirmed toxic examples that training takes at most, chosen by a hash of their ids.
POSITIVES = 4_000
#: Unlabelled documents in a part, at least; a part has fewer than twice as many.
PART = 8_192
#: Inputs of a classifier: the words that tell most clearly.
FEATURES = 1_000
#: Classifiers for each part, each on examples drawn anew.
CLASSIFIERS = 5

_WORD = re.compile(r"\w+")


def text_words(text: str | None) -> set[str]:
    """The distinct words of a text, in lower case."""
    return set(_WORD.findall((text or "").lower()))


def confirmed_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The distinct ``words`` of each confirmed toxic example; rows that share an id are one."""
    confirmed = (labels.where((fold(F.col("doc_id")) != 0) & (F.col("toxic") == 1)).select("doc_id").distinct()
                 .orderBy(F.xxhash64("doc_id"), "doc_id").limit(POSITIVES))
    # At most POSITIVES ids: small enough for every executor.
    texts = docs.join(F.broadcast(confirmed), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        for (text,) in found:
            yield (sorted(text_words(text)),)

    return stored(map_rows(texts, ["text"], "words ARRAY<STRING>", rows), "toxic-words")


def documents_with(docs: DataFrame, words: list[str]) -> tuple[np.ndarray, int]:
    """How many documents hold each of ``words``, and how many there are."""
    place = {w: i for i, w in enumerate(words)}

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        counts = Counter()
        for (text,) in texts:
            counts[-1] += 1
            counts.update(place[w] for w in place.keys() & text_words(text))
        yield from counts.items()

    sums = map_rows(docs, ["text"], "place INT, count BIGINT", rows, 4096).groupBy("place").agg(F.sum("count"))
    found = dict(sums.collect())  # one row for each word at most
    return np.array([found.get(i, 0) for i in range(len(words))]), found.get(-1, 0)


class Telling(NamedTuple):
    """Words clearly more frequent in toxic examples than in unlabelled text, and the class prior."""

    words: list[str]
    prior: float


def telling_words(confirmed: DataFrame, unlabelled: DataFrame) -> Telling:
    """The telling words, the clearest first.

    No more of the unlabelled documents can be toxic than a word allows that toxic
    examples hold at a known rate; the prior is the least of these bounds, each
    with two standard errors on top.
    """
    positives = confirmed.count()
    # Each is in a hundredth of a bounded number of examples, so there are few.
    counts = dict(confirmed.select(F.explode("words").alias("word")).groupBy("word").count()
                  .where(F.col("count") >= max(3, positives // 100)).collect())
    if not counts:
        return Telling([], 0.0)
    words = sorted(counts)
    other, documents = documents_with(unlabelled, words)
    toxic = np.array([counts[w] for w in words]) / positives
    other = (other + 1) / (documents + 1)
    clear = (toxic - other) / np.sqrt(other / positives + other / (documents + 1))
    chosen = [i for i in np.argsort(-clear, kind="stable") if toxic[i] > 2 * other[i] and clear[i] > 4][:FEATURES]
    error = np.sqrt(1 / (toxic * positives) + 1 / (other * (documents + 1)))
    prior = min((other[i] / toxic[i] * (1 + 2 * error[i]) for i in chosen), default=0.0)
    return Telling([words[i] for i in chosen], float(np.clip(prior, 0.001, 0.9)))


def loss(weights: np.ndarray, rows: np.ndarray, shares: np.ndarray, toxic: bool) -> tuple[np.ndarray, np.ndarray]:
    """The mean logistic loss of rows taken as toxic or as clean, and its gradient.

    ``weights`` and ``shares`` may have a column for each of several classifiers.
    """
    sign = -1 if toxic else 1
    scores = sign * (rows @ weights)
    return (shares * np.logaddexp(0, scores)).sum(axis=0), sign * (rows.T @ (shares / (1 + np.exp(-scores))))


def train(positive: tuple[np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray], prior: float,
          steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Weights, the bias last, that minimise the non-negative positive-unlabelled risk.

    Examples are distinct rows, which end in a 1 for the bias, and their shares, with
    a column for each classifier; the weights have the same columns. The
    risk is ``prior`` times the loss of positives as toxic, plus the loss on clean
    documents: that of the unlabelled ones as clean less ``prior`` times that of the
    positives as clean. The latter can't be negative in truth; where the estimate
    is, the step goes the other way.
    """
    mean = positive[0].T @ positive[1]
    weights = np.zeros_like(mean)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        less, less_slope = loss(weights, *positive, False)
        clean, slope = loss(weights, *unlabelled, False)
        # A row's losses as toxic and as clean differ by its score, so those of the positives cancel out but for that.
        gradient = np.where(clean >= prior * less, slope - prior * mean, prior * less_slope - slope)
        gradient[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        # A telling word is never a sign of a clean text.
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def train_part(positive: Counter, unlabelled: Counter, features: int, prior: float) -> np.ndarray:
    """The mean weights of classifiers trained on resampled examples, given as counted sets of features."""
    rng = np.random.default_rng(0)

    def resampled(sets: Counter) -> tuple[np.ndarray, np.ndarray]:
        # Most examples have the same few words or none: equal ones are one row with a share.
        ordered = sorted(sets)
        counts = np.array([sets[s] for s in ordered])
        rows = np.zeros((len(ordered), features + 1))
        rows[:, -1] = 1
        for row, places in zip(rows, ordered):
            row[list(places)] = 1
        return rows, rng.multinomial(counts.sum(), counts / counts.sum(), CLASSIFIERS).T / counts.sum()

    return train(resampled(positive), resampled(unlabelled), prior).mean(axis=1)


def fit(confirmed: DataFrame, unlabelled: DataFrame, telling: Telling) -> np.ndarray:
    """The weights of the telling words, the bias last, averaged over all parts of the ``unlabelled`` sets."""
    place = {w: i for i, w in enumerate(telling.words)}
    features, prior = len(place), telling.prior
    # One short list for each of a bounded number of examples.
    positive = Counter(tuple(sorted(place[w] for w in r["words"])) for r in confirmed.select(
        F.array_intersect("words", F.array(*map(F.lit, telling.words))).alias("words")).collect())

    def rows(sets: Iterator[tuple]) -> Iterator[tuple]:
        part = Counter(tuple(places) for (places,) in sets)
        if part:
            weights = train_part(positive, part, features, prior)
            yield from ((i, w, part.total()) for i, w in enumerate(weights.tolist()))

    parts = unlabelled.repartition(max(1, unlabelled.count() // PART))
    size = F.col("size")
    found = dict(map_rows(parts, ["places"], "place INT, weight DOUBLE, size BIGINT", rows, 4096)
                 .groupBy("place").agg(F.sum(F.col("weight") * size) / F.sum(size)).collect())
    return np.array([found[i] for i in range(features + 1)]).round(9)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's toxicity: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``labels`` has ``doc_id`` and ``toxic``. Only the toxic ones are read, and none
    of held-out documents (fold 0 of the id's hash). ``score`` is the classifier's
    probability; an empty or null text has the score of one without any telling
    word. Repeated rows score alike. Without a toxic example, or a word that tells,
    every document scores low.
    """
    training = fold(F.col("doc_id")) != 0
    confirmed = confirmed_words(docs, labels)
    telling = telling_words(confirmed, docs.where(training))
    place = {w: i for i, w in enumerate(telling.words)}

    def read(texts: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in texts:
            yield doc_id, sorted(place[w] for w in place.keys() & text_words(text)) if place else []

    sets = map_rows(docs, ["doc_id", "text"], "doc_id BIGINT, places ARRAY<INT>", read, 2048)
    weights = np.array([-3.0])
    if place:
        sets = stored(sets, "telling-words")
        unlabelled = sets.where(training)
        weights = fit(confirmed, unlabelled, telling)

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, places in found:
            score = float(1 / (1 + np.exp(-np.clip(sum(weights[[*places, -1]]), -30, 30))))
            yield doc_id, score, int(score >= 0.5)

    scored = map_rows(sets, ["doc_id", "places"], "doc_id BIGINT, score DOUBLE, predicted INT", rows, 2048)
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted")
