"""A quality classifier: kernel ridge on document statistics, calibrated.

Each document is described by a few statistics. Random Fourier features of them
approximate a Gaussian kernel, so that ridge regression on the features is kernel
ridge regression. Its normal equations are sums over documents: partitions add up
their own, Spark adds the partitions', and the driver solves a system of fixed
size. Isotonic regression then turns ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.common import fold, map_rows, stored

#: Random features, the kernel's width in standard deviations, and the ridge penalty per example.
FEATURES = 256
WIDTH = 3.0
PENALTY = 1e-3
#: Ridge scores are counted in this many equal steps for calibration.
STEPS = 2000

_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_CLASSES = (_LETTERS.upper(), b"0123456789", b"#*$%&|<>", b"!?", b".,;:", bytes(range(128, 256)))
STATISTICS = 14


def statistics(text: str | None) -> list[float]:
    """Length, word, repetition, line and character-class measures; all zero for a text without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * STATISTICS
    raw = text.encode()
    n, size = len(words), len(raw)
    pairs = set(zip(words, words[1:]))
    lines = [line for line in text.split("\n") if line]
    return [
        np.log1p(n), np.log1p(size / n), len(set(words)) / n, len(pairs) / max(n - 1, 1),
        np.log1p(n / len(lines)), len(set(lines)) / len(lines),
        sum(map(str.istitle, words)) / n, sum(len(w) == 1 for w in words) / n,
        *((size - len(raw.translate(None, c))) / size for c in _CLASSES),
    ]


def fourier(points: np.ndarray, seed: int = 7) -> np.ndarray:
    """Random features whose inner products approximate a Gaussian kernel, and a constant."""
    rng = np.random.default_rng(seed)
    waves = rng.normal(0, 1 / WIDTH, (points.shape[1], FEATURES))
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack([np.sqrt(2 / FEATURES) * np.cos(points @ waves + phases), np.ones((len(points), 1))])


def isotonic(scores: np.ndarray, weights: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to ``values`` at ascending ``scores``: block centres and heights.

    Neighbouring blocks out of order are pooled until none is left.
    """
    blocks: list[list[float]] = []
    for s, w, v in zip(scores.tolist(), weights.tolist(), values.tolist()):
        blocks.append([s * w, w, v * w])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 1], sums[:, 2] / sums[:, 1]


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's quality: ``doc_id``, ``held_out`` and ``score``, the chance of a good label.

    ``labels`` has ``doc_id`` and ``quality``. Of the five folds of the id's hash,
    fold 0 is held out and its labels are never read, fold 4 calibrates and the
    others fit the ridge; all their labelled documents count. Without labels every
    score is one half. Repeated rows score alike, an empty or null text as one
    without words.
    """
    def described(found: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in found:
            yield doc_id, [float(x) for x in statistics(text)]

    points = stored(map_rows(docs, ["doc_id", "text"], "doc_id BIGINT, point ARRAY<DOUBLE>",
                             described, 2048), "quality-statistics")
    held_out = (fold(F.col("doc_id")) == 0).alias("held_out")
    centre, scale = _moments(points)
    known = points.join(labels.where((fold(F.col("doc_id")) != 0) & F.col("quality").isNotNull())
                        .select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id")
    ridge = _ridge(known.where(fold(F.col("doc_id")) != 4), centre, scale)
    if ridge is None:
        return points.select("doc_id", held_out, F.lit(0.5).alias("score"))

    def raw_scores(batch: list[tuple]) -> np.ndarray:
        return fourier(_scaled([row[-1] for row in batch], centre, scale)) @ ridge

    def counted(found: Iterator[tuple]) -> Iterator[tuple]:
        for batch in _batches(found):
            for (label, _), score in zip(batch, raw_scores(batch)):
                yield int(np.clip(round((score + 0.5) * STEPS / 2), 0, STEPS)), label

    # At most one row for each step.
    bins = sorted(map_rows(known.where(fold(F.col("doc_id")) == 4), ["label", "point"],
                           "step INT, label DOUBLE", counted)
                  .groupBy("step").agg(F.count(F.lit(1)), F.avg("label")).collect())
    at, height = (isotonic(*np.array(bins, float).T) if bins
                  else (np.array([0.5 * STEPS / 2, 1.5 * STEPS / 2]), np.array([0.0, 1.0])))

    def scored(found: Iterator[tuple]) -> Iterator[tuple]:
        for batch in _batches(found):
            raw = raw_scores(batch)
            step = (raw + 0.5) * STEPS / 2
            # A small part of the raw score orders documents of one block.
            score = 0.99 * np.interp(step, at, height) + 0.01 * np.clip(step / STEPS, 0, 1)
            for (doc_id, _), s in zip(batch, score.tolist()):
                yield doc_id, s

    return map_rows(points, ["doc_id", "point"], "doc_id BIGINT, score DOUBLE", scored, 2048).select(
        "doc_id", held_out, "score")


def _batches(rows: Iterator[tuple], size: int = 1024) -> Iterator[list[tuple]]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield held
            held = []
    if held:
        yield held


def _scaled(points: list, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((np.array(points) - centre) / scale, -5, 5)


def _moments(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each statistic over all documents."""
    sums = points.agg(*(f(F.col("point")[k]) for f in (F.avg, F.stddev_pop) for k in range(STATISTICS))).first()
    found = np.array([x or 0.0 for x in sums])
    return found[:STATISTICS], np.maximum(found[STATISTICS:], 1e-3)


def _ridge(known: DataFrame, centre: np.ndarray, scale: np.ndarray) -> np.ndarray | None:
    """Ridge weights from the summed normal equations; None without examples."""
    size = FEATURES + 1

    def equations(found: Iterator[tuple]) -> Iterator[tuple]:
        total = np.zeros((size, size + 1))
        for batch in _batches(found):
            x = fourier(_scaled([p for _, p in batch], centre, scale))
            total += x.T @ np.column_stack([x, [y for y, _ in batch]])
        if total.any():
            for row, values in enumerate(total):
                yield row, values.tolist()

    parts = map_rows(known, ["label", "point"], "row INT, summed ARRAY<DOUBLE>", equations)
    rows = parts.groupBy("row").agg(F.array(*(F.sum(F.col("summed")[k]) for k in range(size + 1)))).collect()
    if not rows:
        return None
    total = np.array([values for _, values in sorted(rows)])
    left, right = total[:, :size], total[:, size]
    return np.linalg.solve(left + PENALTY * left[-1, -1] * np.eye(size), right)
