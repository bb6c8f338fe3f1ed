"""A quality classifier on document statistics. Random Fourier features stand in
for a Gaussian kernel; ridge regression is fitted from normal equations that
every partition sums on its own; isotonic calibration turns scores into
probabilities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturehouse.llm.batches import map_texts, stored, summed
from fixturehouse.llm.text_counts import COUNTS, profile

FEATURES, WIDTH, RIDGE, SEED = 160, 3.0, 1.0, 7
#: Score bins that calibration works on, whatever the number of rows.
BINS = 400
NAMES = [part.split()[0] for part in COUNTS.split(", ")]


def statistics(counts: dict[str, np.ndarray]) -> np.ndarray:
    """[document, statistic]: sizes as logarithms, everything else as ratios."""
    c = {name: np.asarray(values, float) for name, values in counts.items()}
    words, lines, letters, chars = (np.maximum(c[n], 1) for n in ("n_words", "n_lines", "n_letters", "word_chars"))
    return np.column_stack([
        np.log1p(c["n_words"]), np.log(chars / words), np.log(words / lines), np.sqrt(c["n_symbols"] / words),
        c["n_dup_lines"] / lines, c["n_repeat_words"] / words, np.log(words / np.maximum(c["n_distinct"], 1)),
        np.sqrt(c["n_upper"] / letters), c["n_letters"] / chars, np.sqrt(c["n_digits"] / chars),
        np.sqrt(np.minimum(c["n_exclaims"] / words, 4)), np.log(np.maximum(c["n_bytes"], 1) / chars)])


class Fourier:
    """cos(w x + b) on standardised statistics; inner products approximate
    exp(-|x - y|^2 / (2 WIDTH^2))."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(SEED)
        self.mean, self.spread = mean, np.maximum(spread, 1e-6)
        self.weights = random.normal(0, 1 / WIDTH, (len(mean), FEATURES))
        self.phase = random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -6, 6)
        return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(z @ self.weights + self.phase), np.ones(len(x))])


def columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}


def isotonic(scores: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bin scores, probabilities that never fall) by pooling adjacent violators."""
    pools: list[list[float]] = []
    for s, g, m in zip(scores, good, n):
        pools.append([g, m, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            g2, m2, k2 = pools.pop()
            pools[-1] = [pools[-1][0] + g2, pools[-1][1] + m2, pools[-1][2] + k2]
    levels = [(g + 0.5) / (m + 1) for g, m, _ in pools]
    return scores, np.maximum.accumulate(np.repeat(levels, [int(k) for _, _, k in pools]))


def classify(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """One row per row of ``docs``: key, ``score`` (probability of label 1) and
    ``predicted`` (1 from 0.5 on).

    ``labels`` holds key and 0/1 label of the documents to learn from; rows with
    a null in either, or without a document, teach nothing. Only the text's own
    statistics enter a score. A null text counts as empty. Without labels of both
    kinds every score is the share of label 1, or 0.5 without any label."""
    kind = docs.schema[key].dataType.simpleString()
    counts = stored(map_texts(docs, [key, text], lambda keys, texts: [keys, *zip(*map(profile, texts))], f"`{key}` {kind}, {COUNTS}"))
    known = labels.select(F.col(key).alias("known"), F.col(label).cast("double").alias("y")).filter("known IS NOT NULL AND y IN (0, 1)")
    train = stored(counts.join(known, F.col(key) == F.col("known")).select(*NAMES, "y"))
    d = 12

    def moments(batch):
        c = columns(batch)
        x, y = statistics(c), c["y"]
        return np.concatenate([[len(y), y.sum()], x.sum(axis=0), (x * x).sum(axis=0)])

    n, ones, *rest = summed(train, moments, 2 + 2 * d)
    share = ones / n if n else 0.5
    if ones in (0, n):
        model = None
    else:
        mean = np.array(rest[:d]) / n
        fourier = Fourier(mean, np.sqrt(np.maximum(np.array(rest[d:]) / n - mean ** 2, 0)))
        weight = np.array([0.5 / (1 - share), 0.5 / share])  # both labels count alike in the fit

        def normal(batch):
            c = columns(batch)
            x, y = fourier(statistics(c)), c["y"]
            w = weight[y.astype(int)][:, None]
            return np.concatenate([((x * w).T @ x).ravel(), (x * w).T @ (2 * y - 1)])

        size = FEATURES + 1
        sums = summed(train, normal, size * size + size)
        fitted = np.linalg.solve(sums[:-size].reshape(size, size) + RIDGE * np.eye(size), sums[-size:])

        def histogram(batch):
            c = columns(batch)
            at = np.clip(((fourier(statistics(c)) @ fitted + 2) / 4 * BINS).astype(int), 0, BINS - 1)
            return np.concatenate([np.bincount(at, c["y"], BINS), np.bincount(at, minlength=BINS)])

        good, seen = summed(train, histogram, 2 * BINS).reshape(2, BINS)
        centre = (np.arange(BINS) + 0.5) / BINS * 4 - 2
        model = isotonic(centre[seen > 0], good[seen > 0], seen[seen > 0])

    def score(batches):
        for batch in batches:
            c = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in NAMES}
            p = np.interp(fourier(statistics(c)) @ fitted, *model) if model else np.full(batch.num_rows, share)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p), pa.array((p >= 0.5).astype(np.int32))], names=[key, "score", "predicted"])

    return counts.mapInArrow(score, f"`{key}` {kind}, score double, predicted int")
