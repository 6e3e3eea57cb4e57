"""Score text quality with a factorisation machine.

Inputs are the hashed words of a text, statistics of its structure (letter case,
digits, punctuation, line breaks, word lengths, repeated words) and its recorded
length as metadata. Every input has a weight and a short vector, and every pair of
inputs interacts through the product of their vectors. The sum over all pairs is
half of (the square of the summed vectors, less the sum of squares), so scoring
takes time in proportion to the words, however many pairs they form. Each
occurrence of a word counts 1/n in a text of n words.

Defined cases: null and empty texts have no words and statistics of 0, and are
scored like any other; a missing recorded length is taken as 0. If the training
rows lack one of the labels, every text scores the share of good rows (0 without any).
Repeated rows score alike, and an empty table gives no scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text_buffers import raw_bytes
from tripmart.llm.training_sample import labelled_texts, whole_column

BUCKETS = 1 << 16
RANK = 8
BLOCK = 1 << 18


def _byte_kinds() -> np.ndarray:
    """One row of flags per byte: capital, small letter, digit, line break, other space, punctuation."""
    b = np.arange(256)
    capital, small = (b >= 65) & (b <= 90), (b >= 97) & (b <= 122)
    digit, line, space = (b >= 48) & (b <= 57), b == 10, (b == 32) | (b == 9)
    mark = (b > 32) & (b < 127) & ~(capital | small | digit)
    return np.stack([capital, small, digit, line, space, mark])


KINDS = _byte_kinds()


def hashed_words(text: Column) -> Column:
    """Bucket of every word of the whole text, in order."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the rows of each group; groups lie one after another and may be empty."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _blockwise_sums(table: np.ndarray, items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``table[item]`` over the items of each group, a bounded block of items at a time."""
    out = np.zeros((len(offsets) - 1, *table.shape[1:]))
    for begin in range(0, len(items), BLOCK):
        end = min(begin + BLOCK, len(items))
        low, high = np.searchsorted(offsets, begin, "right") - 1, np.searchsorted(offsets, end, "left")
        out[low:high] += _sums(table[items[begin:end]], np.clip(offsets[low : high + 1], begin, end) - begin)
    return out


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]], offsets - offsets[0]


def structure(texts: pa.Array, words: pa.Array, recorded_length: pa.Array) -> np.ndarray:
    """Statistics of each text, all within a few units of 0."""
    data, bounds = raw_bytes(texts)
    data = data[bounds[0] : bounds[-1]]
    ends = (bounds - bounds[0]).tolist()
    seen = [np.bincount(data[low:high], minlength=256) for low, high in zip(ends, ends[1:])]
    counts = np.reshape(seen, (-1, 256)) @ KINDS.T
    items, offsets = _words(words)
    n = np.diff(offsets)
    repeated = np.zeros(len(items), np.int64)
    repeated[1:] = items[1:] == items[:-1]
    repeated[offsets[:-1][n > 0]] = 0
    again = _blockwise_sums(np.array([0.0, 1.0]), repeated, offsets)
    size, some = np.maximum(np.diff(bounds), 1), np.maximum(n, 1)
    length = recorded_length.fill_null(0).to_numpy(zero_copy_only=False).astype(float)
    return np.column_stack(
        [
            *(counts / size[:, None]).T,
            (counts[:, 5] / some),
            again / some,
            np.diff(bounds) / some / 10,
            np.log1p(n) / 5,
            np.log1p(np.maximum(length, 0)) / 5,
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """``words`` holds per bucket its vector and, last, its weight; ``stats`` the same per statistic."""

    words: np.ndarray
    stats: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array, words: pa.Array, recorded_length: pa.Array) -> np.ndarray:
        items, offsets = _words(words)
        n = np.maximum(np.diff(offsets), 1)[:, None]
        table = np.column_stack([self.words, (self.words[:, :-1] ** 2).sum(axis=1)]).astype(np.float32)
        of_words = _blockwise_sums(table, items, offsets)
        z = np.clip((structure(texts, words, recorded_length) - self.centre) / self.spread, -5, 5)
        vectors = of_words[:, :RANK] / n + z @ self.stats[:, :-1]
        squares = of_words[:, -1:] / n**2 + z**2 @ (self.stats[:, :-1] ** 2).sum(axis=1, keepdims=True)
        linear = self.intercept + of_words[:, RANK] / n[:, 0] + z @ self.stats[:, -1]
        logit = linear + ((vectors**2).sum(axis=1) - squares[:, 0]) / 2
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def score(self, text: Column, recorded_length: Column) -> Column:
        """Probability that a text is of good quality; the whole text is read."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array, words: pa.Array, length: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts, words, length))

        return quality(text, hashed_words(text), recorded_length.cast("long"))


def train(
    texts: pa.Array, words: pa.Array, recorded_length: pa.Array, labels: np.ndarray,
    epochs: int = 15, rate: float = 0.02, ridge: float = 1e-4, seed: int = 4,
) -> QualityModel:
    """Fit the machine by Adam on the logistic loss; both labels weigh as they occur."""
    z = structure(texts, words, recorded_length) if len(labels) else np.zeros((0, len(KINDS) + 5))
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.05, (BUCKETS, RANK + 1))
    stats = rng.normal(0, 0.05, (z.shape[1], RANK + 1))
    share = labels.mean() if len(labels) else 0.0
    intercept = np.array([np.log(max(share, 1e-9) / max(1 - share, 1e-9))])
    if share in (0, 1):
        return QualityModel(table * 0, stats * 0, np.zeros(z.shape[1]), np.ones(z.shape[1]), float(intercept[0]))
    centre, spread = z.mean(axis=0), z.std(axis=0) + 1e-3
    z = np.clip((z - centre) / spread, -5, 5)
    items, offsets = _words(words)
    parameters = [table, stats, intercept]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 128)):
            n = np.diff(offsets)[rows]
            at = np.repeat(offsets[rows] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            t, group = items[at], np.repeat(np.arange(len(rows)), n)
            x = (1 / np.maximum(n, 1))[group][:, None]
            bounds = np.concatenate([[0], np.cumsum(n)])
            v, u, zr = table[t, :-1], stats[:, :-1], z[rows]
            total = _sums(v * x, bounds) + zr @ u
            squares = _sums((v * x) ** 2, bounds).sum(axis=1) + zr**2 @ (u**2).sum(axis=1)
            linear = intercept[0] + _sums(table[t, -1:] * x, bounds)[:, 0] + zr @ stats[:, -1]
            logit = np.clip(linear + ((total**2).sum(axis=1) - squares) / 2, -30, 30)
            error = (1 / (1 + np.exp(-logit)) - labels[rows]) / len(rows)
            e = error[group][:, None]
            by_word = np.hstack([e * x * (total[group] - v * x), e * x])
            gradients = [
                np.column_stack([np.bincount(t, g, BUCKETS) for g in by_word.T]) + ridge * table,
                np.column_stack([(zr * error[:, None]).T @ total - u * (zr**2 * error[:, None]).sum(axis=0)[:, None],
                                 zr.T @ error]) + ridge * stats,
                error.sum(keepdims=True),
            ]
            step += 1
            for p, g, (m, s) in zip(parameters, gradients, moments):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return QualityModel(table.astype(np.float32), stats, centre, spread, float(intercept[0]))


def train_on_labels(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> QualityModel:
    """Fit on at most ``per_label`` good and as many bad texts among the labelled documents.

    Of the longest ones it reads a passage, as ``labelled_texts`` describes.
    """
    inputs = {"text": F.col("text"), "words": hashed_words(F.col("text")), "length": F.col("n_chars").cast("long")}
    sample = labelled_texts(docs, labels, "quality", inputs, per_label)
    columns = [whole_column(sample, name) for name in inputs]
    return train(*columns, sample["label"].to_numpy())
