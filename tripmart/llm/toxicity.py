"""Score texts for toxicity with a subsequence string-kernel support vector machine.

The kernel compares two short windows of text by the letter triples they share,
in order but not always next to each other: a triple that spans k letters counts
``decay ** (k - 3)``. Inserted characters only widen a span, and any run of
separators counts as one, so ``i-d-i-o-t`` and ``i . d . i . o . t`` still resemble
``idiot``. Nyström landmarks, which are windows of
the training texts, give every window a short feature vector, and a linear
support vector machine separates the windows of toxic texts from clean ones. As
labels mark whole texts, the toxic windows to learn from are those around letter
runs that toxic texts hold far more often than clean ones, once as written and once
with a gap after each letter. Training then alternates between fitting the machine
and adding the windows of clean texts that mislead it most.

The kernel is a sum over triples, so the trained machine folds into one weight
per triple. A whole text of any length is then scored in linear time, and a
logistic model over its highest windows gives the probability.

Defined cases: null, empty and letterless texts have no triples and get the score
of an empty window, which is low once toxic examples were seen. If the training
rows lack one of the labels, every text scores the share of toxic rows (0 without
any rows). Repeated rows score alike, and an empty table gives no scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text_buffers import PaddedTexts, padded_texts
from tripmart.llm.training_sample import labelled_texts, whole_column

SYMBOL_BITS = 6
TRIPLES = 1 << (3 * SYMBOL_BITS)
SPAN = 5  # letters a triple may stretch over
WINDOW = 8  # triple starts in a window
REACH = WINDOW + SPAN
PIECE = 64  # symbols that give one window, their highest
BLOCK = 1 << 15
TOP = 3
MOST_PLACES = 4000  # training windows taken from toxic texts


def _symbols() -> np.ndarray:
    """Letters by byte: a-z in either case, then the second byte of accented letters; 0 is a gap."""
    table = np.zeros(256, np.uint8)
    for i in range(26):
        table[ord("a") + i] = table[ord("A") + i] = i + 1
    table[0x80:0xC0] = 27 + (np.arange(0x80, 0xC0) & 0x1F)
    return table


SYMBOLS = _symbols()
MARKS = (0xC2, 0xE2, 0xEF)  # first bytes of the characters that are signs and blanks, zero-width ones included


def letters(text: np.ndarray) -> np.ndarray:
    """Symbols of one UTF-8 text: one for each letter, and one gap for each run of other characters."""
    symbols = SYMBOLS[text]
    for mark in MARKS:
        at = np.flatnonzero(text == mark)
        for k in range(1, 2 if mark < 0xE0 else 3):
            symbols[at + k] = 0
    symbols = symbols[text < 0xC0]
    kept = symbols > 0
    kept[1:] |= kept[:-1].copy()
    return symbols[kept]


def _spacings():
    """Offsets of a triple's second and third letter, the closest ones first."""
    return [(mid, last) for last in range(2, SPAN) for mid in range(1, last)]


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per letter triple, and a logistic model over the highest windows of a text."""

    weights: np.ndarray
    curve: np.ndarray
    decay: float

    def _windows(self, symbols: np.ndarray, count: int) -> np.ndarray:
        """Scores of the windows that start at the first ``count`` symbols."""
        wide = symbols.astype(np.int64)
        starts = count + WINDOW - 1
        first, middle = wide[:starts] << (2 * SYMBOL_BITS), wide << SYMBOL_BITS
        value = np.zeros(starts, np.float32)
        for last in range(2, SPAN):
            outer = first | wide[last : last + starts]
            level = np.take(self.weights, outer | middle[1 : 1 + starts])
            for mid in range(2, last):
                level += np.take(self.weights, outer | middle[mid : mid + starts])
            value += np.float32(self.decay ** (last - 2)) * level
        total = np.concatenate([[0.0], np.cumsum(value, dtype=np.float64)])
        return total[WINDOW:] - total[:-WINDOW]

    def best_windows(self, texts: PaddedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Score and place of the highest window in each piece of the padded data."""
        symbols = np.concatenate([texts.data, np.zeros(REACH, np.uint8)])
        pieces = len(texts.data) // PIECE
        best, where = np.zeros(pieces), np.zeros(pieces, np.int64)
        for begin in range(0, len(texts.data), BLOCK):
            end = min(begin + BLOCK, len(texts.data))
            window = self._windows(symbols[begin : end + REACH], end - begin).reshape(-1, PIECE)
            rows = slice(begin // PIECE, end // PIECE)
            at = window.argmax(axis=1)
            best[rows] = window[np.arange(len(at)), at]
            where[rows] = np.arange(begin, end, PIECE) + at
        return best, where

    def evidence(self, texts: PaddedTexts, best: np.ndarray) -> np.ndarray:
        """Per text: its highest piece, the mean of its highest few, and the log of its length in pieces."""
        bounds = [*(texts.starts // PIECE).tolist(), len(best)]
        out = np.zeros((len(texts.starts), 3))
        for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
            part = best[low:high]
            top = np.partition(part, len(part) - TOP)[-TOP:] if len(part) > TOP else part
            out[i] = (max(top.max(initial=0.0), 0), np.maximum(top, 0).sum() / TOP, np.log(len(part)))
        return out

    def probabilities(self, column: pa.Array) -> np.ndarray:
        texts = padded_texts(column, REACH, PIECE, letters)
        logit = self.evidence(texts, self.best_windows(texts)[0]) @ self.curve[:-1] + self.curve[-1]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; the whole text is read."""

        @F.arrow_udf("double")
        def toxicity(column: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(column))

        return toxicity(text)


def _phi(windows: np.ndarray, decay: float) -> tuple[np.ndarray, np.ndarray]:
    """Triple codes and values of windows of symbols; triples with a gap in them have the value 0."""
    wide = windows.astype(np.int64)
    codes, values = [], []
    for mid, last in _spacings():
        one, two, three = wide[:, :WINDOW], wide[:, mid : mid + WINDOW], wide[:, last : last + WINDOW]
        codes.append(one << (2 * SYMBOL_BITS) | two << SYMBOL_BITS | three)
        values.append(((one > 0) & (two > 0) & (three > 0)) * decay ** (last - 2))
    return np.hstack(codes), np.hstack(values)


def _spread(windows: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """The windows' letters from ``shift`` on with a gap after each, as an evasive writer would type them."""
    half = windows.shape[1] // 2
    out = np.zeros_like(windows)
    out[:, : 2 * half : 2] = windows[np.arange(len(windows))[:, None], shift[:, None] + np.arange(half)]
    return out


def _kernel(a, b) -> np.ndarray:
    """Kernel values between the windows ``a`` and the (few) windows ``b``."""
    out = np.empty((len(a[0]), len(b[0])))
    table = np.zeros(TRIPLES)
    for j, (codes, values) in enumerate(zip(*b)):
        np.add.at(table, codes, values)
        out[:, j] = (table[a[0]] * a[1]).sum(axis=1)
        table[codes] = 0
    return out


def _squared_hinge(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(20):
        inside = y * (x @ w) < 1
        xi, ci = x[inside], cost[inside]
        new = np.linalg.solve((xi * ci[:, None]).T @ xi + np.diag(penalty), (xi * ci[:, None]).T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients and, last, the intercept of a lightly regularised logistic model."""
    scale = np.append(x.std(axis=0) + 1e-9, 1)
    a = np.hstack([x, np.ones((len(x), 1))]) / scale
    w = np.zeros(a.shape[1])
    ridge = 0.05 * np.eye(len(w))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + ridge, a.T @ (p - y) + ridge @ w)
    return w / scale


def _telling_places(
    texts: PaddedTexts, symbols: np.ndarray, owner: np.ndarray, toxic: np.ndarray, least: float = 4.5
) -> np.ndarray:
    """Places in toxic texts with a run of four letters that toxic texts hold far more often than chance.

    ``least`` is the excess over the expected number of texts, in standard deviations.
    A piece gives its best place; if no run stands out, each toxic piece gives one.
    """
    wide = np.append(symbols[: len(texts.data)], [0, 0, 0]).astype(np.int32)
    runs = wide[:-3] << 18 | wide[1:-2] << 12 | wide[2:-1] << 6 | wide[3:]
    runs[(wide[:-3] == 0) | (wide[1:-2] == 0) | (wide[2:-1] == 0) | (wide[3:] == 0)] = 0
    pairs = np.unique(np.repeat(owner << 24, PIECE) | runs)  # each run once per text
    known, number = np.unique(pairs & 0xFFFFFF, return_inverse=True)
    expected = np.bincount(number) * toxic.mean()
    excess = (np.bincount(number, toxic[pairs >> 24]) - expected) / np.sqrt(expected + 1e-9)
    excess[known == 0] = -1
    value = excess[np.searchsorted(known, runs)].astype(np.float32).reshape(-1, PIECE)
    at = value.argmax(axis=1)
    places = np.arange(len(at)) * PIECE + at
    telling = toxic[owner] & (value.max(axis=1) >= least)
    return places[telling if telling.any() else toxic[owner]]


def train(
    texts: pa.Array, labels: np.ndarray, landmarks: int = 300, rounds: int = 3, machines: int = 3, decay: float = 0.8, seed: int = 3
) -> ToxicityModel:
    """Fit on labelled texts (1 is toxic) the mean of several machines, each with landmarks and clean windows of its own."""
    toxic = labels == 1
    if toxic.all() or not toxic.any():
        share = float(toxic.mean()) if len(toxic) else 0.0
        rate = np.log(max(share, 1e-9) / max(1 - share, 1e-9))
        return ToxicityModel(np.zeros(TRIPLES, np.float32), np.array([0, 0, 0, rate]), decay)
    rng = np.random.default_rng(seed)
    padded = padded_texts(texts, REACH, PIECE, letters)
    symbols = np.concatenate([padded.data, np.zeros(REACH, np.uint8)])
    owner = np.repeat(np.arange(len(toxic)), np.diff([*padded.starts, len(padded.data)]) // PIECE)
    fit = rng.random(len(toxic)) < 0.75
    if not (toxic & fit).any() or not (~toxic & fit).any():
        fit[:] = True
    windows = lambda starts: symbols[starts[:, None] + np.arange(REACH - 1)]
    places = _telling_places(padded, symbols, owner, toxic & fit)
    positive = windows(np.maximum(rng.permutation(places)[:MOST_PLACES] - 2, 0))
    clean_pieces = np.flatnonzero((~toxic & fit)[owner])
    clean = int((~toxic & fit).sum())
    total = np.zeros(TRIPLES)
    for _ in range(machines):
        negative = windows(rng.choice(clean_pieces, 2 * clean) * PIECE + rng.integers(0, PIECE, 2 * clean))
        for _ in range(rounds):
            spread = _spread(positive, rng.integers(0, 5, len(positive)))
            examples = np.concatenate([positive, spread, negative])
            y = np.where(np.arange(len(examples)) < 2 * len(positive), 1.0, -1.0)
            half = landmarks // 2
            marks = _phi(
                np.concatenate([rng.permutation(examples[y > 0])[:half], rng.permutation(negative)[:half]]), decay
            )
            values, vectors = np.linalg.eigh(_kernel(marks, marks))
            keep = values > 1e-6 * values.max()
            project = vectors[:, keep] / np.sqrt(values[keep])
            cost = np.where(y > 0, len(negative) / (2 * len(positive)), 1.0) ** 0.5
            w = _squared_hinge(_kernel(_phi(examples, decay), marks) @ project, y, cost, ridge=0.1)
            weights = np.zeros(TRIPLES)
            np.add.at(weights, marks[0], marks[1] * (project @ w[:-1])[:, None])
            model = ToxicityModel(weights.astype(np.float32), np.zeros(4), decay)
            best, where = model.best_windows(padded)
            order = np.lexsort((-best, owner))
            rank = np.arange(len(order)) - np.searchsorted(owner, owner[order])
            misleading = order[(rank < TOP) & (~toxic & fit)[owner[order]]]
            negative = np.concatenate([negative, windows(where[misleading])])
        total += model.weights / machines
    model = ToxicityModel(total.astype(np.float32), np.zeros(4), decay)
    best, _ = model.best_windows(padded)
    check = ~fit if (toxic & ~fit).any() and (~toxic & ~fit).any() else fit
    blank = np.zeros((2 + check.sum() // 50, 3))  # texts without a letter are clean
    evidence = np.concatenate([model.evidence(padded, best)[check], blank])
    curve = _logistic(evidence, np.concatenate([toxic[check], np.zeros(len(blank))]))
    return ToxicityModel(model.weights, curve, decay)


def train_on_labels(docs: DataFrame, labels: DataFrame, per_label: int = 2500) -> ToxicityModel:
    """Fit on at most ``per_label`` toxic and as many clean texts among the labelled documents.

    Of the longest ones it reads a passage, as ``labelled_texts`` describes.
    """
    sample = labelled_texts(docs, labels, "toxic", {"text": F.col("text")}, per_label)
    return train(whole_column(sample, "text"), sample["label"].to_numpy())
