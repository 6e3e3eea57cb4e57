"""Identify the language of texts with a small convolutional network over bytes.

A text is cut into fixed windows of bytes. Each byte becomes a short vector,
filters of several widths slide over the window, the strongest response of each
filter is kept (max pooling), and a softmax turns the responses into language
probabilities. A text gets the language with the highest mean probability over all
its windows, each weighted by the bytes it holds. The network is trained in numpy
on windows of labelled texts. It can also learn to reject texts: an extra output
then stands for all other languages, and its examples are the labelled texts with
their letters exchanged.

Defined cases: a text that is null or has no letter gets ``und`` with score 0, and
so does every text if no labelled row was given.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text_buffers import padded_texts
from tripmart.llm.training_sample import below_hash, whole_column

UNDETERMINED = "und"
WINDOW = 96
WIDTHS = (2, 3, 4)
WIDEST = max(WIDTHS)
POSITIONS = WINDOW - WIDEST + 1
CODES = 8  # numbers that stand for a byte
FILTERS = 10  # per width
MIN_SCORE = 0.5  # texts in two learned languages still reach it, mostly
BATCH = 16  # windows scored at once, few enough for the processor's cache


def _lower_case() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


LOWER = _lower_case()


def _patches(windows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The byte vectors under the widest filter at every position, one row each."""
    vectors = codes[windows].reshape(len(windows), -1)
    step = vectors.strides[1]
    return np.lib.stride_tricks.as_strided(
        vectors, (len(windows), POSITIONS, WIDEST * CODES), (vectors.strides[0], CODES * step, step)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Trained network; ``languages`` names the softmax outputs."""

    languages: tuple[str, ...]
    codes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax per window. A filter is linear, so its response is a sum of one table row per byte under it."""
        tables = [self.codes @ part for part in np.split(self.filters, WIDEST)]
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows), BATCH):
            part = windows[i : i + BATCH].T.astype(np.intp)
            response = np.take(tables[0], part[:POSITIONS], axis=0)
            for k in range(1, WIDEST):
                response += np.take(tables[k], part[k : k + POSITIONS], axis=0)
            logits = np.maximum(response.max(axis=0) + self.bias, 0) @ self.output[:-1] + self.output[-1]
            e = np.exp(logits - logits.max(axis=1, keepdims=True))
            out[i : i + BATCH] = e / e.sum(axis=1, keepdims=True)
        return out

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Mean language probabilities of each text; zeros for texts without a byte."""
        texts = padded_texts(column, 0, WINDOW)
        owner = np.repeat(np.arange(len(texts.starts)), -(-texts.lengths // WINDOW))
        weight = np.minimum(texts.lengths[owner] + texts.starts[owner] - np.arange(len(owner)) * WINDOW, WINDOW)
        found = self.window_probabilities(LOWER[texts.data].reshape(-1, WINDOW)) * weight[:, None]
        total = np.stack([np.bincount(owner, f, len(texts.starts)) for f in found.T], axis=1)
        return total / np.maximum(texts.lengths, 1)[:, None]

    def predict(self, text: Column) -> Column:
        """A struct of the language and its probability."""

        @F.arrow_udf("struct<language:string,score:double>")
        def language(column: pa.Array) -> pa.Array:
            p = self.probabilities(column)
            best = p.argmax(axis=1)
            names = pa.array(self.languages).take(pa.array(best))
            return pa.StructArray.from_arrays([names, pa.array(p[np.arange(len(p)), best])], ["language", "score"])

        unknown = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), language(text)).otherwise(unknown)

    def recognises(self, text: Column, least: float = MIN_SCORE) -> Column:
        """Whether a text has a letter and gets a learned language with at least this score; any letter will do untrained."""
        found = self.predict(text)
        if not self.languages:
            return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        return (found["language"] != UNDETERMINED) & (found["score"] >= least)


def exchange_letters(texts: list[str], seed: int = 7) -> list[str]:
    """The texts as if in languages nobody knows: each with its own exchange of vowels and of consonants, or of all letters."""
    rng = random.Random(seed)
    vowels, consonants = "aeiouy", "bcdfghjklmnpqrstvwxz"
    letters, out = vowels + consonants, []
    for number, text in enumerate(texts):
        groups = [letters] if number % 4 == 3 else [vowels, consonants]
        new = "".join("".join(rng.sample(group, len(group))) for group in groups)
        out.append(text.translate(str.maketrans(letters + letters.upper(), new + new.upper())))
    return out


def train(windows: pa.Array, languages: list[str], epochs: int = 12, rate: float = 0.01, seed: int = 1) -> LanguageModel:
    """Fit the network on short labelled texts; only their first window of bytes is read."""
    names = tuple(sorted(set(languages)))
    rng = np.random.default_rng(seed)
    codes = rng.normal(0, 0.5, (256, CODES)).astype(np.float32)
    codes[0] = 0
    reach = np.repeat(WIDTHS, FILTERS)
    open_weights = (np.arange(WIDEST * CODES)[:, None] < reach * CODES).astype(np.float32)
    filters = (rng.normal(0, 1, open_weights.shape) / np.sqrt(reach * CODES)).astype(np.float32) * open_weights
    bias = np.zeros(len(reach), np.float32)
    output = np.concatenate([rng.normal(0, 0.1, (len(reach), len(names))), np.zeros((1, len(names)))]).astype(np.float32)
    if not names:
        return LanguageModel(names, codes, filters, bias, output)
    texts = padded_texts(windows, 0, WINDOW)
    some = np.flatnonzero(texts.lengths > 0)
    x = LOWER[texts.data].reshape(-1, WINDOW)[texts.starts[some] // WINDOW]
    y = np.searchsorted(names, np.array(languages))[some]
    parameters = [codes, filters, bias, output]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            patches = _patches(x[rows], codes)
            response = (patches.reshape(-1, WIDEST * CODES) @ filters).reshape(len(rows), POSITIONS, -1)
            at = response.argmax(axis=1)
            strongest = np.take_along_axis(response, at[:, None], 1)[:, 0] + bias
            hidden = np.maximum(strongest, 0)
            logits = hidden @ output[:-1] + output[-1]
            e = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = e / e.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ output[:-1].T) * (strongest > 0)
            seen = patches[np.arange(len(rows))[:, None], at]  # rows x filters x inputs: only pooled places learn
            to_codes = (back[:, :, None] * filters.T).reshape(-1, CODES)
            under = x[rows][np.arange(len(rows))[:, None, None], at[:, :, None] + np.arange(WIDEST)].reshape(-1)
            code_gradient = np.stack([np.bincount(under, g, 256) for g in to_codes.T], axis=1)
            code_gradient[0] = 0
            gradients = [
                code_gradient,
                np.einsum("rf,rfi->if", back, seen) * open_weights,
                back.sum(axis=0),
                np.concatenate([hidden.T @ error, error.sum(axis=0, keepdims=True)]),
            ]
            step += 1
            for p, g, (m, v) in zip(parameters, gradients, moments):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return LanguageModel(names, codes, filters, bias, output)


def train_on_labels(docs: DataFrame, rows: int = 4000, windows: int = 3, seed: int = 2, reject: bool = False) -> LanguageModel:
    """Fit on ``windows`` passages from each of at most ``rows`` documents with a text and a ``lang``.

    The documents are those whose id hashes lowest. Each passage starts at a place
    chosen by hash anywhere in the text. With ``reject``, the network also learns to
    answer ``und`` for texts in none of the languages.
    """
    key = F.xxhash64("doc_id", F.lit(seed))
    start = lambda i: 1 + F.pmod(F.xxhash64(key, i), F.greatest(F.length("text") - WINDOW, F.lit(1)))
    passages = F.transform(
        F.sequence(F.lit(1), F.lit(windows)), lambda i: F.substring(F.col("text"), start(i).cast("int"), F.lit(WINDOW))
    )
    labelled = docs.where(F.col("lang").isNotNull())
    sample = (
        labelled.where(below_hash(key, rows, labelled.count()))
        .where(F.col("text").rlike(r"\p{L}"))
        .select("lang", passages.alias("passages"), key.alias("order"))
        .orderBy("order", "lang", "passages")
        .limit(rows)
        .select("lang", F.explode("passages").alias("passage"))
        .toArrow()
    )
    passages, languages = whole_column(sample, "passage"), sample["lang"].to_pylist()
    if reject and languages:
        unknown = pa.array(exchange_letters(passages.to_pylist()), passages.type)
        passages, languages = pa.concat_arrays([passages, unknown]), languages + [UNDETERMINED] * len(unknown)
    return train(passages, languages)
