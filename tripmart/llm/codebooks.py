"""Compress vectors to short codes: one codebook per part of the vector, fitted by k-means.

Components become whole numbers, so every distance, sum and mean is exact. Each round
assigns every part to its nearest codebook entry and moves the entries to the mean of
their parts. Most parts keep their entry, which a bound shows without comparing all
entries: a part remembers the distance to its second-nearest entry and the round in
which it was measured. Every codebook of earlier rounds is kept, so the bound shrinks
only by how far an entry has come since then in a straight line. That is less than the sum of its
single steps. Only where the bound does not decide, all entries are compared again.

Vectors stay spread over the cluster; a round writes them with their codes to shared
storage, together with one row of sums per task, and the driver sees codebooks only.

Defined cases: vectors that are null or hold a null or non-finite component take no
part; shorter vectors count as filled up with zeros; equal distances go to the lower
entry; repeated rows each count; with fewer rows than entries the codebooks are as
short as the table; an empty table gives no rows. Components may reach 2**28 in size
after scaling; beyond, sums of squares could pass 64 bits and the job stops with an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import broadcast_if_small
from tripmart.plans.workspace import materialize, new_work_folder

PARTS, ENTRIES, ROUNDS = 16, 64, 2
BLOCK_ROWS = 2048
LARGEST = 1 << 28


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and ``terms``, floor(scale * x) of every component, for the vectors that take part."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.coalesce(whole, F.lit(False))).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("terms")
    )


def as_parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """A list column as whole numbers by row, part and place in the part, filled up with zeros."""
    offsets = np.asarray(column.offsets)
    values = column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    lengths = np.diff(offsets)
    out = np.zeros((len(column), parts * width), np.int64)
    out[np.arange(parts * width) < lengths[:, None]] = values
    if np.abs(out).max(initial=0) > LARGEST:
        raise ValueError(f"components beyond {LARGEST} after scaling")
    return out.reshape(-1, parts, width)


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every entry, exact."""
    out = np.zeros((len(rows), len(entries)), np.int64)
    for place in range(rows.shape[1]):
        out += (rows[:, place, None] - entries[:, place]) ** 2
    return out


class Assignment:
    """Code, squared distance, bound on all other entries, and the bound's round, for each row of one part."""

    def __init__(self, rows: int):
        self.code, self.stamp = np.zeros(rows, np.uint8), np.zeros(rows, np.uint8)
        self.bound, self.error = np.full(rows, -1.0, np.float32), np.zeros(rows, np.int64)

    def update(self, rows: np.ndarray, history: list[np.ndarray]) -> int:
        """Assign the rows to the newest codebook of ``history``; returns how many had to be compared with all entries."""
        now, entries = len(history) - 1, history[-1]
        self.error = ((rows - entries[self.code]) ** 2).sum(axis=1)
        if now:
            moved = np.stack([np.sqrt(((entries - old) ** 2).sum(axis=1)) for old in history])
            furthest = np.argmax(moved, axis=1)
            without = moved.copy()
            without[np.arange(len(history)), furthest] = -1
            # The largest way that an entry other than the row's own has come since the bound's round.
            others = np.where(self.code == furthest[self.stamp], without.max(axis=1)[self.stamp], moved.max(axis=1)[self.stamp])
            safe = np.sqrt(self.error) * (1 + 1e-6) + 1e-6 < self.bound - others
        else:
            safe = np.zeros(len(rows), bool)
        open_rows = np.flatnonzero(~safe)
        distances = squared_distances(rows[open_rows], entries)
        best = distances.argmin(axis=1)
        at = np.arange(len(open_rows))
        self.code[open_rows], self.error[open_rows] = best, distances[at, best]
        distances[at, best] = np.iinfo(np.int64).max
        # Rounded down, so that the stored bound never exceeds the distance.
        self.bound[open_rows] = np.sqrt(distances.min(axis=1)) * (1 - 1e-6)
        self.stamp[open_rows] = now
        return len(open_rows)


STATE = "vec_id long, label {label}, terms array<long>, codes binary, stamps binary, bounds binary, error long, compared long"


def _assigner(history: np.ndarray, first_round: bool):
    """Assigns batches (vec_id, label, terms and, after the first round, codes, stamps and bounds); the last row of a task holds sums."""
    _, parts, entries, width = history.shape

    def packed(column: pa.Array, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, parts)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, compared, kinds = np.zeros((parts, entries, width + 1), np.int64), 0, None
        for whole in batches:
            kinds = whole.schema
            for begin in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(begin, BLOCK_ROWS)
                vectors, found = as_parts(batch.column(2), parts, width), []
                for part in range(parts):
                    state = Assignment(batch.num_rows)
                    if not first_round:
                        for name, column, kind in (("code", 3, np.uint8), ("stamp", 4, np.uint8), ("bound", 5, np.float32)):
                            setattr(state, name, packed(batch.column(column), kind)[:, part].copy())
                    compared += state.update(vectors[:, part], list(history[:, part]))
                    found.append(state)
                    for place in range(width):
                        np.add.at(sums[part, :, place], state.code, vectors[:, part, place])
                    sums[part, :, width] += np.bincount(state.code, minlength=entries)
                rows = [
                    pa.array([row.tobytes() for row in np.stack([getattr(s, name) for s in found], axis=1)], pa.binary())
                    for name in ("code", "stamp", "bound")
                ]
                error = pa.array(np.sum([s.error for s in found], axis=0))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], *rows, error, pa.nulls(batch.num_rows, pa.int64())],
                    ["vec_id", "label", "terms", "codes", "stamps", "bounds", "error", "compared"],
                )
        if kinds is not None:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.nulls(1, kinds.field(0).type), pa.nulls(1, kinds.field(1).type), pa.array([sums.ravel().tolist()], pa.list_(pa.int64())),
                    *[pa.nulls(1, pa.binary())] * 3, pa.nulls(1, pa.int64()), pa.array([compared]),
                ],
                ["vec_id", "label", "terms", "codes", "stamps", "bounds", "error", "compared"],
            )

    return assign


def _moved(entries: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each entry at the rounded-down mean of its parts; entries without parts stay."""
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), entries)


def fit_and_encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray, list[int]]:
    """Codes of all vectors after ``rounds`` rounds of moving the codebooks.

    Returns rows (vec_id, label, codes, error), the codebooks by part, entry and place, and
    how many parts each assignment had to compare with all entries. The codebooks
    start as the parts of the rows with the smallest ids; at most 256 entries fit a code.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    folder = new_work_folder(vectors.sparkSession, "codebooks")
    kept = whole_vectors(vectors)
    widest = kept.agg(F.max(F.size("terms"))).first()[0] or 0
    width = max(1, -(-widest // parts))
    first = kept.select("terms").orderBy(F.asc_nulls_last("vec_id"), "terms").limit(entries).toArrow()["terms"].combine_chunks()
    history = np.zeros((1, parts, 1, width), np.int64)
    if len(first):
        history = as_parts(first if isinstance(first, pa.Array) else first.chunk(0), parts, width).transpose(1, 0, 2)[None]
    schema = STATE.format(label=kept.schema["label"].dataType.simpleString())
    state, compared = kept, []
    for number in range(rounds + 1):
        columns = ["vec_id", "label", "terms"] + (["codes", "stamps", "bounds"] if number else [])
        assigned = materialize(state.select(*columns).mapInArrow(_assigner(history, not number), schema), f"{folder}/round-{number}")
        totals = assigned.where("compared is not null")
        compared.append(totals.agg(F.sum("compared")).first()[0] or 0)
        state = assigned.where("compared is null")
        if number < rounds:
            # One row per number of the codebooks, whatever the size of the table.
            sums = np.zeros(history[0].shape[:2] + (width + 1,), np.int64)
            places = totals.select(F.posexplode("terms").alias("place", "part_sum")).groupBy("place").agg(F.sum("part_sum"))
            for place, total in places.collect():
                sums.flat[place] = total
            history = np.concatenate([history, _moved(history[-1], sums)[None]])
    return state.select("vec_id", "label", "codes", "error"), history[-1], compared


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_error(encoded: DataFrame) -> DataFrame:
    """``encoded`` with ``label_error``, the error summed over all rows of the same label; rows without one count together."""
    errors = materialize(
        encoded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")),
        new_work_folder(encoded.sparkSession, "label-errors"),
    )
    return encoded.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
