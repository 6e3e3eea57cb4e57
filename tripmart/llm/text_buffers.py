"""Arrow text columns as one padded byte array, so numpy code can walk whole texts in blocks.

Every text keeps all its bytes. Zero bytes stand between texts, so a window that
starts in one text never reaches the next. Null and empty texts hold no bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the n + 1 offsets that bound each one."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


@dataclass(frozen=True)
class PaddedTexts:
    """``data`` holds text i in ``data[starts[i] : starts[i] + lengths[i]]``, zeros elsewhere."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def padded_texts(
    column: pa.Array, padding: int, align: int = 1, prepare: Callable[[np.ndarray], np.ndarray] | None = None
) -> PaddedTexts:
    """Copy the texts one after another with ``padding`` zeros or more after each, starts at multiples of ``align``.

    ``prepare`` turns the bytes of each text into those to copy.
    """
    data, offsets = raw_bytes(column)
    bounds = offsets.tolist()
    texts = [data[a:b] for a, b in zip(bounds, bounds[1:])]
    if prepare:
        texts = [prepare(text) for text in texts]
    lengths = np.array([len(text) for text in texts], np.int64)
    room = -(-(lengths + padding) // align) * align
    ends = np.cumsum(room)
    starts = ends - room
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for start, length, text in zip(starts.tolist(), lengths.tolist(), texts):
        out[start : start + length] = text
    return PaddedTexts(out, starts, lengths)
