"""Words of a text as hashes, and joins with what few texts have, for operators that compare passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_hashes(text: Column) -> Column:
    """Hash of every word of the whole text in order; a word is a run of letters and digits, in any case."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def broadcast_if_small(stored: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """A stored table, marked for a broadcast join only if it has at most ``most_rows`` short rows."""
    return F.broadcast(stored) if stored.count() <= most_rows else stored
