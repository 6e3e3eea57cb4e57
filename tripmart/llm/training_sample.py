"""Bounded samples of labelled texts for models that are trained on the driver."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.plans.workspace import materialize, new_work_folder


def below_hash(order: Column, wanted: int, total: int) -> Column:
    """Whether a row's hash is among about the lowest ``8 * wanted`` of ``total`` rows.

    A top-k by hash then takes few rows from each task, however many tasks there are.
    """
    return order < int(min(1.0, 8 * wanted / max(total, 1)) * ((1 << 64) - 2048)) - (1 << 63)


def passage_length(lengths: list[int], total: int) -> int:
    """The longest length at which texts of the given lengths, cut to it, hold at most ``total`` characters together."""
    rest = total
    for left, length in zip(range(len(lengths), 0, -1), sorted(lengths)):
        if length * left > rest:
            return rest // left
        rest -= length
    return max(lengths, default=0)


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    inputs: dict[str, Column],
    per_label: int = 3000,
    max_chars: int = 8_000_000,
    seed: int = 5,
) -> pa.Table:
    """The ``inputs`` of labelled texts and their 0/1 ``label``: at most ``per_label`` of each label, ``max_chars`` characters in all.

    The sample is the rows whose id hashes lowest, so it is the same on every run. Texts of
    every length take part; if they are too long together, the longest give one passage each,
    from a place chosen by hash and all of the same length.
    Labels other than 0 and 1, and null texts, are not sampled.
    """
    order, total = F.xxhash64("doc_id", F.lit(seed)), dict(map(tuple, labels.where(F.col(label).isin(0, 1)).groupBy(label).count().collect()))
    chosen = [
        labels.where((F.col(label) == value) & below_hash(order, per_label, total.get(value, 0)))
        .select(F.col("doc_id").alias("sampled_id"), F.lit(value).alias("sampled_label"))
        .orderBy(F.xxhash64("sampled_id", F.lit(seed)), "sampled_id")
        .limit(per_label)
        for value in (0, 1)
    ]
    ids = F.broadcast(reduce(DataFrame.unionAll, chosen))  # 2 * per_label rows at most
    place = F.xxhash64("text", "doc_id")
    sample = materialize(
        docs.drop("sampled_id", "sampled_label", "sample_order")
        .where("text IS NOT NULL")
        .join(ids, F.col("doc_id") == F.col("sampled_id"))
        .withColumn("sample_order", place)
        .orderBy("sample_order")
        .limit(2 * per_label),
        new_work_folder(docs.sparkSession, "training-sample"),
    )
    length = F.char_length("text")
    passage = passage_length([r[0] for r in sample.select(length).collect()], max_chars)
    first = F.pmod(F.col("sample_order"), F.greatest(length - passage, F.lit(0)) + 1) + 1
    return (
        sample.withColumn("text", F.substring("text", first.cast("int"), F.lit(passage)))
        .select(*[c.alias(name) for name, c in inputs.items()], F.col("sampled_label").alias("label"), "sample_order")
        .orderBy("sample_order")
        .toArrow()
        .combine_chunks()
    )


def whole_column(table: pa.Table, name: str) -> pa.Array:
    """A column of a collected sample as one array, also if the sample is empty."""
    return pa.concat_arrays(table[name].chunks) if table.num_rows else pa.array([], table.schema.field(name).type)
