"""Grouped summaries with exact, once-rounded money figures.

A measure is one of:

* ``("count", None)``: rows in the group;
* ``("sum", column)``: sum of a decimal(10,2) column, NULLs skipped, in dollars;
* ``("mean", column)``: exact mean of the non-NULL values, rounded once, half away
  from zero, to cents; NULL when there are none.

Sums are carried as long cents, so partial aggregates before the shuffle are
plain long additions and no rounding happens until the final projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import columns as C

Measure = tuple[str, str, str | None]


ROWS = "__rows"


def total(df: DataFrame, column: str | None = None, count: bool = False) -> tuple[str, Column]:
    """Name and aggregate of a group's rows, or of a column's cents or non-NULL values.

    ``df`` holds trips, or sums of trips under these same names (``partial_totals``),
    which are then added up.
    """
    name = ROWS if column is None else f"__{column}__{'n' if count else 'cents'}"
    if ROWS in df.columns:
        return name, F.sum(name)
    return name, F.count(F.lit(1)) if column is None else F.count(column) if count else F.sum(C.cents(column))


def partial_totals(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Aggregates from which ``summarize`` can compute any measure over ``columns``, also after adding up several groups."""
    parts = [total(df), *[total(df, column, count) for column in columns for count in (False, True)]]
    return [value.alias(name) for name, value in parts]


def summarize(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """Group ``df`` by the key columns (all rows when none) and compute ``measures``.

    ``df`` may also hold partial totals in place of trips.
    """
    aggs: dict[str, Column] = {}
    for _, kind, column in measures:
        wanted = [total(df)] if kind == "count" else [total(df, column)] + ([total(df, column, count=True)] if kind == "mean" else [])
        for name, value in wanted:
            aggs.setdefault(name, value)
    agg_cols = [c.alias(name) for name, c in aggs.items()]
    grouped = df.groupBy(*keys).agg(*agg_cols) if keys else df.agg(*agg_cols)

    out: list[Column] = [F.col(key) for key in keys]
    for name, kind, column in measures:
        if kind == "count":
            out.append(F.col(ROWS).alias(name))
        elif kind == "sum":
            out.append(C.dollars(F.col(f"__{column}__cents")).alias(name))
        elif kind == "mean":
            out.append(C.mean_dollars(F.col(f"__{column}__cents"), F.col(f"__{column}__n")).alias(name))
        else:
            raise ValueError(f"unknown measure kind {kind!r}")
    return grouped.select(*out)


def in_order(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Sort a small aggregated result in one task.

    Report results have one row per key (a date, an hour, a label), however many
    trips they summarize, so gathering them into one partition is cheap and
    spares the sampling pass a distributed sort runs first.
    """
    return df.repartition(1).sortWithinPartitions(*columns)
