"""Mix document sources to target weights by repeating and thinning whole documents.

Each source gets a target number of words: a share of all words in proportion to
its weight, but never more than ``max_repeats`` times what the source holds. What
a capped source leaves over is shared out again among the others by weight. The
repetition rate of a source is its target over its size, and a document is taken
floor(rate) times, plus once more with a probability equal to the fraction. That
draw is a hash of the document's id, size and the seed, so reruns agree.

Defined cases: a null or empty text has no words, and its copies still follow the
rate of its source; documents with a null source form one source, last in order;
repeated rows are documents of their own that share one draw; an empty table gives
an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.plans.workspace import materialize, new_work_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DEFAULT_WEIGHTS = (1.0, 2.0, 3.0)
DRAWS = 1 << 53


def word_count(text: Column) -> Column:
    """Words in the whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """Target words per source, from rows (source, size).

    Sources in code-point order take the weights in turn. Only one row per source
    reaches the windows, which run in a single task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    cap = max_repeats * F.col("source_size")
    filled = Window.orderBy("fill_level", F.col("source").asc_nulls_last())
    everything = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    capped_before = F.coalesce(F.sum(cap).over(before), F.lit(0))
    weight_left = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("fill_level", cap / F.col("weight"))
        # A source is capped if raising every open source to its own cap level still leaves words to share.
        .withColumn("capped", capped_before + F.col("fill_level") * weight_left < total)
        .withColumn("shared", total - F.coalesce(F.sum(F.when(F.col("capped"), cap)).over(everything), F.lit(0)))
        .withColumn("open_weight", F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("capped"), cap)
            .otherwise(F.least(cap, F.col("shared") * F.col("weight") / F.col("open_weight")))
            .cast("double")
            .alias("target"),
        )
    )


def plan_mix(
    docs: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS, max_repeats: int = 3, seed: int = 17
) -> DataFrame:
    """One row per document: ``doc`` (the whole input row), size, source_size, target and copies to take.

    The per-source targets are written first. They are one row per source, and
    Spark broadcasts them only while the stored table is under its own threshold.
    """
    sized = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc")).withColumn(
        "size", word_count(F.col("doc.text"))
    )
    totals = source_targets(sized.select(F.col("doc.source").alias("source"), "size"), weights, max_repeats)
    targets = materialize(totals, new_work_folder(docs.sparkSession, "mix-targets"))
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    draw = F.pmod(F.xxhash64("doc.doc_id", "size", F.lit(seed)), F.lit(DRAWS)) / F.lit(float(DRAWS))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return sized.join(targets, F.col("doc.source").eqNullSafe(targets["source"])).select(
        "doc", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def emit_mix(plan: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as planned, with its own columns."""
    return plan.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")
