"""Find benchmark passages in training documents, also where some words were replaced.

Spaced seeds: a mask over consecutive words names the positions that must agree and
ignores the rest. Documents and benchmark items are hashed under the same masks at every
word, and equal hashes are hits. The masks are chosen so that an item with up to a fifth of
its words replaced, wherever they stand, still meets one of them. Around each hit, item and
document are then compared word by word. A document holds an item if, without words added or
left out,

- at least ``min_share`` of all the item's words agree, or
- so do those of ``EXCERPT`` consecutive words of it, for documents that quote a part.

Only window hashes meet the benchmark's seeds, which are broadcast in tables of at most
``SEEDS_PER_PASS`` rows; a larger benchmark takes several passes. Documents with a hit are
read once more for the comparison.

Defined cases: words are runs of letters and digits in any case. Null texts, and items of
fewer than three words, match nothing. Every document row is judged by its own text, so
null and repeated ids mix nothing up, and repeated rows each give their own matches. Repeated
benchmark rows count once. Empty tables give no matches.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import broadcast_if_small, word_hashes
from tripmart.plans.workspace import materialize, new_work_folder

# Masks by the least number of words in an item; an item uses the last entry that it is long enough for.
MASKS = {
    3: ("111",),
    5: ("1111", "11011", "10111", "11101"),
    10: ("11111", "111011", "11010011"),
    15: ("1111011", "11001000111", "1101010000101"),
}
LEAST_SHARE = 0.8  # what the masks are sure to find
EXCERPT = 15
SEEDS_PER_PASS = 1_000_000


def _family(size: Column) -> Column:
    """The entry of ``MASKS`` for items of ``size`` words; null for shorter ones."""
    return F.array_max(F.filter(F.array(*map(F.lit, MASKS)), lambda least: least <= size))


def _seed_rows(texts: DataFrame, key: str, families: list[int], own_family: bool = False) -> DataFrame:
    """Rows (key, at, seed) for every word and mask of texts with a ``words`` column; some seeds are null.

    ``own_family`` keeps each text to the masks for its own length.
    """
    size, at = F.size("words"), F.col("at")

    def seed(family: int, mask: str) -> Column:
        fits = at + len(mask) <= size
        looked_at = [F.get("words", at + k) for k, bit in enumerate(mask) if bit == "1"]
        return F.when(fits & (_family(size) == family) if own_family else fits, F.xxhash64(F.lit(mask), F.lit(family), *looked_at))

    # Outer forms keep Spark from testing the arrays in a filter first, which would compute the words twice.
    places = F.when(size >= min(MASKS), F.sequence(F.lit(0), size - min(MASKS)))
    seeds = F.array(*[seed(family, mask) for family in families for mask in MASKS[family]])
    return texts.select(key, "words", F.explode_outer(places).alias("at")).select(key, "at", F.explode_outer(seeds).alias("seed"))


def _overlap(shift: Column, min_share: float) -> Column:
    """The longest passage of the item that the document holds ``shift`` words further on; null if there is none."""
    size = F.size("item_words")
    replaced = F.filter(
        F.sequence(F.lit(0), size - 1), lambda k: ~F.get("item_words", k).eqNullSafe(F.get("words", k + shift))
    )
    allowed = math.floor(EXCERPT * (1 - min_share) + 1e-9)

    def passage(length: Column, others: Column, item_word: Column) -> Column:
        return F.struct(
            length.alias("words_compared"), ((length - others) / length).alias("share"),
            item_word.alias("item_word"), (item_word + shift).alias("doc_word"),
        )

    def excerpts(bounds: Column) -> Column:
        """Stretches between two replaced words with exactly the allowed number of replaced words inside."""
        length = lambda k: F.get(bounds, k + allowed + 1) - F.get(bounds, k) - 1
        starts = F.filter(F.sequence(F.lit(0), F.size(bounds) - 1), lambda k: length(k) >= EXCERPT)
        return F.transform(starts, lambda k: passage(length(k), F.lit(allowed), F.get(bounds, k) + 1))

    whole = F.size(replaced) <= size * (1 - min_share) + 1e-9
    return F.when(whole, passage(size, F.size(replaced), F.lit(0))).otherwise(
        F.array_max(excerpts(F.concat(F.array(F.lit(-1)), replaced, F.array(size))))
    )


def _matches(docs: DataFrame, benchmark: DataFrame, min_share: float) -> DataFrame:
    """Rows (doc_id, text_key, item_id, best) for every document row and item that it holds."""
    if not LEAST_SHARE <= min_share <= 1:
        raise ValueError(f"min_share must lie between {LEAST_SHARE} and 1")
    folder = new_work_folder(docs.sparkSession, "benchmark-leaks")
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item_words")).distinct()
    items = materialize(items.select("*", F.monotonically_increasing_id().alias("item")), f"{folder}/items")
    lengths = items.select(_family(F.size("item_words")).alias("least")).where("least IS NOT NULL").distinct()
    families = sorted(r.least for r in lengths.collect()) or [max(MASKS)]  # one row per entry of MASKS at most
    seeds = _seed_rows(items.select("item", F.col("item_words").alias("words")), "item", families, own_family=True)
    seeds = materialize(seeds.where("seed IS NOT NULL").withColumnRenamed("at", "item_at"), f"{folder}/seeds")
    passes = max(1, math.ceil(seeds.count() / SEEDS_PER_PASS))
    parts = [seeds.where(F.pmod(F.xxhash64("seed"), F.lit(passes)) == n) for n in range(passes)] if passes > 1 else [seeds]

    texts = docs.select("doc_id", "text", F.md5("text").alias("text_key"))
    windows = _seed_rows(texts.select("text_key", word_hashes(F.col("text")).alias("words")), "text_key", families)
    hits = reduce(DataFrame.unionAll, [windows.join(F.broadcast(part), "seed") for part in parts])
    # Hits of one passage lie on one diagonal: the same distance between document and item position.
    diagonals = hits.groupBy("text_key", "item").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
    by_text = diagonals.groupBy("text_key").agg(F.collect_list(F.struct("item", "shifts")).alias("near"))
    by_text = materialize(by_text, f"{folder}/hits")
    return (
        texts.join(broadcast_if_small(by_text), "text_key")
        .select("doc_id", "text_key", word_hashes(F.col("text")).alias("words"), "near")
        .select("doc_id", "text_key", "words", F.explode_outer("near").alias("near"))
        .select("doc_id", "text_key", "words", "near.item", "near.shifts")
        .join(items, "item")
        .select("doc_id", "text_key", "item_id", F.array_max(F.transform("shifts", lambda s: _overlap(s, min_share))).alias("best"))
        .where("best IS NOT NULL")
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.8) -> DataFrame:
    """The longest overlap of each document row and item: doc_id, item_id, share, words_compared, doc_word, item_word."""
    return _matches(docs, benchmark, min_share).select(
        "doc_id", "item_id", "best.share", "best.words_compared", "best.doc_word", "best.item_word"
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.8) -> DataFrame:
    """The document rows that hold no benchmark passage."""
    leaked = materialize(
        _matches(docs, benchmark, min_share).select("text_key").distinct(), new_work_folder(docs.sparkSession, "contaminated")
    )
    rows = docs.select(F.struct("*").alias("doc"), F.md5("text").alias("key"))
    return rows.join(broadcast_if_small(leaked), F.col("key") == F.col("text_key"), "left_anti").select("doc.*")
