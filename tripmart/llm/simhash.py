"""Group near-duplicate texts by SimHash fingerprints, found with multi-index hashing.

A fingerprint has 64 bits. Bit i is 1 if it is set in over half of the hashes of the
text's word shingles. Texts link if their fingerprints differ in at most three bits.
Then one half of the fingerprint differs in at most one bit, so each half is an
index: a fingerprint is stored under its own half and looks up every half one bit
away. The whole distance is verified for all that meet there, and linked
fingerprints form groups.

Equal fingerprints are merged before the search, so exact copies cost nothing. What
meets under one half is joined by a forest of links instead of all pairs. A half
that more than ``MEETING`` fingerprints share is split into parts so that every two
of them still meet in some part.

Defined cases: null texts and texts without words have the fingerprint zero, and link
to each other; a shorter text than a shingle is one shingle; repeated rows belong to
the same group; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.text_buffers import raw_bytes
from tripmart.plans.workspace import materialize, new_work_folder

HASH_SEED = 42
MAX_BITS = 3  # two halves and a radius of one cover distances up to three
MEETING = 20_000
BLOCK = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text, A-Z taken as a-z; words are split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for begin in range(0, shingles, BLOCK):
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED)
            for i in range(begin, min(begin + BLOCK, shingles))
        ]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of each whole text as a signed 64-bit number."""

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        data, offsets = raw_bytes(column)
        bounds = offsets.tolist()
        found = [fingerprint(data[a:b].tobytes(), shingle_words) for a, b in zip(bounds, bounds[1:])]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return simhash(text)


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which fingerprints differ in few bits; as signed numbers, numpy would count the bits of their absolute values."""
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS


def _linked(prints: np.ndarray, stored: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the fingerprints of one meeting place: stored ones among themselves and with visitors."""
    own, visiting = prints[stored], prints[~stored]
    while len(own):
        root, own = own[0], own[1:]
        reached = [(root, True)]
        while reached:
            one, is_stored = reached.pop()
            near = _near(own, one)
            if near.any():
                yield np.full(near.sum(), root), own[near]
                reached += [(x, True) for x in own[near]]
                own = own[~near]
            if is_stored and len(visiting):
                near = _near(visiting, one)
                if near.any():
                    yield np.full(near.sum(), root), visiting[near]
                    reached += [(x, False) for x in visiting[near]]
                    visiting = visiting[~near]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links found in rows sorted by meeting place; a place may reach over several batches."""
    rest = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]

    def search(place, prints, stored):
        if not len(place):
            return
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        sizes = np.diff([*starts, len(place)])
        worth = (sizes > 1) & np.logical_or.reduceat(stored, starts)
        two = starts[worth & (sizes == 2)]
        near = _near(prints[two], prints[two + 1])
        found = [(prints[two][near], prints[two + 1][near])]
        for start, size in zip(starts[worth & (sizes > 2)], sizes[worth & (sizes > 2)]):
            found += _linked(prints[start : start + size], stored[start : start + size])
        a, b = (np.concatenate(side) for side in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["src", "dst"])

    for batch in batches:
        now = [np.concatenate([r, batch.column(i).to_numpy(zero_copy_only=False)]) for i, r in enumerate(rest)]
        if not len(now[0]):
            continue
        open_from = np.searchsorted(now[0], now[0][-1])
        yield from search(*(x[:open_from] for x in now))
        rest = [x[open_from:] for x in now]
    yield from search(*rest)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (src, dst) that connect every group of distinct ``fingerprint`` values within three bits."""
    spark = prints.sparkSession
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    halves = prints.select("fingerprint", F.posexplode(F.array(low, high)).alias("side", "half"))
    crowded = materialize(
        halves.groupBy("side", "half")
        .count()
        .where(F.col("count") > MEETING)
        .select("side", "half", F.ceil(F.col("count") / MEETING).cast("int").alias("parts")),
        new_work_folder(spark, "simhash-crowded"),
    )
    # Bit -1 stores the fingerprint; the others look up the half with that bit set, so each pair meets once.
    places = halves.select("*", F.explode(F.sequence(F.lit(-1), F.lit(31))).alias("bit")).select(
        "fingerprint",
        "side",
        (F.col("bit") < 0).alias("stored"),
        F.when(F.col("bit") < 0, F.col("half"))
        .when(F.expr("half & shiftleft(1L, bit)") == 0, F.expr("half | shiftleft(1L, bit)"))
        .alias("half"),
    ).where(F.col("half").isNotNull())
    place = F.col("half") + F.col("side") * F.lit(1 << 32)
    if crowded.isEmpty():
        places = places.select(place.alias("place"), "fingerprint", "stored")
    else:
        own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
        places = (
            places.join(crowded, ["side", "half"], "left")
            .withColumn("parts", F.coalesce("parts", F.lit(1)))
            .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
            .select(
                F.when(F.col("parts") == 1, place)
                .otherwise(F.xxhash64(place, F.least("own", "other"), F.greatest("own", "other")))
                .alias("place"),
                "fingerprint",
                "stored",
            )
        )
    return places.repartition("place").sortWithinPartitions("place").mapInArrow(_links, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of its group."""
    spark = docs.sparkSession
    printed = materialize(
        docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")),
        new_work_folder(spark, "simhash-fingerprints"),
    )
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(link_fingerprints(distinct.select("fingerprint")))
    member = F.coalesce("component", "fingerprint")
    labelled = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", member.alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = labelled.join(smallest, "component").select(F.col("fingerprint").alias("print"), "component_id")
    return printed.join(of_print, F.col("fingerprint") == F.col("print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row of each near-duplicate group, of those with the smallest doc_id; one without an id only if none has any.

    The rows are numbered in a stored copy, since neither ids nor whole rows need be unique.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("number"))
    rows = materialize(
        docs.select(F.struct("*").alias("doc"), key.alias("key")), new_work_folder(docs.sparkSession, "simhash-rows")
    )
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "doc.text"), shingle_words)
    kept = groups.where(F.col("doc_id.number") == F.col("component_id.number")).select(F.col("doc_id.number").alias("kept"))
    return rows.join(kept, F.col("key.number") == F.col("kept"), "left_semi").select("doc.*")
