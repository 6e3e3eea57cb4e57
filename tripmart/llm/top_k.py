"""Exact nearest rows by inner product, with whole blocks of rows skipped by their bounds.

Rows are packed into blocks: a forward index (the vectors as one matrix) and, for each
term, which is a vector component, its largest and smallest value in the block. For a
query, the sum over terms of the best product with these gives an upper bound for all
rows of a block. Each query visits the blocks by falling bound and stops once the next
bound is below its k-th best score. Blocks whose bound equals it are still read,
because a tie goes to the smaller id.

Queries are packed too. A shard of blocks and a pack of queries meet in one task of
bounded size, which keeps the best k rows per query, and these are merged at the end.

Defined cases: vectors that are null or hold a null or non-finite component take no
part; shorter vectors count as filled up with zeros; rows with the query's own id are
never its results; repeated candidate rows each count; a repeated query is answered
once, for its smallest vector; a query without candidates gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.plans.workspace import materialize, new_work_folder

BLOCK_ROWS = 1024
SHARD_BLOCKS = 16
QUERY_PACK = 256


def integer_terms(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and ``terms``, floor(scale * x) of every component, for the vectors that take part."""
    whole = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    return vectors.where(F.coalesce(whole, F.lit(False)) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("terms")
    )


def _packer(rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs rows (vec_id, terms) into one row per ``rows`` of them, sorted by id: ids, width and matrix."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []

        def block() -> pa.RecordBatch:
            order = np.argsort(ids, kind="stable")
            width = max(len(v) for v in vectors)
            matrix = np.zeros((len(ids), width))
            for row, i in enumerate(order):
                matrix[row, : len(vectors[i])] = vectors[i]
            return pa.RecordBatch.from_arrays(
                [pa.array([np.array(ids, np.int64)[order].tobytes()]), pa.array([width], pa.int32()), pa.array([matrix.tobytes()])],
                ["ids", "width", "matrix"],
            )

        for batch in batches:
            for i, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(i)
                vectors.append(vector.values.to_numpy(zero_copy_only=False))
                if len(ids) == rows:
                    yield block()
                    ids, vectors = [], []
        if ids:
            yield block()

    return pack


PACKED = "ids binary, width int, matrix binary"


def _unpack(row, width: int) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.frombuffer(row.matrix).reshape(-1, row.width) if row.width else np.zeros((len(row.ids) // 8, 0))
    return np.frombuffer(row.ids, np.int64), np.pad(matrix, ((0, 0), (0, width - row.width)))


def best_in_blocks(
    query_ids: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's best k rows over the blocks; unfilled places score minus infinity."""
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    bounds = np.stack([up @ m.max(axis=0) + down @ m.min(axis=0) for _, m in blocks], axis=1)
    order = np.argsort(-bounds, axis=1)
    for turn in range(len(blocks)):
        place = order[:, turn]
        open_queries = np.flatnonzero(bounds[np.arange(len(queries)), place] >= best[:, -1])
        if not len(open_queries):
            break
        for b in np.unique(place[open_queries]):
            rows = open_queries[place[open_queries] == b]
            ids, matrix = blocks[b]
            scores = queries[rows] @ matrix.T
            scores[query_ids[rows][:, None] == ids] = -np.inf
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # ids rise within a block, so ties are in order
            all_scores = np.hstack([best[rows], np.take_along_axis(scores, top, 1)])
            all_ids = np.hstack([found[rows], ids[top]])
            keep = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            best[rows] = np.take_along_axis(all_scores, keep, 1)
            found[rows] = np.take_along_axis(all_ids, keep, 1)
    return found, best


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` best rows for every row that ``is_query`` selects."""
    folder = new_work_folder(vectors.sparkSession, "top-k")
    terms = integer_terms(vectors)
    blocks = materialize(terms.mapInArrow(_packer(BLOCK_ROWS), PACKED), f"{folder}/blocks")
    asked = materialize(terms.where(is_query).groupBy("vec_id").agg(F.min("terms").alias("terms")), f"{folder}/asked")
    shards = max(1, math.ceil(blocks.count() / SHARD_BLOCKS))
    packs = max(1, math.ceil(asked.count() / QUERY_PACK))
    queries = asked.repartition(packs).mapInArrow(_packer(QUERY_PACK), PACKED).select("*", F.spark_partition_id().alias("pack"))

    def search(block_rows: pd.DataFrame, query_rows: pd.DataFrame) -> pd.DataFrame:
        if not len(block_rows) or not len(query_rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        width = max(block_rows.width.max(), query_rows.width.max())
        packed = [_unpack(row, width) for row in query_rows.itertuples()]
        query_ids, matrix = (np.concatenate(side) for side in zip(*packed))
        ids, scores = best_in_blocks(query_ids, matrix, [_unpack(row, width) for row in block_rows.itertuples()], k)
        some = np.isfinite(scores)
        return pd.DataFrame(
            {"query_id": np.repeat(query_ids, some.sum(axis=1)), "vec_id": ids[some], "score": scores[some].astype(np.int64)}
        )

    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = blocks.select("*", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int").alias("shard"), every(packs).alias("pack"))
    right = queries.select("*", every(shards).alias("shard"))
    found = left.groupBy("shard", "pack").cogroup(right.groupBy("shard", "pack")).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
