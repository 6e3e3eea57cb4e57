"""Group near-duplicate vectors: every pair with a cosine of at least the threshold, by dual traversal of cover trees.

Equal vectors are merged first. The others are packed, each pack with its own tree:
nested levels of nodes whose radii halve from level to level, a node's centre being the centre of
its first child too, down to single vectors. Two packs are compared by walking their
trees together. With the true covering radius of both nodes, a pair of nodes is dropped
if none of its vectors can be close enough, linked as a whole if all must be, and
otherwise split into pairs of children. On the unit sphere, levels coarser than a quarter
can decide nothing at such thresholds, so the walk begins there.

Whole pairs of nodes are only counted. A task returns, per vector, its number of links
and one link that holds its group together, so a large group of near copies stays small.
Vectors without close neighbours still cost one product per pair of nodes: in a corpus
without any structure the work grows with the square of its distinct vectors.

Defined cases: vectors that are null, zero, or hold a null or non-finite component, and
rows without an id, link with nothing and are their own component; shorter vectors count
as filled up with zeros; repeated rows link with each other; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.words import broadcast_if_small
from tripmart.plans.workspace import materialize, new_work_folder

MIN_COSINE = 0.9
PACK_ROWS = 16_384
RADII = (0.25, 0.125, 0.0625)  # covering radii, halving from level to level; single vectors follow
CELLS = 1 << 21  # products held at a time
SLACK = 1e-7  # rounding of distances; what lies closer to a bound is looked at in detail


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; none may be zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of the largest numbers would overflow
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _cover(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point, the first centre within ``radius``; centres are points that no earlier centre covers."""
    least = 1 - radius**2 / 2
    centres, owner = np.zeros(0, np.int64), np.full(len(points), -1)
    step = 512
    for begin in range(0, len(points), step):
        block = np.arange(begin, min(begin + step, len(points)))
        if len(centres):
            near = points[block] @ points[centres].T >= least
            covered = near.any(axis=1)
            owner[block[covered]] = centres[near[covered].argmax(axis=1)]
            block = block[~covered]
        near = points[block] @ points[block].T >= least
        new = []
        for i, point in enumerate(block):
            if owner[point] < 0:
                new.append(point)
                owner[block[near[i] & (owner[block] < 0)]] = point
                owner[point] = point
        centres = np.concatenate([centres, np.array(new, np.int64)])
    return owner


def tree_order(points: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """An order that keeps the points of every node together, its centre first, and where the nodes of each level begin."""
    order, starts = np.arange(len(points)), [np.array([0, len(points)])]
    for radius in RADII:
        begins = []
        for a, b in zip(starts[-1].tolist(), starts[-1][1:].tolist()):
            if b - a > 1:
                owner = _cover(points[order[a:b]], radius)
                inside = np.argsort(owner, kind="stable")
                order[a:b] = order[a:b][inside]
                begins.append(a + np.flatnonzero(np.diff(owner[inside], prepend=-1)))
            else:
                begins.append(np.array([a]))
        starts.append(np.append(np.concatenate(begins), len(points)))
    return order, starts[1:]


class CoverTree:
    """Points in tree order; per level, where its nodes begin and how far their points reach from the first one."""

    def __init__(self, points: np.ndarray, starts: list[np.ndarray]):
        self.points, self.starts, self.reaches = points, [*starts, np.arange(len(points) + 1)], []
        for level in self.starts:
            centre = np.repeat(level[:-1], np.diff(level))
            away = np.sqrt(np.maximum(0, 2 - 2 * (points * points[centre]).sum(axis=1)))
            away[level[:-1]] = 0
            self.reaches.append(np.maximum.reduceat(away, level[:-1]))


class Groups:
    """Groups of numbers that links have joined so far, each named by its smallest member."""

    def __init__(self, size: int):
        self.of = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.of[a], self.of[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.of, np.maximum(x, y), np.minimum(x, y))
            while True:
                further = self.of[self.of]
                if (further == self.of).all():
                    break
                self.of = further


def linked(a: CoverTree, b: CoverTree, a_copies: np.ndarray, b_copies: np.ndarray, min_cosine: float = MIN_COSINE):
    """Links of each vector of ``a`` into ``b`` and the reverse, copies counted, and the groups over both, ``a`` first."""
    limit = np.sqrt(2 - 2 * min_cosine)
    a_links, b_links = np.zeros(len(a.points), np.int64), np.zeros(len(b.points), np.int64)
    a_before, b_before = (np.concatenate([[0], np.cumsum(copies)]) for copies in (a_copies, b_copies))
    groups = Groups(len(a.points) + len(b.points))
    last = len(RADII)
    open_pairs = [(0, 0, len(a.starts[0]) - 1, 0, len(b.starts[0]) - 1)]
    while open_pairs:
        level, i, i_end, j, j_end = open_pairs.pop()
        step = max(1, CELLS // (j_end - j))
        if i_end - i > step:
            open_pairs += [(level, begin, min(begin + step, i_end), j, j_end) for begin in range(i, i_end, step)]
            continue
        a_from, b_from = a.starts[level], b.starts[level]
        a_reach, b_reach = a.reaches[level][i:i_end], b.reaches[level][j:j_end]
        cosine = a.points[a_from[i:i_end]] @ b.points[b_from[j:j_end]].T
        # The smallest cosine at which a node can still hold a link, with the widest node of the other side.
        reach = np.minimum(limit + a_reach + b_reach.max() + SLACK, 2)
        x, y = np.nonzero(cosine >= (1 - reach**2 / 2)[:, None] - SLACK)
        cosine = cosine[x, y]
        away, spread = np.sqrt(np.maximum(0, 2 - 2 * cosine)), a_reach[x] + b_reach[y]
        single = (np.diff(a_from[i : i_end + 1])[x] == 1) & (np.diff(b_from[j : j_end + 1])[y] == 1)
        whole = np.where(single, cosine >= min_cosine, away + spread < limit - SLACK)
        split = ~whole & ~single & (away - spread <= limit + SLACK)
        x, y = x + i, y + j
        for up, down in zip(x[split].tolist(), y[split].tolist()):
            # Small nodes go straight to their vectors.
            few = (a_from[up + 1] - a_from[up]) * (b_from[down + 1] - b_from[down]) <= 4096
            below = last if few else level + 1
            children = [
                int(np.searchsorted(tree.starts[below], edge))
                for tree, edge in ((a, a_from[up]), (a, a_from[up + 1]), (b, b_from[down]), (b, b_from[down + 1]))
            ]
            open_pairs.append((below, *children))
        x, y = x[whole], y[whole]
        if not len(x):
            continue
        sides = ((a_links, a_from, 0, b_from, b_before, x, y), (b_links, b_from, len(a.points), a_from, a_before, y, x))
        for links, own, shift, others, before, at, to in sides:
            weight = np.bincount(at, before[others[to + 1]] - before[others[to]], len(own) - 1).astype(np.int64)
            touched = np.flatnonzero(weight)
            sizes = own[touched + 1] - own[touched]
            rows = np.repeat(own[touched] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            links[rows] += np.repeat(weight[touched], sizes)
            # All vectors of a linked node hang together, through those of the other node.
            groups.join(rows + shift, np.repeat(own[touched], sizes) + shift)
        groups.join(a_from[x], b_from[y] + len(a.points))
    return a_links, b_links, groups.of


PACKS = "vectors binary, width int, numbers binary, copies binary, levels array<binary>"
FOUND = "number long, links long, other long"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs rows (vector, number, copies) together with their tree, at most ``2 * PACK_ROWS`` into one."""
    vectors, numbers, copies = [], [], []

    def packed() -> pa.RecordBatch:
        matrix = np.zeros((len(vectors), max(map(len, vectors))))
        for row, vector in zip(matrix, vectors):
            row[: len(vector)] = vector
        order, starts = tree_order(directions(matrix))
        matrix = matrix[order]
        short = matrix.astype(np.float32)
        matrix = short if (short == matrix).all() else matrix  # most vectors are stored in single precision
        whole = [np.array(values, np.int64)[order].tobytes() for values in (numbers, copies)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([matrix.tobytes()]), pa.array([matrix.shape[1]], pa.int32()), pa.array(whole[:1]), pa.array(whole[1:]),
                pa.array([[level.astype(np.int64).tobytes() for level in starts]]),
            ],
            ["vectors", "width", "numbers", "copies", "levels"],
        )

    for batch in batches:
        for vector, number, n in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            vectors.append(vector.values.to_numpy(zero_copy_only=False))
            numbers.append(number)
            copies.append(n)
            if len(numbers) == 2 * PACK_ROWS:
                yield packed()
                vectors, numbers, copies = [], [], []
    if numbers:
        yield packed()


def _open(pack: dict, width: int) -> tuple[CoverTree, np.ndarray, np.ndarray]:
    """The tree of a pack, and the numbers and copies of its vectors."""
    numbers, copies, *levels = (np.frombuffer(part, np.int64) for part in (pack["numbers"], pack["copies"], *pack["levels"]))
    kind = np.float32 if len(pack["vectors"]) == 4 * pack["width"] * len(numbers) else np.float64
    matrix = np.frombuffer(pack["vectors"], kind).reshape(len(numbers), -1).astype(np.float64)
    return CoverTree(directions(np.pad(matrix, ((0, 0), (0, width - pack["width"])))), levels), numbers, copies


def _meet(min_cosine: float):
    """Compares the two packs of a group, or one pack with itself."""

    def meet(packs: pa.Table) -> pa.Table:
        packs = packs.to_pylist()
        opened = [_open(pack, max(p["width"] for p in packs)) for pack in packs]
        (a, a_numbers, a_copies), (b, b_numbers, b_copies) = opened[0], opened[-1]
        a_links, b_links, groups = linked(a, b, a_copies, b_copies, min_cosine)
        if len(opened) == 1:
            a_links, b_links = a_links - 1, np.zeros_like(b_links)  # a vector is no link of its own
        numbers, links = np.concatenate([a_numbers, b_numbers]), np.concatenate([a_links, b_links])
        other = numbers[groups]
        some = (links > 0) | (other != numbers)
        return pa.table({"number": numbers[some], "links": links[some], "other": other[some]})

    return meet


def link_vectors(distinct: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Rows (number, links, other) for stored distinct vectors (embedding, number, copies).

    Links add up per number, and ``other`` is a vector of the same group or the row's own.
    """
    folder = new_work_folder(distinct.sparkSession, "cover-tree")
    count = max(1, math.ceil(distinct.count() / PACK_ROWS))
    packed = distinct.select("embedding", "number", "copies").repartition(count).mapInArrow(_pack, PACKS)
    packs = materialize(packed.select(F.monotonically_increasing_id().alias("name"), "*"), f"{folder}/packs")
    # The packs' names alone are numbered, one for thousands of vectors.
    names = packs.select("name", F.row_number().over(Window.orderBy("name")).alias("pack"))
    names = materialize(names, f"{folder}/names")
    # Each pack meets itself and every other one.
    every = F.explode(F.sequence(F.lit(1), F.lit(max(1, names.count()))))
    meetings = names.select("name", "pack", every.alias("with")).select(
        "name", F.least("pack", "with").alias("left"), F.greatest("pack", "with").alias("right")
    )
    return packs.join(meetings, "name").groupBy("left", "right").applyInArrow(_meet(min_cosine), FOUND)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of (vec_id, embedding): vec_id, n_links to other vectors, and component_id, the smallest vec_id reached by links."""
    folder = new_work_folder(vectors.sparkSession, "near-vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    taking_part = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    distinct = (
        vectors.where(taking_part)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .select(F.monotonically_increasing_id().alias("number"), "*")
    )
    distinct = materialize(distinct, f"{folder}/distinct")
    found = materialize(link_vectors(distinct, min_cosine), f"{folder}/links")
    links = found.groupBy("number").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("number").alias("src"), F.col("other").alias("dst")))
    # Only vectors with links go on; every other one is its own group.
    members = (
        links.join(groups, F.col("number") == F.col("node"), "left")
        .select("number", "n_links", F.coalesce("component", "number").alias("component"))
        .join(distinct, "number")
    )
    members = materialize(members, f"{folder}/members")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = members.join(smallest, "component").select(F.col("embedding").alias("linked"), "n_links", "component_id")
    grouped = broadcast_if_small(materialize(grouped, f"{folder}/grouped"), 20_000)
    own = F.when(taking_part, F.col("embedding"))
    return (
        vectors.select("vec_id", own.alias("embedding"))
        .join(grouped, F.col("embedding") == F.col("linked"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    )
