"""Vector compression and vector near-duplicates, against direct computations over small made-up rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tripmart.llm import codebooks, cover_tree, jobs

VECTORS = "vec_id long, embedding array<float>, label string, number long, codes string, `a.b` string"
ODD = [None, [0.0, None, 1.0], [math.nan] * 3, [1.0, math.inf, 0.0]]


def table_of(spark, vectors, labels=None):
    """Vectors with labels, and extra columns whose names operators also use."""
    labels = labels or [None] * len(vectors)
    return spark.createDataFrame([(i, v, label, 7, "x", "y") for i, (v, label) in enumerate(zip(vectors, labels))], VECTORS)


def test_codes_match_plain_k_means_in_whole_numbers(spark):
    rng = random.Random(3)
    kept = [[round(rng.gauss(0, 1), 2) for _ in range(6)] for _ in range(300)] + [[0.5] * 6] * 20 + [[0.25, -0.5]]
    labels = [rng.choice(["a", "b", None]) for _ in kept]
    got, books, compared = codebooks.fit_and_encode(table_of(spark, kept + ODD, labels + ["a"] * 4), parts=3, entries=8, rounds=4)
    rows = [[math.floor(256 * float(np.float32(x))) for x in v + [0] * (6 - len(v))] for v in kept]
    parts = [[tuple(row[2 * p : 2 * p + 2]) for row in rows] for p in range(3)]
    entries = [part[:8] for part in parts]
    for last in [False] * 4 + [True]:
        distance = [[[sum((a - b) ** 2 for a, b in zip(x, e)) for e in entries[p]] for x in parts[p]] for p in range(3)]
        codes = [[d.index(min(d)) for d in distance[p]] for p in range(3)]
        for p in range(3):
            for e in range(8) if not last else ():
                own = [x for x, code in zip(parts[p], codes[p]) if code == e]
                entries[p][e] = tuple(sum(column) // len(own) for column in zip(*own)) if own else entries[p][e]
    assert books.tolist() == [[list(e) for e in part] for part in entries]
    errors = [sum(min(distance[p][i]) for p in range(3)) for i in range(len(rows))]
    of_label = Counter()
    for label, error in zip(labels, errors):
        of_label[label] += error
    assert {r.vec_id: (list(r.codes), r.error, r.label_error) for r in codebooks.with_label_error(got).collect()} == {
        i: ([codes[p][i] for p in range(3)], errors[i], of_label[labels[i]]) for i in range(len(rows))
    }
    # The first assignment looks at everything; later ones skip what the bounds decide.
    assert compared[0] == 3 * len(rows) > compared[-1]


def test_bounds_use_the_straight_way_of_an_entry():
    rows, state = np.array([[0, 0]]), codebooks.Assignment(1)
    # The other entry wanders off and comes back: its steps add up to more than its distance, but it is where it was.
    history = [np.array([[1, 0], [place, 0]]) for place in (30, 50, 30)]
    assert [state.update(rows, history[: n + 1]) for n in range(3)] == [1, 0, 0]
    assert (state.code[0], state.error[0], state.stamp[0]) == (0, 1, 0)


def test_components_too_large_for_exact_sums_are_an_error(spark):
    with pytest.raises(Exception, match="components beyond"):
        codebooks.fit_and_encode(table_of(spark, [[1e9] * 4]))


@pytest.mark.parametrize("pack_rows", [cover_tree.PACK_ROWS, 40])
def test_vector_groups_match_all_pairs(spark, monkeypatch, pack_rows):
    monkeypatch.setattr(cover_tree, "PACK_ROWS", pack_rows)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = [c * rng.uniform(0.1, 9) + rng.normal(size=8) * s for c, s in zip(np.repeat(centres, 15, axis=0), np.tile([0, 0.02, 0.2, 0.5, 0.8], 36))]
    vectors = [v.astype(np.float32).tolist() for v in vectors] + [vectors[3].astype(np.float32).tolist()] * 30
    vectors += [[0.0] * 8, [-0.0] * 8, [1e-30, 0.0], [3e38, 1e30], *ODD, []]
    got = {r.vec_id: (r.n_links, r.component_id) for r in cover_tree.near_duplicate_vectors(table_of(spark, vectors)).collect()}

    def cosine(a, b):
        if any(v is None or not all(x is not None and math.isfinite(x) for x in v) or not any(v) for v in (a, b)):
            return 0
        return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)

    near = [[j for j in range(len(vectors)) if i != j and cosine(vectors[i], vectors[j]) >= 0.9] for i in range(len(vectors))]
    component = list(range(len(vectors)))
    for _ in vectors:
        component = [min([component[i], *(component[j] for j in near[i])]) for i in range(len(vectors))]
    assert got == {i: (len(near[i]), component[i]) for i in range(len(vectors))}


def test_whole_nodes_link_without_looking_at_their_vectors():
    rng = np.random.default_rng(2)
    points = cover_tree.directions(np.array([1.0] * 20) + rng.normal(size=(4000, 20)) * 0.01)
    order, starts = cover_tree.tree_order(points)
    tree = cover_tree.CoverTree(points[order], starts)
    links, _, groups = cover_tree.linked(tree, tree, np.ones(4000, np.int64), np.ones(4000, np.int64))
    assert (links == 4000).all() and len(set(groups)) == 1 and len(starts[0]) == 2


def test_vector_jobs(spark, tmp_path):
    """Columns and order of magnitude of the results; an empty table gives no rows."""
    vectors = [[math.sin(i * j) for j in range(1, 17)] for i in range(1, 90)] + [None]
    table_of(spark, vectors).write.parquet(f"{tmp_path}/some/embeddings.parquet")
    table_of(spark, vectors[:1]).limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    codes = jobs.compressed_vectors(spark, f"{tmp_path}/some").collect()
    assert len(codes) == 89 and all(len(r.code) == 32 and len(r.codebooks_sha256) == 64 for r in codes)
    assert sum(r.error for r in codes) == codes[0].label_error
    near = jobs.near_duplicate_vectors(spark, f"{tmp_path}/some").collect()
    assert len(near) == 90 and all(r.kept == (r.vec_id == r.component_id) for r in near)
    assert jobs.compressed_vectors(spark, f"{tmp_path}/none").count() == 0
    assert jobs.near_duplicate_vectors(spark, f"{tmp_path}/none").count() == 0
