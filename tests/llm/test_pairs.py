"""Operators that compare rows, against brute force over small made-up rows."""

import itertools
import random

import numpy as np
import xxhash

from tripmart.llm import components, decontamination, licenses, simhash, top_k

DOCS = "doc_id long, text string, lang string, source string, n_chars long, share string, band string"


def docs_of(spark, texts):
    """Documents with the given texts, and extra columns whose names operators also use."""
    rows = [(i, t, None, "s", None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentence(rng, words):
    return [rng.choice("ka lo mi ner pu sat tor vel wix zo".split()) + str(rng.randrange(90)) for _ in range(words)]


def groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_random_graphs_and_a_long_chain(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(1000, 1060)]
    got = components.connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert got.count() == got.distinct().count()
    expected = groups({n for e in edges for n in e}, edges)
    touched = {n for a, b in edges if a != b for n in (a, b)}
    assert {r.node: r.component for r in got.collect()} == {n: c for n, c in expected.items() if n in touched}


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(1)
    base = sentence(rng, 300)
    texts = [None, "", " \n", "one", "ONE", "one two", "É é"]
    for _ in range(60):  # near copies of one text, each with a word replaced
        copy = list(base)
        copy[rng.randrange(300)] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(sentence(rng, rng.randrange(1, 60))) for _ in range(40)] + [" ".join(base)] * 5
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs_of(spark, texts)).collect()}
    expected = groups(range(len(texts)), links)
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i in expected}


def test_crowded_fingerprint_halves_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MEETING", 7)
    rng = random.Random(2)
    centre = rng.getrandbits(63)
    prints = {centre ^ (1 << rng.randrange(30)) ^ (1 << rng.randrange(30)) ^ (1 << rng.randrange(62)) for _ in range(80)}
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = [(r.src, r.dst) for r in simhash.link_fingerprints(frame).collect()]
    links = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    assert groups(prints, found) == groups(prints, links)


def test_fingerprints_that_differ_in_their_highest_bit_link(spark):
    rng = random.Random(6)
    pairs = []
    for size in (1, 2, 3, 4) * 60:
        a = rng.getrandbits(64)
        pairs.append((a, a ^ 1 << 63 ^ sum(1 << b for b in rng.sample(range(63), size - 1))))
    pairs.append((5, 5 ^ 0xFFFFFFFF << 32))  # equal in one half, far in the other
    crowd = rng.getrandbits(63)  # many that meet at one place
    prints = {p for pair in pairs for p in pair} | {crowd ^ 1 << 63 ^ 1 << b for b in range(32)} | {crowd}
    signed = {p - (p >> 63 << 64) for p in prints}
    found = [(r.src, r.dst) for r in simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()]
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    assert all(near(a, b) for a, b in found)
    assert groups(signed, found) == groups(signed, [(a, b) for a in signed for b in signed if a < b and near(a, b)])


def test_benchmark_passages_are_found_with_replaced_words(spark):
    rng = random.Random(3)
    items = [sentence(rng, n) for n in (15, 20, 40, 59, 8)]
    texts = [None, "", "short text"]
    leaked = set()
    for number, item in enumerate(items[:4]):
        for replaced in (0, 1, 3):
            copy = list(item)
            for k in range(replaced):
                copy[4 + 5 * k] = "other"
            leaked.add((len(texts), number))
            texts.append(" ".join(sentence(rng, 30)) + "\n" + ", ".join(copy).upper() + ". " + " ".join(sentence(rng, 9)))
    texts += [" ".join(sentence(rng, 200)) for _ in range(10)]
    leaked.add((len(texts), 4))  # a short item, alone in its text
    texts.append(" ".join(items[4]))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    docs = docs_of(spark, texts)
    got = decontamination.contaminated_documents(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == leaked
    assert all(r.doc_word - r.item_word == (0 if r.item_id == 4 else 30) and r.share >= 0.8 for r in got)
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in leaked}
    assert decontamination.contaminated_documents(docs.limit(0), benchmark).count() == 0
    assert decontamination.contaminated_documents(docs, benchmark.limit(0)).count() == 0


def holds(words, item, excerpt=decontamination.EXCERPT):
    """Brute force: whether a fifth of the item's words at most, or of an excerpt's, are replaced at any place."""
    for shift in range(-len(item), len(words)):
        same = [0 <= k + shift < len(words) and words[k + shift] == word for k, word in enumerate(item)]
        parts = [same] + [same[k : k + excerpt] for k in range(len(item) - excerpt + 1)]
        if len(item) >= 3 and any(5 * sum(part) >= 4 * len(part) for part in parts):
            return True
    return False


def test_leaks_with_words_replaced_anywhere_match_brute_force(spark):
    rng = random.Random(7)
    items = [sentence(rng, n) for n in (1, 2, *range(3, 61))]
    texts = []
    for item in items:
        for extra in (0, 0, 0, 1, 2):  # as many words replaced as may be, or more
            copy = list(item)
            for k in rng.sample(range(len(item)), min(len(item), len(item) // 5 + extra)):
                copy[k] = "other"
            first = rng.choice([0, 0, len(item) // 3])  # some texts quote only the rest of the item
            texts.append(sentence(rng, rng.randrange(9)) + copy[first:] + sentence(rng, rng.randrange(9)))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = decontamination.contaminated_documents(docs_of(spark, [" ".join(t) for t in texts]), benchmark).collect()
    expected = {(d, i) for d, words in enumerate(texts) for i, item in enumerate(items) if holds(words, item)}
    assert len(got) == len(expected) and {(r.doc_id, r.item_id) for r in got} == expected


def test_masks_meet_every_way_to_replace_a_fifth_of_the_words():
    for size in range(3, 21):
        masks = decontamination.MASKS[max(least for least in decontamination.MASKS if least <= size)]
        seeds = [{i + k for k, bit in enumerate(m) if bit == "1"} for m in masks for i in range(size - len(m) + 1)]
        assert all(any(seed.isdisjoint(places) for seed in seeds) for places in itertools.combinations(range(size), size // 5))


def test_leaks_are_removed_by_row_whatever_the_ids(spark):
    rng = random.Random(8)
    item = " ".join(sentence(rng, 20))
    clean = [" ".join(sentence(rng, 30)) for _ in range(50)]
    rows = [(None, t, "x", "y", "z") for t in clean] + [(None, item, "x", "y", "z"), (4, item, "x", "y", "z"), (4, clean[0], "x", "y", "z")]
    docs = spark.createDataFrame([*rows, (5, None, "x", "y", "z")], "doc_id long, text string, matched_id string, text_key string, `a.b` string")
    benchmark = spark.createDataFrame([(None, item), (None, item), (None, "three other words"), (1, None)], "item_id long, text string")
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", *clean, clean[0]])
    assert sorted(str(r.doc_id) for r in decontamination.contaminated_documents(docs, benchmark).collect()) == ["4", "None"]


def test_license_notices_are_found_anywhere_in_a_text(spark):
    rng = random.Random(5)
    filler = lambda n: " ".join(sentence(rng, n))
    texts, expected = [None, "", "MIT License"], {}
    for license_id, notice in licenses.NOTICES:
        for before, after in ((0, 0), (0, 30), (7, 0), (23, 50)):
            expected.setdefault(len(texts), set()).add(license_id)
            texts.append(f"{filler(before)}\n{notice}\n{filler(after)}")
    both = [n for i, n in licenses.NOTICES if i in ("GPL-2.0-only", "GPL-3.0-only")]
    expected[len(texts)] = {"GPL-2.0-only", "GPL-3.0-only"}
    texts.append(" ".join(both))
    texts += [filler(100) for _ in range(20)]
    got = licenses.find_licenses(docs_of(spark, texts), licenses.common_notices(spark)).collect()
    assert sorted((r.doc_id, r.license_id) for r in got) == sorted((doc, i) for doc, ids in expected.items() for i in ids)
    assert all(r.share == 1 for r in got)


def test_top_k_matches_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 16)
    monkeypatch.setattr(top_k, "SHARD_BLOCKS", 3)
    monkeypatch.setattr(top_k, "QUERY_PACK", 4)
    rng = np.random.default_rng(0)
    vectors = {i: rng.normal(size=8).astype(np.float32).tolist() for i in range(300)}
    for i in range(100, 160):
        vectors[i] = vectors[3]  # repeated rows tie
    odd = {400: None, 401: [1.0, None], 402: [float("nan")] * 8, 403: [float("inf")] * 8}
    frame = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<float>").repartition(5)
    got = {}
    for r in top_k.top_k(frame, frame["vec_id"] % 20 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in vectors.items()}
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert got.pop(q) == {n + 1: (i, -s) for n, (s, i) in enumerate(best)}
    assert not got
