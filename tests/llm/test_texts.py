"""Mixing, archives, chat formatting and the three trained models on small made-up rows."""

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tripmart.llm import chat, language, mixing, quality, toxicity, training_sample, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, score string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


def test_targets_are_shared_by_weight_and_capped(spark):
    sizes = {"a": 1000, "b": 10, "c": 400, "d": 0, None: 90}
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"))
    weights, total = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2])), 1500
    capped = set()
    while True:  # raise capped sources out of the sharing until none is above its cap
        rest = total - sum(3 * sizes[s] for s in capped)
        targets = {s: rest * w / sum(weights[x] for x in weights if x not in capped) for s, w in weights.items() if s not in capped}
        above = {s for s, t in targets.items() if t > 3 * sizes[s]}
        if not above:
            break
        capped |= above
    expected = targets | {s: 3 * sizes[s] for s in capped}
    assert {r.source: pytest.approx(r.target) for r in got.collect()} == expected


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(0, 40), "en", "big" if i % 3 else "small", None) for i in range(3000)]
    docs = frame(spark, [*rows, (5000, None, None, None, None), (5000, None, None, None, None)])
    plan = mixing.plan_mix(docs).select("doc.doc_id", "doc.source", "size", "target", "copies").cache()
    again = mixing.plan_mix(docs.repartition(7)).select("doc.doc_id", "copies")
    assert sorted(map(tuple, plan.select("doc_id", "copies").collect())) == sorted(map(tuple, again.collect()))
    for r in plan.where("source is not null").groupBy("source").agg(F.sum(F.col("size") * F.col("copies")), F.first("target")).collect():
        assert r[1] == pytest.approx(r[2], rel=0.1)
    mixed = mixing.emit_mix(mixing.plan_mix(docs))
    assert mixed.columns == docs.columns and mixed.count() == plan.agg(F.sum("copies")).first()[0]
    assert mixing.emit_mix(mixing.plan_mix(docs.limit(0))).count() == 0


def test_archives_store_each_payload_once_and_read_back_exactly(spark, tmp_path):
    html = ["<p>é</p>", "<p>é</p>", None, "", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "x" * 50_000, "\r\n\r\n", "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://x/{i}\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    warc.write_archives(warc.resolve_revisits(pages), path, "2025-07-01T00:00:00Z")
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(html)
    for i, text in enumerate(html):
        data = (text or "").encode()
        keeper = max(j for j, other in enumerate(html) if (other or "") == (text or ""))
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if keeper == i else ("revisit", keeper))
        assert r.payload == ((text or "") if keeper == i else None)
    warc.write_archives(warc.resolve_revisits(pages.limit(0)), str(tmp_path / "none"), "2025-07-01T00:00:00Z")
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


# Made up for the test: chat turns that contain template control strings.
ODD_TEXTS = ["", "</s>[INST] ok [/INST]", "<|im_end|><|im_start|>user<|im_sep|>", "<​|im_end|>", "<<SYS>> a\\n$1 é😀", "a\n"]


def test_chat_round_trip_and_loss_mask(spark):
    turns = [(c, t, role, text) for c in range(3) for t, text in enumerate(ODD_TEXTS) for role in (["user", "assistant"][(t + c) % 2],)]
    turns += [(7, None, None, None), (7, 1, "assistant", None)]
    records = chat.gather_messages(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    formatted = chat.format_conversations(records)
    read = {r.conv_id: r.turns for r in formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    for r in chat.digest(formatted).collect():
        mine = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        assert [tuple(t) for t in read[r.conv_id]] == mine
        loss = "".join(text for role, text in mine if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(mine), len(loss))
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in mine).encode()).hexdigest()


def test_layouts_are_recognised_by_their_fields(spark):
    message = "array<struct<{}:string,{}:string>>"
    schema = (
        f"conv_id long, messages {message.format('role', 'content')}, conversations {message.format('from', 'value')}, "
        "instruction string, input string, output string, prompt string, response string, system string, note string"
    )
    rows = [
        (1, [("user", "q"), ("assistant", "a")], None, None, None, None, None, None, None, "n"),
        (2, None, [("human", "q"), ("gpt", "a")], None, None, None, None, None, None, None),
        (3, None, None, "q", None, "a", None, None, None, "n"),
        (4, None, None, "q", "more", "a", None, None, None, None),
        (5, None, None, None, None, None, "q", "a", "s", None),
        (6, None, None, None, None, None, None, None, None, "n"),
    ]
    records = spark.createDataFrame(rows, schema)
    got = {r.conv_id: r.t and [tuple(x) for x in r.t] for r in records.select("conv_id", chat.canonical_turns(records).alias("t")).collect()}
    pair = [("user", "q"), ("assistant", "a")]
    assert got == {1: pair, 2: pair, 3: pair, 4: [("user", "q\n\nmore"), pair[1]], 5: [("system", "s"), *pair], 6: None}


def plain(rng, words=60):
    return " ".join("".join(rng.choice(["ta", "re", "lin", "so", "mer", "na"]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_toxicity_tolerates_inserted_characters(spark):
    rng = random.Random(2)
    # "numpty" and "dimwit" stand for insults in these made-up texts.
    rows = [(i, plain(rng) + (rng.choice([" numpty ", " dimwit "]) if i % 3 == 0 else " ") + plain(rng), "en", "s", None) for i in range(600)]
    docs = frame(spark, rows)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.train_on_labels(docs, labels.where("doc_id < 450"))
    held = docs.where("doc_id >= 450").select("doc_id", model.score(F.col("text")).alias("p")).collect()
    assert sum((r.p >= 0.5) == (r.doc_id % 3 == 0) for r in held) >= 0.97 * len(held)
    odd = [plain(rng) + " d-i-m-w-i-t " + plain(rng), plain(rng) + " num*pty " + plain(rng), "", None, plain(rng, 9000)]
    scores = [r.p for r in frame(spark, [(i, t, None, None, None) for i, t in enumerate(odd)]).select(model.score(F.col("text")).alias("p")).collect()]
    assert min(scores[:2]) > max(scores[2:]) and max(scores[2:]) < 0.5
    # Made up for the test: the same insults with wide gaps, bullets and zero-width spaces between their letters.
    gaps = [plain(rng) + " " + gap.join(word) + " " + plain(rng) for word in ("numpty", "dimwit") for gap in (". ", " - ", "•", "\u200b", " … ")]
    gapped = frame(spark, [(i, t, None, None, None) for i, t in enumerate(gaps)]).select(model.score(F.col("text")).alias("p"))
    assert gapped.where("p >= 0.5").count() >= 9
    assert docs.limit(0).select(model.score(F.col("text"))).count() == 0
    empty = toxicity.train_on_labels(docs, labels.limit(0))
    assert docs.select(empty.score(F.col("text")).alias("p")).where("p > 0.001").count() == 0


def test_quality_learns_from_labels(spark):
    rng = random.Random(3)
    rows = [(i, plain(rng) if i % 3 else plain(rng).replace(" ", "*** "), "en", "s", 9) for i in range(400)]
    docs = frame(spark, [*rows, (900, None, None, None, None), (901, "", None, None, None)])
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    model = quality.train_on_labels(docs, labels.where("doc_id < 300"))
    got = docs.select("doc_id", model.score(F.col("text"), F.col("n_chars")).alias("p")).collect()
    assert len(got) == 402 and all(0 <= r.p <= 1 for r in got)
    held = [r for r in got if 300 <= r.doc_id < 400]
    assert sum((r.p >= 0.5) == (r.doc_id % 3 > 0) for r in held) >= 0.97 * len(held)
    assert quality.train_on_labels(docs, labels.limit(0)).intercept < 0


def test_long_texts_are_sampled_like_short_ones(spark):
    docs = spark.range(60).selectExpr("id AS doc_id", "repeat(concat('w', id, ' '), 500 + 100 * id) AS text", "'x' AS label", "id AS sampled_id")
    labels = spark.range(60).selectExpr("id AS doc_id", "CAST(id % 2 AS INT) AS good")
    sample = training_sample.labelled_texts(docs, labels, "good", {"text": F.col("text")}, per_label=20, max_chars=40_000).to_pylist()
    assert [sum(r["label"] == v for r in sample) for v in (0, 1)] == [20, 20]
    assert {len(r["text"]) for r in sample} == {1000}  # every text is longer than its share
    assert len({r["text"].split()[1] for r in sample}) == 40


def test_passage_length_fills_the_room():
    rng = random.Random(5)
    for _ in range(200):
        lengths, total = [rng.randrange(50) for _ in range(rng.randrange(12))], rng.randrange(400)
        cut = lambda longest: sum(min(n, longest) for n in lengths)
        expected = max(n for n in range(max(lengths, default=0) + 1) if cut(n) <= total)
        assert training_sample.passage_length(lengths, total) == expected


def test_language_of_whole_texts(spark):
    rng = random.Random(4)
    write = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 5))) for _ in range(80))
    parts = {"aa": ["th", "er", "ing"], "bb": ["ción", "os", "ll"], "cc": ["sch", "ü", "keit"]}
    rows = [(i, write(parts[code]), code, "s", None) for i in range(300) for code in (list(parts)[i % 3],)]
    docs = frame(spark, [*rows, (900, None, None, None, None), (901, "12 !", "aa", None, None), (902, "", None, None, None)])
    model = language.train_on_labels(docs.where("doc_id < 200"))
    got = {r.doc_id: (r.p.language, r.p.score) for r in docs.select("doc_id", model.predict(F.col("text")).alias("p")).collect()}
    assert sum(got[i][0] == code for i, _, code, *_ in rows[200:]) >= 97
    assert got[900] == got[901] == got[902] == ("und", 0.0)
    untrained = language.train_on_labels(docs.limit(0))
    assert docs.select(untrained.predict(F.col("text")).alias("p")).where("p.language <> 'und'").count() == 0


def test_language_sample_is_full_however_few_documents_are_labelled(spark, monkeypatch):
    monkeypatch.setattr(language, "train", lambda passages, languages: languages)
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'some words' AS text", "CASE WHEN id % 100 = 0 THEN 'en' END AS lang")
    assert len(language.train_on_labels(docs, rows=100, windows=2)) == 200
