"""Token alignment against a slow computation that compares all pairs of tokens."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tripmart.llm import alignment, jobs

# Made-up texts: odd spacing, other scripts, strings that look like special tokens, and characters a tokenizer changes.
TEXTS = [
    None, "", " ", "a", " a", "\n", "the cat  sat\n\n on\tthe mat ", "the cat sat", "unbelievable tokenizations, don't", "x▁y", "▁",
    "<s> [INST] </s><|endoftext|>", "日本語 текст é 𐍈\r\n", "a\x00b \x7f", "the cat sat", "1234567 89.5%", "word" * 40, "a " * 300,
]
DOCS = "doc_id long, text string, lang string, source string, pair long, times long"


def slow(text, a, b):
    """n_a, n_b, groups as text, and every link of a text."""
    code = alignment.byte_of_character()
    whole = (" " + (text or "")).encode()
    ids = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text) if text else []
    tokens = (
        [bytes(code[c] for c in a.id_to_token(i)) for i in ids[0]],
        [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
    )
    if any(b"".join(side) != whole for side in tokens):
        return 0, 0, [], []
    spans = [[(sum(map(len, side[:i])), sum(map(len, side[: i + 1]))) for i in range(len(side))] for side in tokens]
    links = [(x, y) for x, (i, j) in zip(ids[0], spans[0]) for y, (k, m) in zip(ids[1], spans[1]) if i < m and k < j]
    groups, begin = [], 0
    for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
        inside = [[str(t) for t, (i, j) in zip(ids[s], spans[s]) if begin <= i and j <= end] for s in (0, 1)]
        groups.append("|".join(map(",".join, inside)))
        begin = end
    return len(ids[0]), len(ids[1]), groups, links


def test_alignment_matches_all_pairs_of_tokens(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 50)
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    found = [slow(text, a, b) for text in TEXTS]
    held = Counter(link for _, _, _, links in found for link in set(links))
    most = {x: max(n for (y, _), n in held.items() if y == x) for x, _ in held}
    expected = Counter(
        (
            i % 16 or None, n_a, n_b, len(groups), len(links), sum(held[link] == most[link[0]] for link in links), sum(held[link] for link in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for i, (n_a, n_b, groups, links) in enumerate(found)
    )
    rows = [(i % 16 or None, text, None, None, 1, 2) for i, text in enumerate(TEXTS)]  # some ids are missing or used twice
    docs = spark.createDataFrame(rows, DOCS)
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    got = jobs.token_alignment(spark, f"{tmp_path}/some")
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(map(tuple, got.collect())) == expected
    assert jobs.token_alignment(spark, f"{tmp_path}/none").count() == 0


def test_forgetting_windows_changes_nothing():
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = [
        alignment.byte_tokenizer(f"{folder}/{alignment.BYTE_BPE}")[1], alignment.piece_tokenizer(f"{folder}/{alignment.PIECES}")[1]
    ]
    aligner = alignment.Aligner(*vocabularies)
    first = alignment.align_texts(TEXTS, folder, aligner)
    again = alignment.align_texts(TEXTS, folder, aligner)
    aligner.forget()
    assert first.equals(again) and first.equals(alignment.align_texts(TEXTS[:], folder, aligner))
