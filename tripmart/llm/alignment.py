"""Align the tokens that two tokenizers give the same text, and count which tokens go together.

Both tokenizers see the whole text. Where both have a token that begins with a space at
the same byte, the text is cut, so a document falls into windows of about one word. A
window's alignment depends on its token ids only and is looked up by them, so each
different window is worked out once per task. Inside a window, tokens link if their
bytes overlap, and a group ends wherever both tokenizers end a token.

The first tokenizer is byte-level BPE; a space is put before the text, as the second
one, a SentencePiece model, does itself. Strings that look like special tokens are text.

Defined cases: null and empty texts, and texts that a tokenizer does not give back
byte by byte, have no tokens; repeated rows are documents of their own, also with
the same id or none; an empty table gives no rows.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.words import broadcast_if_small
from tripmart.plans.workspace import materialize, new_work_folder

BYTE_BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Split pattern of the byte-level vocabulary.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 2 << 20  # text aligned at a time, or one longer document
REMEMBERED_LINKS = 2_000_000  # links of remembered windows, after which a task starts afresh


def byte_of_character() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1 stands for itself, the rest follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The bytes of every token, their number, and which tokens begin with a space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.spaced = np.array([t[:1] == b" " for t in tokens])


@functools.cache
def byte_tokenizer(path: str):
    """Encoder and vocabulary of a byte-level BPE file, whose ids follow the order of its merges."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {t["content"] for t in stored["added_tokens"]}
    code = byte_of_character()
    ranks = {bytes(code[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), Vocabulary(tokens)


@functools.cache
def piece_tokenizer(path: str):
    """Encoder and vocabulary of a SentencePiece model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return model, Vocabulary(pieces)


class Aligner:
    """Aligns windows of token ids and remembers them."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        self.forget()

    def forget(self) -> None:
        self.known: dict[tuple[bytes, bytes], int] = {}
        self.texts: list[str] = []
        self.groups, self.ends, self.links = array("q"), array("q", [0]), array("q")

    def _align(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> None:
        """Remember new windows that hold these tokens, one after another, and ``sizes`` bytes each."""
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        # Between two ends of either tokenizer lie the bytes that one pair of tokens shares.
        ends = np.union1d(a_ends, b_ends)
        in_a, in_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        both = np.flatnonzero((a_ends[in_a] == ends) & (b_ends[in_b] == ends))
        a_to, b_to = (in_a[both] + 1).tolist(), (in_b[both] + 1).tolist()
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        groups = [
            f"{','.join(a_text[i:i_end])}|{','.join(b_text[j:j_end])}"
            for i, i_end, j, j_end in zip([0, *a_to], a_to, [0, *b_to], b_to)
        ]
        window_ends = np.cumsum(sizes)
        last = (np.searchsorted(ends[both], window_ends) + 1).tolist()
        self.texts += [";".join(groups[i:j]) for i, j in zip([0, *last], last)]
        self.groups.frombytes(np.diff(last, prepend=0).tobytes())
        self.ends.frombytes((np.searchsorted(ends, window_ends) + 1 + len(self.links)).tobytes())
        self.links.frombytes(((a[in_a] << 32) + b[in_b]).tobytes())

    def windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows of whole texts, one after another, begin in ``a``, and their remembered numbers."""
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        a_starts, b_starts = a_ends - self.a.lengths[a], b_ends - self.b.lengths[b]
        cuts = np.intersect1d(a_starts[self.a.spaced[a]], b_starts[self.b.spaced[b]], assume_unique=True)
        a_cuts, b_cuts = np.searchsorted(a_starts, cuts), np.searchsorted(b_starts, cuts)
        a_bytes, b_bytes = [*(4 * a_cuts).tolist(), 4 * len(a)], [*(4 * b_cuts).tolist(), 4 * len(b)]
        a_ids, b_ids = a.astype(np.int32).tobytes(), b.astype(np.int32).tobytes()
        found, known, new = [], self.known, []
        for i, i_end, j, j_end in zip(a_bytes, a_bytes[1:], b_bytes, b_bytes[1:]):
            key = a_ids[i:i_end], b_ids[j:j_end]
            window = known.get(key)
            if window is None:
                new.append(len(found))
                window = known[key] = len(known)
            found.append(window)
        if new:
            is_new = np.zeros(len(found), bool)
            is_new[new] = True
            of_a = np.repeat(is_new, np.diff(a_cuts, append=len(a)))
            of_b = np.repeat(is_new, np.diff(b_cuts, append=len(b)))
            self._align(a[of_a], b[of_b], np.diff(cuts, append=a_ends[-1])[new])
        return a_cuts, np.array(found, np.int64)


ALIGNED = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    + [T.StructField("groups_sha256", T.StringType())]
    + [T.StructField(name, T.ArrayType(T.LongType())) for name in ("pairs", "times")]
)


def _chunks(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a column, some at a time."""
    chunk, size = [], 0
    for text in column:
        chunk.append(text.as_py())
        size += len(chunk[-1] or "")
        if size > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _encode(texts: list[str | None], encode_a, a: Vocabulary, encode_b, b: Vocabulary) -> list[tuple[list[int], list[int]]]:
    """Ids of both tokenizers for each text, none where a tokenizer does not give the text back."""
    encoded = []
    for text, b_ids in zip(texts, encode_b.encode([t or "" for t in texts], num_threads=1)):
        whole = b" " + (text or "").encode()
        a_ids = encode_a.encode_ordinary(" " + text) if text else []
        same = b"".join(map(a.tokens.__getitem__, a_ids)) == whole == b"".join(map(b.tokens.__getitem__, b_ids))
        encoded.append((a_ids, b_ids) if text and same else ([], []))
    return encoded


def align_texts(texts: list[str | None], tokenizers: str, aligner: Aligner | None = None) -> pa.RecordBatch:
    """Token, group and link counts, the digest of the groups, and the distinct links of each text with their occurrences."""
    encode_a, a = byte_tokenizer(os.path.join(tokenizers, BYTE_BPE))
    encode_b, b = piece_tokenizer(os.path.join(tokenizers, PIECES))
    aligner = aligner or Aligner(a, b)
    encoded = _encode(texts, encode_a, a, encode_b, b)
    n_a, n_b = (np.array([len(ids[side]) for ids in encoded], np.int64) for side in (0, 1))
    a_ids, b_ids = (np.concatenate([np.array(ids[side], np.int64) for ids in encoded]) for side in (0, 1))
    # Every text begins with a space in both tokenizers, so no window reaches over two texts.
    starts, windows = aligner.windows(a_ids, b_ids)
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(n_a)]))
    ends = np.array(aligner.ends, np.int64)
    first, size = ends[:-1][windows], np.diff(ends)[windows]
    groups_before = np.concatenate([[0], np.cumsum(np.array(aligner.groups, np.int64)[windows])])
    links_before = np.concatenate([[0], np.cumsum(size)])
    numbers, n_links = windows.tolist(), np.diff(links_before[bounds])
    digests = [
        hashlib.sha256(";".join(map(aligner.texts.__getitem__, numbers[i:j])).encode()).hexdigest() if j > i else ""
        for i, j in zip(bounds.tolist(), bounds[1:].tolist())
    ]
    link = np.array(aligner.links, np.int64)[np.arange(links_before[-1]) + np.repeat(first - links_before[:-1], size)]
    text = np.repeat(np.arange(len(texts)), n_links)
    order = np.lexsort((link, text))
    link, text = link[order], text[order]
    new = np.flatnonzero(np.diff(link, prepend=-1).astype(bool) | np.diff(text, prepend=-1).astype(bool))
    offsets = pa.array(np.searchsorted(text[new], np.arange(len(texts) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            *map(pa.array, (n_a, n_b, np.diff(groups_before[bounds]), n_links)),
            pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(link[new])),
            pa.ListArray.from_arrays(offsets, pa.array(np.diff(new, append=len(link)))),
        ],
        ALIGNED.names,
    )


def align_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """doc_id and the ``ALIGNED`` columns of every document; ``tokenizers`` is the folder of the vocabulary files.

    Without it, each Python worker takes the folder that its ``TOKENIZER_DIR`` names.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tokenizers or os.environ["TOKENIZER_DIR"]
        aligner = Aligner(byte_tokenizer(os.path.join(folder, BYTE_BPE))[1], piece_tokenizer(os.path.join(folder, PIECES))[1])
        for batch in batches:
            row = 0
            for texts in _chunks(batch.column(1)):
                found = align_texts(texts, folder, aligner)
                yield pa.RecordBatch.from_arrays([batch.column(0)[row : row + len(texts)], *found.columns], ["doc_id", *ALIGNED.names])
                row += len(texts)
                if len(aligner.links) > REMEMBERED_LINKS:
                    aligner.forget()

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *ALIGNED.fields])
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def alignment_strength(aligned: DataFrame) -> DataFrame:
    """``aligned``, its links weighed by how many documents hold the same one: n_best and count_sum.

    ``count_sum`` adds that number over all links of a document, and ``n_best`` counts
    the links for which no other partner of the first token is held by more documents.
    """
    folder = new_work_folder(aligned.sparkSession, "alignment")
    counts = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    stored = materialize(aligned.select(F.monotonically_increasing_id().alias("row"), "*"), f"{folder}/documents")
    held = stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    of_token = Window.partitionBy(F.shiftright("pair", 32))  # no more pairs than the second vocabulary has tokens
    weights = materialize(
        held.select("pair", "documents", (F.col("documents") == F.max("documents").over(of_token)).alias("best")), f"{folder}/pairs"
    )
    links = stored.select("row", "doc_id", *counts, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link"))
    times = F.col("link.times")
    return (
        links.select("*", F.col("link.pairs").alias("pair"))
        .join(broadcast_if_small(weights), "pair", "left")
        .groupBy("row", "doc_id", *counts)
        .agg(
            F.coalesce(F.sum(F.when(F.col("best"), times)), F.lit(0)).alias("n_best"),
            F.coalesce(F.sum(times * F.col("documents")), F.lit(0)).alias("count_sum"),
        )
        .select("doc_id", *counts[:4], "n_best", "count_sum", "groups_sha256")
    )
