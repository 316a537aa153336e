"""Which tokens of two tokenizers stand for the same text, over a corpus.

Both tokenizers cut a text into tokens that cover its bytes. An as-of merge by
byte offset finds for each token's start the other side's token that covers it,
in both directions. Where a token starts together with the token that covers
its start, both sides have a border: such borders divide the tokens into groups
that hold the same text. Every pair of tokens in a group is a link.

The number of documents that link a pair is counted over the whole corpus, and
each document is then measured by the counts of its links. Counts above one
come back to the texts in parts of bounded size; each text has its tokens
stored, so it is encoded once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracetick.llm.byte_bpe import read_rank_file
from tracetick.llm.rank_tokens import rank_encoder
from tracetick.llm.texts import ROWS_AT_A_TIME, stored

#: Pairs whose counts are sent to the executors at a time: about 50 MB.
PAIRS_PER_PASS = 4_000_000
#: Tokens aligned at a time, and links held at a time, by one task.
MAX_TOKENS, MAX_LINKS = 50_000, 1_000_000
#: Pairs that a task gathers before it hands them on.
MAX_GATHERED = 2_000_000


class Vocabulary:
    """The bytes of each id, and the length of those bytes."""

    def __init__(self, tokens: dict[int, bytes]):
        self.bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.length = np.array([len(t) for t in self.bytes])
        #: How ids are packed.
        self.packed = np.uint16 if len(self.bytes) <= 1 << 16 else np.uint32


def byte_level_vocabulary(content: bytes) -> Vocabulary:
    """From a tokenizer's JSON file, where printable characters stand for bytes."""
    shown = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace() and b != 0xAD]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    ids = json.loads(content)["model"]["vocab"]
    return Vocabulary({i: bytes(map(byte_of.__getitem__, t)) for t, i in ids.items() if all(c in byte_of for c in t)})


def piece_vocabulary(model: sentencepiece.SentencePieceProcessor) -> Vocabulary:
    """From a piece model, where U+2581 stands for a space and ``<0xHH>`` for a byte."""
    pieces = ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))
    return Vocabulary({i: bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode("utf-8") for i, p in pieces})


@lru_cache(maxsize=1)
def _vocabularies(bpe_json: bytes, piece_model: bytes) -> tuple[Vocabulary, Vocabulary, sentencepiece.SentencePieceProcessor]:
    model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    return byte_level_vocabulary(bpe_json), piece_vocabulary(model), model


@lru_cache(maxsize=1)
def _encoders(bpe_json: bytes, piece_model: bytes) -> Callable[[str], tuple[list[int], list[int]]]:
    left, right, model = _vocabularies(bpe_json, piece_model)
    # The special token has an id but no merge; ordinary text never gives it.
    special = {t["id"] for t in json.loads(bpe_json).get("added_tokens", [])}
    encode = rank_encoder({t: i for i, t in enumerate(left.bytes) if t and i not in special})

    def both(text: str) -> tuple[list[int], list[int]]:
        if not text:
            return [], []
        spaced = f" {text}"
        a, b, data = encode(spaced), model.encode(text), spaced.encode("utf-8", "surrogatepass")
        same = b"".join(map(left.bytes.__getitem__, a)) == data == b"".join(map(right.bytes.__getitem__, b))
        return (a, b) if same else ([], [])

    return both


def encoded_by_both(docs: DataFrame, bpe_json: bytes, piece_model: bytes) -> DataFrame:
    """``doc_id, a, b``: the ids of a space and each text on both sides, as packed integers.

    Texts that are NULL or empty, or whose tokens on either side don't give
    their bytes back, have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _encoders(bpe_json, piece_model)
        kinds = [v.packed for v in _vocabularies(bpe_json, piece_model)[:2]]
        for whole in batches:
            for k in range(0, whole.num_rows, ROWS_AT_A_TIME):
                batch = whole.slice(k, ROWS_AT_A_TIME)
                rows = [[np.array(ids, kind).tobytes() for ids, kind in zip(both(t.as_py() or ""), kinds)] for t in batch.column(1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(side, pa.binary()) for side in zip(*rows))], ["doc_id", "a", "b"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, "doc_id long, a binary, b binary")


def overlapping_tokens(a_start: np.ndarray, b_start: np.ndarray) -> pd.DataFrame:
    """All pairs ``a, b`` of tokens that share bytes, and whether they start ``together``.

    Each side's tokens are given by their ascending starts and cover the same
    bytes. Texts may follow one another if their offsets do, too: no token
    reaches into another text.
    """
    a = pd.DataFrame({"start": a_start, "a": np.arange(len(a_start)), "a_start": a_start})
    b = pd.DataFrame({"start": b_start, "b": np.arange(len(b_start)), "b_start": b_start})
    from_a, from_b = pd.merge_asof(a, b, on="start"), pd.merge_asof(b, a, on="start")
    # Tokens that start together find each other from both sides.
    found = pd.concat([from_a, from_b[from_b["a_start"] != from_b["start"]]])
    return pd.DataFrame({"a": found["a"], "b": found["b"], "together": found["a_start"] == found["b_start"]})


class AlignedTexts:
    """The groups of tokens of some texts, one text after another."""

    def __init__(self, a_ids: list[np.ndarray], b_ids: list[np.ndarray], left: Vocabulary, right: Vocabulary):
        self.n_docs, self.n_left, self.n_right = len(a_ids), len(left.bytes), len(right.bytes)
        self.a, self.b = (np.concatenate(ids).astype(np.int64) for ids in (a_ids, b_ids))
        self.n_a, self.n_b = (np.array([len(x) for x in ids]) for ids in (a_ids, b_ids))
        a_length, b_length = left.length[self.a], right.length[self.b]
        pairs = overlapping_tokens(np.cumsum(a_length) - a_length, np.cumsum(b_length) - b_length)
        first = pairs[pairs["together"]]
        self.a_first, self.b_first = first["a"].to_numpy(), first["b"].to_numpy()
        self.a_count, self.b_count = (np.diff(f, append=len(x)) for f, x in ((self.a_first, self.a), (self.b_first, self.b)))
        self.doc = np.repeat(np.arange(self.n_docs), self.n_a)[self.a_first]
        self.n_overlaps = np.bincount(np.repeat(np.arange(self.n_docs), self.n_a)[pairs["a"].to_numpy()], minlength=self.n_docs)

    def per_doc(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value of each group by text."""
        return np.bincount(self.doc, values, self.n_docs).astype(np.int64)

    def alike(self) -> tuple[np.ndarray, np.ndarray]:
        """One group for each content, and which of them every group equals; told apart by 64-bit hashes."""
        hashes = np.zeros(len(self.doc), np.uint64)
        for side, (ids, first, count) in enumerate([(self.a, self.a_first, self.a_count), (self.b, self.b_first, self.b_count)]):
            place = np.arange(len(ids)) - np.repeat(first, count)
            x = (ids + 1 + (place << 24)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * side)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
            if len(ids):
                hashes += np.add.reduceat(x ^ (x >> np.uint64(32)), first)
        _, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        return example, which

    def links(self, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All links of the given groups, in parts: the position in ``groups``, and both ids as one number."""
        owner = np.repeat(np.arange(len(groups)), self.a_count[groups])
        ahead = np.cumsum(self.a_count[groups]) - self.a_count[groups]
        a = self.a[self.a_first[groups][owner] + np.arange(len(owner)) - ahead[owner]]
        width = self.b_count[groups][owner]
        part = np.cumsum(width) // MAX_LINKS
        for rows in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(part)) + 1):
            n = width[rows]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            b = self.b[np.repeat(self.b_first[groups][owner[rows]], n) + step]
            yield np.repeat(owner[rows], n), np.repeat(a[rows], n) * self.n_right + b

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
        group_a, group_b = (np.repeat(np.arange(len(self.doc)), n) for n in (self.a_count, self.b_count))
        parts = np.empty(len(self.a) + len(self.b), object)
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
        parts[np.arange(len(self.a)) + self.b_first[group_a]] = _written(",|", self.n_left)[self.a * 2 + last_a]
        parts[np.arange(len(self.b)) + (self.a_first + self.a_count)[group_b]] = _written(",;", self.n_right)[self.b * 2 + last_b]
        ends = np.cumsum(self.n_a + self.n_b)
        return [hashlib.sha256(b"".join(parts[i:j])[:-1]).hexdigest() if j > i else "" for i, j in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def _written(marks: str, n: int) -> np.ndarray:
    """The first ``n`` ids in decimal digits, each followed by one mark and then by the other."""
    return np.array([f"{i}{mark}".encode() for i in range(n) for mark in marks], object)


def _aligned(batches: Iterator[pa.RecordBatch], left: Vocabulary, right: Vocabulary) -> Iterator[tuple[pa.RecordBatch, AlignedTexts]]:
    """Encoded rows, some at a time, with their groups."""
    for whole in batches:
        for k in range(0, whole.num_rows, ROWS_AT_A_TIME):
            batch = whole.slice(k, ROWS_AT_A_TIME)
            a, b = ([np.frombuffer(x, v.packed) for x in batch.column(name).to_pylist()] for name, v in (("a", left), ("b", right)))
            part = np.cumsum([len(x) for x in a]) // MAX_TOKENS
            ends = [*(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for i, j in zip([0, *ends], ends):
                yield batch.slice(i, j - i), AlignedTexts(a[i:j], b[i:j], left, right)


def linked_pairs(encoded: DataFrame, bpe_json: bytes, piece_model: bytes) -> DataFrame:
    """``a, b, docs``: in how many texts two ids are linked, for all pairs that ever are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right, _ = _vocabularies(bpe_json, piece_model)
        every = len(left.bytes) * len(right.bytes)
        pairs, docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def emitted() -> pa.RecordBatch:
            columns = [pairs // len(right.bytes), pairs % len(right.bytes), docs]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "docs"])

        for _, texts in _aligned(batches, left, right):
            example, which = texts.alike()
            once = np.unique(texts.doc * len(example) + which)
            doc = once // max(len(example), 1)
            parts = [np.unique(doc[at] * every + pair) for at, pair in texts.links(example[once % max(len(example), 1)])]
            more = (parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))) % every
            joined, at = np.unique(np.concatenate([pairs, more]), return_inverse=True)
            docs = np.bincount(at, np.concatenate([docs, np.ones(len(more), int)]), len(joined)).astype(np.int64)
            pairs = joined
            if len(pairs) > MAX_GATHERED:
                yield emitted()
                pairs, docs = pairs[:0], docs[:0]
        yield emitted()

    parts = encoded.mapInArrow(run, "a long, b long, docs long")
    return parts.groupBy("a", "b").agg(F.sum("docs").alias("docs"))


def _with_counts(encoded: DataFrame, counts: pd.DataFrame, bpe_json: bytes, piece_model: bytes) -> DataFrame:
    """Add what some pairs contribute to ``n_best`` and ``count_sum``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right, _ = _vocabularies(bpe_json, piece_model)
        for rows, texts in _aligned(batches, left, right):
            example, which = texts.alike()
            best, more = np.zeros(len(example)), np.zeros(len(example))
            for at, pair in texts.links(example):
                found = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
                known = pairs[found] == pair
                at, found = at[known], found[known]
                best += np.bincount(at, is_best[found], len(example))
                more += np.bincount(at, docs[found] - 1, len(example))
            added = {"n_best": texts.per_doc(best[which]), "count_sum": texts.per_doc(more[which])}
            columns = [pa.array(rows.column(n).to_numpy() + added[n]) if n in added else rows.column(n) for n in rows.schema.names]
            yield pa.RecordBatch.from_arrays(columns, rows.schema.names)

    counts = counts.sort_values("pair")
    pairs, docs, is_best = (counts[c].to_numpy() for c in ("pair", "docs", "best"))
    return encoded.mapInArrow(run, encoded.schema)


def _measured(encoded: DataFrame, common: np.ndarray, bpe_json: bytes, piece_model: bytes) -> DataFrame:
    """Add each text's own figures; ``common`` has the left ids that are in a pair of several texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right, _ = _vocabularies(bpe_json, piece_model)
        rare = np.ones(len(left.bytes), bool)
        rare[common] = False
        for rows, texts in _aligned(batches, left, right):
            n_links = texts.per_doc(texts.a_count * texts.b_count)
            # All links of an id that no two texts link alike are its most frequent ones.
            n_rare = np.add.reduceat(rare[texts.a].astype(np.int64), texts.a_first) if len(texts.a) else texts.a_count
            figures = [
                texts.n_a, texts.n_b, texts.per_doc(np.ones(len(texts.doc))), n_links, texts.per_doc(n_rare * texts.b_count),
                n_links, texts.n_overlaps,
            ]
            columns = [*rows.columns, pa.array(texts.digests(), pa.string()), *(pa.array(f.astype(np.int64)) for f in figures)]
            yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, "groups_sha256", *FIGURES])

    schema = "doc_id long, a binary, b binary, groups_sha256 string, " + ", ".join(f"{f} long" for f in FIGURES)
    return encoded.mapInArrow(run, schema)


FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "n_overlaps"]


def token_alignment(docs: DataFrame, bpe_file: str | None = None, piece_file: str | None = None, pairs_per_pass: int = PAIRS_PER_PASS) -> DataFrame:
    """How the tokens of a byte-level BPE (a) and a piece model (b) match in each text.

    Returns ``doc_id``, the numbers of tokens, groups, links and overlapping
    pairs, and a digest of the groups. A pair's count is the number of
    documents that link it: ``count_sum`` adds it up over the links, and
    ``n_best`` counts links whose count no other pair of the same a-token
    exceeds. Texts that are NULL or empty, or that a tokenizer doesn't give
    back byte by byte, have zeros and no digest. Repeated rows count every time.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    bpe_json = read_rank_file(bpe_file or os.path.join(folder, "byte_bpe_50k.json"))
    piece_model = read_rank_file(piece_file or os.path.join(folder, "piece_bpe_32k.model"))
    n_right = len(_vocabularies(bpe_json, piece_model)[1].bytes)

    encoded = stored(encoded_by_both(docs, bpe_json, piece_model), "encoded-texts")
    highest = F.max("docs").over(Window.partitionBy("a"))
    pairs = linked_pairs(encoded, bpe_json, piece_model).withColumn("best", F.col("docs") == highest).where("docs > 1")
    pairs = stored(pairs.select("a", (F.col("a") * n_right + F.col("b")).alias("pair"), "docs", "best"), "linked-pairs")
    # At most one row for each id of the vocabulary.
    sizes = pairs.groupBy("a").count().orderBy("a").toPandas()
    part = (sizes["count"].cumsum() - 1) // pairs_per_pass
    result = _measured(encoded, sizes["a"].to_numpy(), bpe_json, piece_model)
    for _, ids in sizes["a"].groupby(part):
        counts = pairs.where(F.col("a").between(int(ids.min()), int(ids.max()))).select("pair", "docs", "best").toPandas()
        result = _with_counts(result, counts, bpe_json, piece_model)
    return result.select("doc_id", *FIGURES, "groups_sha256")
