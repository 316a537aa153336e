from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tracetick.llm.token_alignment import overlapping_tokens, token_alignment

TEXTS = [
    "The cat sat on the mat.", "the cat  sat\non the mat, again and again", "Unbelievable 你好 🎉 naïveté <|endoftext|> x",
    "incomprehensibilities " * 40, "\t\tindented\r\n  text", None, "", " ", "▁ odd mark", "a" * 3000, "漢字かな交じり文" * 30, "The cat sat on the mat.",
]


def brute_force(texts):
    """Figures of each text by Python, from the libraries' own tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    groups = []
    for text in texts:
        data = f" {text or ''}".encode()
        a = [(i, bytes(byte[c] for c in left.id_to_token(i))) for i in left.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()) for i in right.encode(text or "") for p in [right.id_to_piece(i)]]
        if not text or b"".join(t for _, t in a) != data or b"".join(t for _, t in b) != data:
            groups.append([])
            continue
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups.append([tuple([i for (i, _), e in zip(side, at) if start < e <= end] for side, at in zip((a, b), ends)) for start, end in zip([0, *cuts], cuts)])
    links = [[pair for group in of for pair in product(*group)] for of in groups]
    count = Counter(pair for of in links for pair in set(of))
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    for of, pairs in zip(groups, links):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in of)
        yield (
            sum(len(a) for a, _ in of), sum(len(b) for _, b in of), len(of), len(pairs), sum(count[p] == highest[p[0]] for p in pairs),
            sum(count[p] for p in pairs), hashlib.sha256(written.encode()).hexdigest() if of else "",
        )


@pytest.mark.parametrize("pairs_per_pass", [4_000_000, 20])
def test_equals_brute_force(spark, pairs_per_pass):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, a int")
    found = {r["doc_id"]: r for r in token_alignment(docs, pairs_per_pass=pairs_per_pass).collect()}
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(found[i][c] for c in columns) for i in range(len(TEXTS))] == list(brute_force(TEXTS))
    assert sum(found[i]["n_a"] > 0 for i in found) >= 8


def test_odd_rows(odd_docs, no_docs):
    rows = token_alignment(odd_docs).collect()
    assert len(rows) == odd_docs.count() and sum(r["groups_sha256"] == "" for r in rows) >= 2
    assert token_alignment(no_docs).count() == 0


def test_overlaps_equal_brute_force():
    rng = np.random.default_rng(4)
    a, b = (np.unique(np.concatenate([[0], rng.integers(0, 300, n)])) for n in (80, 50))
    spans = [list(zip(starts, [*starts[1:], 300])) for starts in (a, b)]
    expected = {(i, j) for (i, x), (j, y) in product(*map(enumerate, spans)) if x[0] < y[1] and y[0] < x[1]}
    found = overlapping_tokens(a, b)
    assert len(found) == len(expected) and set(zip(found["a"], found["b"])) == expected
