from __future__ import annotations

import tiktoken

from tests.conftest import data_root
from tracetick.llm.byte_bpe import (
    MergeTransducer, Utf8Stream, decode_ids, default_ranks, encode_texts, parse_ranks, read_rank_file, split_pieces,
)
from tracetick.llm.queries import read_table
from tracetick.llm.token_counts import LongestMatchCounter, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ranks():
    return parse_ranks(read_rank_file(default_ranks()))


def test_ids_and_round_trip(spark, odd_docs):
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks(), special_tokens={})
    odd = ["\x1c\x85\xa0 a", " " * 999, "ab" * 999, "I'll 'tis x²½ 9٣", "<|endoftext|>", "œuvre  \n\n x"]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 100)), "doc_id long, text string"))
    docs = docs.union(read_table(spark, f"{data_root()}/odd", "documents").selectExpr("doc_id + 1000", "text"))
    text_of = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = decode_ids(encode_texts(docs)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row["text"] == text_of[row["doc_id"]]
        assert row["ids"] == known.encode_ordinary(row["text"])


def test_rare_words_make_few_arcs():
    # Made-up words that differ after their first bytes.
    known = ranks()
    one = MergeTransducer(known)
    library = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=known, special_tokens={})
    for i in range(2000):
        word = f" rareword{i * 7919:x}ation"
        assert one.encode(word.encode()) == library.encode_ordinary(word)
    assert len(one._arcs) < 20


def test_utf8_in_any_portions():
    text = "aé你🎉z"
    for size in range(1, 8):
        stream, data = Utf8Stream(), text.encode()
        parts = [stream.feed(data[i : i + size]) for i in range(0, len(data), size)]
        assert "".join([*parts, stream.feed(b"", last=True)]) == text
    stream = Utf8Stream()
    assert stream.feed("é".encode()[:1]) + stream.feed(b"", last=True) == "�"


def test_counts_equal_greedy_pieces(odd_docs):
    vocabulary = ranks()

    def pieces(word: bytes) -> int:
        n = at = 0
        while at < len(word):
            end = min(len(word), at + 130)
            while word[at:end] not in vocabulary:
                end -= 1
            at, n = end, n + 1
        return n

    text_of = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for row in token_counts(odd_docs).collect():
        counts = [pieces(w.encode()) for w in split_pieces(text_of[row["doc_id"]])]
        assert (row["n_words"], row["n_tokens"], row["longest_word"]) == (len(counts), sum(counts), max(counts, default=0))


def test_failure_links():
    counter = LongestMatchCounter([b"a", b"b", b"c", b"abc", b"bcab", b"abcabd"[:5]])
    assert counter.count(b"abcabc") == 2
    assert counter.count(b"abcab") == 1
    assert counter.count(b"bcabb") == 2
    assert counter.count(b"") == 0


def test_empty_table(no_docs):
    assert decode_ids(encode_texts(no_docs)).count() == token_counts(no_docs).count() == 0
