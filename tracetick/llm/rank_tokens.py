"""Token ids by merge ranks, through the tiktoken library, and counts of them."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame

from tracetick.llm.byte_bpe import MergeTransducer, default_ranks, parse_ranks, read_rank_file, split_pieces
from tracetick.llm.texts import map_texts

#: Pieces of text that are encoded separately, as the vocabulary was made.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The library gives up on white space of about a million characters; such texts go by pieces.
MAX_WHITE_SPACE = 100_000


def rank_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """A function from a text to its ids, without special tokens."""
    encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encoded(text: str) -> list[int]:
        if len(text) > MAX_WHITE_SPACE and len(text) - sum(map(len, text.split())) > MAX_WHITE_SPACE:
            by_piece = MergeTransducer(ranks).encode
            return [i for piece in split_pieces(text) for i in by_piece(piece.encode("utf-8"))]
        return encode(text)

    return encoded


@lru_cache(maxsize=1)
def _count(content: bytes) -> Callable[[str], tuple[int]]:
    encode = rank_encoder(parse_ranks(content))
    return lambda text: (len(encode(text)),)


def with_token_counts(docs: DataFrame, name: str, keep: list[str] | None = None, rank_file: str | None = None) -> DataFrame:
    """The documents (or their ``keep`` columns) with each text's number of byte-level BPE tokens; NULL has none."""
    content = read_rank_file(rank_file or default_ranks())
    return map_texts(docs, f"{name} long", lambda: _count(content), keep=keep)
