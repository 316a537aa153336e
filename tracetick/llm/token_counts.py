"""Greedy word-piece counts by one pass of a longest-match automaton.

The vocabulary becomes a trie. Where a text leaves the trie, a failure link
leads to the node of what remains after the longest pieces are taken off, and
the link carries how many pieces that were. A word's count is therefore the
sum over the links taken, in time linear in its length, and no piece is ever
built.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache

from pyspark.sql import DataFrame

from tracetick.llm.byte_bpe import Remembered, default_ranks, parse_ranks, read_rank_file, split_pieces
from tracetick.llm.texts import map_texts

COUNTS = "n_words long, n_tokens long, longest_word long"


class LongestMatchCounter:
    """Counts pieces over a vocabulary that holds every single byte it will meet."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self._next: dict[int, int] = {}
        is_piece, nodes = [False], [(0, 0)]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self._next:
                    self._next[key] = len(nodes)
                    nodes.append((node, byte))
                    is_piece.append(False)
                node = self._next[key]
            is_piece[node] = node > 0
        children: list[list[int]] = [[] for _ in nodes]
        for node, (parent, _) in enumerate(nodes[1:], 1):
            children[parent].append(node)
        self._fail, self._popped = [-1] * len(nodes), [0] * len(nodes)
        level = children[0]
        while level:
            for node in level:
                if is_piece[node]:
                    self._fail[node], self._popped[node] = 0, 1
                    continue
                parent, byte = nodes[node]
                rest, popped = self._fail[parent], self._popped[parent]
                while rest >= 0 and rest << 8 | byte not in self._next:
                    popped += self._popped[rest]
                    rest = self._fail[rest]
                if rest >= 0:
                    self._fail[node], self._popped[node] = self._next[rest << 8 | byte], popped
            level = [c for node in level for c in children[node]]

    def count(self, word: bytes) -> int:
        node = total = 0
        following, fail, popped = self._next, self._fail, self._popped
        for byte in word:
            while (after := following.get(node << 8 | byte)) is None:
                if fail[node] < 0:
                    raise ValueError(f"no piece begins with byte {byte}")
                total += popped[node]
                node = fail[node]
            node = after
        while node:
            total += popped[node]
            node = fail[node]
        return total


@lru_cache(maxsize=1)
def _counter(content: bytes) -> Callable[[str], tuple]:
    known = Remembered(LongestMatchCounter(parse_ranks(content)).count)

    def count(text: str) -> tuple:
        counts = list(map(known.__getitem__, split_pieces(text)))
        return len(counts), sum(counts), max(counts, default=0)

    return count


def token_counts(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id, n_words, n_tokens, longest_word`` of every whole text.

    Words keep their leading space, as in the vocabulary; ``longest_word`` is
    the largest number of pieces in one word. NULL and empty texts count 0.
    """
    content = read_rank_file(rank_file or default_ranks())
    return map_texts(docs, COUNTS, lambda: _counter(content), keep=["doc_id"])
