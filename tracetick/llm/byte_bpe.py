"""Byte-level BPE encoding and decoding.

The merge ranks are compiled into a transducer that reads a piece of text byte
by byte. In a BPE vocabulary a token sequence is the encoding of its text
exactly when every two neighbours, encoded together, come out unchanged. So
each prefix has one legal last token, and a state needs to remember only the
places from which a longer token may still end ahead. Tokens leave the
transducer as soon as all those places agree on them. States and arcs are made
when a text first needs them.
"""

from __future__ import annotations

import base64
import gc
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tracetick.llm.texts import ROWS_AT_A_TIME, map_texts

#: Pieces are encoded separately: contractions, words, numbers, other signs, white space.
PIECES = r"'(?:[stmd]|re|ve|ll)| ?[{L}]+| ?[{N}]+| ?[^{W}{L}{N}]+|[{W}]+(?![^{W}])|[{W}]+"
_SPLIT = regex.compile(
    PIECES.replace("{L}", r"\p{L}").replace("{N}", r"\p{N}").replace("{W}", r"\p{White_Space}")
).findall
#: The same for texts in Latin-1, with the classes spelled out.
_SPLIT_LATIN = re.compile(
    PIECES.replace("{L}", "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff")
    .replace("{N}", "0-9\xb2\xb3\xb9\xbc-\xbe")
    .replace("{W}", "\t-\r \x85\xa0")
).findall
#: Remembered pieces, and arcs with pairs of tokens; beyond these numbers the memory starts anew.
MAX_PIECES = 200_000
MAX_ARCS = 250_000
#: Most words that come once differ from others after their first bytes. From there on, pieces
#: of up to ``SHORT`` bytes make no new arcs.
REMEMBERED_BYTES, SHORT = 7, 64


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_rank_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to ids, from lines of base64 bytes and a rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class MergeTransducer:
    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {i: t for t, i in ranks.items()}
        # A trie of the tokens: children by node and byte, the token that ends at a node.
        self._child: dict[int, int] = {}
        self._ends, self._inner = [-1], [True]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self._inner[node] = True
                after = self._child.setdefault(node << 8 | byte, len(self._ends))
                if after == len(self._ends):
                    self._ends.append(-1)
                    self._inner.append(False)
                node = after
            self._ends[node] = rank
        self._halves: dict[int, tuple[int, int]] = {}
        self._reset()

    def _reset(self) -> None:
        # A state lists the open places: the trie node reached from there, and
        # the tokens up to there, led by one that has already left (-1: none).
        start = ((0, (-1,)),)
        self._numbers, self._states, self._arcs = {start: 0}, [start], {}
        self._legal_pairs: dict[int, bool] = {}

    def encode(self, piece: bytes) -> list[int]:
        if len(self._arcs) + len(self._legal_pairs) > MAX_ARCS:
            self._reset()
        out, state, arcs, short = [], 0, self._arcs, len(piece) <= SHORT
        for at, byte in enumerate(piece):
            arc = arcs.get(state << 8 | byte)
            if arc is None:
                if short and at >= REMEMBERED_BYTES:
                    return out + self._rest(state, piece[at:])
                arc = self._arc(state, byte)
            state = arc[0]
            if arc[1]:
                out += arc[1]
        out += self._states[state][-1][1][1:]
        return out

    def _rest(self, state: int, piece: bytes) -> list[int]:
        """The tokens from a state to the end of a short piece, without making states or arcs."""
        child, ends, inner, legal_pairs = self._child, self._ends, self._inner, self._legal_pairs
        places = self._states[state]
        for byte in piece:
            after, here = [], None
            for node, path in places:
                node = child.get(node << 8 | byte)
                if node is None:
                    continue
                if here is None and (token := ends[node]) >= 0:
                    legal = legal_pairs.get(path[-1] << 32 | token)
                    if self._legal(path[-1], token) if legal is None else legal:
                        here = (*path, token)
                if inner[node]:
                    after.append((node, path))
            after.append((0, here))
            places = after
        return list(here[1:])

    def _arc(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        child, ends, inner = self._child, self._ends, self._inner
        places, here = [], None
        for node, path in self._states[state]:
            node = child.get(node << 8 | byte)
            if node is None:
                continue
            if here is None and (token := ends[node]) >= 0 and self._legal(path[-1], token):
                here = (*path, token)
            if inner[node]:
                places.append((node, path))
        agreed = len(here)
        for _, path in places:
            agreed = min(agreed, len(path))
            while path[:agreed] != here[:agreed]:
                agreed -= 1
        if agreed > 1:
            places = [(node, path[agreed - 1 :]) for node, path in places]
        places.append((0, here[agreed - 1 :]))
        after = tuple(places)
        number = self._numbers.setdefault(after, len(self._states))
        if number == len(self._states):
            self._states.append(after)
        self._arcs[state << 8 | byte] = arc = (number, here[1:agreed])
        return arc

    def _legal(self, left: int, right: int) -> bool:
        """Whether the two tokens, encoded together, stay as they are.

        Merges happen in the order of their ranks. The border falls if the
        parts that touch it can merge before either grows into a larger part.
        """
        if left < 0:
            return True
        legal = self._legal_pairs.get(left << 32 | right)
        if legal is None:
            ranks, tokens, never = self._ranks, self._tokens, len(self._ranks)
            x, x_grows, y, y_grows = left, never, right, never
            while True:
                merges = ranks.get(tokens[x] + tokens[y], never)
                legal = merges == never or merges >= x_grows or merges > y_grows
                one_x, one_y = len(tokens[x]) == 1, len(tokens[y]) == 1
                if not legal or one_x and one_y:
                    break
                # Go back in time: undo the later of the two parts' last merges.
                if one_y or not one_x and x >= y:
                    x, x_grows = self._split(x)[1], x
                else:
                    y, y_grows = self._split(y)[0], y
            self._legal_pairs[left << 32 | right] = legal
        return legal

    def _split(self, token: int) -> tuple[int, int]:
        """The two parts whose merge makes the token."""
        if token not in self._halves:
            whole, ranks = self._tokens[token], self._ranks
            parts = [whole[i : i + 1] for i in range(len(whole))]
            while len(parts) > 2:
                _, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = (ranks[parts[0]], ranks[parts[1]])
        return self._halves[token]


def split_pieces(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _SPLIT(text)
    return _SPLIT_LATIN(text)


class Remembered(dict):
    """Results of a function by piece; those not asked for again are forgotten in time."""

    def __init__(self, compute: Callable[[bytes], object]):
        self._compute, self._older = compute, {}

    def __missing__(self, piece: str):
        if len(self) > MAX_PIECES:
            self._older = self.copy()
            self.clear()
        value = self._older.get(piece)
        if value is None:
            value = self._compute(piece.encode("utf-8"))
        if len(piece) <= 40:
            self[piece] = value
        return value


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> Callable[[str], tuple[np.ndarray]]:
    encode = MergeTransducer(parse_ranks(content)).encode
    # States and arcs hold no cycles, so frequent searches for some only cost time.
    gc.freeze()
    gc.set_threshold(200_000, 50, 50)
    known = Remembered(lambda piece: np.array(encode(piece), np.int32).tobytes())
    return lambda text: (np.frombuffer(b"".join(map(known.__getitem__, split_pieces(text))), np.int32),)


def encode_texts(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id, ids`` of every whole text, without special tokens; NULL counts as empty."""
    content = read_rank_file(rank_file or default_ranks())
    return map_texts(docs, "ids array<int>", lambda: _encoder(content), keep=["doc_id"])


class Utf8Stream:
    """Turns bytes that arrive in any portions into text, holding back open characters."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes, last: bool = False) -> str:
        data = self._held + data
        end = len(data)
        for back in range(1, min(3, end) + 1):
            lead = data[-back]
            if lead >= 0xC0 and not last and back < 2 + (lead >= 0xE0) + (lead >= 0xF0):
                end -= back
            if lead < 0x80 or lead >= 0xC0:
                break
        self._held = data[end:]
        return data[:end].decode("utf-8", "replace")


IDS_AT_A_TIME = 65_536


def decode_ids(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """A table with ``ids`` and the ``text`` they stand for; NULL ids give empty text."""
    content = read_rank_file(rank_file or default_ranks())
    fields = [f for f in encoded.schema.fields if f.name != "text"]
    schema = StructType([*fields, StructField("text", StringType())])
    at = [f.name for f in fields].index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {i: t for t, i in parse_ranks(content).items()}
        types = to_arrow_schema(schema)
        for whole in batches:
            for k in range(0, whole.num_rows, ROWS_AT_A_TIME):
                batch = whole.slice(k, ROWS_AT_A_TIME)
                texts = []
                for ids in batch.column(at):
                    stream, parts = Utf8Stream(), []
                    values = ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.array([], int)
                    for i in range(0, len(values), IDS_AT_A_TIME):
                        part = b"".join(map(tokens.__getitem__, values[i : i + IDS_AT_A_TIME].tolist()))
                        parts.append(stream.feed(part))
                    texts.append("".join([*parts, stream.feed(b"", last=True)]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema=types)

    return encoded.select(*[encoded[f.name] for f in fields]).mapInArrow(run, schema)
