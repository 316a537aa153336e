"""Exact duplicates through an index of live text digests, held in cuckoo filters.

Texts are compared without ASCII white space. Each text becomes a SHA-256
digest; digests are dealt over partitions, and each partition indexes its own
in a cuckoo filter. The filter holds a 16-bit tag per digest, so a hit is only
a hint: it is verified against the whole digest stored in that bucket. When an
insertion finds no free slot, the filter doubles and is refilled from the
stored digests. Deleting a digest frees its slot.

Every input task first folds its own copies, so a text that makes up a third
of the corpus reaches the shuffle as one row per task.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracetick.llm.texts import stored

SLOTS = 4
MAX_MOVES = 200


class CuckooIndex:
    """Numbers the distinct digests it holds; supports insertion and deletion."""

    def __init__(self, buckets: int = 256):
        self.digests: list[bytes | None] = []
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._tags = array("H", bytes(2 * SLOTS * buckets))
        self._entries = array("q", bytes(8 * SLOTS * buckets))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """The tag (never 0, which marks a free slot) and both buckets of a digest."""
        tag = int.from_bytes(digest[:2], "little") or 1
        bucket = int.from_bytes(digest[2:10], "little") & self._mask
        return tag, bucket, self._other(bucket, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 & self._mask)

    def _slot(self, digest: bytes) -> int:
        tag, *buckets = self._places(digest)
        for bucket in buckets:
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self._tags[slot] == tag and self.digests[self._entries[slot]] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> int:
        """The number of a live digest, or -1."""
        slot = self._slot(digest)
        return -1 if slot < 0 else self._entries[slot]

    def insert(self, digest: bytes) -> int:
        """Add a digest that is not in the index; returns its number."""
        self.digests.append(digest)
        if not self._place(digest, len(self.digests) - 1):
            self._grow()
        return len(self.digests) - 1

    def delete(self, digest: bytes) -> None:
        slot = self._slot(digest)
        if slot >= 0:
            self.digests[self._entries[slot]] = None
            self._tags[slot] = 0

    def _place(self, digest: bytes, entry: int) -> bool:
        tag, bucket, other = self._places(digest)
        for move in range(MAX_MOVES):
            for b in (bucket, other):
                for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                    if not self._tags[slot]:
                        self._tags[slot], self._entries[slot] = tag, entry
                        return True
            slot = other * SLOTS + move % SLOTS
            self._tags[slot], tag = tag, self._tags[slot]
            self._entries[slot], entry = entry, self._entries[slot]
            bucket, other = other, self._other(other, tag)
        return False

    def _grow(self) -> None:
        buckets, full = self._mask + 1, True
        while full:
            buckets *= 2
            self._clear(buckets)
            full = not all(self._place(d, i) for i, d in enumerate(self.digests) if d is not None)


COUNTED = "digest binary, copies long, n_chars long, doc_id long"


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per live digest: its copies, and the longest text's length and smallest id."""
    index, copies, best = CuckooIndex(), [], []
    names = ["digest", "copies", "n_chars", "doc_id"]
    for batch in batches:
        for digest, count, chars, doc in zip(*(c.to_pylist() for c in batch.columns)):
            rank = (-chars, doc is None, doc)
            at = index.find(digest)
            if at < 0:
                index.insert(digest)
                copies.append(count)
                best.append(rank)
                continue
            copies[at] += count
            if rank[:2] < best[at][:2] or rank[:2] == best[at][:2] and not rank[1] and rank[2] < best[at][2]:
                best[at] = rank
            if copies[at] <= 0:
                index.delete(digest)
    live = [i for i, d in enumerate(index.digests) if d is not None and copies[i] > 0]
    for k in range(0, len(live), 10_000):
        part = live[k : k + 10_000]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([index.digests[i] for i in part], pa.binary()),
                pa.array([copies[i] for i in part], pa.int64()),
                pa.array([-best[i][0] for i in part], pa.int64()),
                pa.array([best[i][2] for i in part], pa.int64()),
            ],
            names,
        )


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, digest`` of each text without ASCII white space; NULL counts as empty."""
    text = F.coalesce("text", F.lit(""))
    bare = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    return docs.select("doc_id", F.char_length(text).cast("long").alias("n_chars"), F.unhex(F.sha2(bare, 256)).alias("digest"))


def live_digests(counted: DataFrame) -> DataFrame:
    """The index of a table of ``digest, copies, n_chars, doc_id`` rows, one row per live digest.

    ``copies`` is negative for removed documents. Additions are applied before
    removals; a digest whose copies are all removed leaves the index. Apply
    changes by passing an earlier index together with the changed rows;
    ``n_chars`` and ``doc_id`` name the best document ever added.
    """
    counted = counted.select("digest", "copies", "n_chars", "doc_id")
    return counted.repartition("digest").sortWithinPartitions(F.desc("copies")).mapInArrow(_fold, COUNTED)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``.

    Of equal texts the longest original stays, then the smallest ``doc_id``
    (NULL last). Repeated rows of one document are copies like any other; all
    rows of the staying ``doc_id`` are marked kept. An empty table gives none.
    """
    digests = stored(text_digests(docs), "text-digests")
    ones = digests.select("digest", F.lit(1).cast("long").alias("copies"), "n_chars", F.col("doc_id").cast("long"))
    groups = live_digests(ones.mapInArrow(_fold, COUNTED)).select(
        "digest", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size")
    )
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
