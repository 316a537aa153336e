"""Batches of texts of similar length, for training with little padding.

The lengths of all texts are counted in one histogram. Dynamic programming over
it finds the bucket boundaries that need the fewest padding tokens. Inside each
bucket, texts are numbered over the whole corpus and cut into batches that fill
a budget of tokens.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracetick.llm.rank_tokens import with_token_counts
from tracetick.llm.texts import stored

#: Texts that one task numbers together.
ROWS_PER_SHARD = 20_000


def best_boundaries(longest: np.ndarray, rows: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding.

    The histogram's bins come in order of length: each one's longest text, its
    number of texts and their total length.
    """
    n = len(longest)
    row_sum, token_sum = (np.concatenate([[0], np.cumsum(v)]).astype(float) for v in (rows, tokens))
    # cost[j]: least padding of the first j bins; choice[k][j]: where the last bucket begins.
    cost, choice = np.full(n + 1, np.inf), []
    cost[0] = 0
    for _ in range(min(buckets, n)):
        after, begins = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        after[0] = 0
        for j in range(1, n + 1):
            padding = longest[j - 1] * (row_sum[j] - row_sum[:j]) - (token_sum[j] - token_sum[:j])
            total = cost[:j] + padding
            begins[j] = total.argmin()
            after[j] = total[begins[j]]
        cost = after
        choice.append(begins)
    ends, j = [], n
    for begins in reversed(choice):
        if j:
            ends.append(int(longest[j - 1]))
            j = begins[j]
    return ends[::-1]


def length_histogram(lengths: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest, count and total of each bin of a table of ``length``, in order.

    Lengths below 512 have bins of their own; longer ones share a bin when
    their first nine binary digits agree. So there are at most 256 bins for
    each doubling of the length, however many texts there are.
    """
    shift = F.greatest(F.length(F.bin("length")) - 9, F.lit(0))
    bins = (
        lengths.select("length", shift.alias("shift"))
        .groupBy("shift", F.expr("shiftright(length, shift)").alias("top"))
        .agg(F.max("length").alias("longest"), F.count("*").alias("rows"), F.sum("length").alias("tokens"))
    )
    found = sorted((r["longest"], r["rows"], r["tokens"]) for r in bins.collect())
    return tuple(np.array(v) for v in zip(*found)) if found else (np.array([], int),) * 3


def word_count(text: str | Column = "text") -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def length_batches(
    docs: DataFrame, length: Column | None = None, buckets: int = 16, budget: int = 65_536
) -> DataFrame:
    """All documents with ``length, bucket, padded_length, batch, place``.

    ``length`` defaults to the number of words; NULL counts as 0. ``budget`` is
    in the same unit, so a budget of tokens needs lengths in tokens, as in
    ``token_batches``. A batch holds as many texts as fit into it when padded to their bucket's
    ``padded_length``, or one text if it alone is longer. Only the last batch
    of each bucket can be smaller. ``batch`` counts from 0 in each bucket and
    ``place`` in each batch. Texts of equal length share a bucket; repeated
    rows keep places of their own. An added column replaces one of its name.
    """
    length = F.coalesce(word_count() if length is None else length, F.lit(0)).cast("long")
    longest, rows, tokens = length_histogram(docs.select(length.alias("length")))
    ends = best_boundaries(longest, rows, tokens, buckets) or [0]
    shards = math.ceil(int(rows.sum()) / ROWS_PER_SHARD) or 1

    added = ["length", "bucket", "padded_length", "batch", "place"]
    kept = F.struct(*[docs[c] for c in docs.columns if c not in added] or [F.lit(0)])
    bucket = reduce(add, [(F.col("length") > end).cast("int") for end in ends[:-1]], F.lit(0))
    placed = docs.select(
        kept.alias("doc"),
        length.alias("length"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"),
    ).withColumn("bucket", bucket)
    before = Window.partitionBy("bucket").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_starts = (
        placed.groupBy("bucket", "shard").count()
        .select("bucket", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    in_shard = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("doc.doc_id")) - 1
    padded = F.element_at(F.array(*map(F.lit, ends)), F.col("bucket") + 1).cast("long")
    per_batch = F.greatest(F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return (
        placed.withColumn("in_shard", in_shard)
        .join(shard_starts, ["bucket", "shard"])
        .withColumn("padded_length", padded)
        .withColumn("number", F.col("start") + F.col("in_shard"))
        .select(
            "doc.*", "length", "bucket", "padded_length",
            F.floor(F.col("number") / per_batch).alias("batch"),
            F.pmod("number", per_batch).alias("place"),
        )
    )


def token_batches(docs: DataFrame, keep: list[str] | None = None, buckets: int = 16, budget: int = 65_536) -> DataFrame:
    """``length_batches`` of the documents (or their ``keep`` columns) by their number of byte-level BPE tokens."""
    # Lengths are read for the histogram and again for the batches, but each text is encoded once.
    counted = stored(with_token_counts(docs, "length", keep), "token-lengths")
    return length_batches(counted, counted["length"], buckets, budget)
