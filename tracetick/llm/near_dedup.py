"""Near-duplicate texts by order-sensitive MinHash and alignment.

A text is read as overlapping runs of five words, each labelled with how often
the same run came before. For every sketch, another hash picks the few runs
with the smallest values; put back in the order of the text, they form a key.
Two texts share a key when they have the same runs in the same order, which is
likely for small edits only.

Each text is first compared with the one in the middle of its largest key,
which links most of a large group at once. Texts that share a key and aren't in
one class after that are joined by prefixes: of each text, only so many of its
rarest runs as any similar text must share one of. First each is compared with
the shortest text that shares such a run, then with all that are still in other
classes. This finds every similar pair among them, however large a group is, and
pairs within a class aren't compared again. A comparison aligns the runs of both texts in order, within the band that
a similarity at the threshold can't leave. Texts linked by an alignment form classes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracetick.llm.license_scan import words_of
from tracetick.llm.texts import ROWS_AT_A_TIME, map_texts, stored
from tracetick.operators.components import connected_components

WORDS = 5
SIMILARITY = 0.8
#: Keys of each text, and the runs that make up a key. At a similarity of 0.8,
#: one key agrees with a chance of 0.41, and at least one of 16 with 0.9998.
SKETCHES, RUNS_PER_KEY = 16, 4
#: Runs of one text that are aligned at once, one bit each.
BITS_AT_A_TIME = 4096

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(5).integers(1, 2**63, (2, SKETCHES), dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def plain_runs(words: np.ndarray) -> np.ndarray:
    """Hashes of a text's runs of five words. A text of fewer words is one run."""
    n = max(1, len(words) - WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(words))):
        runs = _mixed(runs + words[i : i + n].astype(np.uint64) + np.uint64(1))
    return runs


def labelled_runs(words: np.ndarray) -> np.ndarray:
    """Hashes of a text's runs of five words, all different: each counts its earlier copies."""
    runs = plain_runs(words)
    n = len(runs)
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    if len(starts) < n:
        earlier = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
        runs[order] = _mixed(ordered + earlier.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return runs


def order_keys(runs: np.ndarray) -> np.ndarray:
    """One key per sketch, from the runs with the smallest hashes in text order."""
    kept = min(RUNS_PER_KEY, len(runs))
    keys = np.empty(SKETCHES, np.uint64)
    for k in range(SKETCHES):
        values = (runs ^ _SEEDS[0, k]) * _SEEDS[1, k]
        places = np.sort(np.argpartition(values, kept - 1)[:kept]) if kept < len(runs) else np.arange(kept)
        key = np.uint64(k)
        for run in runs[places]:
            key = _mixed(np.array([key]) + run)[0]
        keys[k] = key
    return keys


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Runs that match in the same order, divided by all runs of both texts; 0 if surely under the threshold."""
    least = SIMILARITY / (1 + SIMILARITY) * (len(a) + len(b))
    if min(len(a), len(b)) < least - 1e-9:
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = max(len(a), len(b)) - least + 1e-9
    near = np.abs(in_a - in_b) <= band
    if near.sum() < least - 1e-9:
        return 0.0
    line = in_b[near][np.argsort(in_a[near])]
    matched = len(line)
    if np.any(line[1:] < line[:-1]):
        ends: list[int] = []
        for place in line.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        matched = len(ends)
    return matched / (len(a) + len(b) - matched)


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest sequence that is in both arrays in this order, with gaps.

    The arrays may repeat values. One bit stands for each value of ``a``, so a
    step over ``b`` compares a whole portion of ``a`` at once.
    """
    total, carries, steps = 0, bytearray(len(b)), b.tolist()
    for start in range(0, len(a), BITS_AT_A_TIME):
        part = a[start : start + BITS_AT_A_TIME].tolist()
        places: dict[int, int] = {}
        for i, value in enumerate(part):
            places[value] = places.get(value, 0) | 1 << i
        size, full = len(part), (1 << len(part)) - 1
        open_places = full
        for j, value in enumerate(steps):
            here = open_places & places.get(value, 0)
            if here or carries[j]:
                added = open_places + here + carries[j]
                carries[j] = added >> size
                open_places = (added | open_places - here) & full
        total += size - open_places.bit_count()
    return total


def similar(a: np.ndarray, b: np.ndarray, runs_a: np.ndarray, runs_b: np.ndarray) -> bool:
    """Whether two texts align, given their words and labelled runs.

    If one text has a word more before a phrase that repeats, the labels of its
    runs alternate in another order. Such texts are aligned without labels.
    """
    if aligned_similarity(runs_a, runs_b) >= SIMILARITY - 1e-9:
        return True
    least = SIMILARITY / (1 + SIMILARITY) * (len(runs_a) + len(runs_b)) - 1e-9
    if min(len(runs_a), len(runs_b)) < least or len(np.intersect1d(runs_a, runs_b, assume_unique=True)) < least:
        return False
    a, b = plain_runs(a), plain_runs(b)
    return len(np.unique(a)) < len(a) and len(np.unique(b)) < len(b) and common_length(a, b) >= least


def _sketcher() -> Callable[[str], tuple]:
    def sketch(text: str) -> tuple:
        words = words_of(text.lower())
        codes = np.fromiter(map(crc32, words), np.uint32, len(words)).astype(np.uint16)
        return hashlib.md5(b" ".join(words)).digest(), codes.tobytes(), order_keys(labelled_runs(codes)).view(np.int64)

    return sketch


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs ``a, b, words_a, words_b``, those whose texts align."""
    last, b, runs_b = None, None, None
    for batch in batches:
        keep = []
        for words_a, words_b in zip(batch.column(2), batch.column(3)):
            if (words_b := words_b.as_py()) != last:
                last, b = words_b, np.frombuffer(words_b, np.uint16)
                runs_b = labelled_runs(b)
            a = np.frombuffer(words_a.as_py(), np.uint16)
            keep.append(similar(a, b, labelled_runs(a), runs_b))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Of pairs ``a, b``, those whose texts align; ``words`` has each text's id and words."""
    compared = (
        pairs.join(words.toDF("a", "words_a"), "a").join(words.toDF("b", "words_b"), "b")
        .select("a", "b", "words_a", "words_b")
    )
    return compared.mapInArrow(_linked, "a long, b long")


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of ``text_id, class_id, words``, each text's number of runs, and its different runs with their copies."""
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_A_TIME):
            part = batch.slice(i, ROWS_AT_A_TIME)
            texts = [np.unique(plain_runs(np.frombuffer(words, np.uint16)), return_counts=True) for words in part.column(2).to_pylist()]
            row = np.repeat(np.arange(len(texts)), [len(runs) for runs, _ in texts])
            sizes = np.array([copies.sum() for _, copies in texts])
            runs, copies = (np.concatenate(c) for c in zip(*texts))
            columns = [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), *map(pa.array, (sizes[row], runs.view(np.int64), copies))]
            yield pa.RecordBatch.from_arrays(columns, ["text_id", "class_id", "size", "run", "copies"])


def _first_runs(shared: DataFrame, classes: DataFrame, words: DataFrame) -> DataFrame:
    """``run, text_id, class_id, size, left`` of the runs by which a text can be similar to one of another class.

    All texts put their runs in one order, the rarest first. From the first run
    that two similar texts have in common, both must have enough runs left for
    the similarity. So only a text's first runs can lead to a similar one, and
    few others have those. Copies of a run stay in one row while they are put in
    order, the last copy first; only those among the first runs get their own.
    """
    placed = shared.select("key", "text_id").join(classes.toDF("text_id", "class_id"), "text_id", "left").select(
        "key", "text_id", F.coalesce("class_id", "text_id").alias("class_id")
    )
    divided = placed.groupBy("key").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most")).where("least < most")
    unsettled = placed.join(divided, "key").select("text_id", "class_id").distinct()
    runs = stored(
        unsettled.join(words.toDF("text_id", "words"), "text_id").select("text_id", "class_id", "words")
        .mapInArrow(_all_runs, "text_id long, class_id long, size long, run long, copies long"),
        "unsettled-runs",
    )
    # Runs within one class can't link it to another; they come before all others.
    holders = runs.groupBy("run").agg(F.count("*").alias("n"), F.min("class_id").alias("least"), F.max("class_id").alias("most"))
    common = holders.where("least < most").select("run", "n")
    # ``left`` counts a run's copies and all common runs that come after it.
    from_last = Window.partitionBy("text_id").orderBy(F.desc("n"), F.desc("run")).rowsBetween(Window.unboundedPreceding, 0)
    counted = runs.join(common, "run").withColumn("left", F.sum("copies").over(from_last)).withColumn("after", F.col("left") - F.col("copies"))
    least = F.ceil(SIMILARITY * F.col("size") - 1e-9)
    each_copy = F.explode(F.sequence(F.greatest(least, F.col("after") + 1), "left")).alias("left")
    return stored(
        counted.where(F.col("left") >= least).select("run", "after", "text_id", "class_id", "size", each_copy)
        .withColumn("run", F.xxhash64("run", F.col("left") - F.col("after"))).drop("after"),
        "first-runs",
    )


def _joined(x: DataFrame, y: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of a text in each table that share a run, differ in class and have enough runs left."""
    x, y = x.alias("x"), y.alias("y")
    enough = F.least("x.left", "y.left") >= SIMILARITY / (1 + SIMILARITY) * (F.col("x.size") + F.col("y.size")) - 1e-9
    return (
        x.join(y, (F.col("x.run") == F.col("y.run")) & (F.col("x.class_id") != F.col("y.class_id")) & enough)
        .select(F.greatest("x.text_id", "y.text_id").alias("a"), F.least("x.text_id", "y.text_id").alias("b")).distinct()
    )


def _pairs_with_shortest(first: DataFrame) -> DataFrame:
    """Each text with the shortest one that has the same first run.

    Texts with a long part in common are the more similar, the less else they
    have. So the shortest one links most of a group.
    """
    shortest = first.groupBy("run").agg(F.min(F.struct("size", "text_id", "class_id", "left")).alias("text"))
    return _joined(first, shortest.select("run", "text.*"))


def _pairs_across_classes(first: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of different classes, among them all similar texts that share a key."""
    placed = first.drop("class_id").join(classes.toDF("text_id", "class_id"), "text_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "text_id")
    )
    # One text of each pair is outside the largest class, so that class isn't joined with itself.
    largest = (
        placed.groupBy("run", "class_id").agg(F.count("*").alias("n"))
        .groupBy("run").agg(F.max(F.struct("n", "class_id"))["class_id"].alias("largest"), F.count("*").alias("classes"))
        .where("classes > 1").drop("classes")
    )
    divided = stored(placed.join(largest, "run"), "divided-runs")
    return _joined(divided, divided.where("class_id != largest"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size, kept``.

    ``class_id`` is the smallest ``doc_id`` of the class, and that document is
    kept. Texts with the same words are in one class at once; texts without
    words count as the same. A row without an id has no class (NULL) and is
    kept. Texts that share an id may come into one class through it.
    """
    columns = "same binary, words binary, keys array<long>"
    sketched = stored(map_texts(docs, columns, _sketcher, keep=["doc_id"]), "order-sketches")
    # One document stands for all with the same words.
    texts = (
        sketched.where(F.col("doc_id").isNotNull())
        .groupBy("same").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"))
    )
    firsts = sketched.select("same", F.col("doc_id").alias("text_id"), "keys").join(texts, ["text_id", "same"])
    keyed = stored(firsts.select("text_id", F.explode("keys").alias("key")), "order-keys")

    # A text that shares keys with many others stands in the middle of its
    # group, so even the outermost texts are likely to be similar to it. Each
    # text is compared with the one in the middle of its largest key.
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, "key"), "shared-keys")
    middle = shared.groupBy("text_id").agg(F.sum("n").alias("mates"))
    leaders = shared.join(middle, "text_id").groupBy("key").agg(F.max(F.struct("mates", "text_id")).alias("leader"))
    led = shared.join(leaders, "key").where("text_id != leader.text_id").groupBy("text_id").agg(
        F.max(F.struct("n", "leader"))["leader"]["text_id"].alias("leader")
    )
    pairs = led.select(F.greatest("text_id", "leader").alias("a"), F.least("text_id", "leader").alias("b")).distinct()
    words = sketched.select("doc_id", "words")
    classes = connected_components(_links(pairs, words))
    first = _first_runs(shared, classes, words)
    near = _links(_pairs_with_shortest(first), words)
    classes = connected_components(classes.toDF("a", "b").union(near))
    missed = _links(_pairs_across_classes(first, classes), words)
    classes = connected_components(classes.toDF("a", "b").union(missed))

    named = texts.join(classes.toDF("text_id", "component"), "text_id", "left").select(
        "same", "copies", F.coalesce("component", "text_id").alias("class_id")
    )
    sizes = named.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    found = sketched.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("same")).alias("same"))
    return found.join(named.join(sizes, "class_id").drop("copies"), "same", "left").select(
        "doc_id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept"),
    )
