"""Fingerprints from the words that follow common words.

Common words such as "the" are anchors spread over natural text but rare in
menus and lists. Each anchor opens a chain of the next content words; the set
of a text's chains characterises it. A fingerprint holds the whole set, hashed,
so any change of the set shows and two sets are compared exactly. Similar sets
are found by their sizes and rarest chains, without comparing all of them.

Everything is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from had has have he her his in is it its not of on or she that the their they "
    "this to was were which with you "
    "als auch auf aus bei das dem den der des die ein eine einen er es für im ist mit nicht sich sie sind und von wird zu "
    "au aux ce dans de du elle en est et il la le les leur mais ne ou par pas pour que qui se son sur un une "
    "al como con del el la las lo los más mi no para por pero su sus una y"
).split()
#: Documents that follow one another within one task, and the most such runs.
ROWS_PER_RUN, MAX_RUNS = 256, 65_536
#: Parts with about equally many documents, whatever their ids.
PARTS = 64

_WORD = r"0-9a-z\x{80}-\x{10FFFF}"
_ANCHOR = f"(?<![^ ])(?:{'|'.join(sorted(set(ANCHORS)))}) "


def with_chains(table: DataFrame, text: str, name: str) -> DataFrame:
    """Add the distinct hashed chains of a text column, in order of their hash.

    A chain is the two content words after an anchor. A text without anchors
    takes each of its words as one, and a text without words has one chain,
    the text itself. NULL counts as empty.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"[^{_WORD}]+", " "))
    # Each anchor becomes a mark on the word after it; "_" is never part of a word.
    marked = F.regexp_replace(words, _ANCHOR, "_")
    everywhere = F.concat(F.lit("_"), F.replace(name, F.lit(" "), F.lit(" _")))
    content = F.split(name, " ")
    after = F.concat(F.slice(content, 2, F.size(content)), F.array(F.lit("")))
    bare = lambda word: F.replace(word, F.lit("_"), F.lit(""))
    chains = F.transform(
        F.filter(F.arrays_zip(content.alias("word"), after.alias("next")), lambda p: F.startswith(p["word"], F.lit("_"))),
        lambda p: F.xxhash64(bare(p["word"]), bare(p["next"])),
    )
    return (
        table.withColumn(name, marked)
        .withColumn(name, F.when(F.contains(name, F.lit("_")), F.col(name)).otherwise(everywhere))
        .withColumn(name, F.when(F.col(name) == "_", F.array(F.xxhash64(F.coalesce(text, F.lit(""))))).otherwise(chains))
        .withColumn(name, F.array_sort(F.array_distinct(name)))
    )


def fingerprint(chains: str) -> Column:
    """A set of chains as text: its size and all hashes; equal sets have equal fingerprints."""
    hashes = F.transform(chains, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0"))
    return F.concat_ws(":", F.size(chains).cast("string"), F.array_join(hashes, ""))


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two sets of chains."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def similar_pairs(prints: DataFrame, chains: str = "own", least: float = 0.8) -> DataFrame:
    """All pairs of different chain sets that are at least ``least`` alike: ``a``, ``b``, ``near``.

    A set goes by the smallest ``doc_id`` of the documents that have it, so
    copies make no pairs; ``a`` has at most as many chains as ``b``. Two sets
    so alike differ little in size and share one of their rarest chains.
    Each set therefore meets only those of its own and the next larger size
    class that share such a chain, and pairs whose remaining chains can't
    suffice are left out before any sets are compared. The result is exact,
    and as large as the number of pairs that are alike. The sets are read
    several times: store costly ones first.
    """
    sets = (
        prints.groupBy(F.col(chains).alias("chains")).agg(F.min("doc_id").alias("id"))
        .select("id", "chains", F.size("chains").alias("n"), F.md5(F.array_join("chains", " ")).alias("key"))
    )
    single = sets.select("key", "n", F.explode("chains").alias("chain"))
    # Every set's chains from the rarest on; a chain of one set alone takes its place but finds nothing.
    seen = single.groupBy("chain").agg(F.count(F.lit(1)).alias("seen"))
    by_rarity = F.array_sort(F.collect_list(F.struct("seen", "chain")))
    first = (F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1).cast("int")
    rare = (
        single.join(seen, "chain").groupBy("key", "n").agg(by_rarity.alias("chains"))
        .select("key", "n", F.posexplode(F.slice("chains", F.lit(1), first)).alias("at", "c"))
        .where("c.seen > 1")
        .select("key", "n", "at", F.col("c.chain").alias("chain"), F.floor(F.log("n") / -math.log(least) + 1e-9).alias("size_class"))
    )
    smaller = rare.select(
        "chain", F.explode(F.array("size_class", F.col("size_class") + 1)).alias("size_class"),
        *[F.col(c).alias(f"{c}_a") for c in ("key", "n", "at")],
    )
    in_order = (F.col("n_a") < F.col("n")) | ((F.col("n_a") == F.col("n")) & (F.col("key_a") < F.col("key")))
    can_share = F.least(F.col("n_a") - F.col("at_a"), F.col("n") - F.col("at"))
    needed = (F.col("n_a") + F.col("n")) * (least / (1 + least)) - 1e-9
    met = (
        smaller.join(rare, ["chain", "size_class"])
        .where(in_order & (F.col("n_a") >= F.col("n") * least - 1e-9))
        # The first shared chain bounds what can follow.
        .groupBy("key_a", "key").agg(F.max(can_share).alias("most"), F.first(needed).alias("needed"))
        .where("most >= needed").select("key_a", "key")
    )
    a = sets.select(F.col("key").alias("key_a"), F.col("id").alias("a"), F.col("chains").alias("chains_a"))
    b = sets.select("key", F.col("id").alias("b"), F.col("chains").alias("chains_b"))
    return (
        met.join(a, "key_a").join(b, "key")
        .select("a", "b", likeness("chains_a", "chains_b").alias("near")).where(F.col("near") >= least)
    )


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document that follows by ``doc_id``; the first follows the last.

    The ids are cut at their approximate quantiles, and each part into runs of
    equal width, so that ids close together don't share one run. Each run also
    gets the first document of the run after it. Rows of equal id follow one
    another by their text; a row without an id comes before all others.
    """
    shares = [i / PARTS for i in range(PARTS + 1)]
    borders, rows = docs.agg(F.percentile_approx("doc_id", shares, 100 * PARTS), F.count("doc_id")).first()
    lows = sorted({int(b) for b in borders or [0]})
    runs = min(MAX_RUNS, rows // ROWS_PER_RUN) // len(lows) + 1
    # Ids beyond the last border belong to the last run, those before the first to the first.
    widths = [(high - low) // runs + 1 for low, high in zip(lows, lows[1:])] + [1]
    numbers = lambda values: F.array(*[F.lit(v).cast("decimal(20,0)") for v in values])
    doc_id = F.col("doc_id").cast("decimal(20,0)")
    part = F.greatest(F.size(F.filter(numbers(lows), lambda low: low <= doc_id)), F.lit(1))
    within_part = F.floor((doc_id - F.element_at(numbers(lows), part)) / F.element_at(numbers(widths), part))
    run = (part - 1) * runs + F.greatest(F.lit(0), F.least(F.lit(runs - 1), within_part)).cast("long")
    run = F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(run).cast("long")
    in_order = Window.orderBy("run")
    heads = (
        docs.where(F.col("doc_id").isNotNull()).groupBy(run.alias("run")).agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", F.coalesce(F.lag("run").over(in_order), F.max("run").over(Window.partitionBy())).alias("guest_of"))
    )
    places = F.array(
        F.struct(run.alias("run"), F.lit(False).alias("guest")),
        F.struct(F.col("guest_of").alias("run"), F.lit(True).alias("guest")),
    )
    within = Window.partitionBy("at.run").orderBy("at.guest", "doc_id", "text")
    # At most MAX_RUNS + PARTS rows of two numbers, so a broadcast is safe.
    return (
        docs.join(F.broadcast(heads), "doc_id", "left")
        .withColumn("at", F.explode(places)).where(F.col("at.run").isNotNull())
        .withColumns({f"next_{c}": F.lead(c).over(within) for c in columns})
        .where(~F.col("at.guest")).drop("at", "guest_of")
    )
