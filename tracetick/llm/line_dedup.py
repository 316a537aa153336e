"""Passages that recur across a corpus, removed by content-defined chunks.

A text is read as lines of one word each, so passages inside a paragraph count
like whole paragraphs. Where a rolling hash over the lines takes one of a few
values, a chunk of 20 lines begins. That depends on the lines alone, so two
texts that share a passage have chunks in common, whatever stands around it.
Chunks of several documents are compared word by word with the first of these
documents, and on to both sides as far as they agree. What an earlier document
has is removed.

Everything is a DataFrame expression. Texts are shuffled only if a map of bits,
which has the same size for any corpus, says that their document may take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracetick.llm.texts import stored

#: Words of a chunk, and the share of words that begin one. Of passages of 51
#: words, one in 120 has none; of 70 words, one in 2,000.
CHUNK, BEGINNINGS = 20, 7
#: Words compared on both sides of repeated chunks.
AROUND = 40
#: Stands between words that travel as one string; a control character that separates units.
SEAM = "\x1f"
#: Bits that mark documents; a map of all of them takes 16 MB.
MARKS = 2**27

#: Scripts without spaces, in which each character is a line.
_UNSPACED = "[぀-ヿ㐀-鿿]"


def lines_of(text: Column) -> Column:
    """The words of a text with the space or line break after them; joined, they give the text."""
    # Marking the ends and splitting at the marks takes a third of the time of a regular expression.
    marked = F.when(F.rlike(text, F.lit(_UNSPACED)), F.regexp_replace(text, f"({_UNSPACED})", f"$1{SEAM}")).otherwise(text)
    for end in (" ", "\n"):
        marked = F.replace(marked, F.lit(end), F.lit(end + SEAM))
    by_pattern = F.split(text, f"(?<=[ \n]|{_UNSPACED})", -1)
    return F.when(F.contains(text, F.lit(SEAM)), by_pattern).otherwise(F.split(marked, SEAM, -1))


def _given(value: Column, use) -> Column:
    """``use(value)``, with the value computed once for all its uses."""
    return F.transform(F.array(value), use)[0]


def chunks(text: Column) -> Column:
    """The chunks of a text: ``place`` of the first line, from 0, and ``hash`` of all lines."""

    def begins(lines: Column, at: Column) -> Column:
        return F.pmod(F.xxhash64(F.get(lines, at), F.get(lines, at + 1)), F.lit(BEGINNINGS)) == 0

    def found(lines: Column) -> Column:
        places = F.when(F.size(lines) >= CHUNK, F.sequence(F.lit(0), F.size(lines) - CHUNK)).otherwise(F.array().cast("array<int>"))
        return F.transform(
            F.filter(places, lambda at: begins(lines, at)),
            lambda at: F.struct(at.alias("place"), F.xxhash64(F.slice(lines, at + 1, CHUNK)).alias("hash")),
        )

    return _given(lines_of(text), found)


def _mark(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(MARKS)) + 1


def _split_by_marks(table: DataFrame, key: str, chosen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table's rows that may have a ``key`` of ``chosen``, and those that surely don't."""
    marks = chosen.select(_mark(key).alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits")
    )
    marks = stored(marks, "document-marks")
    bit = F.bitmap_bit_position(_mark(key))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))
    # At most MARKS bits, however many documents there are, so a broadcast is safe.
    marked = table.join(F.broadcast(marks), F.bitmap_bucket_number(_mark(key)) == F.col("bucket"), "left")
    return tuple(marked.where(side).select(table.columns) for side in (is_set, ~is_set))


def _agreement(own: Column, theirs: Column) -> Column:
    """How many words agree from the beginning of both arrays on."""
    bare = lambda word: F.rtrim(word, F.lit(" \n"))
    # The shorter array is filled up with NULLs, which differ from any word.
    same = F.zip_with(own, theirs, lambda a, b: bare(a).eqNullSafe(bare(b)))
    return (F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False)) - 1).cast("int")


def _before(lines: Column, place: Column) -> Column:
    """Words before a place, nearest first."""
    n = F.least(place, F.lit(AROUND))
    return F.reverse(F.slice(lines, place - n + 1, n))


def _runs(repeated: DataFrame) -> DataFrame:
    """Repeated chunks that overlap or touch, in the same order in both documents, as one: ``start`` and ``n`` words."""
    first = repeated.where("id = first").groupBy("hash").agg(F.min(F.struct("version", "place")).alias("at"))
    later = repeated.where("id > first").join(first, "hash").select(
        "id", "version", "place", F.col("first").alias("from_id"), F.col("at.version").alias("from_version"), (F.col("at.place") - F.col("place")).alias("shift")
    )
    pair = ["id", "version", "from_id", "from_version", "shift"]
    in_order = Window.partitionBy(pair).orderBy("place")
    begins = F.coalesce(F.col("place") - F.lag("place").over(in_order) > CHUNK, F.lit(True)).cast("int")
    return (
        later.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order))
        .groupBy(*pair, "run").agg(F.min("place").alias("start"), (F.max("place") - F.min("place") + CHUNK).alias("n"))
        .select("id", "version", "start", "from_id", "from_version", (F.col("start") + F.col("shift")).alias("from_start"), "n")
    )


def _without(lines: Column, passages: Column) -> Column:
    """The lines outside the passages, which are sorted by ``start``."""
    none = F.array().cast("array<struct<start:int,end:int>>")
    gap = lambda start, end: F.array(F.struct(start.alias("start"), end.alias("end")))
    kept = F.aggregate(
        F.concat(passages, gap(F.size(lines), F.size(lines))),
        F.struct(F.lit(0).alias("end"), none.alias("kept")),
        lambda done, p: F.struct(
            F.greatest(done["end"], p["end"]).alias("end"),
            F.when(p["start"] > done["end"], F.concat(done["kept"], gap(done["end"], p["start"]))).otherwise(done["kept"]).alias("kept"),
        ),
        lambda done: done["kept"],
    )
    return F.flatten(F.transform(kept, lambda g: F.slice(lines, g["start"] + 1, g["end"] - g["start"])))


def without_repeats(docs: DataFrame) -> DataFrame:
    """All documents with ``text`` freed of repeated passages, and ``removed``, the number of words that took.

    A passage is removed if an earlier document (by ``doc_id``, NULL first) has
    the same words, at least 20, and a chunk begins in it; with 51 words nearly
    every passage has one. Repetition inside one document stays. A text that
    loses passages also loses line breaks at its ends. A text that recurs as a
    whole becomes empty if it is long enough; its row stays. NULL texts stay
    NULL. Rows that share an id count as one document.
    """
    id_ = F.coalesce(docs["doc_id"].cast("long"), F.lit(-(2**63)))
    others = [docs[c] for c in docs.columns if c not in ("text", "removed")]
    texts = docs.select(id_.alias("id"), F.hash(docs["text"]).alias("version"), F.struct(*others).alias("doc"), docs["text"].alias("text"))
    found = stored(texts.select("id", "version", F.inline(chunks(F.col("text")))), "chunks")
    repeated = found.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    runs = stored(_runs(stored(found.join(repeated, "hash"), "repeated-chunks")), "repeated-runs")

    # What the first document has there, and a few words on both sides.
    source = ["from_id", "from_version"]
    wanted = runs.select(*source, "from_start", "n").distinct().groupBy(source).agg(F.collect_set(F.struct("from_start", "n")).alias("places"))
    givers, _ = _split_by_marks(texts.select("id", "version", "text"), "id", wanted.withColumnRenamed("from_id", "id"))

    def taken(lines: Column) -> Column:
        return F.transform("places", lambda p: F.struct(
            p["from_start"].alias("from_start"), p["n"].alias("n"),
            F.array_join(_before(lines, p["from_start"]), SEAM).alias("before"),
            F.array_join(F.slice(lines, p["from_start"] + 1, p["n"] + AROUND), SEAM).alias("after"),
        ))

    known = givers.toDF(*source, "text").dropDuplicates(source).join(wanted, source).select(*source, F.inline(_given(lines_of(F.col("text")), taken)))
    repeats = (
        runs.join(known, [*source, "from_start", "n"]).groupBy("id", "version")
        .agg(F.collect_list(F.struct("start", "n", "before", "after")).alias("repeats"))
    )
    takers, untouched = _split_by_marks(texts, "id", runs)

    def edited(lines: Column) -> Column:
        compared = F.transform("repeats", lambda run: F.struct(
            run["start"].alias("start"),
            _agreement(_before(lines, run["start"]), F.split(run["before"], SEAM, -1)).alias("before"),
            _agreement(F.slice(lines, run["start"] + 1, run["n"] + AROUND), F.split(run["after"], SEAM, -1)).alias("after"),
        ))
        spans = F.transform(
            F.filter(compared, lambda c: c["after"] >= CHUNK),
            lambda c: F.struct((c["start"] - c["before"]).alias("start"), (c["start"] + c["after"]).alias("end")),
        )
        return _given(_without(lines, F.array_sort(spans)), lambda left: F.struct(
            F.trim(F.array_join(left, ""), F.lit("\n")).alias("text"), (F.size(lines) - F.size(left)).alias("removed")
        ))

    # Exploding an array of one element keeps Spark from editing again for each use of the result.
    changed = (
        takers.join(repeats, ["id", "version"], "left")
        .select("doc", "text", F.explode(F.array(F.when(F.col("repeats").isNotNull(), _given(lines_of(F.col("text")), edited)))).alias("edited"))
        .select(
            "doc.*", F.when(F.col("edited.removed") > 0, F.col("edited.text")).otherwise(F.col("text")).alias("text"),
            F.coalesce("edited.removed", F.lit(0)).alias("removed"),
        )
    )
    return changed.union(untouched.select("doc.*", "text", F.lit(0)))
