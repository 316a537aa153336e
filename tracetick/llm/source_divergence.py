"""How the sources of a language differ in their wording.

The terms that enough documents of a language use are kept. In their sorted
order they are built into a minimal acyclic transducer: its states share
prefixes and endings, and the numbers along a term's path add up to the term's
place in the order. All texts are then streamed through the transducer to count
the kept terms of every source, so counts travel with a number in place of a
term, and ties between terms are broken by comparing numbers.

A transducer holds at most ``TERMS_PER_PASS`` terms. A larger vocabulary is
divided, and the texts pass once through each part.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracetick.llm.texts import ROWS_AT_A_TIME, stored

MIN_DOCS, TOP_TERMS = 10, 10
#: Terms of one transducer: about 30 MB at most, for usual lengths of words.
TERMS_PER_PASS = 1_000_000
#: Terms whose counts one task compares over all sources of a language at a time.
TERMS_PER_BLOCK = 1024
#: Counts that a task gathers before it hands them on.
MAX_GATHERED = 300_000
#: Shares are whole numbers of this fraction.
UNIT = 1_000_000_000

#: Letters A-Z in lower case; other ASCII characters but letters become spaces.
_AS_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """A text's runs of letters and non-ASCII characters, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_AS_TERMS).split()


class TermTransducer:
    """Gives each of a set of byte strings its place in their sorted order."""

    def __init__(self, arcs: np.ndarray, after: np.ndarray, passed: np.ndarray, ends: np.ndarray, root: int):
        # An arc is its state and byte as one number, in ascending order; ``passed`` counts
        # the terms that come before those it leads to.
        self.arcs, self.after, self.passed, self.ends, self.root = arcs, after, passed, ends, root

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> TermTransducer:
        """From distinct terms in ascending order."""
        known: dict[tuple, int] = {}
        sizes: list[int] = []
        ends: list[bool] = []
        arcs: list[tuple[int, int, int]] = []

        def closed(is_end: bool, children: list[tuple[int, int]]) -> int:
            form = (is_end, *children)
            state = known.setdefault(form, len(sizes))
            if state == len(sizes):
                passed = int(is_end)
                for byte, child in children:
                    arcs.append((state << 8 | byte, child, passed))
                    passed += sizes[child]
                sizes.append(passed)
                ends.append(is_end)
            return state

        # The states along the last term may still get more arcs.
        last, path = b"", [[False, []]]
        for term in [*terms, b""]:
            shared = 0
            while shared < min(len(last), len(term)) and last[shared] == term[shared]:
                shared += 1
            while len(path) > shared + 1:
                state = closed(*path.pop())
                path[-1][1].append((last[len(path) - 1], state))
            path += [[False, []] for _ in term[shared:]]
            if term:
                path[-1][0] = True
            last = term
        root = closed(*path[0])
        columns = np.array(sorted(arcs), np.int64).reshape(-1, 3).T
        return cls(*(np.ascontiguousarray(c) for c in columns), np.array(ends), root)

    def start(self, prefix: bytes) -> tuple[int, int]:
        """State and count after a common prefix; state -1 if no term has it."""
        state, passed = self._walk([prefix], self.root, 0)
        return int(state[0]), int(passed[0])

    def places(self, terms: list[bytes], start: tuple[int, int] | None = None) -> np.ndarray:
        """The place of each term, -1 for strings that aren't terms; all are followed at once."""
        state, passed = self._walk(terms, *(start or (self.root, 0)))
        return np.where((state >= 0) & self.ends[state], passed, -1)

    def _walk(self, terms: list[bytes], state: int, passed: int) -> tuple[np.ndarray, np.ndarray]:
        length = np.fromiter(map(len, terms), np.int64, len(terms))
        begin = np.cumsum(length) - length
        data = np.frombuffer(b"".join(terms), np.uint8)
        states, counts = np.full(len(terms), state), np.full(len(terms), passed)
        at, going = 0, np.flatnonzero(length > 0) if state >= 0 else np.array([], int)
        while len(going):
            arc = states[going] << 8 | data[begin[going] + at]
            found = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            known = self.arcs[found] == arc if len(self.arcs) else np.zeros(len(arc), bool)
            states[going[~known]] = -1
            going, found = going[known], found[known]
            states[going] = self.after[found]
            counts[going] += self.passed[found]
            at += 1
            going = going[length[going] > at]
        return states, counts


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a language have a term, from ``lang, text``."""
    gathered: dict[str, Counter] = defaultdict(Counter)

    def emitted() -> Iterator[pa.RecordBatch]:
        for lang, counts in gathered.items():
            terms = pa.array(list(counts), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), terms, pa.array(counts.values(), pa.int64())],
                ["lang", "term", "docs"],
            )
        gathered.clear()

    for whole in batches:
        for k in range(0, whole.num_rows, ROWS_AT_A_TIME):
            batch = whole.slice(k, ROWS_AT_A_TIME)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                gathered[lang].update(set(terms_of(text.as_py())))
            if sum(map(len, gathered.values())) > MAX_GATHERED:
                yield from emitted()
    yield from emitted()


def kept_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, term, term_no``: the terms in at least ``min_docs`` documents of a language.

    ``term_no`` counts from 0 by language and term, in the order of their bytes.
    """
    kept = (
        docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, docs long")
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
        .select("lang", "term", F.concat("lang", F.lit("\0"), F.substring("term", 1, 2)).alias("head"))
    )
    kept = stored(kept, "kept-terms")
    # Terms are numbered within their first two characters, of which there are few.
    before = Window.orderBy("head").rowsBetween(Window.unboundedPreceding, -1)
    heads = kept.groupBy("head").count().select("head", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_no"))
    in_head = F.row_number().over(Window.partitionBy("head").orderBy("term")) - 1
    return kept.withColumn("n", in_head).join(heads, "head").select("lang", "term", (F.col("first_no") + F.col("n")).alias("term_no"))


def _transducer(terms: DataFrame) -> TermTransducer:
    """The transducer of at most ``TERMS_PER_PASS`` terms, built by one task."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = sorted(k for b in batches for k in b.column(0).cast(pa.binary()).to_pylist())
        made = TermTransducer.build(keys)
        parts = [a.tobytes() for a in (made.arcs, made.after, made.passed, made.ends)]
        yield pa.RecordBatch.from_arrays([*(pa.array([p], pa.binary()) for p in parts), pa.array([made.root], pa.int64())], list("abcde"))

    keys = terms.select(F.concat("lang", F.lit("\0"), "term").alias("key")).coalesce(1)
    row = keys.mapInArrow(build, "a binary, b binary, c binary, d binary, e long").first()
    return TermTransducer(*(np.frombuffer(row[i], np.int64) for i in range(3)), np.frombuffer(row[3], bool), row[4])


def _recounted(docs: DataFrame, transducer: TermTransducer, first_no: int) -> DataFrame:
    """``lang, source, term_no, n``: occurrences of a transducer's terms, in parts that still need adding up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts: dict[str, tuple[int, int]] = {}
        gathered: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def emitted() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in gathered.items():
                if lang not in starts:
                    starts[lang] = transducer.start(lang.encode("utf-8", "surrogatepass") + b"\0")
                places = transducer.places(list(counts), starts[lang])
                n = np.fromiter(counts.values(), np.int64, len(counts))[places >= 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                     pa.array(places[places >= 0] + first_no), pa.array(n)],
                    ["lang", "source", "term_no", "n"],
                )
            gathered.clear()

        for whole in batches:
            for k in range(0, whole.num_rows, ROWS_AT_A_TIME):
                batch = whole.slice(k, ROWS_AT_A_TIME)
                for lang, source, text in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2)):
                    gathered[lang, source].update(terms_of(text.as_py()))
                if sum(map(len, gathered.values())) > MAX_GATHERED:
                    yield from emitted()
        yield from emitted()

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term_no long, n long")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * counts / total)``, by long division, as the product may not fit."""
    whole, rest = np.divmod(counts, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return 1 + whole


def _compared(key: tuple, table: pa.Table) -> pa.Table:
    """Differences of all sources of a language over one block of terms.

    A row without ``term_no`` has a source's number of occurrences of all kept
    terms as ``n``, and the number of kept terms as ``n_terms``.
    """
    lang, source, term_no, n = key[0].as_py(), *(table.column(c) for c in ("source", "term_no", "n"))
    is_total = np.asarray(term_no.is_null())
    names = source.to_pylist()
    totals = {names[i]: i for i in np.flatnonzero(is_total)}
    sources = sorted(totals)
    row_of = {s: i for i, s in enumerate(sources)}
    n, n_terms = n.to_numpy(), table.column("n_terms").to_numpy()[list(totals.values())[0]]
    total = np.array([n[totals[s]] for s in sources])
    terms, column = np.unique(term_no.drop_null().to_numpy(), return_inverse=True)
    counts = np.zeros((len(sources), len(terms)), np.int64)
    rows = np.fromiter((row_of[names[i]] for i in np.flatnonzero(~is_total)), np.int64, len(column))
    counts[rows, column] = n[~is_total]

    p = shares(counts + 2, np.maximum(total + 2 * int(n_terms), 1)[:, None])
    q = shares(counts.sum(0) + 2, np.maximum(total.sum() + 2 * int(n_terms), 1))
    found: list[tuple] = []
    for i, name in enumerate(sources):
        values = ((p[i] - p) ** 2 // (p[i] + p)).sum(1)
        found += [(lang, name, other, None, int(v)) for other, v in zip(sources, values) if other != name]
        typical = np.flatnonzero((counts[i] > 0) & (p[i] > q))
        value = (p[i] - q)[typical] ** 2 // (p[i] + q)[typical]
        best = np.lexsort((typical, -value))[:TOP_TERMS]
        found += [(lang, name, None, int(terms[typical[b]]), int(value[b])) for b in best]
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    columns = zip(*found) if found else [[]] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "source", "other", "term_no", "value"])


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, terms_per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far a source's wording is from others.

    Part ``pair`` compares a source with each other source of its language,
    part ``term`` lists the ten terms that set it off most from the whole
    language. A term's share is ``1 + floor(UNIT * (n + 2) / (N + 2 * V))``, for
    ``n`` of ``N`` occurrences of ``V`` kept terms, and two shares differ by
    ``floor((p - q)^2 / (p + q))``. Ranks count from 1 by value, ties by the
    item's bytes.

    NULL texts, languages and sources count as empty strings. Sources without
    kept terms are compared all the same; repeated rows count every time.
    """
    docs = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stored(kept_terms(docs, min_docs), "term-numbers")
    passes = range(0, terms.count(), terms_per_pass)
    parts = [
        _recounted(docs, _transducer(terms.where(F.col("term_no").between(first, first + terms_per_pass - 1))), first)
        for first in passes
    ]
    columns = ["lang", "source", "term_no"]
    if parts:
        counts = reduce(DataFrame.union, parts).groupBy(columns).agg(F.sum("n").alias("n"))
    else:
        counts = terms.selectExpr("lang", "lang as source", "term_no", "0L as n")
    counts = stored(counts, "term-counts")

    block = F.floor(F.col("term_no") / TERMS_PER_BLOCK)
    blocks = terms.groupBy("lang", block.alias("block")).count()
    sizes = blocks.groupBy("lang").agg(F.collect_list("block").alias("blocks"), F.sum("count").alias("n_terms"))
    totals = (
        docs.groupBy("lang", "source").agg(F.lit(0).cast("long").alias("n"))
        .union(counts.groupBy("lang", "source").agg(F.sum("n"))).groupBy("lang", "source").agg(F.sum("n").alias("n"))
        .join(sizes, "lang", "left")
        .select(
            "lang", "source", F.lit(None).cast("long").alias("term_no"), "n", F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
            F.explode(F.coalesce("blocks", F.array(F.lit(-1).cast("long")))).alias("block"),
        )
    )
    found = (
        counts.select(*columns, "n", F.lit(None).cast("long").alias("n_terms"), block.alias("block")).union(totals)
        .groupBy("lang", "block").applyInArrow(_compared, "lang string, source string, other string, term_no long, value long")
    )
    found = stored(found, "source-differences")

    def rank(tie: str) -> Column:
        return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie))

    pairs = found.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    typical = found.where("term_no is not null").withColumn("rank", rank("term_no")).where(F.col("rank") <= TOP_TERMS)
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank("item").alias("rank")).union(
        typical.join(terms.select("term_no", "term"), "term_no")
        .select("lang", "source", F.lit("term"), "term", "value", "rank")
    )
