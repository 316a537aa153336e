from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from tests.conftest import data_root
from tracetick.llm.exact_dedup import CuckooIndex, exact_duplicates, live_digests
from tracetick.llm.queries import read_table


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[hashlib.sha256(bare.encode()).digest()].append((-len(text or ""), doc is None, doc))
    return sorted(
        ((doc, min(g)[2], len(g), doc == min(g)[2], digest) for digest, g in groups.items() for _, _, doc in g), key=repr
    )


def test_groups_equal_brute_force(spark, odd_docs):
    for docs in (odd_docs, read_table(spark, f"{data_root()}/odd", "documents")):
        rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
        found = [(*tuple(r)[:4], bytes(r["digest"])) for r in exact_duplicates(docs).collect()]
        assert sorted(found, key=repr) == expected(rows)


def test_empty_table(no_docs):
    assert exact_duplicates(no_docs).count() == 0


def test_index_grows_and_forgets():
    digests = [hashlib.sha256(b"%d" % i).digest() for i in range(5000)]
    index = CuckooIndex(buckets=2)
    assert [index.insert(d) for d in digests] == list(range(5000))
    for d in digests[::2]:
        index.delete(d)
    assert [index.find(d) for d in digests] == [-1 if i % 2 == 0 else i for i in range(5000)]


def test_equal_tags_are_verified():
    # Made-up digests that agree in their tag and buckets.
    alike = [b"\1\0" + b"\2" * 8 + bytes([i]) * 22 for i in range(8)]
    index = CuckooIndex()
    index.insert(alike[0])
    assert index.find(alike[1]) == -1
    assert [index.insert(d) for d in alike[1:]] == list(range(1, 8))
    assert [index.find(d) for d in alike] == list(range(8))


def test_removed_documents_leave_the_index(spark):
    columns = "digest binary, copies long, n_chars long, doc_id long"
    index = live_digests(spark.createDataFrame([(b"a" * 32, 1, 3, 1), (b"a" * 32, 1, 3, 2), (b"b" * 32, 1, 3, 3)], columns))
    changes = spark.createDataFrame([(b"a" * 32, -1, 3, 2), (b"b" * 32, -1, 3, 3), (b"c" * 32, 1, 3, 4)], columns)
    left = {bytes(r["digest"])[:1]: r["copies"] for r in live_digests(index.union(changes)).collect()}
    assert left == {b"a": 1, b"c": 1}
