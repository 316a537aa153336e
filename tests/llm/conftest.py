from __future__ import annotations

import pytest

#: Rows made up for the tests: NULLs, empty and long texts, ties, repeats, and
#: columns named like those the operators add.
ODD_ROWS = [
    (1, "the cat sat on the mat and looked at the old dog", "a"),
    (2, "the cat  sat on the mat and\nlooked at the old dog", "a"),
    (2, "the cat  sat on the mat and\nlooked at the old dog", "a"),
    (3, None, None),
    (4, "", "b"),
    (5, " \n\t ", "b"),
    (6, "!!! ???", None),
    (7, "word " * 30_000, "c"),
    (8, "Ünïcode 你好 🎉 don't   stop 123", "c"),
    (None, "a text without an id", None),
    (9, "one", "d"),
]
ODD_SCHEMA = "doc_id long, text string, source string"
CLASHING = ["batch", "length", "score", "digest", "class_id", "chunk", "hash", "places", "at", "removed", "next_text"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    docs = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    for name in CLASHING:
        docs = docs.withColumn(name, docs["source"])
    return docs


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
