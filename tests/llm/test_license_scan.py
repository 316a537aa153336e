from __future__ import annotations

import re

from tracetick.llm.license_scan import NOTICES, PHRASES, TemplateAutomaton, license_matches, words_of


def found(template, text):
    return TemplateAutomaton([("x", template)]).matches(words_of(text))


def test_optional_and_replaceable_regions():
    template = "copyright [c] {3} all rights reserved"
    assert found(template, "Copyright (C) 2020 Some Body. All rights reserved") == [("x", 0, 8)]
    assert found(template, "copyright all rights reserved") == [("x", 0, 4)]
    assert found(template, "copyright one two three four five all rights reserved") == []
    assert found("a [b [c]] d", "a d a b d a b c d a c d") == [("x", 0, 2), ("x", 2, 3), ("x", 5, 4)]


def test_mandatory_words_must_match_exactly():
    mit = [t for t in NOTICES if t[1].startswith("permission is hereby")]
    words = re.sub(r"[\[\]]", "", mit[0][1])
    assert TemplateAutomaton(mit).matches(words_of(words))
    assert not TemplateAutomaton(mit).matches(words_of(words.replace("free of charge", "for a charge")))


def test_phrases_equal_brute_force(odd_docs, spark):
    texts = ["CC BY cc-by CC  by, all rights reserved", "the General Public License", "éall rights reserved", "all rights"]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    text_of = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in license_matches(docs, PHRASES).collect():
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text_of[row["doc_id"]])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        brute = sorted(
            (i, label, len(p.split())) for label, p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
        )
        assert row["n_words"] == len(words)
        assert [(m["start"], m["label"], m["n_words"]) for m in row["matches"]] == brute


def test_empty_table(no_docs):
    assert license_matches(no_docs).count() == 0
