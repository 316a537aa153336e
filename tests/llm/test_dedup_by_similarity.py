from __future__ import annotations

import random

import numpy as np

from tracetick.llm import fingerprints, near_dedup
from tracetick.llm.line_dedup import lines_of, without_repeats
from tracetick.llm.near_dedup import aligned_similarity, common_length, labelled_runs, near_duplicates

LINES = [f"line number {i} of a passage that was made up for this test {i * 7}" for i in range(40)]


def test_lines_join_to_the_text(spark, odd_docs):
    texts = odd_docs.where("text is not null").select("text").union(spark.createDataFrame([(" 漢字 かな\nand  words\n",), ("a \x1f b\n漢字",)], "text string"))
    for row in texts.select("text", lines_of(texts["text"]).alias("lines")).collect():
        assert "".join(row["lines"]) == row["text"]


def test_phrases_of_several_documents_make_no_passage(spark):
    # Twelve made-up phrases; eleven texts have two neighbouring ones each, the last has all.
    phrases = [" ".join(f"phrase{i}word{j}" for j in range(9)) for i in range(12)]
    rows = [(i, f"{phrases[i]} {phrases[i + 1]}") for i in range(11)] + [(11, " ".join(phrases))]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in found) == rows


def test_shifted_passage_is_removed_once(spark):
    long_line = "one line of more than fifty words " * 9
    rows = [
        (1, "\n".join(["first"] + LINES)),
        (2, "\n".join(["other", "beginning"] + LINES + ["end"])),
        (3, "alone\n" + long_line),
        (4, long_line + "\nelse"),
        (5, "a short line"),
        (6, "a short line"),
    ]
    found = {r["doc_id"]: r for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1]["text"] == rows[0][1] and found[3]["text"] == rows[2][1]
    assert found[2]["removed"] > 3 and len(found[2]["text"]) < 0.5 * len(rows[1][1])
    assert {"other", "end"} <= set(found[2]["text"].split("\n"))
    assert found[4]["text"] == "else"
    assert found[5]["text"] == found[6]["text"] == "a short line"


def test_passage_inside_longer_lines(spark):
    # Sentences made up for this test; both texts are single lines.
    passage = " ".join(f"Sentence {i} of a passage that two texts share." for i in range(30))
    rows = [(1, f"One begins here. {passage} One ends here."), (2, f"Another has its own words. {passage} And its own end.")]
    docs = spark.createDataFrame(rows + [(3, "Sentence 3 of a passage that two texts share. Alone.")], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in without_repeats(docs).collect()}
    assert found[1] == rows[0][1] and found[3].startswith("Sentence 3")
    assert found[2].startswith("Another has its own words.") and found[2].endswith("And its own end.")
    assert len(found[2]) < 0.5 * len(rows[1][1])


def test_short_passages_in_any_surroundings(spark):
    # Texts of made-up words; each second text holds 51 words of the one before, from inside its sentences.
    rng = random.Random(7)
    known = ["".join(rng.choices("abcdefghijklmnop", k=rng.choice([2, 3, 3, 4, 4, 5, 6, 7, 8, 10]))) for _ in range(5000)]

    def prose(n):
        return [w + "." * (rng.random() < 0.07) for w in rng.choices(known, k=n)]

    rows, passages = [], {}
    for i in range(0, 600, 2):
        source = prose(200)
        at = rng.randrange(140)
        passages[i + 1] = source[at : at + 51]
        rows += [(i, " ".join(source)), (i + 1, " ".join(prose(60) + passages[i + 1] + prose(60)))]
    found = {r["doc_id"]: r for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i]["text"] == text for i, text in rows[::2])
    whole = [i for i, words in passages.items() if " ".join(words) in found[i]["text"]]
    assert len(whole) <= 0.02 * len(passages)
    # What is left of each other second text is what surrounds its passage.
    assert all(len(found[i]["text"].split()) <= 121 for i in passages if i not in whole)
    for i, text in rows[1::2]:
        assert len(found[i]["text"].split()) >= 120


def test_odd_rows_stay_whole(odd_docs, no_docs):
    rows = without_repeats(odd_docs).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in rows) == sorted((r["doc_id"] or 0, r["text"] or "") for r in odd_docs.collect())
    assert without_repeats(no_docs).count() == near_duplicates(no_docs).count() == 0


def test_near_classes_equal_brute_force(spark, odd_docs):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(150)]
        texts.append(base)
        for edits in (1, 2, 3, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited" + str(rng.randrange(10**6))
            texts.append(copy)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts, 100)], "doc_id long, text string")
    rows = near_duplicates(docs.union(odd_docs.select("doc_id", "text"))).collect()
    assert len(rows) == docs.count() + odd_docs.count()
    class_of = {r["doc_id"]: r["class_id"] for r in rows}
    runs = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    leader = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]):
                leader = [leader[j] if x == leader[i] else x for x in leader]
    for i in range(len(texts)):
        assert {j for j, x in enumerate(leader) if x == leader[i]} == {j for j in range(len(texts)) if class_of[100 + j] == class_of[100 + i]}
    assert class_of[1] == class_of[2] == 1 and class_of[4] == class_of[5] == class_of[3] == 3 and class_of[None] is None


def test_pairs_in_a_family_with_a_common_template(spark):
    # Texts of one pair are 0.82 alike, texts of different pairs about 0.74.
    rng = random.Random(11)

    def edited(words, edits):
        copy = list(words)
        for at in rng.sample(range(3, 1200, 6), edits):
            copy[at] = "edited" + str(rng.randrange(10**9))
        return copy

    template, rows = [f"w{i}" for i in range(1200)], []
    for i in range(0, 200, 2):
        base = edited(template, 6)
        rows += [(i, " ".join(edited(base, 12))), (i + 1, " ".join(edited(base, 12)))]
    class_of = {r["doc_id"]: r["class_id"] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i in range(0, 200, 2) if class_of[i] != class_of[i + 1]] == []
    assert len(set(class_of.values())) > 50


def groups_of_four():
    """Made-up texts of 50 groups, each with rare runs that texts of other groups have too."""
    # Groups of four texts are over 0.82 alike. Each text has 11 edits in common with one text each of other
    # groups, to which it is under 0.79 alike, so its rarest runs lead to none of its own group.
    rng = random.Random(13)
    texts = {(g, m): [f"w{i}" for i in range(1200)] for g in range(50) for m in range(4)}
    for g in range(50):
        for slot in rng.sample(range(121, 199), 8):
            word = f"edited{rng.randrange(10**9)}"
            for m in range(4):
                texts[g, m][slot * 6 + 3] = word
    groups = list(range(50))
    for k in range(11):
        rng.shuffle(groups)
        for one, other in zip(groups[:25], groups[25:]):
            for m in range(4):
                at = rng.randrange(11 * k, 11 * k + 11) * 6 + 3
                texts[one, m][at] = texts[other, m][at] = f"edited{rng.randrange(10**9)}"
    return [(g * 4 + m, " ".join(words)) for (g, m), words in texts.items()]


def test_rare_runs_shared_with_other_texts(spark):
    found = near_duplicates(spark.createDataFrame(groups_of_four(), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i // 4 * 4 for i in range(200)}


def test_alignment_minds_the_order():
    a = np.arange(100, dtype=np.uint16)
    runs = labelled_runs(a)
    assert aligned_similarity(runs, runs) == 1
    assert aligned_similarity(runs, labelled_runs(np.roll(a, 50))) == 0
    assert len(set(labelled_runs(np.zeros(50, np.uint16)).tolist())) == 46


def test_common_length_equals_brute_force(monkeypatch):
    monkeypatch.setattr(near_dedup, "BITS_AT_A_TIME", 7)
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = (rng.integers(0, 4, rng.integers(0, 30)) for _ in range(2))
        best = [0] * (len(b) + 1)
        for x in a:
            row = [0]
            for j, y in enumerate(b):
                row.append(best[j] + 1 if x == y else max(best[j + 1], row[-1]))
            best = row
        assert common_length(a, b) == best[-1]


def test_large_group_with_a_repeated_phrase(spark, monkeypatch):
    # Made-up texts: 0 to 60 words of their own, then one phrase 150 times, in half of them from its second word.
    rng = random.Random(17)
    rows = []
    for i in range(300):
        own = [f"own{rng.randrange(10**9)}" for _ in range(rng.randrange(61))]
        rows.append((i, " ".join(own + ["again", "and"][i % 2 :] + ["again", "and"] * 150)))
    compared, links = [], near_dedup._links

    def counted(pairs, words):
        compared.append(pairs.count())
        return links(pairs, words)

    monkeypatch.setattr(near_dedup, "_links", counted)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["class_id"] for r in found} == {0}
    assert sum(compared) < 5 * len(rows)


def test_copies_of_a_run_take_one_row(spark, monkeypatch):
    # Made-up texts: 100 words that two texts share but for one, then one phrase 150 times in all texts.
    # Texts of one pair are over 0.9 alike, texts of different pairs under 0.6.
    rng = random.Random(19)
    rows = []
    for i in range(0, 80, 2):
        own = [f"own{rng.randrange(10**9)}" for _ in range(100)]
        rows += [(i, " ".join(own + ["again", "and"] * 150)), (i + 1, " ".join(own[:50] + ["edited"] + own[51:] + ["again", "and"] * 150))]
    per_text, stored = [], near_dedup.stored

    def counted(table, name):
        found = stored(table, name)
        if name == "unsettled-runs":
            per_text.extend(r["count"] for r in found.groupBy("text_id").count().collect())
        return found

    monkeypatch.setattr(near_dedup, "stored", counted)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i // 2 * 2 for i in range(80)}
    # Each text has 396 runs, of which 102 differ.
    assert set(per_text) == {102}


def test_fingerprints(spark, odd_docs, no_docs):
    rows = [(i, f"The cat {w} sat on the mat of a house and the dog {w} was in the garden with a ball") for i, w in enumerate("xxyz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    made = fingerprints.with_chains(docs, "text", "own")
    found = fingerprints.with_next(made, ["doc_id", "own"]).select(
        "doc_id", "next_doc_id", fingerprints.fingerprint("own").alias("print"), fingerprints.likeness("own", "next_own").alias("near")
    ).collect()
    ids = sorted((r["doc_id"] for r in docs.collect() if r["doc_id"] is not None))
    assert sorted((r["doc_id"], r["next_doc_id"]) for r in found if r["doc_id"] is not None) == sorted(zip(ids, ids[1:] + ids[:1]))
    assert all(0 <= r["near"] <= 1 for r in found)
    prints = {r["doc_id"]: r["print"] for r in found}
    assert prints[3] != prints[9]
    assert fingerprints.with_next(no_docs, ["text"]).count() == 0


def test_every_change_of_a_long_text_shows(spark):
    words = [f"the w{i} x{i}" for i in range(300)]
    rows = [(0, " ".join(words))] + [(i, " ".join(words[:i] + [f"the changed x{i}"] + words[i + 1 :])) for i in range(1, 300, 7)]
    made = fingerprints.with_chains(spark.createDataFrame(rows, "doc_id long, text string"), "text", "own")
    first = made.where("doc_id = 0").select(made["own"].alias("first"))
    found = made.crossJoin(first).select(
        "doc_id", fingerprints.fingerprint("own").alias("print"), fingerprints.likeness("own", "first").alias("near")
    ).collect()
    assert len({r["print"] for r in found}) == len(rows)
    assert {r["near"] for r in found if r["doc_id"]} == {299 / 301}


def test_similar_fingerprints_equal_brute_force(spark, odd_docs, no_docs):
    # Families of made-up texts of 2 to 60 chains, edited, cut and repeated.
    rng = random.Random(5)
    texts = []
    for _ in range(30):
        base = [f"the n{rng.randrange(300)} v{rng.randrange(3)}" for _ in range(rng.choice([2, 5, 10, 11, 30, 60]))]
        for edits in (0, 0, 1, 1, 2, 4):
            copy = base[: len(base) - rng.randrange(3)]
            for _ in range(edits if copy else 0):
                copy[rng.randrange(len(copy))] = f"the n{rng.randrange(300)} v{rng.randrange(3)}"
            texts.append(" ".join(copy) if copy else "")
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    made = fingerprints.with_chains(docs, "text", "own")
    first = {}
    for r in made.collect():
        chains = frozenset(r["own"])
        first[chains] = min((i for i in (first.get(chains), r["doc_id"]) if i is not None), default=None)
    sets = list(first.items())
    for least in (0.8, 0.5):
        want = {}
        for k, (x, i) in enumerate(sets):
            for y, j in sets[:k]:
                if len(x & y) / len(x | y) >= least:
                    want[frozenset((i, j))] = len(x & y) / len(x | y)
        found = fingerprints.similar_pairs(made, least=least).collect()
        assert len(found) == len(want) > 30
        assert {frozenset((r["a"], r["b"])): r["near"] for r in found} == want
    assert fingerprints.similar_pairs(fingerprints.with_chains(no_docs, "text", "own")).count() == 0


def test_next_document_across_runs(spark):
    # Most ids are close together, one is far off.
    ids = [-5, *(i * i for i in range(0, 9000, 3)), *range(10**8, 10**8 + 3000), 2**62]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    found = fingerprints.with_next(docs, ["doc_id"]).collect()
    assert sorted((r["doc_id"], r["next_doc_id"]) for r in found) == list(zip(ids, ids[1:] + ids[:1]))
