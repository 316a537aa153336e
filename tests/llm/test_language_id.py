from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_root
from tracetick.llm.language_id import characters, cross_entropy, fit_languages, joined_models, predicted_languages, sequences
from tracetick.llm.queries import language_predictions, read_table


def test_characters():
    assert "".join(map(chr, characters("Don't  STOP, Été!"))) == "don t stop été "
    assert characters(None).tolist() == [] and characters("12 3").tolist() == [32]


def brute_force(sample: str, text: str, n_characters: int) -> float:
    """Bits per character of a text by dictionaries, one character at a time."""
    counts = Counter("   "[: max(0, 3 - i)] + sample[max(0, i - 3) : i + 1] for i in range(len(sample)))
    tables = [counts]
    for _ in range(3):
        tables.append(Counter(gram[1:] for gram in tables[-1]))

    def chance(gram: str) -> float:
        if not gram:
            return 1 / n_characters
        table = tables[4 - len(gram)]
        values = list(table.values())
        once, twice = values.count(1), values.count(2)
        discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
        after = [n for g, n in table.items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        return max(table[gram] - discount, 0) / sum(after) + discount * len(after) / sum(after) * chance(gram[1:])

    padded = "   " + text
    return -sum(np.log2(chance(padded[i : i + 4])) for i in range(len(text))) / len(text)


def test_models_equal_brute_force():
    samples = {"a": "the cat sat on the mat and the dog sat too ", "b": "die katze lag auf der matte und der hund auch "}
    models = joined_models({lang: sequences(characters(s)) for lang, s in samples.items()})
    n_characters = len(set("".join(samples.values()))) + 1
    texts = ["the matte ", "zzz", "sat auf x", "d"]
    found = cross_entropy(models, [characters(t) for t in texts])
    expected = [[brute_force(samples[lang], t, n_characters) for lang in "ab"] for t in texts]
    assert np.allclose(found, expected, atol=1e-4)
    long = characters("the cat sat " * 50_000)
    assert np.allclose(cross_entropy(models, [long])[0], cross_entropy(models, [long[:12_000]])[0], atol=1e-2)


def test_held_out_languages(spark):
    folder = f"{data_root()}/sf0.1"
    found = language_predictions(spark, folder).join(read_table(spark, folder, "documents").select("doc_id", "lang", "text"), "doc_id")
    right, rejected = found.where("held_out and lang is not null").agg(
        F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.avg(F.col("rejected").cast("int"))
    ).first()
    assert right > 0.97 and rejected < 0.02


def test_odd_rows(spark, odd_docs, no_docs):
    words = {"en": "the cat sat on the mat with a dog", "de": "die katze lag auf der matte mit einem hund"}
    learn = spark.createDataFrame([(i, lang, words[lang]) for i, lang in enumerate(["en", "de", None] * 9) if lang], "doc_id long, lang string, text string")
    fitted = fit_languages(learn)
    rows = predicted_languages(odd_docs, fitted).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["doc_id"] for r in rows if r["lang_pred"] == "und"} == {3, 4, 5, 6}
    assert {r["lang_pred"] for r in rows if r["doc_id"] in (1, 2)} == {"en"}
    strange = spark.createDataFrame([(1, "漢字かな交じり文" * 50)], "doc_id long, text string")
    assert predicted_languages(strange, fitted).first()["rejected"]
    untaught = fit_languages(no_docs.withColumn("lang", F.lit("en")))
    assert {r["lang_pred"] for r in predicted_languages(odd_docs, untaught).collect()} == {"und"}
    assert predicted_languages(no_docs, fitted).count() == 0


def test_every_text_teaches(spark):
    # Made-up texts: one in 300 of each language has words that no other has.
    usual = {"aa": "lemo sati rudo", "bb": "kefi zunu tobi"}
    rare = {"aa": "vrixxoq", "bb": "jwyqqeh"}
    rows = [(i * 2 + k, lang, rare[lang] if i % 300 == 7 else usual[lang]) for i in range(3000) for k, lang in enumerate(usual)]
    fitted = fit_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    bits = cross_entropy(fitted.models, [characters(rare[lang]) for lang in usual])
    samples = {lang: np.concatenate([sequences(characters(t)) for _, of, t in rows if of == lang]) for lang in usual}
    assert np.allclose(bits, cross_entropy(joined_models(samples), [characters(rare[lang]) for lang in usual]), atol=1e-4)
