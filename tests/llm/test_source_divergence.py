from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tracetick.llm.source_divergence import TermTransducer, kept_terms, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def brute_force(rows, min_docs):
    docs = [(lang or "", source or "", TERM.findall(lowered(text or ""))) for lang, source, text in rows]
    used, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in docs:
        used[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang in used:
        kept = sorted((t for t, n in used[lang].items() if n >= min_docs), key=lambda t: t.encode())
        sources = {s: c for (of, s), c in counts.items() if of == lang}
        everything = sum(sources.values(), Counter())

        def share(counter):
            total = sum(counter[t] for t in kept)
            return [1 + 10**9 * (counter[t] + 2) // (total + 2 * len(kept)) for t in kept]

        p = {s: share(c) for s, c in sources.items()}
        q = share(everything)
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = sorted((-sum(map(far, p[s], p[o])), o.encode(), o) for o in sources if o != s)
            out |= {(lang, s, "pair", o, -v, i) for i, (v, _, o) in enumerate(pairs, 1)}
            terms = sorted((-far(a, b), t.encode(), t) for t, a, b in zip(kept, p[s], q) if sources[s][t] and a > b)
            out |= {(lang, s, "term", t, -v, i) for i, (v, _, t) in enumerate(terms[:10], 1)}
    return out


def test_transducer_numbers_terms_in_order():
    rng = random.Random(1)
    terms = sorted({"".join(rng.choices("abé", k=rng.randrange(1, 7))).encode() for _ in range(500)})
    made = TermTransducer.build(terms)
    assert made.places(terms).tolist() == list(range(len(terms)))
    others = [t + b"x" for t in terms] + [b"", b"b" * 50_000, b"\xc3"]
    assert set(made.places(others).tolist()) == {-1}
    # Endings are shared, so there are far fewer states than prefixes.
    assert len(made.ends) < 0.5 * len({t[:i] for t in terms for i in range(len(t) + 1)})
    assert TermTransducer.build([]).places([b"a", b""]).tolist() == [-1, -1]


def test_equals_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(2)
    words = ["The", "the", "über", "Été", "word", "a", "b2c", "x-y", "你好", "don't", *(f"w{c}" for c in "abcdefghijklmnopqrst")]
    rows = [
        (rng.choice(["en", "de", "de", None]), rng.choice(["s1", "s2", "S2", "é", None]), " ".join(rng.choices(words, k=rng.randrange(30))))
        for _ in range(300)
    ]
    # A language without kept terms, one with a single source, and odd texts.
    rows += [("xx", "s1", "rare"), ("xx", "s2", None), ("yy", "s1", "only")] + [("en", "s9", None), ("en", "s9", "1 2 3")]
    rows += [rows[0]] * 3
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as value", "2 as n", "3 as block")
    expected = brute_force(rows, 10)
    assert {tuple(r) for r in source_divergence(docs).collect()} == expected
    assert {tuple(r) for r in source_divergence(docs, terms_per_pass=17).collect()} == expected
    odd = odd_docs.withColumn("lang", odd_docs["source"])
    assert {r["part"] for r in source_divergence(odd).collect()} == set()
    assert source_divergence(no_docs.withColumn("lang", no_docs["source"])).count() == 0
    numbers = kept_terms(docs.fillna("")).orderBy("term_no").collect()
    assert [r["term_no"] for r in numbers] == list(range(len(numbers)))
    assert numbers == sorted(numbers, key=lambda r: (r["lang"].encode(), r["term"].encode()))
