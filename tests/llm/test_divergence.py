import random
import re
from collections import Counter, defaultdict

import numpy as np
from rows import sentence

from tablescope.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(docs, top):
    """Plain version: every share of every word, in Python's integers."""
    counts, texts, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        texts[lang].update(set(terms))
        langs[lang].add(source)
    rows = set()
    for lang, sources in langs.items():
        kept = [t for t, n in texts[lang].items() if n >= 3]

        def shares(found):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (found[t] + 1) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)}
    return rows


def test_matches_plain_audit(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_SHAPES", 16)
    monkeypatch.setattr(divergence, "FLUSH_TERMS", 50)
    rng = random.Random(2)
    docs = [(rng.choice("ab"), rng.choice("xyz"), sentence(rng, rng.randint(1, 80), rng.choice(["north", "south"]))) for _ in range(200)]
    docs += [("a", "x", "Éa éA_b ÉA 日本 z9z"), ("b", None, None), (None, "x", "only here"), (None, "y", ""), ("a", "w", "7 !")] * 3
    table = spark.createDataFrame([(*d, "clash") for d in docs], "lang string, source string, text string, term string")
    found = divergence.audit_sources(table.repartition(4), top_terms=9).collect()
    assert set(map(tuple, found)) == plain_audit(docs, 9) and len(found) == len(set(found))


def test_languages_without_vocabulary_and_no_documents(spark):
    docs = spark.createDataFrame([("a", "x", "one"), ("a", "y", "two"), ("b", "x", None)], "lang string, source string, text string")
    assert sorted(map(tuple, divergence.audit_sources(docs).collect())) == [("a", "x", "pair", "y", 0, 1), ("a", "y", "pair", "x", 0, 1)]
    assert divergence.audit_sources(docs.where("false")).count() == 0


def test_shares_of_large_counts():
    counts, total = np.array([1, 7, 10**13, 3 * 10**13]), 3 * 10**13
    assert divergence.scaled_share(counts, total).tolist() == [1 + 10**9 * int(n) // total for n in counts]
