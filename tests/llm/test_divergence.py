"""Source divergence against plain Python with whole numbers of any size."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerline.llm import divergence

PARTS = 1_000_000_000


def by_hand(docs):
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
        counts[lang, source].update(words)
        seen[lang].update(set(words))
        groups.add((lang, source))
    out = []
    for lang, source in groups:
        kept = [t for t, n in seen[lang].items() if n >= 3]
        everyone = sum((counts[g] for g in groups if g[0] == lang), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + PARTS * (c[t] + 1) // (total + len(kept)) for t in kept}

        p, q = shares(counts[lang, source]), shares(everyone)
        f = lambda a, b: (a - b) ** 2 // b
        pairs = [(s, sum(f(p[t], o[t]) for t in kept)) for l, s in groups if l == lang and s != source
                 for o in [shares(counts[l, s])]]
        terms = [(t, f(p[t], q[t])) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, 200)):
            ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
            out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)]
    return sorted(out)


def test_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 100)
    monkeypatch.setattr(divergence, "HELD_WORDS", 300)
    random.seed(6)
    words = [f"{a}{b}" for a in "aBcé漢ß" for b in ("x", "YY", "zé", "q", "İ", "ſ")] + [
        "".join(random.choices("abcdefgh", k=3)) for _ in range(600)]
    docs = [(" ".join(random.choices(words[i % 5 * 90:], k=random.randrange(60))) + "\n1_2-x",
             random.choice(["en", "de", None, ""]), random.choice(["s1", "s2", "S3", None, "é"])) for i in range(300)]
    docs += [(None, "en", "silent"), ("", "fr", "a"), ("once", "fr", "b"), (None, None, None)] + docs[:20]
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, count int")
    got = sorted(tuple(r) for r in divergence.source_divergence(df.repartition(5)).collect())
    assert got == by_hand(docs)
    assert divergence.source_divergence(df.limit(0)).count() == 0


def test_overlap_and_shares():
    rng = np.random.default_rng(8)
    for n, m in ((0, 5), (5, 0), (3, 9000), (9000, 4000), (2500, 2500)):
        a, b = (np.sort(rng.choice(20000, k, replace=False)) for k in (n, m))
        at_a, at_b = divergence.overlap(a, b)
        assert np.array_equal(a[at_a], np.intersect1d(a, b)) and np.array_equal(b[at_b], a[at_a])
    for count, total, terms in ((0, 0, 1), (10 ** 13, 10 ** 14, 10 ** 9), (7, 9, 2)):
        assert int(divergence.shares(count, total, terms)) == 1 + PARTS * (count + 1) // (total + terms)
