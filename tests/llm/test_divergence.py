"""The source audit against a brute-force version.  All texts are made up for these tests."""

import random
import re
from collections import Counter, defaultdict

from scorekit.llm import divergence


def brute(rows, top):
    rows = [(a or "", s or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))) for a, s, t in rows]
    out = {}
    for lang in {r[0] for r in rows}:
        docs, counts, whole = Counter(), defaultdict(Counter), Counter()
        for a, s, words in rows:
            if a == lang:
                docs.update(set(words))
                counts[s].update(words)
                whole.update(words)
        kept = [t for t, n in docs.items() if n >= 30]

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual, of = shares(whole), {s: shares(n) for s, n in counts.items()}
        for s in of:
            pairs = [(o, sum(abs(of[s][t] - of[o][t]) for t in kept)) for o in of if o != s]
            terms = [(t, of[s][t] - usual[t]) for t in kept if counts[s][t] and of[s][t] > usual[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, k + 1): x for k, x in enumerate(ordered)}
    return out


def test_audit_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    words = ["the", "The", "ÉTÉ", "été", "naïve", "x1y", "it's", "你好", "ﬁn", "ab", "cd", "ef", "gh", "rare"]
    rows = []
    for i in range(900):
        lang, source = rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "a", "b", "ü", "c", None])
        own = words[:-1] if source != "b" else words[3:9]
        rows.append((lang, source, " ".join(rng.choices(own, k=rng.randint(0, 12)))))
    rows += [("en", "silent", None), ("en", "silent", ""), ("xx", "alone", "ab"), ("yy", "p", "ab"), ("yy", "q", None), ("en", "a", "rare " * 50_000), *rows[:5]]
    frame = spark.createDataFrame([(*r, "z", 1) for r in rows], "lang string, source string, text string, term string, terms int").repartition(3)
    want = brute(rows, 5)
    for block, sums in (((50_000, 2_000_000), 4_000_000), ((1, 7), 9)):
        monkeypatch.setattr(divergence, "BLOCK", block)
        monkeypatch.setattr(divergence, "SUMS", sums)
        got = {(r["lang"], r["source"], r["part"], r["rank"]): (r["item"], r["value"]) for r in divergence.audit_sources(frame, top=5).collect()}
        assert got == want


def test_an_empty_table_has_no_sources(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
