"""Phrase mining against a brute-force version.  All texts are made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from scorekit.llm import phrases


def brute(rows, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        found = []
        for p, a in chosen.items():
            if any(100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in chosen.items() if len(q) > len(p)):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top]):
            out.append((lang, rank + 1, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


@pytest.mark.parametrize("block", [5_000_000, 900, 40])
def test_phrases_equal_brute_force(spark, monkeypatch, block):
    rng = random.Random(8)
    sayings = ["New York City hall", "New York", "as soon as", "été\xa0x von", "a a a a a", "\x1cq z", "你 好", "of the"]
    words = ["The", "of", "a", "b", "c", "new", "é", "hall", "\x00", "…"]
    rows = []
    for _ in range(700):
        text = rng.choice(["", "  "])
        for _ in range(rng.randint(0, 25)):
            text += rng.choice(sayings if rng.random() < 0.3 else words) + rng.choice([" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "!"])
        rows.append((rng.choice(["en", "en", "en", "de", None, "und"]), text))
    rows += [("en", None), ("en", ""), ("zz", None), *rows[:9], ("fr", "un deux trois quatre cinq " * 400)]
    monkeypatch.setattr(phrases, "CHUNK", 700)
    monkeypatch.setattr(phrases, "BLOCK", block)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    got = sorted(tuple(r) for r in phrases.find_collocations(frame, top=60).collect())
    assert got == brute(rows, 60)


def test_counts_take_five_bytes_a_phrase(spark):
    rng = random.Random(4)
    text = " ".join(f"w{rng.randrange(3000)}" for _ in range(40_000))
    words = text.split()
    rows = phrases.count_in_tasks(spark.createDataFrame([("en", text)], "lang string, text string").coalesce(1), (1, 2), None, 6).collect()
    assert len(rows) == 64
    assert sum(len(r["hashes"]) + len(r["n"]) for r in rows) == 5 * (len(set(words)) + len(set(zip(words, words[1:]))))


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
