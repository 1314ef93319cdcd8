"""Find passages of a benchmark in training documents with a positional inverted index.

The index is distributed by document: each batch of documents stores, for every
benchmark term, the sorted positions at which it occurs.  A benchmark window of
``size`` words is looked up from its rarest term: the positions of that term,
less its offset in the window, are the possible starts, and the offset-adjusted
positions of the next rarest terms thin them out.  As no match leaves its
document, neither postings nor texts are shuffled.

Exact phrases need every term at its place.  With ``slack`` above 0, a term may
lie up to that many words from its place (a proximity match).

The benchmark is read in blocks of bounded size, each looked up in all documents,
so it may be larger than memory.  Items shorter than a window are one window;
null texts and items have no words; repeated items report each of their ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.llm.batches import add_columns
from scorekit.session import checkpoint_root

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
#: Characters of benchmark text looked up in one pass.
BLOCK_CHARS = 20_000_000
#: Possible starts checked at a time.
STARTS = 2_000_000

_MATCH = "array<struct<item_id:string,start:int,end:int>>"


def text_words(text: str | None) -> list[str]:
    """Words of ``text``: ASCII letters lower-cased, split at all other ASCII characters but digits."""
    return WORD.findall(text.translate(LOWER)) if text else []


class Windows:
    """Windows of benchmark items as rows of term numbers (-1 beyond a short item)."""

    def __init__(self, items: list[tuple[str, str]], size: int) -> None:
        self.terms: dict[str, int] = {}
        rows, owners, self.items = [], [], [i for i, _ in items]
        for k, (_, text) in enumerate(items):
            ids = [self.terms.setdefault(w, len(self.terms)) for w in text_words(text)]
            for i in range(max(1, len(ids) - size + 1) if ids else 0):
                rows.append((ids[i:i + size] + [-1] * size)[:size])
                owners.append(k)
        self.rows = np.array(rows, dtype=np.int32).reshape(-1, size)
        self.owners = np.array(owners, dtype=np.int64)
        numbers: dict[str, int] = {}
        self.numbers = np.array([numbers.setdefault(i, len(numbers)) for i in self.items], dtype=np.int64)
        self.sizes = (self.rows >= 0).sum(axis=1)


class Postings:
    """Positions of every benchmark term in one batch of documents, ordered by term and position."""

    def __init__(self, found: list[list[str]], terms: dict[str, int], gap: int) -> None:
        self.firsts = np.cumsum([0, *[len(w) + gap for w in found]])
        self.at = np.full(int(self.firsts[-1]) + gap, -1, dtype=np.int32)
        for first, w in zip(self.firsts, found):
            self.at[first:first + len(w)] = np.fromiter(map(terms.get, w, repeat(-1)), np.int32, len(w))
        self.positions = np.flatnonzero(self.at >= 0)
        self.positions = self.positions[np.argsort(self.at[self.positions], kind="stable")]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(self.at[self.positions], minlength=len(terms)))])
        self.counts = np.diff(self.starts)

    def near(self, term: np.ndarray, place: np.ndarray, slack: int) -> np.ndarray:
        """Whether ``term`` has a posting within ``slack`` words of ``place``."""
        inside = np.clip(place, 0, len(self.at) - 1)
        hit = (self.at[inside] == term) & (inside == place)
        for d in range(1, slack + 1):
            for p in (place - d, place + d):
                inside = np.clip(p, 0, len(self.at) - 1)
                hit |= (self.at[inside] == term) & (inside == p)
        return hit


def matches(index: Postings, windows: Windows, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of arrays: window numbers and the positions at which they start."""
    if not len(windows.rows) or not len(index.positions):
        return
    counts = np.where(windows.rows >= 0, index.counts[windows.rows], np.iinfo(np.int64).max)
    by_rarity = np.argsort(counts, axis=1, kind="stable")
    fewest = counts.min(axis=1)
    live = np.flatnonzero(fewest)
    groups = np.searchsorted(np.cumsum(fewest[live]), np.arange(0, fewest[live].sum(), STARTS), side="right")
    for a, b in zip(groups, [*groups[1:], len(live)]):
        own = live[a:b]
        n = fewest[own]
        window = np.repeat(own, n)
        offset = by_rarity[window, 0]
        term = windows.rows[window, offset]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = index.positions[index.starts[term] + within] - offset
        for k in range(1, windows.rows.shape[1]):
            offset = by_rarity[window, k]
            term = windows.rows[window, offset]
            good = (term < 0) | index.near(term, start + offset, slack)
            window, start = window[good], start[good]
        yield window, start


def _look_up(windows: Windows, size: int, slack: int) -> Callable[[list], dict[str, object]]:
    def compute(texts: list) -> dict[str, object]:
        found = [text_words(t) for t in texts]
        index = Postings(found, windows.terms, size + slack)
        spans: list[list[dict]] = [[] for _ in texts]
        # all matches of an item, also those of rows that share its id, must be in order of their starts to be merged
        if parts := list(matches(index, windows, slack)):
            window, start = (np.concatenate(x) for x in zip(*parts))
            doc = np.searchsorted(index.firsts, start, side="right") - 1
            item = windows.numbers[windows.owners[window]]
            order = np.lexsort((start, item, doc))
            for d, k, s, n in zip(*(x[order].tolist() for x in (doc, windows.owners[window], start - index.firsts[doc], windows.sizes[window]))):
                last = spans[d][-1] if spans[d] else None
                if last and last["item_id"] == windows.items[k] and s <= last["end"]:
                    last["end"] = max(last["end"], s + n)
                else:
                    spans[d].append({"item_id": windows.items[k], "start": max(0, s), "end": s + n})
        return {"n_words": [len(w) for w in found], "_found": spans}

    return compute


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The items with a text, in blocks dealt by a hash of their id."""
    items = benchmark.filter(F.col(text).isNotNull()).select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("i"), F.col(text).alias("t"))
    chars = items.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    for b in range(blocks):
        yield [(r["i"], r["t"]) for r in items.filter(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == b).collect()]


def _merged(found: Column) -> Column:
    """Matches in order of item and start, overlapping ones of one item as one."""
    def step(done: Column, m: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["item_id"].alias("item_id"), last["start"].alias("start"), F.greatest(last["end"], m["end"]).alias("end"))
        return F.when((last["item_id"] == m["item_id"]) & (m["start"] <= last["end"]),
                      F.array_append(F.slice(done, F.lit(1), F.size(done) - 1), longer)).otherwise(F.array_append(done, m))

    return F.aggregate(F.sort_array(found), F.array().cast(_MATCH), step)


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, slack: int = 0,
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``matches``: array<struct<item_id, start, end>> in word positions.

    Overlapping windows of one item are one match.  ``text`` must stay among the
    columns while blocks follow; drop it afterwards if it isn't needed.
    """
    checkpoint_root(docs.sparkSession)
    out = docs.withColumn("matches", F.array().cast(_MATCH))
    for k, items in enumerate(_blocks(benchmark, item_id, item_text)):
        if k:
            out = out.checkpoint()
        shared = docs.sparkSession.sparkContext.broadcast(items)
        out = add_columns(out, text, f"n_words long, _found {_MATCH}",
                          lambda shared=shared: _look_up(Windows(shared.value, size), size, slack))
        both = F.concat("matches", "_found")
        out = out.withColumn("matches", _merged(both) if k else both).drop("_found")
    return out


def words_hit(found: Column) -> Column:
    """Number of words inside any match."""
    return F.aggregate(
        F.sort_array(F.transform(found, lambda m: F.struct(m["start"].alias("a"), m["end"].alias("b")))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda s, m: F.struct((s["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(m["a"], s["to"]))).alias("n"),
                              F.greatest(s["to"], m["b"]).alias("to")), lambda s: s["n"].cast("long"))
