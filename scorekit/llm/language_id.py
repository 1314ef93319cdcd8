"""Identify languages with interpolated Kneser-Ney models of characters.

Training counts every 4-gram of letters per language over all training texts.
Lower orders need no further pass: Kneser-Ney smoothing builds them from the
number of distinct characters before a shorter gram.

Discounts and shorter grams are counted over all grams in Spark.  The grams are
then cut into blocks of bounded size by their two middle letters, which a gram
shares with the shorter grams and contexts that its probability needs.  All
languages share one hash array per block: the 4-grams seen in any of them, sorted
by hash, with one log probability per language.  A gram not in it falls back to
the shorter grams.  Every block is looked up in all texts, so the model may be
larger than memory, and no gram is left out.

A text gets the language with the lowest cross-entropy per character.  It is
rejected when even that is far above what the language's own training texts
show, or when it has no letter.

Characters are lower-cased; runs of anything but letters count as one blank.
Null texts have no letter.  Without training texts every text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.llm.batches import add_columns, pieces
from scorekit.llm.columns import let
from scorekit.session import checkpoint_root

ORDER = 4
BLANK = 32
#: Probabilities (grams times languages) of a block; it bounds what is broadcast at a time.
BLOCK_COSTS = 8_000_000
#: Standard deviations of cross-entropy above the middle at which a text is rejected.  Measured: known texts, also those mixing
#: two known languages, stay below 11; sentences in other languages start at 14, random letters at 17.
REJECT_AT = 13.0
#: Standard deviation of the bits of one letter, by which short texts scatter.
LETTER_SPREAD = 2.5
#: Characters of evidence on which the score of a prediction rests.
SCORE_CHARS = 12
UNKNOWN = "und"
#: Characters beyond 16 bits, and the letter as which all letters among them count.
BEYOND_16_BITS, RARE_LETTER = re.compile("[\U00010000-\U0010ffff]"), "\ua66e"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _letters() -> np.ndarray:
    """The letter counted for every 16-bit character code; others are blanks."""
    table = np.full(65536, BLANK, dtype=np.uint16)
    for c in range(65536):
        if chr(c).isalpha():
            table[c] = ord(chr(c).lower()[0])
    return table


def gram_codes(texts: list, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """4-grams of all texts as 64-bit numbers, the text each belongs to, and letters per text.

    Every text starts with three marks (0), so its first letters are grams too.
    """
    joined = "".join(["\0" * (ORDER - 1) + (t or "") for t in texts])
    x = table[np.frombuffer(joined.encode("utf-16-le", "surrogatepass"), dtype=np.uint16)]
    sizes = np.array([len(t or "") + ORDER - 1 for t in texts], dtype=np.int64)
    if sizes.sum() != len(x):
        return gram_codes([BEYOND_16_BITS.sub(lambda c: RARE_LETTER if c[0].isalpha() else " ", t or "") for t in texts], table)
    starts = np.cumsum(sizes) - sizes
    marks = (starts[:, None] + np.arange(ORDER - 1)).ravel()
    x[marks] = 0
    keep = np.ones(len(x), dtype=bool)
    keep[1:] = (x[1:] != BLANK) | ((x[:-1] != BLANK) & (x[:-1] != 0))
    solid = (x != BLANK) & (x != 0)
    letters = np.add.reduceat(solid, starts, dtype=np.int64) if len(texts) else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[keep]
    x = x[keep].astype(np.uint64)
    s = np.uint64(16)
    grams = (((x[:-3] << s | x[1:-2]) << s | x[2:-1]) << s | x[3:]) if len(x) > 3 else x[:0]
    real = x[3:] != 0
    return grams[real], owner[3:][real], letters


def _labelled(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Texts that have a language (columns lang, text)."""
    return docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))


def count_grams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Occurrences of every 4-gram per language (columns lang, gram, n), over all rows with a language."""
    def summed(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, at = np.unique(np.concatenate([g for g, _ in counts]), return_inverse=True)
        return grams, np.bincount(at, np.concatenate([n for _, n in counts]), len(grams))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _letters()
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for part in chain.from_iterable(pieces(b, 1) for b in batches):
            texts: dict[str, list[str]] = {}
            for name, t in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                texts.setdefault(name, []).append(t)
            for name, own in texts.items():
                counts = found.setdefault(name, [])
                counts.append(np.unique(gram_codes(own, table)[0], return_counts=True))
                if len(counts) == 8:
                    counts[:] = [summed(counts)]
        for name, counts in found.items():
            grams, n = summed(counts)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(grams), "gram": grams.view(np.int64), "n": n.astype(np.int64)})

    return _labelled(docs, text, lang).mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class KneserNey:
    """Interpolated Kneser-Ney probabilities of one language.

    ``tables`` has grams and counts of every order, the longest first, and
    ``discounts`` what is taken off each count.
    """

    def __init__(self, tables: list[tuple[np.ndarray, np.ndarray]], discounts: list[float], letters: int) -> None:
        self.floor = 1.0 / max(letters, 2)
        self.orders = []
        for (grams, counts), discount in zip(tables, discounts):
            contexts, at = np.unique(grams >> np.uint64(16), return_inverse=True)
            total = np.bincount(at, counts, len(contexts))
            kinds = np.bincount(at, minlength=len(contexts))
            self.orders.append((grams, (counts - discount) / total[at], contexts, discount * kinds / total))

    def probability(self, grams: np.ndarray) -> np.ndarray:
        """Probability of the last character of each gram after those before it."""
        p = np.full(len(grams), self.floor)
        for order, (known, share, contexts, rest) in zip(range(1, ORDER + 1), reversed(self.orders)):
            if not len(known):
                continue
            g = grams & np.uint64((1 << 16 * order) - 1)
            i = np.minimum(np.searchsorted(contexts, g >> np.uint64(16)), len(contexts) - 1)
            seen = contexts[i] == g >> np.uint64(16)
            k = np.minimum(np.searchsorted(known, g), len(known) - 1)
            p = np.where(seen, np.where(known[k] == g, share[k], 0) + rest[i] * p, p)
        return p


class Block:
    """The models of all languages for the grams whose middle letters lie from ``low`` to below ``high``."""

    BITS = 20

    def __init__(self, low: int, high: int, models: list[KneserNey]) -> None:
        self.low, self.high, self.models = np.uint64(low), np.uint64(high), models
        known = np.unique(np.concatenate([m.orders[0][0] for m in models]))
        hashes = known * _MIX
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.costs = np.stack([-np.log2(m.probability(known[order])) for m in models], axis=1).astype(np.float32)
        self.first = np.searchsorted(self.hashes, np.arange(1 << self.BITS, dtype=np.uint64) << np.uint64(64 - self.BITS))

    def gram_costs(self, grams: np.ndarray) -> np.ndarray:
        """Bits of each gram in each language."""
        hashes = grams * _MIX
        at = self.first[hashes >> np.uint64(64 - self.BITS)]
        last = len(self.hashes) - 1
        behind = np.flatnonzero(self.hashes[np.minimum(at, last)] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[(at[behind] <= last) & (self.hashes[np.minimum(at[behind], last)] < hashes[behind])]
        at = np.minimum(at, last)
        out = self.costs[at]
        if len(new := np.flatnonzero(self.hashes[at] != hashes)):
            kinds, back = np.unique(grams[new], return_inverse=True)
            out[new] = np.stack([-np.log2(m.probability(kinds)) for m in self.models], axis=1)[back]
        return out

    def bits(self, texts: list, table: np.ndarray) -> dict[str, object]:
        """Bits of this block's grams of every text in every language, with all grams and letters of the text."""
        grams, owner, letters = gram_codes(texts, table)
        size = np.bincount(owner, minlength=len(texts))
        middle = (grams >> np.uint64(16) & np.uint64(0xFFFF)) << np.uint64(16) | grams >> np.uint64(32) & np.uint64(0xFFFF)
        own = (middle >= self.low) & (middle < self.high)
        costs, owner = self.gram_costs(grams[own]), owner[own]
        sums = np.stack([np.bincount(owner, costs[:, k], len(texts)) for k in range(len(self.models))], axis=1)
        return {"_bits": list(sums), "_grams": size, "_letters": letters}


@dataclass
class LanguageModel:
    """Gram counts of all languages with the cuts between blocks, and the calibration of rejection.

    ``grams`` and ``pairs`` are tables of 4-grams and 2-grams (columns lang, gram, n; ``grams`` also middle).
    """

    languages: list[str]
    grams: DataFrame
    pairs: DataFrame
    singles: dict[str, tuple[np.ndarray, np.ndarray]]
    discounts: dict[str, list[float]]
    cuts: list[int]
    usual: np.ndarray
    spread: np.ndarray
    _only: Block | None = None

    def blocks(self) -> Iterator[Block]:
        """One block at a time; a single one is kept."""
        for low, high in zip(self.cuts, self.cuts[1:]):
            block = self._only or self._block(low, high)
            if len(self.cuts) == 2:
                self._only = block
            yield block

    def _block(self, low: int, high: int) -> Block:
        longest = _by_language(self.grams.filter(F.col("middle").between(low, high - 1)))
        pairs = _by_language(self.pairs.filter(F.shiftrightunsigned("gram", 16).between(low >> 16, (high - 1) >> 16)))
        none = np.zeros(0, np.uint64), np.zeros(0)
        letters, models = len(np.unique(np.concatenate([g for g, _ in self.singles.values()]))), []
        for name in self.languages:
            four = longest.get(name, none)
            # a shorter gram counts in how many characters' company it occurs
            three, n = np.unique(four[0] & np.uint64((1 << 48) - 1), return_counts=True)
            tables = [four, (three, n.astype(np.float64)), pairs.get(name, none), self.singles[name]]
            models.append(KneserNey(tables, self.discounts[name], letters))
        return Block(low, high, models)


def _by_language(counts: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Sorted grams and their counts per language."""
    rows, out = counts.select("lang", "gram", "n").toPandas(), {}
    for name, own in rows.groupby("lang"):
        grams = own["gram"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(grams)
        out[name] = grams[order], own["n"].to_numpy(np.float64)[order]
    return out


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the models on all texts with a language, and calibrate rejection on the same texts."""
    checkpoint_root(docs.sparkSession)
    letter = lambda place: F.shiftrightunsigned("gram", 16 * place).bitwiseAND(F.lit(0xFFFF))
    shorter = lambda table, order: table.groupBy("lang", F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1)).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    grams = count_grams(docs, text, lang).withColumn("middle", letter(1) * 65536 + letter(2)).checkpoint()
    threes = shorter(grams, 3)
    pairs = shorter(threes, 2).checkpoint()
    singles = _by_language(shorter(pairs, 1))
    languages = sorted(singles)
    discounts = {name: [0.5] * ORDER for name in languages}
    rare = lambda n: F.sum((F.col("n") == n).cast("long"))
    for place, table in enumerate((grams, threes, pairs)):
        for name, once, twice in table.groupBy("lang").agg(rare(1), rare(2)).collect():
            discounts[name][place] = _discount(once, twice)
    for name, (_, n) in singles.items():
        discounts[name][-1] = _discount((n == 1).sum(), (n == 2).sum())
    blocks = -(-grams.count() * len(languages) // BLOCK_COSTS)
    inner = grams.agg(F.percentile_approx("middle", [k / blocks for k in range(1, blocks)], 100 * blocks)).first()[0] if blocks > 1 else []
    model = LanguageModel(languages, grams, pairs, singles, discounts, sorted({0, *inner, 1 << 32}),
                          np.full(len(languages), np.inf), np.ones(len(languages)))
    if languages:
        calibrate(model, _labelled(docs, text, lang))
    return model


def _discount(once: int, twice: int) -> float:
    return float(min(0.9, max(0.1, once / (once + 2 * twice)))) if once + twice else 0.5


def add_bits(docs: DataFrame, model: LanguageModel, text: str) -> DataFrame:
    """Add ``_bits`` (of the whole text, per language), ``_grams`` and ``_letters``."""
    out = docs
    for k, block in enumerate(model.blocks()):
        if k:
            out = out.withColumnRenamed("_bits", "_before").checkpoint()
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def make(shared: Broadcast = shared) -> Callable[[list], dict[str, object]]:
            table = _letters()
            return lambda texts: shared.value.bits(texts, table)

        out = add_columns(out, text, "_bits array<double>, _grams long, _letters long", make)
        if k:
            out = out.withColumn("_bits", F.zip_with("_before", "_bits", lambda a, b: a + b)).drop("_before")
    return out


def calibrate(model: LanguageModel, docs: DataFrame) -> None:
    """Set the usual cross-entropy of every language, and its spread, from texts (columns lang, text) in that language."""
    place = F.array_position(F.array(*map(F.lit, model.languages)), F.col("lang")).cast("int") - 1
    # robust to the odd texts among them: the spread is that of the middle half
    quartiles = F.percentile_approx(F.get("_bits", place) / F.col("_grams"), [0.25, 0.5, 0.75], 10_000)
    scored = add_bits(docs, model, "text").filter("_letters > 0")
    for r in scored.groupBy("lang").agg(quartiles.alias("q")).filter("q is not null").collect():
        k = model.languages.index(r["lang"])
        low, model.usual[k], high = r["q"]
        model.spread[k] = max((high - low) / 1.349, 0.05)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``entropy`` (bits per character) and ``rejected``.

    ``lang_pred`` is 'und' only for texts without a letter; a rejected text keeps
    the language that fits it best.
    """
    names = ("lang_pred", "score", "entropy", "rejected")
    others = [c for c in docs.columns if c not in names]
    if not model.languages:
        return docs.select(*others, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("entropy"), F.lit(True).alias("rejected"))

    def judged(e: Column) -> Column:
        low = F.array_min(e)
        return F.struct(low.alias("entropy"), (F.array_position(e, low) - 1).cast("int").alias("best"),
                        (1 / F.aggregate(e, F.lit(0.0), lambda a, x: a + F.pow(F.lit(2.0), (low - x) * SCORE_CHARS))).alias("score"))

    of_best = lambda values: F.get(F.array(*[F.lit(v) for v in values]), F.col("_e.best"))
    known = F.col("_letters") > 0
    noise = F.sqrt(F.pow(of_best(model.spread.tolist()), F.lit(2.0)) + LETTER_SPREAD ** 2 / F.greatest("_letters", F.lit(1)))
    entropies = F.transform("_bits", lambda b: b / F.greatest("_grams", F.lit(1)))
    return add_bits(docs.select(*others), model, text).withColumn("_e", let(entropies, judged)).select(
        *others, F.when(known, of_best(model.languages)).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.col("_e.score")).otherwise(0.0).alias("score"), F.col("_e.entropy").alias("entropy"),
        (~known | (F.col("_e.entropy") > of_best(model.usual.tolist()) + REJECT_AT * noise)).alias("rejected"))
