"""Find word phrases that occur together more often than apart, by partitioned frequent-phrase mining.

Texts are lower-cased (A-Z) and divided at punctuation and line ends; a phrase lies
within one such piece.  A phrase is frequent in a language from SUPPORT occurrences on.

1. The corpus is divided into SHARDS parts, each spread over many tasks.  Every shard is
   mined completely, with the support lowered in proportion.  A phrase that is frequent
   overall must reach the lowered support somewhere.  Words and pairs are mined first,
   then longer phrases all of whose pairs may be frequent.
2. The locally frequent phrases are united.  A shard that doesn't report a phrase has it
   less often than the lowered support.  That bounds the phrase's occurrences from above,
   and phrases that can't be frequent are dropped.
3. A last pass counts all candidates exactly.  They reach the tasks as a bitmap of
   fixed size, which may let others through; the exact counts remove those.

A phrase is then cut in two at the weakest place and scored by how often its parts
occur as this phrase.  Phrases that nearly always are part of a longer one are dropped.

Null and empty texts have no words; a null language is ``und``.  A very long text is
read piece by piece.  Repeated rows count each.  An empty table gives an empty one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.llm.bitmaps import bitmap, contains
from scorekit.llm.shingles import mix, word_hashes
from scorekit.operators.levels import join_lookup
from scorekit.session import run_folder

#: Occurrences of a phrase, words of the longest, and the share (in hundredths) of a phrase within a longer one that drops it.
SUPPORT, LONGEST, WITHIN = 30, 4, 80
#: Words that a task mines at once, bytes of text that it splits at once, and rows that it passes on at once.
BLOCK, CHUNK, ROWS = 3_500_000, 1_000_000, 50_000
#: Parts of the corpus that are mined on their own, and the support in each.
SHARDS = 15
LOWERED = -(-SUPPORT // SHARDS)

_STOPS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _STOPS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_STOPS))
_PLACES = np.random.default_rng(20240302).integers(0, 2**63, LONGEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Codes of what is no word: nothing between two blanks, and a stop.
NOTHING, STOP = 0, 1


class Block:
    """Texts of one language as numbers in order, each a place in a list of words."""

    def __init__(self) -> None:
        self.number: defaultdict[bytes, int] = defaultdict(count().__next__, {})
        self.number[b""], self.number[b"\n"]
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str) -> None:
        """Take in a text."""
        raw = text.encode().translate(_PLAIN)
        begin = 0
        while begin < len(raw):
            end = len(raw)
            if end - begin > CHUNK:
                blank = [at for at in (raw.find(b" ", begin + CHUNK), raw.find(b"\n", begin + CHUNK)) if at > 0]
                end = min([end, *blank])
            found = raw[begin:end].replace(b"\n", b" \n ").split(b" ")
            codes = np.fromiter(map(self.number.__getitem__, found), np.int32, len(found))
            self.parts.append(codes[codes != NOTHING])
            self.size += len(self.parts[-1])
            begin = end
        self.parts.append(np.array([STOP], np.int32))

    def done(self) -> tuple[list[bytes], np.ndarray]:
        """All distinct words, and the texts as places in that list."""
        return list(self.number), np.concatenate(self.parts)


def _blocks(batches: Iterator[pa.RecordBatch], use: Callable[[str, Block], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """Apply ``use`` to the texts of each language, a bounded number of words at a time."""
    held: defaultdict[str, Block] = defaultdict(Block)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            held[lang].add(text or "")
            if sum(b.size for b in held.values()) > BLOCK:
                largest = max(held, key=lambda name: held[name].size)
                yield from use(largest, held.pop(largest))
    while held:
        yield from use(*held.popitem())


def _slices(columns: dict[str, object]) -> Iterator[pa.RecordBatch]:
    """Columns as batches of a bounded number of rows."""
    for batch in pa.table(columns).to_batches(max_chunksize=ROWS):
        yield batch


def _phrase_hashes(lang: str, words: list[bytes], codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each number of words from 1 to LONGEST: a hash of the phrase that starts at every place."""
    own = np.zeros(len(words), np.uint64)
    own[STOP + 1:] = word_hashes([b"\n".join(words[STOP + 1:]).decode()])[0]
    salt = np.frombuffer(sha256(lang.encode()).digest()[:8], np.uint64)[0]
    hashes = own[codes]
    total = np.full(len(codes), salt)
    for size in range(LONGEST):
        total = total[:max(0, len(codes) - size)] + hashes[size:] * _PLACES[size]
        yield mix(total)


def _inside(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each number of words: whether a phrase of that size starts at every place, without a stop in it."""
    word = inside = codes != STOP
    for size in range(LONGEST):
        inside = inside[:max(0, len(codes) - size)] & word[size:]
        yield inside


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers starts."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1]]))


def count_in_tasks(docs: DataFrame, sizes: tuple[int, int], pairs: object, lead: int) -> DataFrame:
    """Occurrences of all phrases of the two ``sizes`` in some texts at a time (part, shard, hashes, n).

    One row holds those whose hashes agree in the first ``lead`` bits (the part), as
    arrays: the next 32 bits of each hash, and a byte for the count.
    """
    edges = np.arange((1 << lead) + 1, dtype=np.uint64) << np.uint64(40)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # hash and count as one number, from small blocks too, so that rows don't get short

        def dealt() -> pa.RecordBatch:
            every = held[0] if len(held) == 1 else np.sort(np.concatenate(held))
            held.clear()
            cuts = np.searchsorted(every, edges)
            hashes, n = (every >> np.uint64(8)).astype(np.uint32), every.astype(np.uint8)
            parts = np.flatnonzero(cuts[1:] > cuts[:-1])
            spans = list(zip(cuts[parts].tolist(), cuts[parts + 1].tolist()))
            return pa.RecordBatch.from_pydict({"part": parts.astype(np.int32), "shard": np.full(len(parts), TaskContext.get().partitionId() % SHARDS, np.int32),
                                               **{name: pa.array([c[i:j].tobytes() for i, j in spans], pa.binary()) for name, c in (("hashes", hashes), ("n", n))}})

        def mined(lang: str, block: Block) -> Iterator[pa.RecordBatch]:
            words, codes = block.done()
            possible = None
            for size, (hashes, inside) in enumerate(zip(_phrase_hashes(lang, words, codes), _inside(codes)), 1):
                if size == 2 and pairs:
                    possible = inside & contains(pairs.value, hashes)
                if size not in sizes:
                    continue
                if possible is not None:
                    inside = np.logical_and.reduce([possible[k:k + len(inside)] for k in range(size - 1)])
                every = np.sort(hashes[inside]) >> np.uint64(32 - lead)
                starts = _runs(every)
                # SUPPORT occurrences in one place make a phrase frequent, so more needn't be told
                n = np.minimum(np.diff(np.append(starts, len(every))), SUPPORT)
                held.append(every[starts] << np.uint64(8) | n.astype(np.uint64))
                if sum(map(len, held)) > BLOCK // 2:
                    yield dealt()

        yield from _blocks(batches, mined)
        if held:
            yield dealt()

    return docs.mapInArrow(run, "part int, shard int, hashes binary, n binary")


def mine_shards(docs: DataFrame, sizes: tuple[int, int], pairs: object = None) -> DataFrame:
    """Hashes of the phrases of the two ``sizes`` (in words) that may be frequent, from all shards.

    ``pairs`` is a broadcast bitmap of the pairs that a phrase may hold.  The bits kept of a
    hash are more than a bitmap tells apart.  Phrases that differ in later ones only are
    added up, which may let one more through to the exact count, but loses none.
    """
    lead = (max(64, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))) - 1).bit_length()
    rest = np.uint64(32 - lead)

    def united(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # hash, shard and count make one number, so that a single sort brings together what is added up
        every = np.sort(np.concatenate([
            np.frombuffer(h, np.uint32).astype(np.uint64) << np.uint64(16) | np.uint64(shard << 8) | np.frombuffer(n, np.uint8)
            for b in batches for shard, h, n in zip(*(b.column(c).to_pylist() for c in ("shard", "hashes", "n")))]))
        local = every >> np.uint64(8)
        starts = _runs(local)
        surplus = np.maximum(np.add.reduceat(every & np.uint64(255), starts).astype(np.int64) - (LOWERED - 1), 0)
        found = local[starts] >> np.uint64(8)
        starts = _runs(found)
        good = found[starts][np.add.reduceat(surplus, starts) + SHARDS * (LOWERED - 1) >= SUPPORT]
        whole = (np.uint64(key[0].as_py()) << np.uint64(32) | good) << rest
        yield pa.RecordBatch.from_pydict({"hash": whole.view(np.int64)})

    return count_in_tasks(docs, sizes, pairs, lead).groupBy("part").applyInArrow(united, "hash long")


def count_phrases(docs: DataFrame, candidates: object) -> DataFrame:
    """Exact occurrences (``n``) of the phrases in a broadcast bitmap, per lang; the null phrase counts all words."""
    def counted(lang: str, block: Block) -> Iterator[pa.RecordBatch]:
        words, codes = block.done()
        phrases: list[bytes | None] = [None]
        n = [np.array([np.count_nonzero(codes != STOP)])]
        # a candidate's parts are candidates, so each size looks only where the one before was found
        kind, texts = codes.astype(np.int64), words
        for size, (hashes, inside) in enumerate(zip(_phrase_hashes(lang, words, codes), _inside(codes))):
            if size:
                inside = inside & (kind[:-1] >= 0) & (kind[1:] >= 0)
            at = np.flatnonzero(inside)
            at = at[contains(candidates.value, hashes[at])]
            pair = kind[at] << 32 | (kind[at + 1] if size else 0)
            _, first, which, found = np.unique(pair, return_index=True, return_inverse=True, return_counts=True)
            last = codes[at[first] + size]
            texts = [texts[k] + b" " + words[w] if size else texts[k] for k, w in zip(kind[at[first]].tolist(), last.tolist())]
            kind = np.full(len(inside), -1, np.int64)
            kind[at] = which
            phrases += texts
            n.append(found)
        yield from _slices({"lang": pa.repeat(lang, len(phrases)), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                            "n": np.concatenate(n).astype(np.int64)})

    return docs.mapInArrow(lambda b: _blocks(b, counted), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _parts(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def frequent_phrases(docs: DataFrame) -> DataFrame:
    """All phrases of up to LONGEST words with at least SUPPORT occurrences (lang, phrase, n), and the null phrase per lang."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "phrases")
    candidates = None
    for sizes in ((1, 2), (3, LONGEST)):
        bits = bitmap(mine_shards(docs, sizes, candidates), "hash")
        candidates = spark.sparkContext.broadcast(bits | candidates.value if candidates else bits)
    count_phrases(docs, candidates).filter((F.col("n") >= SUPPORT) | F.col("phrase").isNull()).write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts")


def find_collocations(docs: DataFrame, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of every language by score.

    Columns: ``lang``, ``rank``, ``phrase``; its occurrences ``a``, those of its two
    parts ``l`` and ``r``, all words of the language ``n``, and ``score`` in
    millionths of the parts' mean.
    """
    counts = frequent_phrases(docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")))
    known = counts.filter("phrase is not null")
    phrases = known.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).withColumn("size", F.size("words")).filter("size > 1")

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: _parts(F.col("words"), i, n)))))
    longer = phrases.filter("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = phrases.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < WITHIN * F.col("a"), F.lit(True)))

    cuts = F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.array(
        F.struct(k.alias("k"), F.lit("l").alias("side"), _parts(F.col("words"), F.lit(1), k).alias("part")),
        F.struct(k.alias("k"), F.lit("r").alias("side"), _parts(F.col("words"), k + 1, F.col("size") - k).alias("part"))))))
    parts = free.select("lang", "phrase", "a", cuts.alias("cut")).select("lang", "phrase", "a", "cut.*")
    sides = join_lookup(parts, known.withColumnRenamed("phrase", "part"), ["lang", "part"], "inner").groupBy("lang", "phrase", "a").agg(
        *[F.max(F.when((F.col("k") == k) & (F.col("side") == side), F.col("n"))).alias(f"{side}{k}") for k in range(1, LONGEST) for side in "lr"])

    def weighed(k: int) -> Column:
        left, right = F.col(f"l{k}"), F.col(f"r{k}")
        score = F.call_function("div", F.col("a").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)"), (left + right).cast("decimal(20,0)"))
        return F.when(left.isNotNull(), F.struct(score.cast("long").alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))

    scored = sides.select("lang", "phrase", "a", F.array_min(F.array(*[weighed(k) for k in range(1, LONGEST)])).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    totals = counts.filter("phrase is null").select("lang", "n")
    return join_lookup(ranked, totals, ["lang"], "inner").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
