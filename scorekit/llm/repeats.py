"""Remove every passage of a text that occurred before, in the same text or an earlier one.

Strings of LENGTH bytes are judged.  The index is a family of suffix arrays: sorted
tables of suffixes of the texts read so far.  Texts come in batches, in order of
their id.  A batch gets a suffix array of its own, which is merge-scanned against
the existing levels for long matches and then becomes a level; levels of equal size
are merged, so their number grows with the logarithm of the batches.  Each batch sorts
the levels again, so the last one, which no other has to read, is the largest.

A suffix array of every byte would be many times the texts.  Here it is sparse:
within each window of LENGTH bytes, the piece with the smallest hash is the
anchor.  Equal windows have equal anchors, and neighbouring windows mostly share
theirs.  A suffix is kept where the anchor changes.  Its sort key is the anchor,
then a fingerprint of all bytes under windows with that anchor, since only
equality of long beginnings matters:

* equal fingerprints: all these windows have occurred before;
* equal anchors only: a passage begins or ends here.  Then the windows themselves
  are compared, in a last pass over the texts.

Anchors that occur once can't match.  They are found first and left out with a
bitmap of fixed size.  Matches never cross texts.  A null text is empty.  Of rows
with equal id and text, each is judged as if it were the only one.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.llm.bitmaps import bitmap, contains
from scorekit.llm.shingles import mix
from scorekit.session import checkpoint_root, run_folder

LENGTH, PIECE = 100, 64
#: Windows of a suffix at most.
REACH = LENGTH - PIECE + 1
#: Batches in which a table is read.  All but the last are indexed for later ones, and hold this share of the documents.
BATCHES, INDEXED = 4, 0.25
#: Bytes hashed at a time, few enough to stay in a processor's cache; a longer text is hashed as a whole.
BLOCK = 200_000

_BYTES = np.random.default_rng(20240301).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0xD1342543DE82EF95
_POWER = {n: np.uint64(pow(_BASE, n, 2**64)) for n in (1, 2, 4, 8, 16, 32)}


def window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every start of a window: the hash of its LENGTH bytes, and that of its anchor."""
    h = {1: _BYTES[data]}
    for n in (1, 2, 4, 8, 16, 32):
        h[2 * n] = h[n][:-n] * _POWER[n] + h[n][n:]
    count = len(data) - LENGTH + 1
    whole = (h[64][:count] * _POWER[32] + h[32][64:64 + count]) * _POWER[4] + h[4][96:96 + count]
    low = mix(h[PIECE])
    for n in (1, 2, 4, 8, 16):
        low = np.minimum(low[:-n], low[n:])
    rest = REACH - 32
    return mix(whole), np.minimum(low[:count], low[rest:rest + count])


class Suffixes:
    """The kept suffixes of a block of texts: text number, start, windows beyond the first, anchor and fingerprint."""

    def __init__(self, raw: list[bytes]) -> None:
        size = np.array([len(r) for r in raw])
        ends = np.cumsum(size)
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        if len(data) < LENGTH:
            self.whole = self.anchor = self.print = np.zeros(0, np.uint64)
            self.text = self.start = self.more = self.first = np.zeros(0, np.int64)
            return
        self.whole, low = window_hashes(data)
        text = np.repeat(np.arange(len(raw)), size)[:len(low)]
        inside = np.arange(len(low)) + LENGTH <= ends[text]
        new = np.ones(len(low), dtype=bool)
        new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        at = np.arange(len(low))
        new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % REACH == 0
        first = np.flatnonzero(new)
        more = np.diff(np.append(first, len(low))) - 1
        good = inside[first]
        self.first, self.more = first[good], more[good]
        self.anchor, self.text = low[self.first], text[self.first]
        self.start = self.first - (ends - size)[self.text]
        self.print = mix(self.whole[self.first] * _POWER[1] + self.whole[self.first + self.more] * _POWER[2] + self.more.astype(np.uint64))


    def periodic(self) -> np.ndarray:
        """Whether two windows of the same suffix are equal, as in text that repeats itself at once."""
        n = self.more + 1
        of = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        keys = np.sort(of.astype(np.uint64) << np.uint64(40) | self.whole[self.first[of] + within] >> np.uint64(24))
        equal = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)
        return np.bincount(equal.astype(np.int64), minlength=len(n)) > 0

    def only(self, good: np.ndarray) -> Suffixes:
        """Drop all suffixes but ``good``."""
        for name in ("first", "more", "anchor", "text", "start", "print"):
            setattr(self, name, getattr(self, name)[good])
        return self


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and texts of a few documents at a time."""
    ids, raw, size = [], [], 0
    for batch in batches:
        for i, t in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            ids.append(i)
            raw.append((t or "").encode("utf-8", "surrogatepass"))
            size += len(raw[-1])
            if size >= BLOCK:
                yield np.array(ids, np.int64), raw
                ids, raw, size = [], [], 0
    if ids:
        yield np.array(ids, np.int64), raw


def _places(ids: np.ndarray, raw: list[bytes], text: np.ndarray, start: np.ndarray) -> dict[str, np.ndarray]:
    """Document and place of each row.  The place starts with a digest of the text, which tells rows of equal id apart."""
    digest = np.array([zlib.crc32(r) & 0x7FFFFFFF for r in raw], dtype=np.int64)
    return {"doc": ids[text], "place": digest[text] << 32 | start}


def repeated_anchors(docs: DataFrame) -> DataFrame:
    """Beginnings of the anchors that occur more than once (column anchor).

    They travel as arrays, one per part of the hash range.  An array holds the next 32
    bits of each anchor, more than a bitmap tells apart.
    """
    wanted = max(64, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    lead = (wanted - 1).bit_length()
    parts = 1 << lead
    rest = np.uint64(32 - lead)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def out() -> pa.RecordBatch:
            every = np.sort(np.concatenate(held)) >> rest
            cuts = np.searchsorted(every, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
            short = every.astype(np.uint32)
            return pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32()), "anchors": [short[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})

        for _, raw in _blocks(batches):
            s = Suffixes(raw)
            held += [s.anchor, s.anchor[s.periodic()]]
            if len(held) == 400:
                yield out()
                held.clear()
        if held:
            yield out()

    def counted(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.sort(np.concatenate([np.frombuffer(x, np.uint32) for b in batches for x in b.column("anchors").to_pylist()]))
        again = np.unique(every[1:][every[1:] == every[:-1]]).astype(np.uint64)
        whole = (np.uint64(key[0].as_py()) << np.uint64(32) | again) << rest
        yield pa.RecordBatch.from_pydict({"anchor": whole.view(np.int64)})

    return docs.mapInArrow(dealt, "part int, anchors binary").groupBy("part").applyInArrow(counted, "anchor long")


SUFFIX = "anchor long, print long, doc long, place long, more int, periodic boolean"


def suffix_array(docs: DataFrame, repeated: object) -> DataFrame:
    """Suffixes of all texts whose anchor is repeated (columns as in SUFFIX)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, raw in _blocks(batches):
            s = Suffixes(raw)
            s.only(contains(repeated.value, s.anchor))
            yield pa.RecordBatch.from_pydict({"anchor": s.anchor.view(np.int64), "print": s.print.view(np.int64), **_places(ids, raw, s.text, s.start),
                                              "more": s.more.astype(np.int32), "periodic": s.periodic()})

    return docs.mapInArrow(run, SUFFIX)


def _in_order(rows: DataFrame, keys: list[str], schema: str, judge: Callable[[dict, dict], dict]) -> DataFrame:
    """Stream rows sorted by ``keys`` through ``judge``, which gets a batch and the row before it (empty at the start)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: dict = {}
        for b in batches:
            if b.num_rows:
                columns = {n: b.column(n).to_numpy(zero_copy_only=False) for n in b.schema.names}
                yield pa.RecordBatch.from_pydict(judge(columns, before))
                before = {n: c[-1] for n, c in columns.items()}

    return rows.repartition(keys[0]).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _as_before(columns: dict, before: dict, *names: str) -> np.ndarray:
    """Whether each row equals the one before it in all of ``names``."""
    same = np.ones(len(columns[names[0]]), dtype=bool)
    for n in names:
        c = columns[n]
        same[1:] &= c[1:] == c[:-1]
        same[0] &= bool(before) and c[0] == before[n]
    return same


def merge_scan(levels: DataFrame) -> DataFrame:
    """Sort suffixes together and tell what each begins: ``again`` (its whole print occurred before) and ``other`` (it has windows to compare: its anchor did, with another print, or it is periodic)."""
    def judge(c: dict, before: dict) -> dict:
        anchor, again = _as_before(c, before, "anchor"), _as_before(c, before, "anchor", "print")
        same_row = _as_before(c, before, "anchor", "print", "doc", "place")
        return {**c, "again": again & ~same_row, "other": anchor & ~again | c["periodic"], "copy": same_row}

    return _in_order(levels, ["anchor", "print", "doc", "place"],
                     f"{SUFFIX}, fresh boolean, again boolean, other boolean, copy boolean", judge)


class SuffixLevels:
    """The index family: sorted levels in a folder, each with the number of batches it holds."""

    def __init__(self, spark: object, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.levels: list[tuple[int, DataFrame]] = []
        self.written = 0

    def _write(self, rows: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/level-{self.written}"
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def add(self, batch: DataFrame, last: bool) -> DataFrame:
        """Scan a new suffix array against all levels and take it in, unless it is the ``last``.

        Returns its scanned rows, with ``fresh`` true; older rows appear where an anchor is new in this batch.
        """
        both = batch.withColumn("fresh", F.lit(True))
        for _, level in self.levels:
            both = both.unionByName(level.withColumn("fresh", F.lit(False)))
        found = self._write(merge_scan(both).filter("fresh or other"))
        if last:
            return found
        own = found.filter("fresh and not again and not copy").select("anchor", "print", "doc", "place", "more", "periodic")
        held = 1
        while self.levels and self.levels[-1][0] == held:
            size, level = self.levels.pop()
            own, held = own.unionByName(level), held + size
        self.levels.append((held, self._write(own.sortWithinPartitions("anchor", "print")) if held > 1 else own))
        return found


def spot(doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A hash of where a suffix starts."""
    return mix(doc.view(np.uint64) * np.uint64(_BASE) + place.view(np.uint64))


def with_spots(rows: DataFrame) -> DataFrame:
    """Hashes of where the suffixes of ``rows`` start (column spot)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_pydict({"spot": spot(b.column("doc").to_numpy(), b.column("place").to_numpy()).view(np.int64)})

    return rows.select("doc", "place").mapInArrow(run, "spot long")


def repeated_windows(docs: DataFrame, open_: object) -> DataFrame:
    """Single windows that occurred before (doc, place), of the suffixes that start at the spots of ``open_``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, raw in _blocks(batches):
            s = Suffixes(raw)
            at = _places(ids, raw, s.text, s.start)
            s.only(contains(open_.value, spot(at["doc"], at["place"])))
            n = s.more + 1
            within = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
            of = np.repeat(np.arange(len(n)), n)
            yield pa.RecordBatch.from_pydict({"window": s.whole[s.first[of] + within].view(np.int64), **_places(ids, raw, s.text[of], s.start[of] + within)})

    def judge(c: dict, before: dict) -> dict:
        again = _as_before(c, before, "window") & ~_as_before(c, before, "window", "doc", "place")
        return {"doc": c["doc"][again], "place": c["place"][again]}

    return _in_order(docs.mapInArrow(run, "window long, doc long, place long"), ["window", "doc", "place"], "doc long, place long", judge)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", batches: int = BATCHES) -> DataFrame:
    """One row per document: ``key``, ``n_bytes``, ``kept`` (the remaining bytes) and ``spans`` (array<struct<start, end>> removed)."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    number = F.coalesce(F.col(key).cast("long"), F.lit(-2**63))
    source = docs.select(number.alias("id"), F.col(text).alias("text"))
    repeated = spark.sparkContext.broadcast(bitmap(repeated_anchors(source), "anchor"))
    index = SuffixLevels(spark, run_folder(spark, "repeats"))
    cuts = source.agg(F.percentile_approx("id", [INDEXED * i / (batches - 1) for i in range(1, batches)], 10000)).first()[0] or [] if batches > 1 else []
    edges = [None, *sorted(set(cuts)), None]
    found = []
    for low, high in zip(edges, edges[1:]):
        last = len(found) == len(edges) - 2
        part = source
        part = part if low is None else part.filter(F.col("id") > low)
        part = part if high is None else part.filter(F.col("id") <= high)
        found.append(index.add(suffix_array(part, repeated), last))
    repeated.destroy()
    every = found[0]
    for f in found[1:]:
        every = every.unionByName(f)
    # of suffixes with equal prints the first stands for all
    firsts = every.filter("fresh and not again").join(every.filter("other").select("anchor").distinct(), "anchor", "left_semi")
    open_ = spark.sparkContext.broadcast(bitmap(with_spots(firsts), "spot"))
    spans = every.filter("fresh and again").select("doc", "place", "more").unionByName(
        repeated_windows(source, open_).withColumn("more", F.lit(0)))
    start = F.col("place").bitwiseAND(2**32 - 1).cast("int")
    removed = spans.groupBy("doc", F.shiftright("place", 32).cast("int").alias("digest")).agg(
        merged_spans(F.collect_list(F.struct(start.alias("start"), (start + F.col("more") + LENGTH).alias("end")))).alias("found"))
    rows = docs.select(F.col(key).alias("key"), number.alias("id"), F.col(text).alias("text"),
                       F.crc32(F.coalesce(F.col(text), F.lit(""))).bitwiseAND(2**31 - 1).cast("int").alias("mark"))
    # texts without any repeat needn't meet the spans, so only the others are shuffled
    removed = removed.checkpoint()
    open_.destroy()
    touched = spark.sparkContext.broadcast(bitmap(removed.select(F.xxhash64("doc").alias("spot")), "spot"))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    marked = rows.withColumn("spot", F.xxhash64("id"))

    def chosen(inside: bool) -> DataFrame:
        def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in parts:
                yield b.filter(pa.array(contains(touched.value, b.column("spot").to_numpy().view(np.uint64)) == inside))

        return marked.mapInArrow(run, marked.schema)

    again = chosen(True)
    spans_of = again.join(removed, (again["id"] == removed["doc"]) & (again["mark"] == removed["digest"]), "left").select(
        "key", "text", F.coalesce("found", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))
    whole = F.coalesce("text", F.lit(""))
    untouched = chosen(False).select("key", F.octet_length(whole).cast("long").alias("n_bytes"), whole.cast("binary").alias("kept"), empty.alias("spans"))

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts:
            raw = [(t or "").encode("utf-8", "surrogatepass") for t in b.column("text").to_pylist()]
            kept = []
            for r, gone in zip(raw, b.column("spans").to_pylist()):
                ends = [0, *(s["end"] for s in gone)]
                kept.append(b"".join(r[a:z] for a, z in zip(ends, [*(s["start"] for s in gone), len(r)])))
            yield pa.RecordBatch.from_arrays([b.column("key"), pa.array([len(r) for r in raw], pa.int64()), pa.array(kept, pa.binary()), b.column("spans")],
                                             names=["key", "n_bytes", "kept", "spans"])

    kind = dict(docs.dtypes)[key]
    shortened = spans_of.mapInArrow(cut, f"key {kind}, n_bytes long, kept binary, spans array<struct<start:int,end:int>>")
    return shortened.unionByName(untouched).withColumnRenamed("key", key)


def merged_spans(found: Column) -> Column:
    """Overlapping and touching spans joined, in order; an empty array for null."""
    none = F.array().cast("array<struct<start:int,end:int>>")
    joined = F.aggregate(F.sort_array(F.coalesce(found, none)), F.struct(none.alias("done"), F.lit(None).cast("struct<start:int,end:int>").alias("last")), lambda s, x: (
        F.when(s["last"].isNull(), F.struct(s["done"].alias("done"), x.alias("last")))
        .when(x["start"] <= s["last"]["end"], F.struct(s["done"].alias("done"), F.struct(
            s["last"]["start"].alias("start"), F.greatest(s["last"]["end"], x["end"]).alias("end")).alias("last")))
        .otherwise(F.struct(F.array_append(s["done"], s["last"]).alias("done"), x.alias("last")))),
        lambda s: F.when(s["last"].isNull(), s["done"]).otherwise(F.array_append(s["done"], s["last"])))
    return joined
