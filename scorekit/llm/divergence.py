"""Compare the vocabularies of the sources of a language.

A term is a run of ASCII letters and other characters beyond ASCII.  Each language
keeps the terms found in enough of its documents.  Every source of a language then
has a smoothed share for every kept term, also for those that it never uses, and two
sources are as far apart as their shares summed over all kept terms.

That sum is a product of the matrix of sources and terms with itself, and it is
computed one row at a time: a source looks up each of its terms in the term-major
index and adds what the term changes to a dense accumulator with one entry per other
source.  So the pairs of postings of a term are never rows.  The smoothed shares of
unused terms make no posting.  They enter as a baseline: every kept term counts as
unused on both sides first, and postings correct that.

The index is cut into blocks of terms, and the rows of a language with very many
sources into parts, both of bounded size.  What a task returns is one partial sum per
pair of sources.  All sums are of whole numbers.

Null and empty texts have no terms, but their source is compared like any other.
Null languages and sources are the empty string.  Repeated rows count each; very long
texts are one document; an empty table gives an empty one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.llm.batches import pieces
from scorekit.operators.levels import join_lookup
from scorekit.session import run_folder

TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Documents of a language in which a term must occur.
LEAST_DOCUMENTS = 30
#: Added to every count, and the whole that shares are parts of.
SMOOTHING, WHOLE = 5, 1_000_000_000
#: Counters of a task before they are passed on.
HELD = 400_000
#: Postings of a block: as many as the language has pairs of sources, within these bounds.
BLOCK = (50_000, 2_000_000)
#: Sums that a task holds at once.
SUMS = 4_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) per lang, source and term.  Tasks count before anything is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def out() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, held) in found.items():
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.repeat(lang, len(n)), "source": pa.repeat(source, len(n)), "term": pa.array(n.keys(), pa.binary()).cast(pa.string()),
                    "n": pa.array(n.values(), pa.int64()), "docs": pa.array(map(held.__getitem__, n), pa.int64())})
            found.clear()

        for whole in batches:
            for batch in pieces(whole, 2):
                for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                    terms = TERM.findall((text or "").encode().lower())
                    n, held = found[lang, source]
                    n.update(terms)
                    held.update(set(terms))
                if sum(len(n) for n, _ in found.values()) > HELD:
                    yield from out()
        yield from out()

    partial = docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term counted ``n`` times among ``total``, with ``terms`` kept terms; decimals keep it exact."""
    parts = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.when(terms > 0, F.call_function("div", parts, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1).otherwise(0).cast("long")


def pair_sums(lang: str, part: int, postings: pa.Table, groups: pa.Table) -> pa.Table:
    """Distances between sources over the terms of one block.

    ``postings`` has source, term and share; ``groups`` has each source of the
    language with the share of an unused term (``zero``) and the number of ``parts``
    that the rows are divided into, of which this is number ``part``.
    """
    names = pc.take(groups["source"], pc.sort_indices(groups["source"]))
    zero = pc.take(groups["zero"], pc.sort_indices(groups["source"])).to_numpy()
    term = postings["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(term, kind="stable")
    term = term[order]
    source = pc.index_in(postings["source"], value_set=names.combine_chunks()).to_numpy()[order]
    value = postings["share"].to_numpy()[order]
    starts = np.searchsorted(term, np.arange(term[-1] + 2 if len(term) else 1))
    rows = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[rows], np.arange(len(zero) + 1))
    found = []
    chosen = range(part, len(zero), groups["parts"][0].as_py()) if len(zero) else []
    for g in chosen:
        own = rows[bounds[g]:bounds[g + 1]]
        apart = np.abs(zero - zero[g])
        # terms of this source against the unused terms of all others
        shares = np.sort(value[own])
        sums = np.concatenate([[0], np.cumsum(shares)])
        below = np.searchsorted(shares, zero)
        total = zero * (2 * below - len(own)) + sums[-1] - 2 * sums[below] - len(own) * apart
        # the baseline, and terms that both use, count once per pair
        after = np.arange(len(zero)) > g
        total[after] += (len(starts) - 1) * apart[after]
        sizes = starts[term[own] + 1] - starts[term[own]]
        at = np.arange(int(sizes.sum())) + np.repeat(starts[term[own]] - np.cumsum(sizes) + sizes, sizes)
        mine = np.repeat(value[own], sizes)[source[at] > g]
        at = at[source[at] > g]
        peer, theirs = source[at], value[at]
        np.add.at(total, peer, np.abs(mine - theirs) - np.abs(mine - zero[peer]) - np.abs(zero[g] - theirs) + apart[peer])
        found.append(total)
    first, second = np.repeat(np.array(chosen, np.int64), len(zero)), np.tile(np.arange(len(zero)), len(chosen))
    other = first != second
    low, high = np.minimum(first, second)[other], np.maximum(first, second)[other]
    return pa.table({"lang": pa.repeat(lang, len(low)), "a": pc.take(names, pa.array(low)), "b": pc.take(names, pa.array(high)),
                     "value": np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64)[other]})


def audit_sources(docs: DataFrame, top: int = 50, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """How far each source is from the others of its language, and by which terms it differs most from the language.

    Rows of part ``pair`` hold another source (``item``) and the distance
    (``value``).  Rows of part ``term`` hold the ``top`` terms whose share in the
    source exceeds that in the whole language most.  ``rank`` is from 1 per language,
    source and part.
    """
    spark = docs.sparkSession
    named = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))], F.col(text).alias("text"))
    folder = run_folder(spark, "divergence")
    term_counts(named).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("whole")).filter(F.col("docs") >= LEAST_DOCUMENTS)
    counts.join(kept.drop("docs"), ["lang", "term"]).drop("docs").write.parquet(f"{folder}/kept")
    postings = spark.read.parquet(f"{folder}/kept")

    of_lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("whole").alias("lang_total"))
    of_source = postings.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("used"))
    zeros = {"terms": 0, "lang_total": 0, "total": 0, "used": 0}
    groups = named.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").na.fill(zeros)
    peers = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"), F.sum("used").alias("postings"))
    size = F.least(F.greatest(F.col("sources") * F.col("sources"), F.lit(BLOCK[0])), F.lit(BLOCK[1]))
    layout = peers.select("lang", F.ceil((F.col("postings") + 1) / size).cast("int").alias("blocks"),
                          F.ceil(F.col("sources") * F.col("sources") / SUMS).cast("int").alias("parts"))
    groups = groups.join(layout, "lang").withColumn("zero", share(F.lit(0), F.col("total"), F.col("terms"))).checkpoint()
    shared = join_lookup(postings, groups, ["lang", "source"], "inner").select(
        "lang", "source", "term", "blocks", "parts", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("whole"), F.col("lang_total"), F.col("terms")).alias("usual"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))

    terms = ranked(shared.filter("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value")), "term")

    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    index = shared.select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), part, "source", "term", "share")
    everywhere = groups.select("lang", block, "parts", "source", "zero").select("lang", "block", part, "parts", "source", "zero")
    keys = ["lang", "block", "part"]
    sums = index.groupBy(*keys).cogroup(everywhere.groupBy(*keys)).applyInArrow(
        lambda key, left, right: pair_sums(key[0].as_py(), key[2].as_py(), left, right), "lang string, a string, b string, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = ranked(sums.select("lang", sides.alias("side"), "value").select("lang", "side.*", "value"), "pair")
    return pairs.unionByName(terms.filter(F.col("rank") <= top))
