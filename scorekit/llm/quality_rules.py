"""Rules that keep or drop documents by the shape of their text.

Hard rules look at length and repetition.  The last rule compares a document
with its language: the shares of character classes, and the shares of the
language's commonest words, against the same histograms over all documents of
that language.  The measure is the Jensen-Shannon distance (0 equal, 1 disjoint).
Short texts scatter widely around any reference, so the word histogram counts
only from a minimum number of words.

Built-in functions only.  Texts are read once: the histograms of all documents
are checkpointed, summed into one reference per language, and compared with it.
Every language has a reference of its characters; one of words needs a list of
common words.  A null text has no words.  Documents without a language, or in one
too rare for a reference of its own, have no distance, and only the hard rules judge
them.  Repeated rows count each; other columns are passed through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.llm.columns import let, words
from scorekit.operators.levels import join_lookup
from scorekit.session import checkpoint_root

SYMBOLS = r"[#*$%&|<>]+"
#: Character classes of the histogram besides lower-case ASCII letters; the rest is counted as other.
CLASSES = {"upper": "[A-Z]+", "digit": "[0-9]+", "mark": r"[.,;:!?'\"()-]+", "symbol": r"[#*$%&|<>{}\[\]=+_/\\@^~`]+"}
#: Commonest words by language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "ist", "nicht"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "por", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}

LEAST_WORDS = 50
#: Words from which the histogram of common words counts.
LEAST_WORDS_COMMON = 100
#: Words a language needs for a reference of its own.
LEAST_REFERENCE_WORDS = 2000
#: Largest distances of a document kept.
MOST_CLASS_DISTANCE, MOST_WORD_DISTANCE = 0.26, 0.25


def repeated_words(found: Column) -> Column:
    """Words inside 3-word windows that occur twice or more; every occurrence counts."""
    def covered(keyed: Column) -> Column:
        same = lambda w, i: F.coalesce(w["h"] == F.get(keyed, i)["h"], F.lit(False))
        again = F.filter(keyed, lambda w, i: same(w, i - 1) | same(w, i + 1))
        return let(F.sort_array(F.transform(again, lambda w: w["i"])),
                   lambda at: F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                                          lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
                                          lambda a: a["n"]))

    windows = F.transform(F.sequence(F.lit(0), F.size(found) - 3), lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)))
    counted = let(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)))
    return F.when(F.size(found) < 3, 0).otherwise(counted).cast("long")


def class_counts(solid: Column, rest: Column) -> Column:
    """Lower-case letters, characters of each of CLASSES, and all others.

    ``solid`` is the number of characters but blanks; ``rest`` the text without
    lower-case letters and blanks, which is short in most texts.
    """
    each = let(rest, lambda t: F.array(F.length(t), *[F.length(t) - F.length(F.regexp_replace(t, p, "")) for p in CLASSES.values()]))
    return let(each, lambda n: F.transform(F.concat(
        F.array(solid - n[0]), F.slice(n, 2, len(CLASSES)), F.array(2 * n[0] - F.aggregate(n, F.lit(0), lambda a, b: a + b))),
        lambda x: x.cast("double")))


def js_distance(counts: Column, shares: Column) -> Column:
    """Jensen-Shannon distance of two histograms (base 2); null when ``counts`` is empty or there are no ``shares``."""
    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return let(total, lambda t: F.when((t > 0) & shares.isNotNull(), F.sqrt(F.greatest(F.lit(0.0), F.aggregate(
        F.zip_with(counts, shares, lambda n, q: (term(n / t, q) + term(q, n / t)) / 2), F.lit(0.0), lambda a, b: a + b)))))


def common_word_counts(found: Column, lang: Column, common: dict[str, list[str]]) -> Column:
    """Occurrences of each common word of ``lang`` among ``found``, then of all other words; null for other languages.

    The common words are set between blanks of their own, so that the length
    lost by removing one of them tells how often it occurs.
    """
    every = sorted({w for own in common.values() for w in own})
    kept = F.filter(found, lambda w: w.isin(every))

    def counted(line: Column, own: list[str]) -> Column:
        each = F.array(*[((F.octet_length(line) - F.octet_length(F.replace(line, F.lit(f" {w} "), F.lit("")))) / (len(w.encode()) + 2)) for w in own])
        return let(each, lambda n: F.concat(n, F.array(F.size(found) - F.aggregate(n, F.lit(0.0), lambda a, b: a + b))))

    def by_language(line: Column) -> Column:
        out = F.lit(None).cast("array<double>")
        for name, own in common.items():
            out = F.when(lang == name, counted(line, own)).otherwise(out)
        return out

    return let(F.concat(F.lit(" "), F.array_join(kept, "  "), F.lit(" ")), by_language)


def language_references(histograms: DataFrame, common: dict[str, list[str]]) -> DataFrame:
    """Shares of classes and common words in every language with enough words."""
    def total(name: str, size: int) -> Column:
        return F.array(*[F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(size)])

    def shares(counts: Column) -> Column:
        return let(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b), lambda t: F.transform(counts, lambda n: n / F.greatest(t, F.lit(1.0))))

    # a language has as many counts of common words as it has common words, and one for the others
    own = F.max(F.when(F.col("common").isNotNull(), F.size("common")))
    sums = histograms.groupBy("language").agg(
        F.sum("n_words").alias("n"), total("classes", len(CLASSES) + 2).alias("c"), total("common", 1 + max(map(len, common.values()))).alias("w"), own.alias("k"))
    return sums.filter(F.col("language").isNotNull() & (F.col("n") >= LEAST_REFERENCE_WORDS)).select(
        "language", shares(F.col("c")).alias("class_shares"),
        F.when(F.col("k").isNotNull(), shares(F.slice("w", F.lit(1), F.col("k")))).alias("word_shares"))


def quality_signals(docs: DataFrame, text: str = "text", lang: str = "lang", common: dict[str, list[str]] | None = None) -> DataFrame:
    """Replace the text by its counts, both distances and the verdict ``kept``.

    ``common`` lists the common words of each language with a word histogram.
    """
    checkpoint_root(docs.sparkSession)
    common = common or COMMON_WORDS
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measured(w: Column) -> Column:
        chars = let(F.struct(F.length(F.array_join(w, "")).alias("solid"), F.regexp_replace(body, r"[a-z\x20\x09-\x0D]+", "").alias("rest")),
                    lambda t: F.struct(t["solid"].cast("long").alias("word_chars"),
                                       (F.length(t["rest"]) - F.length(F.regexp_replace(t["rest"], SYMBOLS, ""))).cast("long").alias("n_symbols"),
                                       class_counts(t["solid"], t["rest"]).alias("classes")))
        return F.struct(
            F.size(w).cast("long").alias("n_words"), chars.alias("chars"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"), common_word_counts(w, F.col(lang), common).alias("common"))

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "base_failed", "kept"]
    others = [c for c in docs.columns if c not in (text, *names)]
    # the other columns travel as one, so none of their names can meet one used here
    counts = docs.select(F.struct(*others).alias("row"), F.col(lang).alias("language"), let(words(body), measured).alias("m")).select(
        "row", "language", "m.n_words", "m.chars.word_chars", "m.chars.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        F.col("m.chars.classes").alias("classes"), F.col("m.common").alias("common")).checkpoint()
    joined = join_lookup(counts, language_references(counts, common), ["language"])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = (F.coalesce(F.col("class_distance"), F.lit(0.0)) <= MOST_CLASS_DISTANCE) & (
        F.coalesce(F.col("word_distance"), F.lit(0.0)) <= MOST_WORD_DISTANCE)
    return (joined.withColumn("class_distance", js_distance(F.col("classes"), F.col("class_shares")))
            .withColumn("word_distance", F.when(F.col("n_words") >= LEAST_WORDS_COMMON, js_distance(F.col("common"), F.col("word_shares"))))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & near).select("row.*", *names))
