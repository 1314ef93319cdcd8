"""Find credentials in texts: known shapes, and tokens that pass a battery of randomness tests.

Known shapes are assignments (``password = ...``), access keys and long
hexadecimal runs.  Besides, every long token is tested for randomness.  Its
encoding (hexadecimal, base 32, digits with letters of one case or of both, or
base 64) is inferred from its characters, and three statistics are computed over its positions in that alphabet:

* chi-squared distance of the character counts from a uniform alphabet,
* number of runs of one character class (lower case, upper case, digit),
* serial correlation of neighbouring characters.

A token must not contradict randomness in any of them, and must contradict
natural text: words repeat few letters often and rarely change class.  How many
natural tokens would pass by chance depends on the number and length of tokens,
so the second decision controls the false-discovery rate (Benjamini-Hochberg)
within each band of lengths, over all tokens of the collection.

Everything runs as built-in functions.  Only one row per length band reaches the
Spark driver.  A null text counts as empty and has no secrets; repeated rows get
equal results; other columns are passed through.
"""

from __future__ import annotations

from collections import Counter
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.llm.columns import let

#: Assignment of a value to a name that holds credentials; group 2 is the value.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Tokens tested for randomness.
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
#: Order of kinds among spans with the same start.
KINDS = ("assign", "access", "hex", "random")

#: Alphabets in the order of their digits, by encoding, the narrowest first.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "upper36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Encodings with the whole alphabet in one case.
ONE_CASE = ("base32", "upper36", "lower36")
#: Chance that two letters of a natural text are equal, and that neighbours differ in class.
TEXT_REPEAT, TEXT_CHANGE = 0.065, 0.2
#: Chance that a letter of a natural text is one of a to f.
TEXT_HEX = 0.3
#: About how many in a hundred letters of western European texts are a, b, c, ...
TEXT_LETTERS = (8.5, 1.6, 3.2, 4.5, 14.0, 1.4, 1.9, 3.0, 6.8, 0.4, 0.6, 4.5, 2.8, 7.6, 6.2, 1.9, 0.6, 6.7, 7.4, 6.8, 4.1, 1.2, 1.1, 0.3, 0.8, 0.5)
#: Standard deviations that each statistic may lie from its mean under randomness.
RANDOM_BAND = 3.5
#: First lengths of the bands within which false discoveries are controlled.
LENGTH_BANDS = (20, 32, 48, 80)

_SPAN = "array<struct<start:int,rank:int,kind:string,end:int,evidence:double,band:int>>"


def _spans(text: Column, pattern: str, kind: str, value_group: int = 0, least: int = 1) -> Column:
    """Matches of ``pattern`` as spans in code points, those with a short value group dropped.

    The pieces between matches come from a split by the same pattern, so their
    lengths and those of the matches add up to the positions.
    """
    def located(found: Column) -> Column:
        parts = F.arrays_zip(
            F.split(text, pattern, -1).alias("gap"), found.alias("hit"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

        def step(acc: Column, p: Column) -> Column:
            begin = acc["at"] + F.length(p["gap"])
            end = begin + F.coalesce(F.length(p["hit"]), F.lit(0))
            span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                            end.alias("end"), F.lit(None).cast("double").alias("evidence"), F.lit(None).cast("int").alias("band"))
            more = F.length(p["value"]) >= least
            return F.struct(end.alias("at"), F.when(more, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

        return F.aggregate(parts, start, step, lambda acc: acc["spans"])

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) == 0, F.array().cast(_SPAN)).otherwise(located(found)))


def encoding(token: Column) -> Column:
    """The narrowest alphabet holding every character of ``token``; URL-safe base 64 counts as base 64."""
    return (F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex")
            .when(token.rlike("^[A-Z2-7]+$"), "base32").when(token.rlike("^[A-Z0-9]+$"), "upper36")
            .when(token.rlike("^[a-z0-9]+$"), "lower36").when(token.rlike("^[A-Za-z0-9]+$"), "base62").otherwise("base64"))


def class_change(letters: str) -> float:
    """Chance that two random characters of an alphabet differ in class."""
    kinds = Counter("u" if c.isupper() else "l" if c.islower() else "d" if c.isdigit() else "s" for c in letters)
    return 1 - sum((n / len(letters)) ** 2 for n in kinds.values())


def letter_odds(letters: str) -> list[float]:
    """Per character of an alphabet, the log of how much likelier it is among random letters than in a text; 0 for digits."""
    even = sum(TEXT_LETTERS) / len(TEXT_LETTERS)
    return [log(even / TEXT_LETTERS[ord(c.lower()) - ord("a")]) if c.isalpha() else 0.0 for c in letters]


def randomness(token: Column) -> Column:
    """Statistics of one token: struct<uniform, runs, serial, evidence>.

    The first three are standard scores under randomness.  ``evidence`` is half
    the squared joint score against natural text (0 where the token looks
    natural), so that exp(-evidence) bounds the chance of such a natural token.
    Keys with letters of one case change class less often.  Their evidence is the
    log-likelihood ratio of their letters and changes, which the same bound holds for.
    """
    def scores(enc: Column) -> Column:
        alphabet, size, change = F.lit(None).cast("string"), F.lit(None).cast("double"), F.lit(None).cast("double")
        for name, letters in ALPHABETS.items():
            alphabet = F.when(enc == name, letters).otherwise(alphabet)
            size = F.when(enc == name, float(len(letters))).otherwise(size)
            change = F.when(enc == name, class_change(letters)).otherwise(change)
        odds = F.lit(None).cast("array<double>")
        for name in ONE_CASE:
            odds = F.when(enc == name, F.array(*map(F.lit, letter_odds(ALPHABETS[name])))).otherwise(odds)
        plain = F.translate(F.when(enc == "hex", F.lower(token)).otherwise(token), "-_", "+/")
        digits = let(F.struct(plain.alias("t"), alphabet.alias("a")),
                     lambda s: F.transform(F.split(s["t"], ""), lambda c: F.instr(s["a"], c).cast("double") - 1))
        classes = F.split(F.translate(token, ALPHABETS["base64"] + "-_", "u" * 26 + "l" * 26 + "d" * 10 + "ssss"), "")
        return let(F.struct(digits.alias("x"), classes.alias("c"), size.alias("k"), change.alias("change"), odds.alias("odds")), measured)

    def measured(s: Column) -> Column:
        x, c, k = s["x"], s["c"], s["k"]
        n = F.size(x).cast("double")
        squares = F.aggregate(F.array_distinct(x), F.lit(0.0),
                              lambda a, d: a + F.pow(F.size(F.filter(x, lambda y: y == d)).cast("double"), F.lit(2.0)))
        pairs = F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1),
                           lambda a, b: (a - (k - 1) / 2) * (b - (k - 1) / 2))
        changes = F.aggregate(
            F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), lambda a, b: (a != b).cast("double")),
            F.lit(0.0), lambda a, b: a + b)
        rare = F.when(s["odds"].isNotNull(), F.aggregate(x, F.lit(0.0), lambda a, d: a + F.get(s["odds"], d.cast("int"))))
        sums = F.struct(n.alias("n"), k.alias("k"), s["change"].alias("change"), rare.alias("rare"), F.size(F.filter(c, lambda a: a != "d")).alias("letters"), squares.alias("squares"), changes.alias("changes"),
                        F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b).alias("serial"))
        return let(sums, judged)

    def judged(s: Column) -> Column:
        n, k, change = s["n"], s["k"], s["change"]
        uniform = (s["squares"] * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
        runs = (s["changes"] - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change))
        serial = s["serial"] / ((k * k - 1) / 12) / F.sqrt(n - 1)
        equal_pairs, natural = (s["squares"] - n) / 2, n * (n - 1) / 2 * TEXT_REPEAT
        # a hexadecimal token repeats as much as a text does; that all its letters are a to f speaks against one
        repeats = F.when(k == 16, 0.0).otherwise((natural - equal_pairs) / F.sqrt(natural * 1.5))
        mixed = (s["changes"] - (n - 1) * TEXT_CHANGE) / F.sqrt((n - 1) * TEXT_CHANGE * (1 - TEXT_CHANGE))
        joint = F.greatest((repeats + mixed) / F.when(k == 16, 1.0).otherwise(2.0 ** 0.5), F.lit(0.0))
        ratio = (s["rare"] + s["changes"] * F.log(change / TEXT_CHANGE)
                 + (n - 1 - s["changes"]) * F.log((1 - change) / (1 - TEXT_CHANGE)))
        evidence = F.when(s["rare"].isNotNull(), F.greatest(ratio, F.lit(0.0))).otherwise(
            joint * joint / 2 + F.when((k == 16) & (joint > 0), -s["letters"] * F.log(F.lit(TEXT_HEX))).otherwise(0.0))
        return F.struct(uniform.alias("uniform"), runs.alias("runs"), serial.alias("serial"), evidence.alias("evidence"))

    return let(encoding(token), scores)


def _random_spans(text: Column) -> Column:
    """Tokens that don't contradict randomness, with their evidence against natural text."""
    def tested(span: Column) -> Column:
        token = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        band = sum((F.when(span["end"] - span["start"] >= b, 1).otherwise(0) for b in LENGTH_BANDS[1:]), F.lit(0))
        passed = lambda r: F.greatest(F.abs(r["uniform"]), F.abs(r["runs"]), F.abs(r["serial"])) <= RANDOM_BAND
        return let(randomness(token), lambda r: F.struct(
            span["start"].alias("start"), span["rank"].alias("rank"), span["kind"].alias("kind"), span["end"].alias("end"),
            F.when(passed(r), r["evidence"]).otherwise(0.0).alias("evidence"), band.alias("band")))

    return F.transform(_spans(text, TOKEN, "random"), tested)


def evidence_limits(tokens: DataFrame, rate: float) -> dict[int, float]:
    """Least evidence per length band that keeps the false-discovery rate at ``rate``.

    ``tokens`` has one row per token: ``band`` and ``evidence``.  Evidence is
    counted in steps of 0.1 up to 100, so the ranking runs over a small table.
    """
    step = F.floor(F.least(F.col("evidence"), F.lit(100.0)) * 10)
    counts = tokens.groupBy("band", step.alias("step")).agg(F.count(F.lit(1)).alias("n"))
    stronger = Window.partitionBy("band").orderBy(F.desc("step"))
    ranked = counts.withColumn("found", F.sum("n").over(stronger)).withColumn("all", F.sum("n").over(Window.partitionBy("band")))
    good = ranked.filter(F.exp(-F.col("step") / 10) <= rate * F.col("found") / F.col("all"))
    return {r["band"]: r["step"] / 10 for r in good.groupBy("band").agg(F.min("step").alias("step")).collect()}


def find_secrets(docs: DataFrame, text: str = "text", rate: float = 0.001) -> DataFrame:
    """Add ``secrets``: array<struct<start, rank, kind, end, ...>> in order of start and kind.

    Positions count code points, ends are exclusive.  Random tokens that overlap
    a known shape are left out, since that shape reports them.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(_spans(body, ASSIGN, "assign", 2, 8), _spans(body, ACCESS, "access"), _spans(body, HEX, "hex"))
    limits = evidence_limits(docs.select(F.explode(_random_spans(body)).alias("s")).select("s.band", "s.evidence"), rate)
    limit = F.lit(None).cast("double")

    def chosen(s: Column) -> Column:
        least = limit
        for band, value in limits.items():
            least = F.when(s["band"] == band, value).otherwise(least)
        return F.coalesce(s["evidence"] >= least, F.lit(False))

    def joined(base: Column) -> Column:
        free = F.filter(_random_spans(body), lambda s: chosen(s) & ~F.exists(
            base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
        return F.sort_array(F.concat(base, free))

    return docs.withColumn("secrets", let(known, joined))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]", text: str = "text", rate: float = 0.001) -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; overlapping ones by a single mark."""
    found = find_secrets(docs, text, rate)
    body = F.col(text)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(body, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] < acc["at"], acc["kept"]).otherwise(F.concat(acc["kept"], gap, F.lit(mark))).alias("kept"))

    clean = F.aggregate("secrets", start, step,
                        lambda acc: F.concat(acc["kept"], F.substring(body, acc["at"] + 1, F.length(body))))
    return found.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(body)).drop("secrets")
