"""The k-th highest value of many columns at once, without sorting them.

A sketch brackets each wanted value, and one pass over the rows counts what lies
above the bracket.  Only values inside it travel and are put in order, so 20
cut-offs of a billion rows move a few million values.  A bracket that misses is seen
from the counts, and that column is then searched without one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.operators.ranking import running_totals

#: Rank error of the sketch, as a share of the rows, and half the width of a bracket.
SKETCH_ERROR, MARGIN = 0.0005, 0.002
EVERYTHING = (float("-inf"), float("inf"))


def _search(df: DataFrame, columns: Mapping[str, Column], ranks: Mapping[str, int],
            brackets: Mapping[str, tuple[float, float]]) -> dict[str, float]:
    """The ``ranks``-th highest value of each column in ``brackets`` whose bracket holds it."""
    cells = F.array(*[
        F.when(columns[name] >= F.lit(low), F.struct(
            F.lit(name).alias("name"), F.lit(ranks[name]).alias("rank"), (columns[name] > F.lit(high)).alias("above"),
            F.when(columns[name] <= F.lit(high), columns[name]).alias("value")))
        for name, (low, high) in brackets.items()])
    counts = df.select(F.explode(F.filter(cells, lambda c: c.isNotNull())).alias("c")).select("c.*").groupBy(
        "name", "rank", "above", "value").agg(F.count(F.lit(1)).alias("n"))
    higher = F.col("tot_n") - F.col("cum_n")
    found = running_totals(counts, ["name"], ["above", "value"], ["n"]).filter(
        ~F.col("above") & (higher < F.col("rank")) & (higher + F.col("n") >= F.col("rank")))
    return {r["name"]: r["value"] for r in found.select("name", "value").collect()}


def top_cutoffs(df: DataFrame, columns: Mapping[str, Column], parts: int = 10) -> dict[str, tuple[int, float | None]]:
    """Per column: how many values it has (null left out), and the k-th highest of them, k being a ``parts``-th, rounded down.

    The value is None where k is 0.  NaN must have been replaced by null.
    """
    share = 1 - 1 / parts
    around = F.array(F.lit(max(share - MARGIN, 0.0)), F.lit(min(share + MARGIN, 1.0)))
    row = df.agg(*[a for i, c in enumerate(columns.values()) for a in (
        F.count(c).alias(f"n{i}"), F.percentile_approx(c, around, int(1 / SKETCH_ERROR)).alias(f"q{i}"))]).collect()[0]
    sizes = {name: row[f"n{i}"] for i, name in enumerate(columns)}
    ranks = {name: n // parts for name, n in sizes.items()}
    brackets = {name: tuple(row[f"q{i}"]) for i, name in enumerate(columns) if ranks[name]}
    found = _search(df, columns, ranks, brackets) if brackets else {}
    missed = {name: EVERYTHING for name in brackets if name not in found}
    found |= _search(df, columns, ranks, missed) if missed else {}
    return {name: (n, found.get(name)) for name, n in sizes.items()}
