"""Bin expressions: right-closed numeric bins with reserved ids for gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bin id of null and NaN cells.
MISSING_BIN = -2
#: Bin id of the sentinel value.
SENTINEL_BIN = -1


def right_closed_bin(x: Column, cuts: Sequence[float], sentinel: float | None = -1.0) -> Column:
    """1 + the number of cuts strictly below x, i.e. bins (-inf, c1], (c1, c2], ...

    Null and NaN give -2, the sentinel gives -1, +inf lands in the last bin.
    A literal ``when`` chain keeps the expression inside generated code.
    """
    x = x.cast("double")
    expr = F.when(x.isNull() | F.isnan(x), F.lit(MISSING_BIN))
    if sentinel is not None:
        expr = expr.when(x == F.lit(float(sentinel)), F.lit(SENTINEL_BIN))
    for i, c in enumerate(sorted(cuts)):
        expr = expr.when(x <= F.lit(float(c)), F.lit(i + 1))
    return expr.otherwise(F.lit(len(cuts) + 1))


def count_below(x: Column, edges: Column) -> Column:
    """Number of elements of the array column ``edges`` strictly below x."""
    return F.size(F.filter(edges, lambda e: e < x))


def left_closed_bucket(x: Column, boundaries: Sequence[float]) -> Column:
    """Number of boundaries <= x (a value equal to a boundary goes up); null stays null."""
    expr = F.when(x.isNull(), F.lit(None).cast("int"))
    for i, b in enumerate(sorted(boundaries)):
        expr = expr.when(x < F.lit(b), F.lit(i))
    return expr.otherwise(F.lit(len(boundaries)))
