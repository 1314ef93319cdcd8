"""Distributed running sums, ordinal positions and exact quantiles.

A plain ``Window.partitionBy(group).orderBy(key)`` puts every row of a group in
one task, which does not survive a group holding a third of the table.  The
kernel here instead sorts all groups at once by range, so that a large group
spans several partitions.  Sums run within each partition, and every group gets
the sums of its earlier partitions added.  The sorted rows are checkpointed
first: ranges drawn anew could differ.

Those earlier sums are a table with one row per group and partition.  It is
joined by both, which is never one hot key, so the plan is the same at any size
and for any number of groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.session import checkpoint_root


def _sorted_rows(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows in order of group and ``order``, with their partition (_part) and place in it (_at)."""
    checkpoint_root(df.sparkSession)
    keys = list(dict.fromkeys([*by, *order]))
    return (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .withColumn("_at", F.monotonically_increasing_id()).checkpoint()
            .withColumns({"_part": F.shiftright("_at", 33), "_at": F.col("_at").bitwiseAND(2**33 - 1)}))


def _with_earlier(rows: DataFrame, by: Sequence[str], sums: dict[str, Column], first: bool = False) -> DataFrame:
    """Add to sorted rows, per name in ``sums``: its sum over the group's earlier partitions (_o_<name>) and over the group (tot_<name>).

    With ``first``, _first is the place where the group starts in the partition.
    """
    groups = {f"_g{i}": F.col(c) for i, c in enumerate(by)}
    places = [F.min("_at").alias("_first")] if first else []
    pieces = rows.groupBy(F.col("_part").alias("_p"), *[c.alias(g) for g, c in groups.items()]).agg(
        *[c.alias(f"_s_{n}") for n, c in sums.items()], *places)
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "_p", *groups, *(["_first"] if first else []),
        *[F.coalesce(F.sum(f"_s_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums],
        *[F.sum(f"_s_{n}").over(whole).alias(f"tot_{n}") for n in sums])
    same = F.col("_part") == F.col("_p")
    for g, c in groups.items():
        same &= c.eqNullSafe(F.col(g))
    return rows.join(pieces, same).drop("_p", *groups)


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Add inclusive running sums ``cum_<c>`` and group totals ``tot_<c>`` of the columns ``sums``.

    ``order`` must be unique within a ``by`` group (collapse ties first, or end
    it with a row id).
    """
    rows = _sorted_rows(df, by, order)
    inside = Window.partitionBy("_part", *by).orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"_c_{c}": F.sum(c).over(inside) for c in sums})
    return _with_earlier(rows, by, {c: F.sum(c) for c in sums}).select(
        *df.columns, *[(F.col(f"_o_{c}") + F.col(f"_c_{c}")).alias(f"cum_{c}") for c in sums], *[f"tot_{c}" for c in sums])


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "position", size: str | None = None) -> DataFrame:
    """Add the 0-based position of each row within its ``by`` group, in ``order``; ``size`` names a column for the group's rows.

    A row's place in its partition, less the place where its group starts there,
    plus the group's rows in earlier partitions, is its position.
    """
    placed = _with_earlier(_sorted_rows(df, by, order), by, {"rows": F.count(F.lit(1))}, first=True)
    return placed.select(
        *df.columns, (F.col("_o_rows") + F.col("_at") - F.col("_first")).cast("long").alias(name),
        *([F.col("tot_rows").cast("long").alias(size)] if size else []))


def ordinal_positions(df: DataFrame, by: Sequence[str], key: str, tiebreak: str, name: str = "position") -> DataFrame:
    """0-based position of each row in (key, tiebreak) order within its group.

    ``tiebreak`` must make rows unique within a group.  Adds ``name`` and
    ``group_rows`` (the group's row count).
    """
    return number_rows(df, by, [key, tiebreak], name, "group_rows")


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float] | Callable[[], Column]) -> DataFrame:
    """Exact linear-interpolation quantiles (the common "type 7" definition).

    ``df`` must hold only the values to use (no nulls or NaN).  ``probs`` is a
    list of probabilities, or a function returning an ``array<double>`` Column
    over the per-group statistics ``n`` (value count) and ``d`` (distinct count),
    so the probabilities may depend on the group.

    Returns one row per group and probability: (by..., qi, q, n, d, quantile).
    Only distinct values and their counts move.  Each finds by its running count
    which quantiles it takes part in.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c")).withColumn("_d", F.lit(1))
    rows = running_totals(counts, by, [value], ["_c", "_d"]).withColumnsRenamed({"tot__c": "n", "tot__d": "d"})
    wanted = probs() if callable(probs) else F.array(*[F.lit(float(p)) for p in probs])

    def target(q: Column, i: Column) -> Column:
        h = (F.col("n") - 1) * q
        low = F.floor(h).cast("long")
        high = F.least(low + 1, F.col("n") - 1)
        holds = lambda at: (F.col("cum__c") - F.col("_c") <= at) & (at < F.col("cum__c"))
        return F.struct(i.alias("qi"), q.alias("q"), (h - F.floor(h)).alias("frac"), holds(low).alias("low"), holds(high).alias("high"))

    hits = F.filter(F.transform(wanted, target), lambda t: t["low"] | t["high"])
    found = rows.select(*by, value, "n", "d", F.explode(hits).alias("_t")).groupBy(
        *by, F.col("_t.qi").alias("qi"), F.col("_t.q").alias("q"), "n", "d", F.col("_t.frac").alias("_frac")).agg(
        F.max(F.when(F.col("_t.low"), F.col(value))).alias("_lo"), F.max(F.when(F.col("_t.high"), F.col(value))).alias("_hi"))
    return found.select(
        *by, "qi", "q", "n", "d",
        F.when((F.col("_frac") == 0) | (F.col("_hi") == F.col("_lo")), F.col("_lo"))
        .otherwise(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias("quantile"))
