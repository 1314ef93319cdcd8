"""Population stability (PSI) and level overlap between a base and observed rows.

PSI = sum over bins of (p - q) * ln(p / q), p and q the base and observed
shares.  Numeric bins come from base-side quantiles at 0, 0.1, ..., 1: the
de-duplicated, sorted edges with the smallest replaced by -inf and the largest
by +inf, bins right-closed (a, b].

The rows are scanned once: one aggregation counts rows per (feature, group,
bin).  Everything after that -- the bin grid, the smoothing of empty cells and
the shares -- works on a table of features x groups x bins rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.operators.ranking import exact_quantiles

DECILES = [i / 10 for i in range(11)]


def base_edges(values: DataFrame, probs: Sequence[float] = DECILES) -> DataFrame:
    """(feature, inner, k): interior edges of each feature's base quantile bins and the bin count.

    ``values`` holds (feature, value) of the base rows.  With d de-duplicated
    quantiles the outer two become -inf and +inf, leaving d - 2 interior edges
    and k = max(d - 1, 1) bins.
    """
    q = exact_quantiles(values.select("feature", "value"), ["feature"], "value", list(probs))
    e = q.groupBy("feature").agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("e"))
    d = F.size("e")
    inner = F.when(d > 2, F.slice("e", 2, d - 2)).otherwise(F.array().cast("array<double>"))
    return e.select("feature", inner.alias("inner"), F.greatest(d - 1, F.lit(1)).alias("k"))


def right_closed_index(x: Column, inner: Column) -> Column:
    """1 + number of interior edges strictly below x: bins (-inf, e1], (e1, e2], ..., (e_m, +inf]."""
    return (F.size(F.filter(inner, lambda e: e < x)) + 1).cast("int")


def binned_counts(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Counts per (feature, is_base, grp, bin) of rows (feature, is_base, grp, value).

    ``edges`` has one row per feature, so it is broadcast.
    """
    tagged = rows.join(F.broadcast(edges.select("feature", "inner")), "feature")
    tagged = tagged.withColumn("bin", right_closed_index(F.col("value"), F.col("inner")))
    return tagged.groupBy("feature", "is_base", "grp", "bin").agg(F.count(F.lit(1)).alias("c"))


def psi_table(counts: DataFrame, edges: DataFrame, smooth_empty: bool) -> DataFrame:
    """PSI per (feature, grp) of the observed groups against the base rows.

    ``counts``: (feature, is_base, grp, bin, c).  Every bin 1..k of every
    observed group is considered.  With ``smooth_empty`` an empty cell counts
    as 1 row; without it, bins empty on both sides are skipped and a bin empty
    on exactly one side makes the PSI +inf.  Returns (feature, grp, base_rows,
    observed_rows, psi) with the raw row counts.
    """
    base = counts.filter(F.col("is_base")).groupBy("feature", "bin").agg(F.sum("c").alias("b"))
    obs = counts.filter(~F.col("is_base")).select("feature", "grp", "bin", F.col("c").alias("o"))
    groups = obs.select("feature", "grp").distinct().join(F.broadcast(edges.select("feature", "k")), "feature")
    grid = groups.select("feature", "grp", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    cells = grid.join(base, ["feature", "bin"], "left").join(obs, ["feature", "grp", "bin"], "left") \
        .fillna(0, ["b", "o"])
    if smooth_empty:
        cells = cells.withColumn("bs", F.greatest("b", F.lit(1))).withColumn("os", F.greatest("o", F.lit(1)))
    else:
        cells = cells.withColumn("bs", F.col("b")).withColumn("os", F.col("o"))
    w = Window.partitionBy("feature", "grp")
    cells = cells.withColumn("p", F.col("bs") / F.sum("bs").over(w)).withColumn("q", F.col("os") / F.sum("os").over(w))
    p, q = F.col("p"), F.col("q")
    term = (F.when((p > 0) & (q > 0), (p - q) * F.log(p / q))
            .when((p > 0) | (q > 0), F.lit(float("inf"))).otherwise(F.lit(0.0)))
    return cells.groupBy("feature", "grp").agg(
        F.sum("b").cast("long").alias("base_rows"), F.sum("o").cast("long").alias("observed_rows"),
        F.sum(term).alias("psi"))


def numeric_psi(rows: DataFrame, smooth_empty: bool = True, probs: Sequence[float] = DECILES) -> DataFrame:
    """PSI of rows (feature, is_base, grp, value): base quantile edges, then :func:`psi_table`."""
    edges = base_edges(rows.filter(F.col("is_base")), probs)
    return psi_table(binned_counts(rows, edges), edges, smooth_empty)


def level_side_counts(rows: DataFrame) -> DataFrame:
    """(feature, level, a, b): rows per level on side a (is_base) and side b; null is a level."""
    return rows.groupBy("feature", "level").agg(
        F.sum(F.when(F.col("is_base"), 1).otherwise(0)).cast("long").alias("a"),
        F.sum(F.when(F.col("is_base"), 0).otherwise(1)).cast("long").alias("b"))


def categorical_psi(rows: DataFrame) -> DataFrame:
    """PSI per feature over the levels of either side, an empty cell counting one row."""
    c = level_side_counts(rows).withColumn("a", F.greatest("a", F.lit(1))).withColumn("b", F.greatest("b", F.lit(1)))
    tot = c.groupBy("feature").agg(F.sum("a").alias("ta"), F.sum("b").alias("tb"))
    c = c.join(F.broadcast(tot), "feature")
    p, q = F.col("a") / F.col("ta"), F.col("b") / F.col("tb")
    return c.groupBy("feature").agg(F.sum((p - q) * F.log(p / q)).alias("psi"))


def _ratio(a: str, b: str) -> Column:
    return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))


def level_overlap(rows: DataFrame) -> DataFrame:
    """Distinct and shared levels and the rows in shared levels, per side and feature."""
    c = level_side_counts(rows)
    shared = (F.col("a") > 0) & (F.col("b") > 0)
    out = c.groupBy("feature").agg(
        F.count(F.when(F.col("a") > 0, 1)).alias("train_levels"),
        F.count(F.when(F.col("b") > 0, 1)).alias("test_levels"),
        F.count(F.when(shared, 1)).alias("shared_levels"),
        F.sum(F.when(shared, F.col("a")).otherwise(0)).alias("train_rows_shared"),
        F.sum(F.when(shared, F.col("b")).otherwise(0)).alias("test_rows_shared"),
        F.sum("a").alias("_ra"), F.sum("b").alias("_rb"))
    return out.select(
        "feature", *[F.col(c).cast("long").alias(c) for c in
                     ["train_levels", "test_levels", "shared_levels", "train_rows_shared", "test_rows_shared"]],
        _ratio("shared_levels", "train_levels").alias("level_share_train"),
        _ratio("shared_levels", "test_levels").alias("level_share_test"),
        _ratio("train_rows_shared", "_ra").alias("row_share_train"),
        _ratio("test_rows_shared", "_rb").alias("row_share_test"))
