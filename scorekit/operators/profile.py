"""Column profiling: missing and valid shares, summaries, histograms, coverage.

Every profile is one or two aggregations over the rows.  Wide profiles compute
all columns in a single pass (one ``sum(when ...)`` per column) and unpivot the
one-row result; long profiles unpivot the rows first and aggregate by
(feature, ...), relying on partial aggregation so a heavy feature or level
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekit.operators.ranking import exact_quantiles, running_totals
from scorekit.sources.tables import is_finite, long_form


def missing_cell(c: Column, dtype: T.DataType) -> Column:
    """Null, NaN (floating columns) or the empty string (text columns)."""
    out = c.isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        out = out | F.isnan(c)
    if isinstance(dtype, T.StringType):
        out = out | (F.length(c) == 0)
    return out


def invalid_cell(c: Column, dtype: T.DataType) -> Column:
    """Missing, or an infinity in a floating column."""
    out = missing_cell(c, dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        out = out | (F.abs(c) == F.lit(float("inf")))
    return F.coalesce(out, F.lit(True))


def missing_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, n, missing_share, valid_share) in one pass over ``df``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in columns:
        aggs.append(F.sum(F.when(missing_cell(F.col(c), types[c]), 1).otherwise(0)).alias(f"m_{c}"))
        aggs.append(F.sum(F.when(invalid_cell(F.col(c), types[c]), 0).otherwise(1)).alias(f"v_{c}"))
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("m"), F.col(f"v_{c}").alias("v"))
                     for c in columns])
    out = one.select("n", F.explode(rows).alias("r"))
    n = F.col("n")
    return out.select("r.column_name", n.cast("long").alias("n"),
                      (F.coalesce(F.col("r.m"), F.lit(0)) / n).alias("missing_share"),
                      (F.coalesce(F.col("r.v"), F.lit(0)) / n).alias("valid_share"))


def describe_numbers(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """count, unique, mean, population std, min, quartiles, max of the finite values."""
    values = long_form(df, [], list(features)).filter(is_finite(F.col("value")))
    moments = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    q = exact_quantiles(values, ["feature"], "value", [0.0, 0.25, 0.5, 0.75, 1.0])
    names = ["min", "q25", "median", "q75", "max"]
    quart = q.groupBy("feature").agg(F.first("d").alias("unique"),
                                     *[F.max(F.when(F.col("qi") == i, F.col("quantile"))).alias(nm)
                                       for i, nm in enumerate(names)])
    spark = df.sparkSession
    all_feats = spark.createDataFrame([(f,) for f in features], "feature string")
    out = all_feats.join(moments, "feature", "left").join(quart, "feature", "left")
    return out.select("feature", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
                      "mean", "std", *names)


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties: smallest) and its count."""
    long = long_form(df, [], list(columns), cast="string").withColumnRenamed("feature", "column_name")
    counts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("c"))
    top = F.min(F.struct((-F.col("c")).alias("neg"), F.col("value").alias("v")))
    per = counts.groupBy("column_name").agg(F.sum("c").alias("count"), F.count(F.lit(1)).alias("unique"),
                                            top.alias("t"))
    spark = df.sparkSession
    all_cols = spark.createDataFrame([(c,) for c in columns], "column_name string")
    out = all_cols.join(per, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
                      F.col("t.v").alias("top"), (-F.col("t.neg")).cast("long").alias("freq"))


def equal_width_edges(values: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """(by..., lo, width) of ``bins`` equal-width bins over each group's range.

    A constant group gets the range [v - 0.5, v + 0.5].
    """
    st = values.groupBy(*by).agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    same = F.col("_min") == F.col("_max")
    lo = F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min"))
    hi = F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max"))
    return st.select(*by, lo.alias("lo"), ((hi - lo) / bins).alias("width"), F.lit(bins).alias("bins"))


def equal_width_bin(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """1-based bin of x; bins are left-closed and the last also holds the maximum."""
    return F.least(F.floor((x - lo) / width).cast("int") + 1, F.lit(bins))


def histogram(values: DataFrame, by: Sequence[str], bins: int = 10, count_by: Sequence[str] = (),
              edge_by: Sequence[str] | None = None) -> DataFrame:
    """Equal-width histogram of ``value`` per ``by`` group, empty bins included.

    ``edge_by`` (default ``by``) are the columns sharing one set of edges;
    ``count_by`` adds columns counted separately on those edges (e.g. a label),
    each of their combinations seen in the input getting every bin.
    """
    edge_by = list(by if edge_by is None else edge_by)
    edges = equal_width_edges(values, edge_by, bins)
    b = equal_width_bin(F.col("value"), F.col("lo"), F.col("width"), bins)
    counted = values.join(F.broadcast(edges), edge_by).groupBy(*edge_by, *count_by) \
        .agg(F.count(F.lit(1)).alias("_n"), F.first("lo").alias("_lo"))
    binned = values.join(F.broadcast(edges), edge_by).withColumn("bin", b) \
        .groupBy(*edge_by, *count_by, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = counted.join(F.broadcast(edges), edge_by).select(
        *edge_by, *count_by, "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(binned, [*edge_by, *count_by, "bin"], "left")
    return out.select(*edge_by, *count_by, F.col("bin").cast("int"),
                      (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                      (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def uncovered(c: Column, sentinel: float = -1.0) -> Column:
    """Null, NaN or equal to the sentinel."""
    c = c.cast("double")
    return c.isNull() | F.isnan(c) | (c == F.lit(float(sentinel)))


def coverage(df: DataFrame, features: Sequence[str], by: Sequence[str] = (), sentinel: float = -1.0,
             threshold: float = 0.2) -> DataFrame:
    """(by..., feature, n, coverage, low): one pass, all features at once."""
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.sum(F.when(uncovered(F.col(f), sentinel), 1).otherwise(0)).alias(f"u_{f}") for f in features]
    per = df.groupBy(*by).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"u_{f}").alias("u")) for f in features])
    out = per.select(*by, "n", F.explode(rows).alias("r"))
    cov = 1 - F.col("r.u") / F.col("n")
    return out.select(*by, "r.feature", F.col("n").cast("long"), cov.alias("coverage"),
                      (cov < threshold).alias("low"))


def cume_rank(df: DataFrame, by: Sequence[str], value: str, counts: Sequence[str]) -> DataFrame:
    """Per distinct value of each group: counts summed and the share of rows <= it.

    Input rows carry numeric ``counts`` columns; the first is the row weight.
    Returns (by..., value, counts..., cume) using the skew-safe running sum.
    """
    per = df.groupBy(*by, value).agg(*[F.sum(c).alias(c) for c in counts])
    first = counts[0]
    rows = running_totals(per, by, [value], [first])
    return rows.withColumn("cume", F.col(f"cum_{first}") / F.col(f"tot_{first}")).drop(
        f"cum_{first}", f"tot_{first}")


__all__ = [
    "missing_cell", "invalid_cell", "missing_shares", "describe_numbers", "describe_text",
    "equal_width_edges", "equal_width_bin", "histogram", "uncovered", "coverage", "cume_rank",
]
