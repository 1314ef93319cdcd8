"""Profiling jobs on applications: missing shares, summaries, histograms, coverage.

Every job reads the de-duplicated application table with only the columns it
needs, so the Parquet scan prunes the rest.  Wide profiles run as one
aggregation for all columns; long profiles unpivot first and aggregate per
(feature, ...), which spreads a large feature over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators import profile as P
from scorekit.operators.ranking import exact_quantiles
from scorekit.sources.tables import (NUMERIC_FEATURES, TEXT_FEATURES, TRAIN_END, applications, is_finite,
                                     long_form, read_table)

#: Coverage below this share flags a feature as poorly covered.
LOW_COVERAGE = 0.2


def missing_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of missing (null, NaN, empty text) and valid (also finite) cells per column."""
    cols = [c for c in read_table(spark, folder, "applications").columns if c != "app_id"]
    return P.missing_shares(applications(spark, folder, cols), cols)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """count, distinct, mean, population std, min, quartiles and max per numeric feature."""
    return P.describe_numbers(applications(spark, folder, NUMERIC_FEATURES), NUMERIC_FEATURES)


def describe_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null count, distinct count, most frequent value and its count per text column."""
    return P.describe_text(applications(spark, folder, TEXT_FEATURES), TEXT_FEATURES)


def _finite_long(df: DataFrame, features=NUMERIC_FEATURES, ids=()) -> DataFrame:
    return long_form(df, list(ids), list(features)).filter(is_finite(F.col("value")))


def histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins per numeric feature over its finite values, empty bins included."""
    values = _finite_long(applications(spark, folder, NUMERIC_FEATURES))
    return P.histogram(values, ["feature"], bins)


def coverage(spark: SparkSession, folder: str) -> DataFrame:
    """1 - share of cells that are null, NaN or the sentinel -1, per feature."""
    return P.coverage(applications(spark, folder, NUMERIC_FEATURES), NUMERIC_FEATURES,
                      threshold=LOW_COVERAGE)


def coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage per feature and first-payment month (yyyymm; the sentinel date gives 0)."""
    df = applications(spark, folder, NUMERIC_FEATURES + ["first_pay_date"]).withColumn(
        "month", (F.col("first_pay_date") / 100).cast("int"))
    out = P.coverage(df, NUMERIC_FEATURES, by=["month"], threshold=LOW_COVERAGE)
    return out.select("feature", "month", "n", "coverage", "low")


#: Pool rare train levels when a feature has at least this many train levels ...
POOL_MIN_LEVELS = 50
#: ... and a level is seen fewer than this many times in train.
POOL_MIN_COUNT = 30


def level_target_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Size and bad rate per level of each text feature over train and test together.

    Null is the level '-1'.  A feature with ``POOL_MIN_LEVELS`` or more train
    levels pools the levels seen 1 .. ``POOL_MIN_COUNT - 1`` times in train into
    'UNK' on both sides.  Works on per-level counts only: the rows are scanned
    once.
    """
    df = applications(spark, folder, TEXT_FEATURES + ["apply_date", "label"])
    df = df.withColumn("_train", (F.col("apply_date") < TRAIN_END).cast("int"))
    long = long_form(df, ["_train", "label"], TEXT_FEATURES, value_name="level", cast="string")
    long = long.withColumn("level", F.coalesce(F.col("level"), F.lit("-1")))
    counts = long.groupBy("feature", "level").agg(
        F.sum("_train").alias("n_train"), F.count(F.lit(1)).alias("n"),
        F.sum(F.col("label").cast("double")).alias("s"), F.count("label").alias("m"))
    pools = counts.groupBy("feature").agg(
        (F.count(F.when(F.col("n_train") > 0, 1)) >= POOL_MIN_LEVELS).alias("pool"))
    rare = F.col("pool") & (F.col("n_train") >= 1) & (F.col("n_train") < POOL_MIN_COUNT)
    pooled = counts.join(F.broadcast(pools), "feature").withColumn(
        "level", F.when(rare, F.lit("UNK")).otherwise(F.col("level")))
    out = pooled.groupBy("feature", "level").agg(F.sum("n").alias("n"), F.sum("s").alias("s"),
                                                  F.sum("m").alias("m"))
    rate = F.when(F.col("m") > 0, F.rint(F.col("s") / F.col("m") * 1000) / 1000)
    return out.select("feature", "level", F.col("n").cast("long"), rate.alias("rate"))


def _labelled_numeric(spark, folder, features=NUMERIC_FEATURES):
    return applications(spark, folder, list(features) + ["label"]).filter(F.col("label").isNotNull())


def class_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Per feature and label class: ten-bin histogram on edges shared by both classes."""
    values = _finite_long(_labelled_numeric(spark, folder), ids=["label"])
    out = P.histogram(values, ["feature"], bins, count_by=["label"])
    return out.select("feature", F.col("label").cast("int"), "bin", "lower", "upper", "n")


#: Grid points of a density curve.
GRID_POINTS = 200


def density_grid(spark: SparkSession, folder: str, features=("amount", "risk_score"),
                 points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density per feature and label class on a shared grid.

    Bandwidth h = s * n^(-1/5) (Scott), s the sample std of the class.  Values
    collapse to (value, count) first; each distinct value then adds its
    kernel to the ``points`` grid cells, and partial aggregation keeps the
    shuffle at one row per (feature, label, grid cell) and task.
    """
    df = _labelled_numeric(spark, folder, features)
    values = long_form(df, ["label"], list(features)).filter(
        is_finite(F.col("value")) & (F.col("value") != -1.0))
    distinct = values.groupBy("feature", "label", "value").agg(F.count(F.lit(1)).alias("c"))
    per_class = values.groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"))
    span = values.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = per_class.filter(F.col("n") >= 2).join(span, "feature").withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    step = F.when(F.lit(points) > 1, (F.col("hi") - F.col("lo")) / F.lit(points - 1)).otherwise(F.lit(0.0))
    grid = stats.select("feature", "label", "n", "h", "lo", step.alias("step"),
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    grid = grid.withColumn("x", F.col("lo") + F.col("grid_index") * F.col("step"))
    # grid has features x classes x points rows: a bounded table.
    contrib = distinct.join(F.broadcast(grid.filter(F.col("h") > 0)), ["feature", "label"]).select(
        "feature", "label", "grid_index",
        (F.col("c") * F.exp(-F.pow(F.col("x") - F.col("value"), 2) / (2 * F.col("h") * F.col("h")))).alias("k"))
    sums = contrib.groupBy("feature", "label", "grid_index").agg(F.sum("k").alias("k"))
    out = grid.join(sums, ["feature", "label", "grid_index"], "left")
    dens = F.when(F.col("h") > 0, F.coalesce(F.col("k"), F.lit(0.0))
                  / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))))
    return out.select("feature", F.col("label").cast("int"), F.col("grid_index").cast("int"), "x",
                      dens.alias("density"))


def box_stats(spark: SparkSession, folder: str, features=("amount", "income"),
              group: str = "product") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per feature and product."""
    df = applications(spark, folder, list(features) + [group])
    values = long_form(df, [group], list(features)).filter(is_finite(F.col("value")))
    q = exact_quantiles(values, ["feature", group], "value", [0.25, 0.5, 0.75])
    quart = q.groupBy("feature", group).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("qi") == i, F.col("quantile"))).alias(nm) for i, nm in enumerate(["q1", "median", "q3"])])
    iqr = F.col("q3") - F.col("q1")
    quart = quart.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    # One row per (feature, product): small next to the values.
    joined = values.join(F.broadcast(quart.select("feature", group, "_lo", "_hi")), ["feature", group])
    v = F.col("value")
    fences = joined.groupBy("feature", group).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), 1).otherwise(0)).cast("long").alias("n_outliers"))
    out = quart.join(fences, ["feature", group])
    return out.select("feature", group, F.col("n").cast("long"), "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "n_outliers")


def group_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean amount and its standard error per product and channel."""
    df = applications(spark, folder, ["product", "channel", "amount"])
    out = df.groupBy("product", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.avg("amount").alias("mean_amount"), F.stddev_samp("amount").alias("_s"))
    se = F.when(F.col("n") >= 2, F.col("_s") / F.sqrt(F.col("n")))
    return out.select("product", "channel", F.col("n").cast("long"), "mean_amount", se.alias("se"))


def level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Application counts per housing level and label, nulls as their own groups."""
    df = applications(spark, folder, ["house_type", "label"])
    return df.groupBy("house_type", "label").agg(F.count(F.lit(1)).cast("long").alias("n"))


#: A label with more classes than this is not a class label.
MAX_CLASSES = 1000


def bounded_values(df: DataFrame, column: str, limit: int) -> list:
    """Distinct non-null values of ``column``, failing if there are more than ``limit``."""
    rows = df.select(column).filter(F.col(column).isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return sorted(r[0] for r in rows)


def label_mix(values: DataFrame, by=("feature",), label: str = "label") -> DataFrame:
    """Class counts and shares per rounded percentile rank of ``value``.

    Input: (by..., value, label).  rank is the share of the group's rows whose
    value is <= the row's own, rounded half-even to 2 decimals.  Every class
    present in the input appears at every rank; a zero count counts as 1.
    """
    by = list(by)
    counts = values.groupBy(*by, "value", label).agg(F.count(F.lit(1)).alias("c"))
    per_value = counts.groupBy(*by, "value").agg(F.sum("c").alias("_w"))
    ranked = P.cume_rank(per_value, by, "value", ["_w"])
    ranked = ranked.withColumn("rank", F.rint(F.col("cume") * 100) / 100).select(*by, "value", "rank")
    by_rank = counts.join(ranked, [*by, "value"]).groupBy(*by, "rank", label).agg(F.sum("c").alias("c"))
    classes = bounded_values(values, label, MAX_CLASSES)
    grid = ranked.select(*by, "rank").distinct().withColumn(
        label, F.explode(F.array(*[F.lit(c) for c in classes])))
    full = grid.join(by_rank, [*by, "rank", label], "left").withColumn(
        "n", F.greatest(F.coalesce(F.col("c"), F.lit(0)), F.lit(1)).cast("long"))
    total = full.groupBy(*by, "rank").agg(F.sum("n").alias("_t"))
    out = full.join(total, [*by, "rank"])
    return out.select(*by, "rank", F.col(label).cast("int").alias(label), "n",
                      (F.col("n") / F.col("_t")).alias("share"))


def quantile_label_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Label class shares at each rounded percentile rank of each numeric feature.

    Null and NaN become -999 before ranking.
    """
    df = _labelled_numeric(spark, folder)
    values = long_form(df, ["label"], NUMERIC_FEATURES)
    v = F.col("value")
    values = values.withColumn("value", F.when(v.isNull() | F.isnan(v), F.lit(-999.0)).otherwise(v))
    return label_mix(values, ["feature"])
