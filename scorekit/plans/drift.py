"""Drift and stability jobs: PSI of scores and features, level overlap, side-by-side summaries.

The train period (apply_date before 2021) is the base side unless a job says
otherwise.  Each job reads only the columns it needs and counts rows per
(feature, side, bin or level) in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators import drift as D
from scorekit.operators.ranking import exact_quantiles
from scorekit.plans.profiling import label_mix
from scorekit.sources.tables import TRAIN_END, applications, is_finite, long_form

#: Numeric features compared between periods.
PSI_NUMERIC = ["age", "income", "amount", "duration", "risk_score", "model_score_a", "model_score_b",
               "loan_amount_ratio", "phone_used_time"]
#: Categorical features compared between periods.
PSI_CATEGORICAL = ["product", "channel", "sex", "marry", "house_type", "degree", "platform"]
#: Text features whose level overlap is reported.
OVERLAP_FEATURES = PSI_CATEGORICAL + ["employer"]
#: Features summarised side by side.
COMPARE_FEATURES = ["age", "income", "amount", "duration", "risk_score", "loan_amount_ratio"]
#: Features whose monthly stability is tracked.
MONTHLY_FEATURES = ["amount", "income", "risk_score", "loan_amount_ratio", "phone_used_time"]


def _is_train() -> Column:
    return F.col("apply_date") < TRAIN_END


def _side() -> Column:
    return F.when(_is_train(), F.lit("train")).otherwise(F.lit("test"))


def missing_as(value: Column, fill: float = -999.0) -> Column:
    """Null and NaN replaced by ``fill``."""
    return F.when(value.isNull() | F.isnan(value), F.lit(fill)).otherwise(value)


def _round4(c: Column) -> Column:
    return F.rint(c * 10000) / 10000


def psi_score(spark: SparkSession, folder: str, column: str = "model_score_a") -> DataFrame:
    """PSI of model_score_a, train period against later applications, without smoothing."""
    df = applications(spark, folder, ["apply_date", column]).filter(F.col(column).isNotNull())
    rows = df.select(F.lit(column).alias("feature"), _is_train().alias("is_base"), F.lit("test").alias("grp"),
                     F.col(column).cast("double").alias("value"))
    out = D.numeric_psi(rows, smooth_empty=False)
    return out.select("base_rows", "observed_rows", "psi")


def _period_rows(spark, folder, features) -> DataFrame:
    df = applications(spark, folder, ["apply_date", *features])
    df = df.withColumn("is_base", _is_train()).withColumn("grp", F.lit("test"))
    long = long_form(df, ["is_base", "grp"], list(features))
    return long.withColumn("value", missing_as(F.col("value")))


def psi_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """PSI per numeric feature, train against test, missing as -999, empty cells counting 1."""
    out = D.numeric_psi(_period_rows(spark, folder, PSI_NUMERIC), smooth_empty=True)
    return out.select("feature", _round4(F.col("psi")).alias("psi"))


def _level_rows(spark, folder, features) -> DataFrame:
    df = applications(spark, folder, ["apply_date", *features]).withColumn("is_base", _is_train())
    return long_form(df, ["is_base"], list(features), value_name="level", cast="string")


def psi_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """PSI per categorical feature over the levels of either side (null a level), empty cells counting 1."""
    out = D.categorical_psi(_level_rows(spark, folder, PSI_CATEGORICAL))
    return out.select("feature", _round4(F.col("psi")).alias("psi"))


def level_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct, shared levels and rows in shared levels between train and test, per feature."""
    return D.level_overlap(_level_rows(spark, folder, OVERLAP_FEATURES))


def describe_compare(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per feature and side."""
    df = applications(spark, folder, ["apply_date", *COMPARE_FEATURES]).withColumn("side", _side())
    values = long_form(df, ["side"], COMPARE_FEATURES).filter(is_finite(F.col("value")))
    moments = values.groupBy("feature", "side").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("_s"))
    names = ["min", "q25", "median", "q75", "max"]
    q = exact_quantiles(values, ["feature", "side"], "value", [0.0, 0.25, 0.5, 0.75, 1.0])
    quart = q.groupBy("feature", "side").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("quantile"))).alias(nm) for i, nm in enumerate(names)])
    out = moments.join(quart, ["feature", "side"])
    return out.select("feature", "side", F.col("count").cast("long"), "mean",
                      F.when(F.col("count") >= 2, F.col("_s")).alias("std"), *names)


def label_mix_compare(spark: SparkSession, folder: str, features=("amount", "income", "risk_score")) -> DataFrame:
    """Label class shares per rounded percentile rank, ranks taken within each side."""
    df = applications(spark, folder, ["apply_date", "label", *features]).filter(F.col("label").isNotNull())
    df = df.withColumn("side", _side())
    values = long_form(df, ["side", "label"], list(features)).withColumn("value", missing_as(F.col("value")))
    return label_mix(values, ["feature", "side"])


def feature_psi_monthly(spark: SparkSession, folder: str, base_year: int = 2019) -> DataFrame:
    """PSI per feature and later month against the base year's applications, empty bins counting 1."""
    df = applications(spark, folder, ["apply_date", *MONTHLY_FEATURES])
    year = (F.col("apply_date") / 10000).cast("int")
    df = df.filter(year >= base_year).withColumn("is_base", year == base_year).withColumn(
        "grp", F.when(year == base_year, F.lit(None).cast("int")).otherwise((F.col("apply_date") / 100).cast("int")))
    rows = long_form(df, ["is_base", "grp"], MONTHLY_FEATURES).withColumn("value", missing_as(F.col("value")))
    out = D.numeric_psi(rows, smooth_empty=True)
    return out.select("feature", F.col("grp").cast("int").alias("month"), "base_rows", "observed_rows", "psi")


def score_drift_by_segment(spark: SparkSession, folder: str, segment: str = "product") -> DataFrame:
    """PSI of each production model's score per segment and run month, against the model's first run month.

    Current scores (latest run per application and model, null scores
    dropped) are joined to the application's segment.  Edges come from each
    (model, segment)'s base-month deciles; empty bins count one row.  Months
    after the base month are the observed groups.  A segment without scores in the
    base month has nothing to compare with; its PSI is null.
    """
    from scorekit.sources.tables import current_scores, read_table

    runs = read_table(spark, folder, "score_runs", ["app_id", "model_name", "run_date", "score", "weight",
                                                   "scored_at"])
    cur = current_scores(runs).withColumn("month", (F.col("run_date") / 100).cast("int"))
    seg = applications(spark, folder, [segment]).select("app_id", F.coalesce(F.col(segment), F.lit("null"))
                                                        .alias("segment"))
    rows = cur.join(seg, "app_id")
    base = rows.groupBy("model_name").agg(F.min("month").alias("base_month"))
    rows = rows.join(F.broadcast(base), "model_name")
    key = F.concat_ws("|", "model_name", "segment")
    tagged = rows.select(key.alias("feature"), (F.col("month") == F.col("base_month")).alias("is_base"),
                         F.col("month").alias("grp"), F.col("score").cast("double").alias("value"))
    observed = tagged.filter(~F.col("is_base")).groupBy("feature", "grp").agg(F.count(F.lit(1)).alias("observed_rows"))
    psi = D.numeric_psi(tagged, smooth_empty=True).drop("observed_rows")
    out = observed.join(psi, ["feature", "grp"], "left").fillna(0, ["base_rows"])
    parts = F.split(F.col("feature"), r"\|", 2)
    return out.select(parts.getItem(0).alias("model_name"), parts.getItem(1).alias("segment"),
                      F.col("grp").cast("int").alias("month"), "base_rows", "observed_rows", "psi")
