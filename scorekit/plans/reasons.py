"""Explaining scorecard scores: reasons per application, and drivers of a drift.

The scorecard adds up one weight of evidence (WoE) per feature, so each feature's
part in a score, or in a change of the average score, is a difference of weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.operators.woe import WoeModel
from scorekit.plans.scorecard import FEATURES, fit_scorecard
from scorekit.sources.tables import applications


def evidence(model: WoeModel, feature: str) -> Column:
    """The weight that a feature adds to the score; a bin never seen in fitting adds 0."""
    return F.coalesce(model.woe_column(feature), F.lit(0.0))


def explain_scores(apps: DataFrame, model: WoeModel) -> DataFrame:
    """(app_id, feature, bin, excess, rank): what raises each application's log-odds of default, strongest first.

    ``excess`` compares the application's bin with the feature's safest one.  It takes
    one projection, however many features the model has.
    """
    parts = []
    for f in model.bins.features:
        if model.woe.get(f):
            excess = F.round(F.lit(max(model.woe[f].values())) - evidence(model, f), 9)
            parts.append(F.struct((-excess).alias("order"), F.lit(f).alias("feature"), model.bins.bin_column(apps, f).cast("int").alias("bin"),
                                  excess.alias("excess")))
    if not parts:
        return apps.select("app_id", F.lit("").alias("feature"), F.lit(0).alias("bin"), F.lit(0.0).alias("excess"), F.lit(0).alias("rank")).limit(0)
    reasons = F.array_sort(F.filter(F.array(*parts), lambda r: r["excess"] > 0))
    return apps.select("app_id", F.posexplode(reasons).alias("at", "r")).select(
        "app_id", "r.feature", "r.bin", "r.excess", (F.col("at") + 1).alias("rank"))


def score_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why each application's predicted risk is above the lowest possible, as decline letters must state.

    Missing data can be a reason: bin -2 holds missing values, bin -1 the sentinel.
    """
    return explain_scores(applications(spark, folder, FEATURES), fit_scorecard(spark, folder))


def score_shift_drivers(spark: SparkSession, folder: str, base_year: int = 2019) -> DataFrame:
    """How much each feature moved the average predicted risk of a month's applications, against those of ``base_year``.

    A month's shifts add up to the change in the mean log-odds of default.  Rows are
    summed per month once; the rest works on features x months.
    """
    model = fit_scorecard(spark, folder)
    monthly = applications(spark, folder, ["apply_date", *FEATURES]).groupBy(
        F.floor(F.col("apply_date") / 100).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(evidence(model, f)).alias(f) for f in FEATURES])
    in_base = F.floor(F.col("month") / 100) == base_year
    every = Window.partitionBy("feature")
    total = lambda c: F.sum(F.when(in_base, F.col(c))).over(every)
    return monthly.unpivot(["month", "n"], FEATURES, "feature", "total").select(
        "feature", "month", "n", (total("total") / total("n")).alias("base_woe"), (F.col("total") / F.col("n")).alias("month_woe")).filter(
        F.col("month") > base_year * 100 + 12).withColumn("shift", F.col("base_woe") - F.col("month_woe"))
