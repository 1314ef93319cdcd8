"""Evaluation jobs over the production score table.

Each job reads ``score_runs`` and ``applications`` from a folder, keeps the
current score of every (application, model) with a matured label (see
:func:`scorekit.sources.tables.scored_rows`) and reports per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators import metrics as M
from scorekit.sources.tables import scored_rows

BY = ["model_name"]


def _curve(spark: SparkSession, folder: str, by=BY, weight: str | None = None, bad=None) -> DataFrame:
    return M.score_curve(scored_rows(spark, folder), by, weight=weight, bad=bad)


def auc_ks(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC and one-sided KS of each model's scores against the default label."""
    return M.auc_ks(_curve(spark, folder))


def ks_two_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sided KS distance between the bad and good score distributions per model."""
    return M.ks_two_sided(_curve(spark, folder))


def ks_weighted(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """KS with row weights; bad means label above ``threshold``."""
    curve = _curve(spark, folder, weight="weight", bad=F.col("y") > threshold)
    return M.ks_two_sided(curve)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points: one per distinct score threshold with false and true positive rates."""
    return M.roc_points(_curve(spark, folder))


def ks_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Class CDFs per score with gap, population share, scaled score and best cut-off."""
    return M.ks_table(_curve(spark, folder))


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall points per model and the trapezoid area under them."""
    return M.pr_points(_curve(spark, folder))


def lift_at(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Lift of the top 10% of scores per model, ties at the cut included."""
    return M.lift_at(_curve(spark, folder), [fraction]).select("model_name", "rows", "bads", "lift")


def lift_table(spark: SparkSession, folder: str, top_pct: int = 20) -> DataFrame:
    """Lift at 1%, 2%, ... top_pct% of the highest scores per model."""
    fr = [i / 100 for i in range(1, top_pct + 1)]
    out = M.lift_at(_curve(spark, folder), fr)
    return out.select("model_name", F.round(F.col("p") * 100).cast("int").alias("pct"), "rows", "bads", "lift")


def weighted_tpr(spark: SparkSession, folder: str) -> DataFrame:
    """0.4, 0.3, 0.3 times the TPR at the ROC points nearest FPR 0.001, 0.005, 0.01."""
    out = M.weighted_tpr(_curve(spark, folder))
    return out.select("model_name", F.col("tpr_0").alias("tpr_001"), F.col("tpr_1").alias("tpr_005"),
                      F.col("tpr_2").alias("tpr_01"), "value")


def bad_capture(spark: SparkSession, folder: str, fraction: float = 0.05) -> DataFrame:
    """Bads among exactly the top 5% of rows by score (ties broken by app_id)."""
    return M.top_rows_bads(scored_rows(spark, folder), fraction)


def score_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, bads, goods and default rate per score decile band of each model."""
    return M.score_bands(scored_rows(spark, folder))


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean binary cross-entropy of each model's scores."""
    return M.log_loss(scored_rows(spark, folder))


def weighted_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-entropy with the bad class weighted by goods / bads, divided by the row count."""
    return M.weighted_log_loss(scored_rows(spark, folder))


def focal_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and total focal loss with alpha 0.5 and gamma 0.5."""
    return M.focal_loss(scored_rows(spark, folder))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and error when a score above 0.5 predicts bad."""
    return M.accuracy(scored_rows(spark, folder))


def objective_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient and Hessian sums and the Newton step of six booster objectives per model."""
    return M.objective_stats(scored_rows(spark, folder))


def focal_objective_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient and Hessian sums and the Newton step of the focal objective per model."""
    return M.focal_objective_stats(scored_rows(spark, folder))


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per model: AUC, mean log loss, lift at 1/2/3% and the best of those."""
    scored = scored_rows(spark, folder)
    curve = M.score_curve(scored, BY)
    auc = M.auc_ks(curve).select("model_name", "auc")
    loss = M.log_loss(scored).select("model_name", F.col("log_loss").alias("loss"))
    lift = M.lift_at(curve, [0.01, 0.02, 0.03])
    lift = lift.groupBy("model_name").agg(
        *[F.max(F.when(F.abs(F.col("p") - p) < 1e-12, F.col("lift"))).alias(f"lift_{i}")
          for i, p in ((1, 0.01), (2, 0.02), (3, 0.03))])
    out = auc.join(loss, "model_name").join(lift, "model_name")
    best = F.array_max(F.filter(F.array("lift_1", "lift_2", "lift_3"), lambda v: v.isNotNull()))
    return out.select("model_name", "auc", "loss", "lift_1", "lift_2", "lift_3", best.alias("best_lift"))


def score_monitoring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly AUC and KS of each production model by run month (yyyymm)."""
    scored = scored_rows(spark, folder).withColumn("month", (F.col("run_date") / 100).cast("int"))
    by = ["model_name", "month"]
    return M.auc_ks(M.score_curve(scored, by), by).select("model_name", "month", "n", "bads", "auc", "ks")
