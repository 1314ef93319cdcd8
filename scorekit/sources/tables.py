"""Reading the credit tables and the two shared clean views built on them.

Every reader selects only the columns a job needs, so the Parquet scan prunes
the rest, and removes exact re-deliveries by their key with one aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Numeric application features profiled by default.
NUMERIC_FEATURES = [
    "age", "income", "amount", "duration", "periods", "risk_score",
    "model_score_a", "model_score_b", "loan_amount_ratio", "phone_used_time",
]

#: Text application features profiled by default.
TEXT_FEATURES = [
    "product", "channel", "sex", "marry", "house_type", "degree", "platform", "employer",
]

#: Features binned into a scorecard by default.
SCORECARD_FEATURES = ["amount", "income", "risk_score", "loan_amount_ratio"]

#: Production models, in the order blend weights refer to them.
MODEL_ORDER = ["bureau_v4", "gbt_v7", "lr_v3", "nn_v1", "rf_v2"]

#: Applications dated before this yyyymmdd form the train period.
TRAIN_END = 20210101


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, optionally keeping only ``columns``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if columns is not None:
        df = df.select(*columns)
    return df


def unique_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are identical copies."""
    return df.dropDuplicates(list(keys))


def applications(spark: SparkSession, folder: str,
                 columns: Iterable[str] | None = None) -> DataFrame:
    """Applications with re-deliveries removed (one row per ``app_id``)."""
    cols = None if columns is None else ["app_id"] + [c for c in columns if c != "app_id"]
    return unique_by(read_table(spark, folder, "applications", cols), "app_id")


def labelled_applications(spark: SparkSession, folder: str,
                          columns: Iterable[str] | None = None) -> DataFrame:
    """Applications with a matured label (label not null).

    Rows sharing an app_id are identical copies, so the label filter is
    applied before the de-duplication: it reaches the Parquet scan as a pushed
    filter and unlabelled rows are never shuffled.
    """
    cols = None if columns is None else ["app_id"] + [c for c in dict.fromkeys(list(columns) + ["label"])
                                                      if c != "app_id"]
    rows = read_table(spark, folder, "applications", cols).filter(F.col("label").isNotNull())
    return unique_by(rows, "app_id")


def current_scores(score_runs: DataFrame) -> DataFrame:
    """The newest score row per (app_id, model_name), null scores dropped.

    Repeated deliveries are identical, so the latest ``scored_at`` decides; the
    struct maximum gives a total order and hence a deterministic pick.
    """
    latest = score_runs.groupBy("app_id", "model_name").agg(
        F.max(F.struct("scored_at", "score", "weight", "run_date")).alias("s")
    )
    return latest.select(
        "app_id", "model_name",
        F.col("s.score").alias("score"), F.col("s.weight").alias("weight"),
        F.col("s.run_date").alias("run_date"),
    ).filter(F.col("score").isNotNull())


def scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current production scores joined to matured labels.

    Columns: app_id, model_name, score, weight, run_date, y (1 bad, 0 good).
    The score table is hash-partitioned on app_id once, which serves both the
    per-(app_id, model) reduction and the join with applications.
    """
    runs = read_table(spark, folder, "score_runs",
                      ["app_id", "model_name", "run_date", "score", "weight", "scored_at"])
    runs = runs.repartition("app_id")
    labels = labelled_applications(spark, folder, ["label"]).select(
        "app_id", F.col("label").alias("y"))
    return current_scores(runs).join(labels, "app_id")


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, finite number."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def not_missing(c: Column) -> Column:
    """True for a non-null, non-NaN number (infinities allowed)."""
    return c.isNotNull() & ~F.isnan(c)


def long_form(df: DataFrame, ids: list[str], features: list[str],
              value_name: str = "value", cast: str = "double") -> DataFrame:
    """Unpivot ``features`` into (ids..., feature, value) rows, one job for all features."""
    cols = [F.col(f).cast(cast).alias(f) for f in features]
    wide = df.select(*ids, *cols)
    return wide.unpivot(ids, features, "feature", value_name)
