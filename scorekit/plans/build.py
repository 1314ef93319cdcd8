"""A credit scorecard from raw applications to a checked, stored model.

Numeric features get quantile bins, text features one bin per frequent level.
Every bin is replaced by its weight of evidence (WoE), features that tell defaults
apart are kept, and a logistic model adds them up.  Only per-bin counts and
coefficients reach the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.binning import MISSING_BIN, SENTINEL_BIN, right_closed_bin
from scorekit.operators import drift as D
from scorekit.operators import metrics as M
from scorekit.operators import woe as W
from scorekit.operators.bins import NumericBins
from scorekit.session import run_folder
from scorekit.sources.tables import NUMERIC_FEATURES, TRAIN_END, applications

TEXT = ["product", "channel", "sex", "marry", "house_type", "degree", "platform"]
#: A level gets a bin of its own from this share of the training rows on, so a feature has at most 100.
LEVEL_SHARE = 0.01
#: Bin of all rarer levels, and of levels never seen in training.
OTHER_LEVELS = 0
MIN_IV = 0.02
#: Decimals kept of the coefficients, so that refits on the same rows agree.
DECIMALS = 6


@dataclass
class Scorecard:
    """Cut points, levels, weights of evidence and coefficients: all that scoring needs."""

    cuts: dict[str, list[float]]
    levels: dict[str, list[str]]
    woe: dict[str, dict[int, float]]
    coefficients: dict[str, float]
    intercept: float

    def bin_column(self, feature: str) -> Column:
        """The bin of a feature's value: -2 for missing values, -1 for the sentinel -1."""
        if feature in self.cuts:
            return right_closed_bin(F.col(feature), self.cuts[feature])
        level = F.col(feature)
        code = F.when(level.isNull(), MISSING_BIN).when(level == "-1", SENTINEL_BIN)
        for i, name in enumerate(self.levels[feature]):
            code = code.when(level == name, i + 1)
        return code.otherwise(OTHER_LEVELS)

    def woe_column(self, feature: str) -> Column:
        """The weight of evidence of a feature's bin; 0 for a bin without training rows."""
        bins = range(MISSING_BIN, max(self.woe[feature], default=MISSING_BIN) + 1)
        weights = F.array(*[F.lit(self.woe[feature].get(b, 0.0)) for b in bins])
        return F.coalesce(F.get(weights, self.bin_column(feature) - MISSING_BIN), F.lit(0.0))

    def score_column(self) -> Column:
        """The predicted probability of default."""
        z = F.lit(self.intercept)
        for feature, weight in self.coefficients.items():
            z = z + weight * self.woe_column(feature)
        return 1 / (1 + F.exp(-z))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "value string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        found = json.loads(spark.read.text(path).collect()[0]["value"])
        found["woe"] = {f: {int(b): w for b, w in bins.items()} for f, bins in found["woe"].items()}
        return cls(**found)


def frequent_levels(train: DataFrame, text: Sequence[str]) -> dict[str, list[str]]:
    """The levels of each text feature that hold at least ``LEVEL_SHARE`` of the rows, sorted."""
    counts = train.unpivot([], list(text), "feature", "level").groupBy("feature", "level").agg(F.count(F.lit(1)).alias("n"))
    least = train.count() * LEVEL_SHARE
    found: dict[str, list[str]] = {f: [] for f in text}
    for r in counts.filter((F.col("n") >= least) & F.col("level").isNotNull() & (F.col("level") != "-1")).collect():
        found[r["feature"]].append(r["level"])
    return {f: sorted(levels) for f, levels in found.items()}


def fit_scorecard(train: DataFrame, numeric: Sequence[str], text: Sequence[str], path: str) -> Scorecard:
    """Fit a scorecard on rows with a 0/1 ``label`` and write its bins, ranking, correlations and model under ``path``.

    Without a feature that tells defaults apart, or with one class only, every score is
    the default rate; without rows it is 0.5.
    """
    spark = train.sparkSession
    card = Scorecard(NumericBins.fit(train, numeric).cuts, frequent_levels(train, text), {}, {}, 0.0)
    features = [*numeric, *text]
    bins = train.select("label", *[card.bin_column(f).alias(f) for f in features]).unpivot(["label"], features, "feature", "bin")
    W.with_woe(bins.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("bad"))).coalesce(1) \
        .write.parquet(f"{path}/bins")
    table = spark.read.parquet(f"{path}/bins")
    card.woe = {f: {} for f in features}
    for r in table.select("feature", "bin", "woe").collect():
        card.woe[r["feature"]][r["bin"]] = r["woe"]
    W.iv_ranking(table).withColumn("selected", F.col("iv") >= MIN_IV).coalesce(1).write.parquet(f"{path}/ranking")
    selected = [r["feature"] for r in spark.read.parquet(f"{path}/ranking").filter("selected").orderBy("rank").collect()]

    n, bad = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).collect()[0]
    if selected and 0 < bad < n:
        rows = VectorAssembler(inputCols=selected, outputCol="features").transform(
            train.select(F.col("label").cast("double"), *[card.woe_column(f).alias(f) for f in selected]))
        fit = LogisticRegression(regParam=0.05, maxIter=100).fit(rows)
        card.coefficients = {f: round(float(c), DECIMALS) for f, c in zip(selected, fit.coefficients)}
        card.intercept = round(fit.intercept, DECIMALS)
        matrix = Correlation.corr(rows, "features").collect()[0][0].toArray()
        pairs = [(a, b, float(matrix[i][j])) for i, a in enumerate(selected) for j, b in enumerate(selected) if i < j]
        spark.createDataFrame(pairs, "feature string, other string, correlation double").coalesce(1).write.parquet(f"{path}/correlations")
    elif n:
        rate = min(max(bad / n, 1e-6), 1 - 1e-6)
        card.intercept = math.log(rate / (1 - rate))
    card.save(spark, f"{path}/scorecard")
    return card


def check_scorecard(scores: DataFrame, path: str) -> None:
    """Write how a scorecard does out of time: AUC, KS and lift on held-out rows, and the stability (PSI) of its scores.

    ``scores``: app_id, held_out, score, label (null where unknown).
    """
    held = scores.filter("held_out and label is not null").select(F.lit("scorecard").alias("model_name"), "score", F.col("label").alias("y"))
    curve = M.score_curve(held, ["model_name"])
    M.auc_ks(curve).coalesce(1).write.parquet(f"{path}/quality")
    M.lift_at(curve, [0.01, 0.05, 0.1]).coalesce(1).write.parquet(f"{path}/lift")
    D.numeric_psi(scores.select(F.lit("score").alias("feature"), (~F.col("held_out")).alias("is_base"), F.lit("held out").alias("grp"),
                                F.col("score").alias("value"))).coalesce(1).write.parquet(f"{path}/stability")


def scorecard_build(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Fit a scorecard on applications before 2021, score every application with it and check it on the later ones.

    Under ``work`` (a new folder of this run if not given) lie ``bins``, ``ranking``,
    ``correlations``, ``scorecard``, ``scores``, ``quality``, ``lift`` and ``stability``.
    """
    path = work or run_folder(spark, "scorecard_build")
    apps = applications(spark, folder, [*NUMERIC_FEATURES, *TEXT, "apply_date", "label"]).withColumn(
        "held_out", F.col("apply_date") >= TRAIN_END)
    train = apps.filter("not held_out and label is not null").withColumn("label", (F.col("label") == 1).cast("int")).persist()
    try:
        card = fit_scorecard(train, NUMERIC_FEATURES, TEXT, path)
    finally:
        train.unpersist()
    apps.select("app_id", "held_out", card.score_column().alias("score"), "label").write.parquet(f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores")
    check_scorecard(scores, path)
    return scores.select("app_id", "held_out", "score")
