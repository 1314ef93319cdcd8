"""Scorecard jobs on applications: cut points, bins, WoE, IV, transforms, scoring.

Default scorecard: features amount, income, risk_score and loan_amount_ratio,
decile cuts (at most 10 bins, at least 16 distinct values per bin, sentinel -1
excluded from fitting), null/NaN in bin -2 and the sentinel in bin -1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators import bins as B
from scorekit.operators import woe as W
from scorekit.session import run_folder
from scorekit.sources.model_store import load_woe_model, save_woe_model
from scorekit.sources.tables import SCORECARD_FEATURES, TRAIN_END, applications, labelled_applications

FEATURES = SCORECARD_FEATURES


def _apps(spark, folder, extra=()):
    return applications(spark, folder, FEATURES + ["label", "apply_date", *extra])


def bin_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-frequency cut points per feature over all applications."""
    return B.quantile_cuts(_apps(spark, folder), FEATURES)


def bin_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Bin of every application per feature, cuts fitted on train-period rows."""
    apps = _apps(spark, folder)
    bins = B.NumericBins.fit(apps.filter(F.col("apply_date") < TRAIN_END), FEATURES)
    return bins.transform_long(apps, ["app_id"]).select("app_id", "feature", F.col("bin").cast("int"))


def _labelled(spark, folder):
    return labelled_applications(spark, folder, FEATURES + ["apply_date"])


def woe_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per-bin counts, bad rate, share, WoE and IV part, cuts fitted on labelled rows."""
    df = _labelled(spark, folder)
    return W.woe_table(df, B.NumericBins.fit(df, FEATURES))


def iv_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Information value per feature, ranked strongest first."""
    return W.iv_ranking(woe_table(spark, folder)).select("feature", "iv", "rank")


def select_by_iv(spark: SparkSession, folder: str, min_iv: float = 0.02) -> DataFrame:
    """Features whose information value is at least ``min_iv``, strongest first."""
    return iv_ranking(spark, folder).filter(F.col("iv") >= min_iv)


def bin_score(spark: SparkSession, folder: str) -> DataFrame:
    """0-100 points per bin from the logit of its bad rate (100 = safest bin)."""
    return W.bin_points(woe_table(spark, folder))


def fit_scorecard(spark: SparkSession, folder: str) -> W.WoeModel:
    return W.WoeModel.fit(_labelled(spark, folder), FEATURES)


def woe_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Every application's features replaced by the WoE of their bin (long form)."""
    model = fit_scorecard(spark, folder)
    return model.transform_long(_apps(spark, folder), ["app_id"])


def model_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit the WoE model, store it, reload it in a new session and transform applications."""
    model = fit_scorecard(spark, folder)
    path = path or run_folder(spark, "woe_model")
    save_woe_model(spark, model, path)
    fresh = spark.newSession()
    loaded, _ = load_woe_model(fresh, path)
    return loaded.transform_long(_apps(fresh, folder), ["app_id"])


#: Stored scorecard coefficients: score = sigmoid(INTERCEPT + COEF * sum of WoE).
INTERCEPT = -1.5
COEF = -1.0


def scorecard_scores(df: DataFrame, model: W.WoeModel, intercept: float = INTERCEPT,
                     coef: float | dict[str, float] = COEF) -> DataFrame:
    """(app_id, score) from WoE values; a null WoE counts as 0."""
    feats = model.bins.features
    coefs = coef if isinstance(coef, dict) else {f: coef for f in feats}
    z = F.lit(intercept)
    for f in feats:
        z = z + F.lit(coefs[f]) * F.coalesce(model.woe_column(f), F.lit(0.0))
    return df.select("app_id", (1 / (1 + F.exp(-z))).alias("score"))


def batch_score(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Score every application with the stored scorecard; also writes (app_id, score) text."""
    path = run_folder(spark, "scorecard")
    save_woe_model(spark, fit_scorecard(spark, folder), f"{path}/model",
                   extra={"intercept": INTERCEPT, "coef": COEF})
    model, params = load_woe_model(spark, f"{path}/model")
    scores = scorecard_scores(_apps(spark, folder), model, float(params["intercept"]), float(params["coef"]))
    out = out_path or f"{path}/scores"
    scores.select("app_id", F.format_string("%.6f", "score").alias("score")) \
        .write.mode("overwrite").option("header", True).csv(out)
    return scores


def iv_export(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the IV ranking and the WoE bins as headed CSV text with 6 decimals.

    Returns the IV file's rows: (feature, iv_text), iv rounded half-even.
    """
    table = woe_table(spark, folder)
    iv = W.iv_ranking(table)
    out = out_path or run_folder(spark, "iv_export")
    iv_text = iv.select("feature", F.format_string("%.6f", F.bround("iv", 6)).alias("iv_text"), "iv")
    iv_text.orderBy(F.col("iv").desc(), "feature").select("feature", "iv_text").coalesce(1) \
        .write.mode("overwrite").option("header", True).csv(f"{out}/iv")
    num = ["bad_rate", "share", "woe", "iv_part"]
    table.orderBy("feature", "bin").select(
        "feature", "bin", "n", "bad", "good", *[F.format_string("%.6f", F.bround(c, 6)).alias(c) for c in num]
    ).coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/woe")
    return iv_text.select("feature", "iv_text")


def bin_merge_small(spark: SparkSession, folder: str, min_share: float = 0.05) -> DataFrame:
    """Quantile bins merged until every bin holds at least ``min_share`` of the rows."""
    apps = _apps(spark, folder)
    bins = B.NumericBins.fit(apps, FEATURES)
    counts = B.regular_bin_counts(apps, bins)
    return B.merge_small_bins(counts, min_share)


def encode_onehot(spark: SparkSession, folder: str) -> DataFrame:
    """One indicator per observed train bin of each feature, long form.

    Observed bins (those train rows fall in) are numbered 0, 1, ... ascending;
    a feature with exactly two observed bins keeps only indicator 1.
    """
    apps = _apps(spark, folder)
    train = apps.filter(F.col("apply_date") < TRAIN_END)
    bins = B.NumericBins.fit(train, FEATURES)
    observed = bins.transform_long(train, ["app_id"]).select("feature", "bin").distinct()
    observed = observed.collect()
    per: dict[str, list[int]] = {}
    for r in observed:
        per.setdefault(r["feature"], []).append(int(r["bin"]))
    indicators = []
    for f in FEATURES:
        obs = sorted(per.get(f, []))
        for i, b in enumerate(obs):
            if len(obs) == 2 and i == 0:
                continue
            indicators.append((f, b, f"{f}_x{i}"))
    wide = bins.transform_wide(apps.select("app_id", *FEATURES))
    exprs = [F.struct(F.lit(name).alias("indicator"),
                      F.when(F.col(f + "_bin") == b, 1).otherwise(0).alias("value")) for f, b, name in indicators]
    return wide.select("app_id", F.explode(F.array(*exprs)).alias("i")).select(
        "app_id", "i.indicator", F.col("i.value").cast("int").alias("value"))


# -- single-feature WoE ------------------------------------------------------

def woe_continuous(spark: SparkSession, folder: str, feature: str = "income") -> DataFrame:
    """WoE buckets of income: missing, specials -1 and -999, then quantile buckets."""
    df = labelled_applications(spark, folder, [feature])
    counts = W.continuous_buckets(df, feature, "label", specials=(-1.0, -999.0), qnt_num=16, min_block_size=16)
    return W.bucket_woe(counts).select("bucket", "lower", "upper", "n", "bad", "woe", "iv_part")


def woe_merge(spark: SparkSession, folder: str, first: str = "1", second: str = "2",
              feature: str = "income") -> DataFrame:
    """Merge two adjacent income buckets and recompute WoE from the counts alone."""
    df = labelled_applications(spark, folder, [feature])
    counts = W.continuous_buckets(df, feature, "label", specials=(-1.0, -999.0))
    merged = W.merge_buckets(counts, first, second)
    return W.bucket_woe(merged).select("bucket", "lower", "upper", "n", "bad", "woe", "iv_part")


def woe_discrete(spark: SparkSession, folder: str, feature: str = "platform") -> DataFrame:
    """WoE and IV per platform level, one bucket per level (over 100 levels is an error)."""
    df = labelled_applications(spark, folder, [feature])
    counts = W.level_counts_for_woe(df, feature, "label")
    return W.bucket_woe(counts, key="level").select("level", "n", "bad", "woe", "iv_part")


def woe_soft_target(spark: SparkSession, folder: str, feature: str = "platform",
                    target: str = "loss_rate") -> DataFrame:
    """WoE per platform level against the share of principal lost (a soft bad count)."""
    df = applications(spark, folder, [feature, target]).filter(F.col(target).isNotNull())
    counts = W.level_counts_for_woe(df, feature, target, soft=True)
    return W.bucket_woe(counts, key="level", bad_type="double").select("level", "n", "bad", "woe", "iv_part")




def woe_transform_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream applications through the stored WoE model; returns the sink's final contents.

    The model is fitted once on labelled rows and stored before the stream
    starts; the stream reloads it, drops repeated app_id and writes
    (app_id, feature, woe) to a checkpointed Parquet sink.
    """
    from scorekit.streaming.woe_stream import run_to_completion, table_stream, woe_stream

    work = work or run_folder(spark, "woe_stream")
    save_woe_model(spark, fit_scorecard(spark, folder), f"{work}/model")
    model, _ = load_woe_model(spark, f"{work}/model")
    stream = woe_stream(table_stream(spark, folder, "applications", max_bytes_per_trigger=2**30), model)
    run_to_completion(stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")
