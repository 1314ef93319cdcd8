"""Jobs that decide between production models: fair comparison, swap sets, calibration.

The score table holds several runs per application and model.  The newest one is
current, and all models of an application are brought side by side by the same
aggregation, so that the score table is shuffled once.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.functions.binning import left_closed_bucket
from scorekit.functions.mathx import clip_prob
from scorekit.operators import metrics as M
from scorekit.operators.cutoffs import top_cutoffs
from scorekit.session import checkpoint_root
from scorekit.sources.tables import MODEL_ORDER, applications, labelled_applications, read_table

#: Calibration bands: ten of equal width over [0, 1].
BAND_EDGES = [i / 10 for i in range(11)]


def usable(score: Column) -> Column:
    """The score, or null where it is NaN."""
    return F.when(~F.isnan(score), score)


def scores_side_by_side(runs: DataFrame, models: list[str]) -> DataFrame:
    """Per application, each model's newest (scored_at, score, weight) in a column named after it; null without one.

    Of runs scored at the same time the one with the greater score counts, then the greater weight.
    """
    return runs.filter(F.col("model_name").isin(models)).groupBy("app_id").agg(*[
        F.max(F.when(F.col("model_name") == m, F.struct("scored_at", "score", "weight"))).alias(m) for m in models])


def _decided(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Applications known to have defaulted (label 1) or not (label 0)."""
    return applications(spark, folder, ["label", *columns]).filter(F.col("label").isin(0, 1))


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_runs", ["app_id", "model_name", "run_date", "score", "weight", "scored_at"])


def champion_challenger(spark: SparkSession, folder: str, models: list[str] = MODEL_ORDER) -> DataFrame:
    """AUC, KS and row-weighted log loss of each model, on the applications that all of them scored.

    A model that scores only easy applications looks better than it is, so only the
    common ones count.  Every model has a row; its measures are null where the common
    applications are of one class, and its loss where there are none.
    """
    common = F.lit(True)
    for m in models:
        common &= usable(F.col(f"{m}.score")).isNotNull()
    sides = F.array(*[F.struct(F.lit(m).alias("model_name"), f"{m}.score", f"{m}.weight") for m in models])
    scored = scores_side_by_side(_runs(spark, folder), models).filter(common).join(_decided(spark, folder), "app_id").select(
        F.col("label").alias("y"), F.explode(sides).alias("s")).select("y", "s.*")
    p = clip_prob(F.col("score"))
    loss = scored.groupBy("model_name").agg(
        F.avg(-F.col("weight") * F.when(F.col("y") == 1, F.log(p)).otherwise(F.log(1 - p))).alias("loss"))
    names = spark.createDataFrame([(m,) for m in models], "model_name string")
    best = F.row_number().over(Window.orderBy(F.col("auc").desc_nulls_last(), "model_name"))
    return names.join(M.auc_ks(M.score_curve(scored, ["model_name"])), "model_name", "left").join(loss, "model_name", "left").select(
        "model_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("bads", F.lit(0)).cast("long").alias("bads"),
        "auc", "ks", "loss", F.when(F.col("auc").isNotNull(), best).cast("int").alias("rank"))


def swap_sets(spark: SparkSession, folder: str, models: list[str] = MODEL_ORDER, parts: int = 10) -> DataFrame:
    """What changes when one model replaces another, each declining its riskiest tenth of the applications both scored.

    One row per ordered pair: the applications that only the new model declines and
    those that only the old one does, with their defaults and the principal lost.
    Applications tied with the last one declined are declined too.
    """
    checkpoint_root(spark)
    lost = F.col("amount") * F.coalesce(usable(F.col("loss_rate")), F.lit(0.0))
    rows = scores_side_by_side(_runs(spark, folder), models).select(
        "app_id", *[usable(F.col(f"{m}.score")).alias(m) for m in models]).join(
        _decided(spark, folder, "amount", "loss_rate").select("app_id", "label", lost.alias("lost")), "app_id").checkpoint()
    # Scores of the first model of a pair, on the applications that the second one scored too.
    shared = {f"{a}|{b}": F.when(F.col(b).isNotNull(), F.col(a)) for a, b in permutations(models, 2)}
    cuts = top_cutoffs(rows, shared, parts)

    def declines(a: str, b: str) -> Column:
        cut = cuts[f"{a}|{b}"][1]
        return F.lit(False) if cut is None else shared[f"{a}|{b}"] >= F.lit(cut)

    def only_one(a: str, b: str) -> Column:
        first, second = F.coalesce(declines(a, b), F.lit(False)), F.coalesce(declines(b, a), F.lit(False))
        pair = lambda x, y: F.struct(F.lit(x).alias("by"), F.lit(y).alias("unlike"))
        return F.when(first & ~second, pair(a, b)).when(second & ~first, pair(b, a))

    swapped = F.filter(F.array(*[only_one(a, b) for a, b in combinations(models, 2)]), lambda s: s.isNotNull())
    only = rows.select("label", "lost", F.explode(swapped).alias("s")).groupBy("s.by", "s.unlike").agg(
        F.count(F.lit(1)).alias("n_only"), F.sum("label").alias("bads"), F.sum("lost").alias("loss"))
    pairs = spark.createDataFrame([(a, b, cuts[f"{a}|{b}"][0]) for a, b in permutations(models, 2)],
                                  "old_model string, new_model string, n long")

    def group(name: str, by: str, unlike: str) -> DataFrame:
        return only.select(F.col("by").alias(by), F.col("unlike").alias(unlike), F.col("n_only").alias(f"newly_{name}"),
                           F.col("bads").alias(f"{name}_bads"), F.col("loss").alias(f"{name}_loss"))

    found = pairs.join(group("declined", "new_model", "old_model"), ["old_model", "new_model"], "left").join(
        group("accepted", "old_model", "new_model"), ["old_model", "new_model"], "left").fillna(0)
    return found.select("old_model", "new_model", "n", "newly_declined", "declined_bads", "declined_loss",
                        "newly_accepted", "accepted_bads", "accepted_loss")


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Each month and model: how the scores spread over ten fixed bands, and how many in each band defaulted.

    Where the model still holds, ``bad_rate`` is near ``mean_score``; both cover only
    applications whose outcome is known.  Scores that are no probability are left out.
    """
    current = _runs(spark, folder).repartition("app_id").groupBy("app_id", "model_name").agg(
        F.max(F.struct("scored_at", "score", "run_date")).alias("s")).select("app_id", "model_name", "s.score", "s.run_date")
    labels = labelled_applications(spark, folder, ["label"]).select("app_id", "label")
    known = F.col("label").isNotNull()
    cells = current.filter(F.col("score").between(0, 1)).join(labels, "app_id", "left").groupBy(
        "model_name", F.floor(F.col("run_date") / 100).cast("int").alias("month"),
        (left_closed_bucket(F.col("score"), BAND_EDGES[1:-1]) + 1).alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.count("label").alias("labelled"), F.avg(F.when(known, F.col("score"))).alias("mean_score"),
        F.avg(F.when(known, (F.col("label") == 1).cast("int"))).alias("bad_rate"))
    bands = F.array(*[F.struct(F.lit(i + 1).alias("band"), F.lit(low).alias("lower"), F.lit(high).alias("upper"))
                      for i, (low, high) in enumerate(zip(BAND_EDGES, BAND_EDGES[1:]))])
    every = cells.select("model_name", "month").distinct().select("model_name", "month", F.explode(bands).alias("b")).select(
        "model_name", "month", "b.*")
    all_n = F.sum("n").over(Window.partitionBy("model_name", "month"))
    return every.join(cells, ["model_name", "month", "band"], "left").fillna(0, ["n", "labelled"]).select(
        "model_name", "month", "band", "lower", "upper", "n", (F.col("n") / all_n).alias("share"), "labelled", "mean_score", "bad_rate")
