"""Score evaluation: AUC, KS, ROC/PR/KS curves, lift, bands and losses.

Every rank-based metric starts from one small table: the number of bads,
goods and rows at each distinct score of each group (a partial aggregation, so
ties collapse before the shuffle), with running sums from the distributed
kernel in :mod:`scorekit.operators.ranking`.  AUC, KS, curves and lift are then
projections and aggregations over that table; no step sorts all rows in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.functions.mathx import clip_prob
from scorekit.operators.ranking import exact_quantiles, ordinal_positions, running_totals


def score_curve(scored: DataFrame, by: Sequence[str] = ("model_name",), score: str = "score",
                label: str = "y", weight: str | None = None, bad: Column | None = None) -> DataFrame:
    """Per group and distinct score: pos, neg, n and their ascending running sums.

    Columns: by..., score, pos, neg, n, cum_pos, cum_neg, cum_n (score <= t),
    tot_pos, tot_neg, tot_n (group totals), and the "at or above" counts pos_ge, neg_ge, n_ge.
    With ``weight``, pos and neg are weight sums.  ``bad`` overrides the
    default bad definition ``label = 1``.
    """
    by = list(by)
    is_bad = bad if bad is not None else (F.col(label) == 1)
    w = F.col(weight).cast("double") if weight else F.lit(1)
    counts = scored.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum(F.when(is_bad, w).otherwise(0)).alias("pos"),
        F.sum(F.when(is_bad, 0).otherwise(w)).alias("neg"),
        F.count(F.lit(1)).alias("n"),
    )
    rows = running_totals(counts, by, ["score"], ["pos", "neg", "n"])
    return (rows
            .withColumn("pos_ge", F.col("tot_pos") - F.col("cum_pos") + F.col("pos"))
            .withColumn("neg_ge", F.col("tot_neg") - F.col("cum_neg") + F.col("neg"))
            .withColumn("n_ge", F.col("tot_n") - F.col("cum_n") + F.col("n")))


def auc_ks(curve: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """n, bads, AUC (ties half) and one-sided KS = max(tpr - fpr), floored at 0."""
    both = (F.first("tot_pos") > 0) & (F.first("tot_neg") > 0)
    below_goods = F.col("cum_neg") - F.col("neg")
    auc = F.try_divide(F.sum(F.col("pos").cast("double") * (below_goods + 0.5 * F.col("neg"))),
                       F.first("tot_pos").cast("double") * F.first("tot_neg").cast("double"))
    ks = F.max(F.try_divide(F.col("pos_ge"), F.col("tot_pos")) - F.try_divide(F.col("neg_ge"), F.col("tot_neg")))
    return curve.groupBy(*by).agg(
        F.first("tot_n").cast("long").alias("n"), F.first("tot_pos").cast("long").alias("bads"),
        F.when(both, auc).alias("auc"),
        F.when(both, F.greatest(ks, F.lit(0.0))).alias("ks"),
    )


def ks_two_sided(curve: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """max over t of |F1(t) - F0(t)| with F the class CDFs (score <= t)."""
    both = (F.first("tot_pos") > 0) & (F.first("tot_neg") > 0)
    return curve.groupBy(*by).agg(
        F.when(both, F.max(F.abs(F.try_divide(F.col("cum_pos"), F.col("tot_pos"))
                                     - F.try_divide(F.col("cum_neg"), F.col("tot_neg"))))).alias("ks"))


def roc_points(curve: DataFrame, by: Sequence[str] = ("model_name",), pos_label: int = 1) -> DataFrame:
    """One point per distinct score t: rows with score >= t predicted positive."""
    c = curve.filter((F.col("tot_pos") > 0) & (F.col("tot_neg") > 0))
    if pos_label == 1:
        tpr, fpr = F.col("pos_ge") / F.col("tot_pos"), F.col("neg_ge") / F.col("tot_neg")
    else:
        tpr, fpr = F.col("neg_ge") / F.col("tot_neg"), F.col("pos_ge") / F.col("tot_pos")
    return c.select(*by, F.col("score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))


def ks_table(curve: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """Ascending class CDFs per score with gap, population share, scaled score and best cut."""
    by = list(by)
    c = curve.filter((F.col("tot_pos") > 0) & (F.col("tot_neg") > 0))
    c = c.select(*by, "score", (F.col("cum_pos") / F.col("tot_pos")).alias("cdf_bad"),
                 (F.col("cum_neg") / F.col("tot_neg")).alias("cdf_good"),
                 (F.col("cum_n") / F.col("tot_n")).alias("pop_share"))
    c = c.withColumn("gap", F.col("cdf_bad") - F.col("cdf_good"))
    summary = c.groupBy(*by).agg(
        F.min("score").alias("_lo"), F.max("score").alias("_hi"),
        F.max_by("score", F.struct(F.abs(F.col("gap")), -F.col("score"))).alias("_best"))
    out = c.join(F.broadcast(summary), by)
    return out.select(
        *by, "score", "cdf_bad", "cdf_good", "gap", "pop_share",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(None).cast("double"))
        .otherwise((F.col("score") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).alias("scaled"),
        (F.col("score") == F.col("_best")).alias("best"))


def pr_points(curve: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """Precision and recall at each distinct threshold (descending) and the trapezoid area."""
    by = list(by)
    c = curve.filter(F.col("tot_pos") > 0)
    prec = F.col("pos_ge") / F.col("n_ge")
    rec = F.col("pos_ge") / F.col("tot_pos")
    n_gt = F.col("n_ge") - F.col("n")
    pos_gt = F.col("pos_ge") - F.col("pos")
    prev_prec = F.when(n_gt == 0, F.lit(1.0)).otherwise(pos_gt / n_gt)
    prev_rec = pos_gt / F.col("tot_pos")
    pts = c.select(*by, F.col("score").alias("threshold"), prec.alias("precision"), rec.alias("recall"),
                   ((rec - prev_rec) * (prec + prev_prec) / 2).alias("_seg"))
    area = pts.groupBy(*by).agg(F.sum("_seg").alias("area"))
    return pts.join(F.broadcast(area), by).select(*by, "threshold", "precision", "recall", "area")


def lift_at(curve: DataFrame, fractions: Sequence[float], by: Sequence[str] = ("model_name",)) -> DataFrame:
    """Lift of the top p of rows, ties at the cut included, for each p.

    k = floor(p n); the cut is the k-th highest score; all rows with a score at
    or above it are selected.  The cut is the one point where n_ge >= k > n_gt,
    found by a join with the small (group, p) target table.
    Returns by..., p, k, rows, bads, lift.
    """
    by = list(by)
    totals = curve.select(*by, "tot_n", "tot_pos").distinct()
    ps = F.array(*[F.lit(float(p)) for p in fractions])
    targets = totals.select(*by, "tot_n", "tot_pos", F.posexplode(ps).alias("pi", "p"))
    targets = targets.withColumn("k", F.floor(F.col("p") * F.col("tot_n")).cast("long"))
    hit = curve.select(*by, "n_ge", "n", "pos_ge").join(F.broadcast(targets.select(*by, "pi", "p", "k")), by) \
        .filter((F.col("n_ge") >= F.col("k")) & ((F.col("n_ge") - F.col("n")) < F.col("k"))) \
        .select(*by, "pi", "p", "k", F.col("n_ge").alias("rows"), F.col("pos_ge").alias("bads"))
    out = targets.select(*by, "pi", "p", "k", "tot_n", "tot_pos").join(hit, by + ["pi", "p", "k"], "left")
    rows = F.when(F.col("k") > 0, F.col("rows")).otherwise(0)
    bads = F.when(F.col("k") > 0, F.col("bads")).otherwise(0)
    lift = F.when((F.col("k") > 0) & (F.col("tot_pos") > 0),
                  (F.col("bads") / F.col("rows")) / (F.col("tot_pos") / F.col("tot_n")))
    return out.select(*by, "p", "k", rows.cast("long").alias("rows"), bads.cast("long").alias("bads"),
                      lift.alias("lift"))


def weighted_tpr(curve: DataFrame, by: Sequence[str] = ("model_name",),
                 targets: Sequence[float] = (0.001, 0.005, 0.01),
                 weights: Sequence[float] = (0.4, 0.3, 0.3)) -> DataFrame:
    """TPR at the ROC points nearest each target FPR (ties to the higher threshold), weighted.

    A group without bads or without goods has no ROC points; its row holds nulls.
    """
    roc = roc_points(curve, by)
    aggs = [F.min_by("tpr", F.struct(F.abs(F.col("fpr") - F.lit(f)), -F.col("threshold"))).alias(f"_t{i}")
            for i, f in enumerate(targets)]
    found = roc.groupBy(*by).agg(*aggs).withColumnsRenamed({c: f"_k{i}" for i, c in enumerate(by)})
    groups = curve.select(*by).distinct()
    same = F.lit(True)
    for i, c in enumerate(by):
        same &= groups[c].eqNullSafe(F.col(f"_k{i}"))
    out = groups.join(found, same, "left")
    value = sum((F.col(f"_t{i}") * F.lit(w) for i, w in enumerate(weights)), F.lit(0.0))
    return out.select(*by, *[F.col(f"_t{i}").alias(f"tpr_{i}") for i in range(len(targets))], value.alias("value"))


def top_rows_bads(scored: DataFrame, fraction: float, by: Sequence[str] = ("model_name",),
                  score: str = "score", label: str = "y", id_col: str = "app_id") -> DataFrame:
    """Bads among exactly the first floor(fraction n) rows by score desc, id asc.

    Ordinal positions come from the distributed kernel on (-score, id), which
    also splits a hot tie group by id.
    """
    by = list(by)
    ranked = ordinal_positions(scored.withColumn("_neg", -F.col(score).cast("double")), by, "_neg", id_col)
    k = F.floor(F.lit(fraction) * F.col("group_rows")).cast("long")
    return ranked.groupBy(*by).agg(
        F.first(k).alias("k"),
        F.sum(F.when((F.col("position") < k) & (F.col(label) == 1), 1).otherwise(0)).cast("long").alias("bads"))


def score_bands(scored: DataFrame, by: Sequence[str] = ("model_name",), score: str = "score",
                label: str = "y", n_bands: int = 10) -> DataFrame:
    """Rows, bads, goods and default rate per quantile band of each group's scores.

    Edges are the exact quantiles at 0, 1/n_bands, ..., 1, de-duplicated; band 1
    is [e0, e1] and band i is (e(i-1), ei].  Equal scores share a band, which
    ``ntile`` would not guarantee.  Empty bands appear with n = 0.
    """
    by = list(by)
    vals = scored.select(*by, F.col(score).cast("double").alias("v"), F.col(label).alias("y"))
    q = exact_quantiles(vals.select(*by, "v"), by, "v", [i / n_bands for i in range(n_bands + 1)])
    edges = q.groupBy(*by).agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("edges"))
    edges = F.broadcast(edges)
    banded = vals.join(edges, by).withColumn(
        "band", F.greatest(F.lit(1), F.size(F.filter("edges", lambda e: e < F.col("v")))))
    counts = banded.groupBy(*by, "band").agg(F.count(F.lit(1)).alias("n"),
                                            F.sum(F.col("y")).cast("long").alias("bad"))
    grid = edges.select(*by, "edges", F.explode(F.sequence(F.lit(1), F.greatest(F.size("edges") - 1, F.lit(1))))
                        .alias("band"))
    grid = grid.select(*by, "band",
                       F.element_at("edges", F.col("band")).alias("lower"),
                       F.element_at("edges", F.least(F.col("band") + 1, F.size("edges"))).alias("upper"))
    out = grid.join(counts, by + ["band"], "left").fillna(0, ["n", "bad"])
    return out.select(*by, F.col("band").cast("int"), "lower", "upper", F.col("n").cast("long"),
                      F.col("bad").cast("long"), (F.col("n") - F.col("bad")).cast("long").alias("good"),
                      F.when(F.col("n") > 0, F.col("bad") / F.col("n")).alias("default_rate"))


# -- pointwise losses -------------------------------------------------------

def log_loss(scored: DataFrame, by: Sequence[str] = ("model_name",), score: str = "score",
             label: str = "y", eps: float = 1e-15) -> DataFrame:
    p = clip_prob(F.col(score), eps)
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"))


def weighted_log_loss(scored: DataFrame, by: Sequence[str] = ("model_name",), score: str = "score",
                      label: str = "y", class_weight: float = 0.0, eps: float = 1e-15) -> DataFrame:
    """Cross-entropy with the bad class weighted; a weight <= 0 means goods / bads. Divides by n."""
    p = clip_prob(F.col(score), eps)
    y = F.col(label).cast("double")
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("bads"),
        F.sum(-y * F.log(p)).alias("_pos"), F.sum(-(1 - y) * F.log(1 - p)).alias("_neg"))
    w = F.lit(float(class_weight)) if class_weight > 0 else (F.col("n") - F.col("bads")) / F.col("bads")
    return agg.select(*by, F.when(F.col("bads") > 0, w).alias("w"),
                      F.when(F.col("bads") > 0, (w * F.col("_pos") + F.col("_neg")) / F.col("n")).alias("loss"))


def focal_loss(scored: DataFrame, by: Sequence[str] = ("model_name",), score: str = "score",
               label: str = "y", alpha: float = 0.5, gamma: float = 0.5, eps: float = 1e-15) -> DataFrame:
    p = clip_prob(F.col(score), eps)
    y = F.col(label).cast("double")
    loss = -(F.lit(alpha) * F.pow(1 - p, gamma) * y * F.log(p)
             + F.lit(1 - alpha) * F.pow(p, gamma) * (1 - y) * F.log(1 - p))
    return scored.groupBy(*by).agg(F.avg(loss).alias("focal_mean"), F.sum(loss).alias("focal_sum"))


def accuracy(scored: DataFrame, by: Sequence[str] = ("model_name",), score: str = "score",
             label: str = "y", threshold: float = 0.5) -> DataFrame:
    correct = (F.col(score) > threshold) == (F.col(label) == 1)
    return scored.groupBy(*by).agg(F.avg(F.when(correct, 1.0).otherwise(0.0)).alias("accuracy")) \
        .withColumn("error", 1 - F.col("accuracy"))


# -- booster objectives -------------------------------------------------------

def objective_terms(p: Column, y: Column) -> dict[str, tuple[Column, Column]]:
    """Gradient and Hessian of six booster objectives at prediction f = logit(p)."""
    f = F.log(p / (1 - p))
    d = f - y
    t = 2 * y - 1
    hinge_active = f * t < 1
    return {
        "squared_hinge": (F.when(hinge_active, 2 * t * t * f - 2 * t).otherwise(0.0),
                          F.when(hinge_active, 2 * t * t).otherwise(0.0)),
        "logistic": (p - y, p * (1 - p)),
        "pseudo_huber": (d / F.sqrt(1 + d * d), F.pow(1 + d * d, -1.5)),
        "fair": (d / (F.abs(d) + 1), 1 / F.pow(F.abs(d) + 1, 2)),
        "log_cosh": (F.tanh(d), 1 / F.pow(F.cosh(d), 2)),
        "scaled_sign": (200 * F.signum(d), F.lit(500.0)),
    }


def focal_terms(p: Column, y: Column, gamma: float = 2.5) -> tuple[Column, Column]:
    """Gradient and Hessian of the focal objective with parameter gamma."""
    s = 1 - 2 * y
    u = y + s * p
    v = p + y - 1
    L = F.log(1 - u + 1e-9)
    g = gamma * v * F.pow(u, gamma) * L + s * F.pow(u, gamma + 1)
    h = p * (1 - p) * (gamma * ((F.pow(u, gamma) + gamma * s * v * F.pow(u, gamma - 1)) * L
                                - s * v * F.pow(u, gamma) / (1 - u)) + (gamma + 1) * F.pow(u, gamma))
    return g, h


def objective_stats(scored: DataFrame, by: Sequence[str] = ("model_name",), score: str = "score",
                    label: str = "y") -> DataFrame:
    """Sum of gradients and Hessians and the Newton step -sum_g/sum_h per objective."""
    p = clip_prob(F.col(score))
    y = F.col(label).cast("double")
    terms = objective_terms(p, y)
    aggs = []
    for name, (g, h) in terms.items():
        aggs += [F.sum(g).alias(f"{name}__g"), F.sum(h).alias(f"{name}__h")]
    wide = scored.groupBy(*by).agg(*aggs)
    stack = F.array(*[F.struct(F.lit(n).alias("objective"), F.col(f"{n}__g").alias("sum_g"),
                               F.col(f"{n}__h").alias("sum_h")) for n in terms])
    long = wide.select(*by, F.explode(stack).alias("o")).select(*by, "o.*")
    return long.withColumn("newton", F.when(F.col("sum_h") != 0, -F.col("sum_g") / F.col("sum_h")))


def focal_objective_stats(scored: DataFrame, by: Sequence[str] = ("model_name",), score: str = "score",
                          label: str = "y", gamma: float = 2.5) -> DataFrame:
    p = clip_prob(F.col(score))
    g, h = focal_terms(p, F.col(label).cast("double"), gamma)
    out = scored.groupBy(*by).agg(F.sum(g).alias("sum_g"), F.sum(h).alias("sum_h"))
    return out.withColumn("newton", F.when(F.col("sum_h") != 0, -F.col("sum_g") / F.col("sum_h")))


def softmax_cross_entropy(df: DataFrame, logits: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Mean multi-class cross-entropy from max-shifted logits (label is a 0-based class)."""
    m = F.array_max(logits)
    lse = F.log(F.aggregate(F.transform(logits, lambda z: F.exp(z - m)), F.lit(0.0), lambda a, b: a + b))
    own = F.element_at(logits, F.col(label).cast("int") + 1) - m
    loss = lse - own
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss"))


def topk_hit_rate(df: DataFrame, scores: str, label: str, ks: Sequence[int] = (1, 3, 5),
                  by: Sequence[str] = ()) -> DataFrame:
    """Share of rows whose true class is among the k highest class scores (ties counted in)."""
    own = F.element_at(scores, F.col(label).cast("int") + 1)
    higher = F.size(F.filter(scores, lambda s: s > own))
    aggs = [F.avg(F.when(higher < k, 1.0).otherwise(0.0)).alias(f"top{k}") for k in ks]
    wide = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *aggs)
    stack = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"top{k}").alias("accuracy")) for k in ks])
    return wide.select(*by, "n", F.explode(stack).alias("s")).select(*by, "n", "s.*")


__all__ = [
    "score_curve", "auc_ks", "ks_two_sided", "roc_points", "ks_table", "pr_points", "lift_at",
    "weighted_tpr", "top_rows_bads", "score_bands", "log_loss", "weighted_log_loss", "focal_loss",
    "accuracy", "objective_stats", "focal_objective_stats", "softmax_cross_entropy", "topk_hit_rate",
]
