"""Binning jobs: bin summaries, tree cuts, chi-merge, category grouping, scorecards on them,
manual WoE, tree re-cuts and a whole-table automatic WoE run.

Fitting is always count-based: one distributed aggregation produces per-bin
or per-level counts, the merge rules run per feature over those counts with
``applyInPandas``, and the resulting bins are applied to rows as literal
expressions (no join, no shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.functions.binning import right_closed_bin
from scorekit.operators import merging as MG
from scorekit.operators import woe as W
from scorekit.operators.bins import NumericBins, quantile_cuts, collect_cuts, regular_bin_counts
from scorekit.operators.tree import tree_cuts
from scorekit.plans.drift import PSI_CATEGORICAL
from scorekit.session import run_folder
from scorekit.sources.tables import (NUMERIC_FEATURES, SCORECARD_FEATURES, TRAIN_END, applications,
                                     labelled_applications, long_form, read_table)

#: Categorical features grouped into bins.
CATEGORICAL_FEATURES = PSI_CATEGORICAL
#: Smallest bin share before merging, and the p-value above which neighbours merge.
MIN_SHARE = 0.05
P_VALUE = 0.05
#: Pre-binning of chi-merge: deciles with at least this many distinct values per bin.
CHI_BLOCK = 10

_SUMMARY_SCHEMA = "feature string, pos int, p_value double"


def _with_neighbour_stats(counts: DataFrame) -> DataFrame:
    """Add bad_rate, share, rate_diff, share_with_prev and p_value to (feature, pos, n, bad)."""
    w = Window.partitionBy("feature").orderBy("pos")
    tot = Window.partitionBy("feature")
    rate = F.col("bad") / F.col("n")
    share = F.col("n") / F.sum("n").over(tot)
    out = counts.withColumn("bad_rate", rate).withColumn("share", share)
    out = out.withColumn("rate_diff", F.col("bad_rate") - F.coalesce(F.lag("bad_rate").over(w), F.lit(0.0))) \
        .withColumn("share_with_prev", F.col("share") + F.coalesce(F.lag("share").over(w), F.lit(0.0)))
    pvals = counts.select("feature", "pos", "n", "bad").groupBy("feature").applyInPandas(
        MG.neighbour_p_values, _SUMMARY_SCHEMA)
    return out.join(pvals, ["feature", "pos"])


def bin_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per bin of each feature: n, bad, rate, share, change to the previous bin and a p-value against it.

    Numeric scorecard features use decile bins in interval order (missing and
    sentinel bins first); categorical features use their levels ordered by
    bad rate.  The counts table is per (feature, bin); statistics over it are
    windows per feature, a few dozen rows each.
    """
    df = labelled_applications(spark, folder, SCORECARD_FEATURES + CATEGORICAL_FEATURES)
    bins = NumericBins.fit(df, SCORECARD_FEATURES)
    edges = {(f, b): (lo, hi) for f, b, lo, hi in bins.edges()}
    num = bins.transform_long(df, ["app_id"], ["label"]).groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("label") != 0, 1).otherwise(0)).alias("bad"))
    spark_edges = spark.createDataFrame([(f, b, f"({lo}, {hi}]") for (f, b), (lo, hi) in edges.items()],
                                        "feature string, bin int, label string")
    num = num.join(F.broadcast(spark_edges), ["feature", "bin"], "left").select(
        "feature", F.col("bin").alias("pos"),
        F.coalesce("label", F.when(F.col("bin") == -2, F.lit("missing")).otherwise(F.lit("sentinel"))).alias("bin_label"),
        "n", "bad")
    levels = long_form(df, ["label"], CATEGORICAL_FEATURES, value_name="level", cast="string")
    cat = levels.groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("label") != 0, 1).otherwise(0)).alias("bad"))
    order = Window.partitionBy("feature").orderBy(F.col("bad") / F.col("n"), F.col("level").asc_nulls_last())
    cat = cat.select("feature", F.row_number().over(order).alias("pos"),
                     F.coalesce("level", F.lit("null")).alias("bin_label"), "n", "bad")
    out = _with_neighbour_stats(num.unionByName(cat))
    return out.select("feature", F.col("pos").cast("int"), "bin_label", F.col("n").cast("long"),
                      F.col("bad").cast("long"), "bad_rate", "share", "rate_diff", "share_with_prev", "p_value")


def _fit_values(df: DataFrame, features: Sequence[str], sentinel: float = -1.0) -> DataFrame:
    v = F.col("value")
    long = long_form(df, ["label"], list(features))
    return long.filter(v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))) & (v != sentinel))


def bin_tree(spark: SparkSession, folder: str, max_depth: int = 3, min_samples_leaf: float = 0.05,
             criterion: str = "gini") -> DataFrame:
    """Cut points of a one-feature tree on the label, per scorecard feature (sentinel excluded)."""
    df = labelled_applications(spark, folder, SCORECARD_FEATURES)
    cuts = tree_cuts(_fit_values(df, SCORECARD_FEATURES), max_depth, min_samples_leaf, criterion)
    rows = [(f, i + 1, c) for f in SCORECARD_FEATURES for i, c in enumerate(cuts.get(f, []))]
    return spark.createDataFrame(rows, "feature string, cut_index int, cut double")


_CHI_SCHEMA = "feature string, bin int, lower double, upper double, n long, bad long"


def chimerge_bins(df: DataFrame, features: Sequence[str], min_share: float = MIN_SHARE,
                  p_val: float = P_VALUE) -> DataFrame:
    """Chi-merge bins: decile pre-bins, small-bin merges, then merges of similar neighbours."""
    pre = NumericBins(collect_cuts(quantile_cuts(df, features, 10, CHI_BLOCK), features), -1.0, list(features))
    counts = regular_bin_counts(df, pre, "label")

    def merge(pdf):
        return MG.chimerge_numeric(pdf, min_share, p_val)

    return counts.groupBy("feature").applyInPandas(merge, _CHI_SCHEMA)


def bin_chimerge(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-merge bins of every numeric application feature on labelled rows."""
    df = labelled_applications(spark, folder, NUMERIC_FEATURES)
    return chimerge_bins(df, NUMERIC_FEATURES)


_LEVEL_SCHEMA = "feature string, bin int, levels array<string>, n long, bad long, largest boolean"


def level_groups(df: DataFrame, features: Sequence[str], min_share: float = MIN_SHARE,
                 p_val: float = P_VALUE) -> DataFrame:
    """Levels of each categorical feature grouped into bins by bad rate; every level takes part by its own counts."""
    long = long_form(df, ["label"], list(features), value_name="level", cast="string")
    counts = long.groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("label") != 0, 1).otherwise(0)).alias("bad"))

    def group(pdf):
        return MG.group_levels(pdf, min_share, p_val)

    return counts.groupBy("feature").applyInPandas(group, _LEVEL_SCHEMA)


def bin_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Bins of levels of each categorical feature, with their counts, bad rate and the largest bin."""
    df = labelled_applications(spark, folder, CATEGORICAL_FEATURES)
    out = level_groups(df, CATEGORICAL_FEATURES)
    return out.select("feature", "bin", "levels", "n", "bad", (F.col("bad") / F.col("n")).alias("bad_rate"),
                      "largest")


class LevelBins:
    """Fitted level-to-bin maps; unseen levels go to the bin holding 'unknown', else the largest bin."""

    def __init__(self, rows):
        self.map: dict[str, dict] = {}
        for r in rows:
            m = self.map.setdefault(r["feature"], {"levels": {}, "largest": None, "null": None})
            for lv in r["levels"]:
                if lv is None:
                    m["null"] = int(r["bin"])
                else:
                    m["levels"][lv] = int(r["bin"])
            if r["largest"]:
                m["largest"] = int(r["bin"])

    def bin_column(self, feature: str) -> Column:
        m = self.map[feature]
        levels = m["levels"]
        fallback = levels.get("unknown", m["largest"])
        x = F.col(feature).cast("string")
        keys = list(levels)
        lookup = F.map_from_arrays(F.lit(keys), F.lit([levels[k] for k in keys])) if keys else None
        found = F.element_at(lookup, x) if lookup is not None else F.lit(None).cast("int")
        null_bin = m["null"] if m["null"] is not None else fallback
        return F.when(x.isNull(), F.lit(null_bin)).otherwise(F.coalesce(found, F.lit(fallback))).cast("int")


def chimerge_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-merge bins for every application feature, WoE per bin, and every application as WoE values.

    Numeric features get chi-merged intervals plus their own missing (-2) and
    sentinel (-1) bins; categorical features get bad-rate level groups.  Fitted
    on labelled rows; returns (app_id, feature, bin, woe) for all applications.
    """
    lab = labelled_applications(spark, folder, NUMERIC_FEATURES + CATEGORICAL_FEATURES)
    chi = chimerge_bins(lab, NUMERIC_FEATURES).select("feature", "bin", "upper").collect()
    cuts = {f: [] for f in NUMERIC_FEATURES}
    for r in chi:
        if r["upper"] != float("inf"):
            cuts[r["feature"]].append(float(r["upper"]))
    nbins = NumericBins({f: sorted(c) for f, c in cuts.items()}, -1.0, list(NUMERIC_FEATURES))
    lbins = LevelBins(level_groups(lab, CATEGORICAL_FEATURES).collect())
    cat_feats = [f for f in CATEGORICAL_FEATURES if f in lbins.map]

    def binned(df):
        wide = df.select("app_id", *(["label"] if "label" in df.columns else []),
                         *[nbins.bin_column(df, f).alias(f) for f in NUMERIC_FEATURES],
                         *[lbins.bin_column(f).alias(f) for f in cat_feats])
        ids = ["app_id"] + (["label"] if "label" in df.columns else [])
        return wide.unpivot(ids, NUMERIC_FEATURES + cat_feats, "feature", "bin")

    counts = binned(lab).groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("label") != 0, 1).otherwise(0)).alias("bad"))
    woe = {(r["feature"], int(r["bin"])): float(r["woe"]) for r in W.with_woe(counts).collect()}
    keys = [f"{f}|{b}" for f, b in woe]
    lookup = F.map_from_arrays(F.lit(keys), F.lit(list(woe.values())))
    apps = applications(spark, folder, NUMERIC_FEATURES + CATEGORICAL_FEATURES)
    out = binned(apps)
    return out.select("app_id", "feature", F.col("bin").cast("int"),
                      F.element_at(lookup, F.concat_ws("|", "feature", F.col("bin").cast("string"))).alias("woe"))


class UnseenLevel(ValueError):
    """Raised when a manual WoE table has no entry and no default for a level."""


def override_woe(x: Column, manual: dict[str | None, float], default: float | None) -> Column:
    """WoE from a manual level table; null uses the entry for None; unseen levels take ``default``.

    Without a default an unseen level fails the job (``raise_error``).
    """
    keys = [k for k in manual if k is not None]
    lookup = F.map_from_arrays(F.lit(keys), F.lit([float(manual[k]) for k in keys]))
    found = F.element_at(lookup, x) if keys else F.lit(None).cast("double")
    if default is None:
        missing = F.raise_error(F.concat(F.lit("no manual WoE for level "), F.coalesce(x, F.lit("null"))))
    else:
        missing = F.lit(float(default))
    null_value = F.lit(float(manual[None])) if None in manual else missing
    return F.when(x.isNull(), null_value).otherwise(F.coalesce(found, missing)).cast("double")


def woe_override(spark: SparkSession, folder: str, feature: str = "platform", default: float | None = 0.0,
                 decimals: int = 3) -> DataFrame:
    """Transform every application with a manual WoE table per level.

    The manual table here is the train-period WoE per level rounded to
    ``decimals`` places, as an analyst would set it; levels first seen later
    take ``default`` (or fail when it is None).
    """
    df = applications(spark, folder, [feature, "apply_date", "label"])
    train = df.filter((F.col("apply_date") < TRAIN_END) & F.col("label").isNotNull())
    table = W.bucket_woe(W.level_counts_for_woe(train, feature, "label", max_levels=None), key="level")
    manual = {r["level"]: round(float(r["woe"]), decimals) for r in table.collect()}
    return df.select("app_id", feature, override_woe(F.col(feature), manual, default).alias("woe"))


#: Special values of income that keep their own WoE buckets.
INCOME_SPECIALS = (-1.0, -999.0)


def woe_optimize(spark: SparkSession, folder: str, feature: str = "income", fix_depth: int | None = 3,
                 max_depth: int | None = None, cv: int = 3, criterion: str = "gini",
                 min_samples_leaf: float = 0.05, qnt_num: int = 16) -> DataFrame:
    """Re-cut a feature's regular values with a tree and recompute WoE on the new buckets.

    With ``fix_depth`` the tree has that depth.  Otherwise depths 1 .. m - 1
    (m = ``max_depth`` or int(log2(qnt_num)) + 1) are compared by
    ``cv``-fold AUC of the leaves' bad rates on held-out rows, and the best
    depth is used.  Missing and special values keep their own buckets.
    """
    from scorekit.functions.keyed import keyed_uniform

    df = labelled_applications(spark, folder, [feature])
    x = F.col(feature)
    regular = df.filter(x.isNotNull() & ~F.isnan(x) & ~x.isin(list(INCOME_SPECIALS)) &
                        (F.abs(x) < F.lit(float("inf"))))
    values = regular.select("app_id", F.lit(feature).alias("feature"), x.cast("double").alias("value"), "label")
    depth = fix_depth
    if depth is None:
        import math as _m

        top = max_depth if max_depth is not None else int(_m.log2(qnt_num)) + 1
        values = values.withColumn("_fold", (keyed_uniform("woe-cv", "app_id") * cv).cast("int")).cache()
        best = None
        for d in range(1, max(top, 2)):
            scores = []
            for k in range(cv):
                fit = values.filter(F.col("_fold") != k)
                cuts = tree_cuts(fit, d, min_samples_leaf, criterion).get(feature, [])
                rates = fit.groupBy(right_closed_bin(F.col("value"), cuts, None).alias("leaf")).agg(
                    F.avg(F.col("label").cast("double")).alias("rate"))
                held = values.filter(F.col("_fold") == k).withColumn(
                    "leaf", right_closed_bin(F.col("value"), cuts, None)).join(F.broadcast(rates), "leaf", "left")
                scores.append(_auc(held))
            mean = sum(scores) / len(scores)
            if best is None or mean > best[0]:
                best = (mean, d)
        depth = best[1]
        values.unpersist()
    cuts = tree_cuts(values.select("feature", "value", "label"), depth, min_samples_leaf, criterion).get(feature, [])
    edges = [float("-inf")] + sorted(cuts) + [float("inf")]
    counts = W.continuous_buckets(df, feature, "label", specials=INCOME_SPECIALS, edges=edges)
    out = W.bucket_woe(counts).select("bucket", "lower", "upper", "n", "bad", "woe", "iv_part")
    return out.withColumn("depth", F.lit(depth).cast("int"))


def _auc(held: DataFrame) -> float:
    """AUC of ``rate`` against ``label`` on held-out rows (ties count half)."""
    from scorekit.operators.metrics import auc_ks, score_curve

    scored = held.select(F.lit("m").alias("m"), F.coalesce("rate", F.lit(0.0)).alias("score"),
                         F.col("label").alias("y"))
    r = auc_ks(score_curve(scored, ["m"]), ["m"]).collect()
    return float(r[0]["auc"]) if r and r[0]["auc"] is not None else 0.5


# -- whole-table automatic WoE ---------------------------------------------------

#: Fewer distinct values than this make a column discrete.
DISCRETE_BELOW = 8


def _auto_edges(df: DataFrame, feature: str, specials: list[float]) -> tuple[list[float], list[float]] | None:
    """Edges and specials for one continuous column: 3 quantile buckets, then 2 with the commonest
    value special, then 1 with the top 2 .. 5 values special; None when all fail."""
    from scorekit.operators.ranking import exact_quantiles

    x = F.col(feature).cast("double")
    base = df.select(x.alias("value")).filter(x.isNotNull() & ~F.isnan(x))
    top = [float(r["value"]) for r in base.groupBy("value").count()
           .orderBy(F.col("count").desc(), F.col("value")).limit(5).collect()]
    attempts = [(3, [])] + [(2, top[:1])] + [(1, top[:k]) for k in range(2, 6)]
    for qnt, extra in attempts:
        sp = specials + [v for v in extra if v not in specials]
        regular = base.filter(~F.col("value").isin(sp) if sp else F.lit(True)).select(
            F.lit("v").alias("feature"), "value")

        def probs(q=qnt):
            k = (F.floor(F.least(F.col("d") / F.lit(16.0), F.lit(float(q)))) + 1).cast("int")
            return F.transform(F.sequence(F.lit(0), k), lambda i: i / k)

        edges = [float(r["quantile"]) for r in exact_quantiles(regular, ["feature"], "value", probs)
                 .orderBy("qi").collect()]
        if edges and len(set(edges)) == len(edges):
            return edges, sp
    return None


def woe_auto_report(spark: SparkSession, folder: str, out_path: str | None = None,
                    max_levels: int = 100) -> DataFrame:
    """Whole-table WoE: oversample bads, bucket every feature column, write IV ranking and WoE table.

    Feature columns and their sentinels, special values and discreteness come
    from ``column_specs``.  Fits on the oversampled labelled rows, transforms
    the original applications keeping their id columns, writes
    ``iv`` (CSV with header) and ``woe`` (Parquet) and returns the IV ranking.
    Features that can't be bucketed are last, with a null IV and the reason.
    """
    from scorekit.plans.splits import oversample

    out = out_path or run_folder(spark, "woe_auto")
    specs = read_table(spark, folder, "column_specs").filter(F.col("table_name") == "applications").collect()
    features = [r for r in specs if r["role"] == "feature"]
    ids = [r["column_name"] for r in specs if r["role"] == "id"]
    names = [r["column_name"] for r in features]
    apps = applications(spark, folder, names + ids + ["label"])
    fit = oversample(spark, folder).join(apps.drop("label"), "app_id").cache()
    iv_rows, woe_cols = [], {}
    for r in features:
        f = r["column_name"]
        specials = [float(v) for v in (r["special_values"] or [])]
        if r["sentinel"] is not None:
            specials = [float(r["sentinel"])] + [v for v in specials if v != float(r["sentinel"])]
        distinct = fit.select(f).distinct().limit(DISCRETE_BELOW).count()
        discrete = bool(r["is_discrete"]) or distinct < DISCRETE_BELOW or dict(fit.dtypes)[f] == "string"
        if discrete:
            try:
                table = W.bucket_woe(W.level_counts_for_woe(fit, f, "label", max_levels=max_levels), key="level")
            except W.WoeError as reason:
                iv_rows.append((f, None, str(reason)))
                continue
            rows = table.collect()
            manual = {t["level"]: float(t["woe"]) for t in rows}
            woe_cols[f] = override_woe(F.col(f).cast("string"), {str(k) if k is not None else None: v
                                                                 for k, v in manual.items()}, 0.0)
            iv_rows.append((f, float(sum(t["iv_part"] for t in rows)), None))
            continue
        found = _auto_edges(fit, f, specials)
        if found is None:
            iv_rows.append((f, None, "no usable edges"))
            continue
        edges, sp = found
        counts = W.continuous_buckets(fit, f, "label", specials=sp, edges=edges)
        rows = W.bucket_woe(counts).collect()
        lookup = {t["bucket"]: float(t["woe"]) for t in rows}
        keys = list(lookup)
        m = F.map_from_arrays(F.lit(keys), F.lit([lookup[k] for k in keys]))
        woe_cols[f] = F.element_at(m, W.bucket_expr(F.col(f).cast("double"), edges, sp))
        iv_rows.append((f, float(sum(t["iv_part"] for t in rows)), None))
    fit.unpersist()
    iv = spark.createDataFrame(iv_rows, "feature string, iv double, reason string")
    iv = iv.withColumn("rank", F.row_number().over(Window.orderBy(F.col("iv").desc_nulls_last(), "feature")).cast("int"))
    iv.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/iv")
    apps.select(*ids, *[c.alias(f) for f, c in woe_cols.items()]).write.mode("overwrite").parquet(f"{out}/woe")
    return spark.read.option("header", True).schema("feature string, iv double, reason string, rank int").csv(f"{out}/iv")
