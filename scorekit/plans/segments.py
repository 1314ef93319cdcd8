"""Credit-policy jobs on trees: applicant segments, and buckets by the share of principal lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.operators import merging
from scorekit.operators.segments import MISSING, grow_segments
from scorekit.operators.tree import tree_cuts
from scorekit.operators.woe import with_woe
from scorekit.plans.binning import MIN_SHARE, chimerge_bins
from scorekit.session import run_folder
from scorekit.sources.tables import SCORECARD_FEATURES, applications, is_finite, labelled_applications, long_form

SEGMENT_NUMBERS = ["age", "income", "amount", "duration", "periods", "risk_score", "loan_amount_ratio"]
SEGMENT_TEXTS = ["product", "channel", "house_type", "degree", "platform"]
#: The value that means "not available"; it gets a bin of its own.
SENTINEL = -1.0
INFINITY = float("inf")


def size_groups(df: DataFrame, features: list[str], min_share: float = MIN_SHARE) -> DataFrame:
    """Levels of each text feature grouped by size alone (feature, bin, levels, n, bad); null is a level."""
    counts = long_form(df, ["label"], features, value_name="level", cast="string").groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("label") != 0, 1).otherwise(0)).alias("bad"))
    return counts.groupBy("feature").applyInPandas(
        lambda pdf: merging.group_by_size(pdf, min_share), "feature string, bin int, levels array<string>, n long, bad long")


def _numeric_code(value: Column, cuts: list[float]) -> Column:
    """MISSING for null and NaN, else 1 and the number of cuts below the value."""
    below = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < value)) if cuts else F.lit(0)
    return F.when(value.isNull() | F.isnan(value), MISSING).otherwise(1 + below)


def segment_rules(spark: SparkSession, folder: str, work: str | None = None, depth: int = 4, least: int = 200) -> DataFrame:
    """Applicant segments with distinct default rates, one row per segment and feature that it restricts.

    A number fits if ``lower`` < value <= ``upper``, a missing one if ``with_missing``; a
    text fits if ``levels`` holds it.  Each labelled application fits exactly one
    segment.  Writes ``bins`` under the run folder: the merged bins and level groups.
    """
    work = work or run_folder(spark, "segments")
    df = labelled_applications(spark, folder, SEGMENT_NUMBERS + SEGMENT_TEXTS)
    merged = chimerge_bins(df, SEGMENT_NUMBERS).withColumn("levels", F.lit(None).cast("array<string>"))
    grouped = size_groups(df, SEGMENT_TEXTS).withColumns({c: F.lit(None).cast("double") for c in ("lower", "upper")})
    merged.unionByName(grouped).write.mode("overwrite").parquet(f"{work}/bins")
    # a few bins per feature
    bins = spark.read.parquet(f"{work}/bins").orderBy("feature", "bin").collect()
    cuts = {f: sorted({SENTINEL, *(b["upper"] for b in bins if b["feature"] == f and b["upper"] < INFINITY)}) for f in SEGMENT_NUMBERS}
    groups = {f: {b["bin"]: b["levels"] for b in bins if b["feature"] == f} for f in SEGMENT_TEXTS}

    def text_code(feature: str) -> Column:
        code = F.lit(None).cast("int")
        for number, levels in groups[feature].items():
            code = F.when(F.col(feature).isin([x for x in levels if x is not None]) | (F.col(feature).isNull() if None in levels else F.lit(False)), number).otherwise(code)
        return code

    df.select(*[_numeric_code(F.col(f).cast("double"), cuts[f]).alias(f) for f in SEGMENT_NUMBERS], *[text_code(f).alias(f) for f in SEGMENT_TEXTS],
              (F.col("label") != 0).cast("int").alias("bad")).write.mode("overwrite").parquet(f"{work}/codes")
    rows = spark.read.parquet(f"{work}/codes")
    every = {f: frozenset(range(len(cuts[f]) + 2)) for f in SEGMENT_NUMBERS} | {f: frozenset(g) for f, g in groups.items()}
    segments = grow_segments(rows, every, SEGMENT_NUMBERS, depth, least)

    rules, number = [], F.lit(None).cast("int")
    for i, segment in enumerate(segments, 1):
        restricted = {f: codes for f, codes in segment.items() if codes != every[f]}
        fits = F.lit(True)
        for f, codes in restricted.items():
            fits &= F.col(f).isin(sorted(codes))
            edges, regular = [-INFINITY, *cuts.get(f, []), INFINITY], codes - {MISSING}
            if f in groups:
                rules.append((i, f, None, None, None, [x for c in sorted(codes) for x in groups[f][c]]))
            else:
                rules.append((i, f, edges[min(regular) - 1] if regular else None, edges[max(regular)] if regular else None, MISSING in codes, None))
        if not restricted:
            rules.append((i, None, None, None, None, None))
        number = F.when(fits, i).otherwise(number)
    sizes = rows.groupBy(number.alias("segment")).agg(F.count(F.lit(1)).alias("n"), F.avg("bad").alias("bad_rate"))
    table = spark.createDataFrame(rules, "segment int, feature string, lower double, upper double, with_missing boolean, levels array<string>")
    return table.join(sizes, "segment")


def loss_scorecard(spark: SparkSession, folder: str, depth: int = 3, least: int = 16) -> DataFrame:
    """Buckets of each scorecard feature by the share of principal lost, with weight of evidence.

    Missing values and the two special values have buckets of their own.  A regression
    tree on the loss share divides the rest into (lower, upper] buckets '0', '1', ...
    """
    df = applications(spark, folder, [*SCORECARD_FEATURES, "loss_rate"]).filter(F.col("loss_rate").isNotNull())
    values = long_form(df, ["loss_rate"], SCORECARD_FEATURES).withColumnRenamed("loss_rate", "label")
    value = F.col("value")
    special = F.when(~is_finite(value), "missing").when(value == -1, "special:-1").when(value == -999, "special:-999")
    regular = values.filter(F.coalesce(special.isNull(), F.lit(True)))
    cuts = tree_cuts(regular, depth, least, "variance")
    edges = [(f, i, low, high) for f in SCORECARD_FEATURES for own in [[-INFINITY, *cuts.get(f, []), INFINITY]] for i, (low, high) in enumerate(zip(own, own[1:]))]
    place = F.lit(0)
    for f, own in cuts.items():
        if own:
            place = F.when(F.col("feature") == f, F.size(F.filter(F.array(*map(F.lit, own)), lambda c: c < value))).otherwise(place)
    counts = values.groupBy("feature", F.coalesce(special, place.cast("string")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("label").cast("decimal(22,16)")).cast("double").alias("bad"))
    bounds = spark.createDataFrame([(f, str(i), low, high) for f, i, low, high in edges], "feature string, bucket string, lower double, upper double")
    table = with_woe(counts).join(F.broadcast(bounds), ["feature", "bucket"], "left")
    return table.select("feature", "bucket", "lower", "upper", "n", "bad", F.col("bad_rate").alias("mean_loss"), "woe", "iv_part",
                        F.sum("iv_part").over(Window.partitionBy("feature")).alias("iv"))
