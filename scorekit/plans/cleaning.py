"""Cleaning and scaling jobs on applications: fill, clip, drop, rescale, dates.

Each job that learns something (a median, a mode, percentiles, a mean and
deviation) fits it with one aggregation and brings back a handful of numbers;
applying them is then a single projection with literal parameters, so the
transform needs no join and no shuffle beyond the de-duplication of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.mathx import erfinv
from scorekit.operators.ranking import exact_quantiles, ordinal_positions
from scorekit.sources.tables import TRAIN_END, applications, is_finite, long_form


def _side(df: DataFrame) -> Column:
    return F.when(F.col("apply_date") < TRAIN_END, F.lit("train")).otherwise(F.lit("test"))


def quantiles_of(df: DataFrame, features: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Linear-interpolation quantiles of the finite values of each feature: {feature: [q...]}."""
    values = long_form(df, [], list(features)).filter(is_finite(F.col("value")))
    rows = exact_quantiles(values, ["feature"], "value", list(probs)).select("feature", "qi", "quantile").collect()
    out: dict[str, list[float | None]] = {f: [None] * len(probs) for f in features}
    for r in rows:
        out[r["feature"]][int(r["qi"])] = float(r["quantile"])
    return out


def fill_value(c: Column, targets: Column, value: float | None) -> Column:
    """``value`` where ``targets`` holds, else the cell."""
    return F.when(targets, F.lit(value).cast("double")).otherwise(c)


#: Which cells a fill replaces: missing (null, NaN), also infinities, or anything not a finite number.
FILL_TARGETS = ("missing", "missing_inf", "not_finite")


def fill_targets(x: Column, targets: str) -> Column:
    if targets == "missing":
        return x.isNull() | F.isnan(x)
    if targets in ("missing_inf", "not_finite"):
        return ~is_finite(x)
    raise ValueError(f"unknown fill targets {targets!r}")


def fitted_fill(df: DataFrame, column: str, method="median", value: float | None = None,
                targets: str = "not_finite") -> float | None:
    """The fill value of ``column``: a constant ``value`` (which wins), or the median, the mean or a
    custom aggregate (a function Column -> Column) of the cells that are not fill targets."""
    if value is not None:
        return float(value)
    x = F.col(column).cast("double")
    rest = df.filter(~fill_targets(x, targets))
    if method == "median":
        return quantiles_of(rest, [column], [0.5])[column][0]
    if method == "mean":
        return rest.agg(F.avg(x)).collect()[0][0]
    if callable(method):
        return rest.agg(method(x)).collect()[0][0]
    raise ValueError(f"unknown fill method {method!r}")


def impute(spark: SparkSession, folder: str, column: str = "income", method="median", value: float | None = None,
           targets: str = "not_finite") -> DataFrame:
    """Fill null, NaN and infinite income with the median of the remaining values.

    ``method`` may also be 'mean' or a custom aggregate, ``value`` a constant
    that wins over the method, and ``targets`` 'missing' to leave infinities.
    """
    df = applications(spark, folder, [column])
    m = fitted_fill(df, column, method, value, targets)
    x = F.col(column).cast("double")
    return df.select("app_id", fill_value(x, fill_targets(x, targets), m).alias(f"{column}_filled"))


def train_mode(df: DataFrame, column: str) -> str | None:
    """Most frequent non-null value, ties to the first in code-point order."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("c"))
    top = counts.agg(F.min(F.struct((-F.col("c")).alias("neg"), F.col(column).alias("v"))).alias("t")).collect()
    return top[0]["t"]["v"] if top and top[0]["t"] is not None else None


def impute_from_train(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null marry with the train mode and null/NaN risk_score with the train mean (sentinel -1 kept)."""
    df = applications(spark, folder, ["apply_date", "marry", "risk_score"])
    train = df.filter(F.col("apply_date") < TRAIN_END)
    mode = train_mode(train, "marry")
    r = F.col("risk_score")
    mean = train.filter(r.isNotNull() & ~F.isnan(r) & (r != -1.0)).agg(F.avg(r)).collect()[0][0]
    return df.select(
        "app_id", _side(df).alias("side"),
        F.coalesce(F.col("marry"), F.lit(mode).cast("string")).alias("marry_filled"),
        fill_value(r, r.isNull() | F.isnan(r), mean).alias("risk_score_filled"))


def clip_keep_gaps(x: Column, lo: float | None, hi: float | None) -> Column:
    """Clip into [lo, hi]; null and NaN pass through, infinities go to the nearer bound."""
    if lo is None or hi is None:
        return x
    return (F.when(x.isNull() | F.isnan(x), x)
            .when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x))


def outside(x: Column, lo: float | None, hi: float | None) -> Column:
    """True for values strictly outside [lo, hi]; null and NaN are never outside."""
    if lo is None or hi is None:
        return F.lit(False)
    return F.coalesce(~(x.isNull() | F.isnan(x)) & ((x < F.lit(lo)) | (x > F.lit(hi))), F.lit(False))


def winsorize(spark: SparkSession, folder: str, features=("amount", "loan_amount_ratio"),
              lower: float = 0.05, upper: float = 0.95, drop: bool = False) -> DataFrame:
    """Clip each feature to its 5th and 95th percentiles (long form).

    With ``drop`` the rows strictly outside the percentiles are removed
    instead of clipped.
    """
    df = applications(spark, folder, list(features))
    q = quantiles_of(df, features, [lower, upper])
    if drop:
        long = df.select("app_id", *[F.col(f).cast("double").alias(f) for f in features]) \
            .unpivot(["app_id"], list(features), "feature", "value")
        keep = F.lit(True)
        for f in features:
            keep = keep & ~((F.col("feature") == f) & outside(F.col("value"), *q[f]))
        return long.filter(keep)
    wide = df.select("app_id", *[clip_keep_gaps(F.col(f).cast("double"), *q[f]).alias(f) for f in features])
    return wide.unpivot(["app_id"], list(features), "feature", "value")


def clip_range(spark: SparkSession, folder: str, lo: int = 18, hi: int = 75, drop: bool = False) -> DataFrame:
    """Age limited to [18, 75]; a null age stays null.  With ``drop``, rows outside are removed instead."""
    df = applications(spark, folder, ["age"])
    a = F.col("age")
    if drop:
        return df.filter(a.isNull() | a.between(lo, hi)).select("app_id", a.cast("int").alias("age_clipped"))
    clipped = F.when(a.isNull(), a).when(a < lo, F.lit(lo)).when(a > hi, F.lit(hi)).otherwise(a)
    return df.select("app_id", clipped.cast("int").alias("age_clipped"))


#: Values of sex that carry no information.
UNUSABLE_SEX = ["Unknown", "未知"]


#: Beyond this many listed values they are matched by an anti join instead of a literal list.
LITERAL_LIST_LIMIT = 1000


def drop_values(spark: SparkSession, folder: str, values: Sequence[str] = tuple(UNUSABLE_SEX),
                column: str = "sex") -> DataFrame:
    """Applications whose sex is not a listed value; null sex is kept.

    A long list is matched with a left anti join against a table of the
    values instead of one large literal list.
    """
    df = applications(spark, folder, [column])
    c = F.col(column)
    if len(values) <= LITERAL_LIST_LIMIT:
        return df.filter(c.isNull() | ~c.isin(list(values))).select("app_id", column)
    listed = spark.createDataFrame([(v,) for v in values], f"{column} string")
    return df.join(listed, column, "left_anti").select("app_id", column)


def log_scaled(x: Column, sentinel: float = -1.0) -> Column:
    """ln(|x| + 1), the sentinel, null and NaN unchanged."""
    return F.when(x.isNull() | F.isnan(x) | (x == F.lit(sentinel)), x).otherwise(F.log1p(F.abs(x)))


def scale_log(spark: SparkSession, folder: str) -> DataFrame:
    """income as ln(|income| + 1), the sentinel -1 untouched."""
    df = applications(spark, folder, ["income"])
    return df.select("app_id", log_scaled(F.col("income")).alias("income_log"))


def scale_zscore(spark: SparkSession, folder: str, column: str = "risk_score", sentinel: float = -1.0) -> DataFrame:
    """(x - train mean) / (train population std + 1e-4); the sentinel and null unchanged."""
    df = applications(spark, folder, ["apply_date", column])
    x = F.col(column)
    st = df.filter((F.col("apply_date") < TRAIN_END) & x.isNotNull() & ~F.isnan(x) & (x != sentinel)) \
        .agg(F.avg(x).alias("mu"), F.stddev_pop(x).alias("sd")).collect()[0]
    if st["mu"] is None:
        z = F.lit(None).cast("double")
    else:
        z = (x - F.lit(st["mu"])) / (F.lit(st["sd"]) + F.lit(1e-4))
    return df.select("app_id", F.when(x.isNull() | (x == sentinel), x).otherwise(z).alias("z"))


def scale_minmax(spark: SparkSession, folder: str, column: str = "model_score_a") -> DataFrame:
    """(x - train min) / (train max - train min), unclipped; null when the range is empty."""
    df = applications(spark, folder, ["apply_date", column])
    x = F.col(column)
    st = df.filter(F.col("apply_date") < TRAIN_END).agg(F.min(x).alias("lo"), F.max(x).alias("hi")).collect()[0]
    if st["lo"] is None or st["hi"] == st["lo"]:
        scaled = F.lit(None).cast("double")
    else:
        scaled = (x - F.lit(st["lo"])) / F.lit(st["hi"] - st["lo"])
    return df.select("app_id", scaled.alias("scaled"))


def gauss_rank(spark: SparkSession, folder: str, column: str = "loan_amount_ratio") -> DataFrame:
    """erfinv(1.998 j / (n - 1) - 0.999), j the 0-based ascending position (ties by app_id).

    Positions come from the skew-safe ordinal kernel, so a value shared by a
    third of the rows is still ranked by many tasks.
    """
    df = applications(spark, folder, [column])
    x = F.col(column)
    vals = df.filter(x.isNotNull() & ~F.isnan(x)).select("app_id", x.cast("double").alias("v"))
    pos = ordinal_positions(vals, [], "v", "app_id", name="j")
    n = F.col("group_rows")
    g = F.when(n == 1, F.lit(0.0)).otherwise(erfinv(1.998 * F.col("j") / (n - 1) - 0.999))
    return pos.select("app_id", g.alias("g"))


def yyyymmdd_date(c: Column) -> Column:
    """A yyyymmdd integer as a date; null when it is not a real calendar date."""
    text = F.lpad(c.cast("string"), 8, "0")
    ok = c.isNotNull() & (c >= 10000101) & (c <= 99991231)
    return F.when(ok, F.try_to_date(text, "yyyyMMdd"))


def date_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days from apply_date to first_pay_date, and the yyyymm month of apply_date."""
    df = applications(spark, folder, ["apply_date", "first_pay_date"])
    a = yyyymmdd_date(F.col("apply_date"))
    p = yyyymmdd_date(F.col("first_pay_date"))
    return df.select("app_id", F.datediff(p, a).cast("int").alias("days_to_first_pay"),
                     F.when(a.isNotNull(), (F.col("apply_date") / 100).cast("int")).alias("apply_month"))
