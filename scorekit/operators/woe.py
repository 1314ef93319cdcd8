"""Weight of evidence (WoE) and information value (IV).

With a bin's good and bad counts g and b and the feature's totals G and B (each
total floored at 0.5):

    woe = ln(g' / b') + ln(B / G)     g', b' = g, b with 0 replaced by 0.5
    iv_part = (g / G - b / B) * woe   on the unadjusted counts

so a positive WoE marks a safer than average bin.  All statistics are computed
from per-bin counts, which are tiny next to the rows they summarise; totals are
taken with a window over that small count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.functions.binning import MISSING_BIN, SENTINEL_BIN
from scorekit.operators.bins import NumericBins
from scorekit.operators.ranking import exact_quantiles


def woe_expr(g: Column, b: Column, G: Column, B: Column) -> Column:
    gadj = F.when(g == 0, F.lit(0.5)).otherwise(g)
    badj = F.when(b == 0, F.lit(0.5)).otherwise(b)
    return F.log(gadj / badj) + F.log(B / G)


def with_woe(counts: DataFrame, by: Sequence[str] = ("feature",), n: str = "n", bad: str = "bad") -> DataFrame:
    """Add good, bad_rate, share, woe and iv_part to per-bin counts."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    good = F.col(n) - F.col(bad)
    G = F.greatest(F.sum(good).over(w), F.lit(0.5))
    B = F.greatest(F.sum(F.col(bad)).over(w), F.lit(0.5))
    out = counts.withColumn("good", good).withColumn("_G", G).withColumn("_B", B)
    out = out.withColumn("bad_rate", F.col(bad) / F.col(n)) \
        .withColumn("share", F.col(n) / F.sum(F.col(n)).over(w)) \
        .withColumn("woe", woe_expr(F.col("good"), F.col(bad), F.col("_G"), F.col("_B"))) \
        .withColumn("iv_part", (F.col("good") / F.col("_G") - F.col(bad) / F.col("_B")) * F.col("woe"))
    return out.drop("_G", "_B")


def woe_table(df: DataFrame, bins: NumericBins, label: str = "label", id_col: str = "app_id") -> DataFrame:
    """Per feature and bin present: n, bad, good, bad_rate, share, woe, iv_part.

    Bad means ``label != 0``.  One projection bins every feature, one
    aggregation counts all (feature, bin) pairs.
    """
    binned = bins.transform_long(df, [id_col], [label])
    counts = binned.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col(label) != 0, 1).otherwise(0)).cast("long").alias("bad"),
    )
    out = with_woe(counts)
    return out.select("feature", "bin", "n", "bad", F.col("good").cast("long").alias("good"),
                      "bad_rate", "share", "woe", "iv_part")


def iv_ranking(table: DataFrame) -> DataFrame:
    """IV per feature, rank 1 for the highest, ties by feature name."""
    iv = table.groupBy("feature").agg(F.sum("iv_part").alias("iv"))
    w = Window.orderBy(F.col("iv").desc(), F.col("feature"))
    return iv.withColumn("rank", F.row_number().over(w).cast("int"))


def bin_points(table: DataFrame) -> DataFrame:
    """0-100 points per bin: 100 (max L - L) / (max L - min L), L = ln(b'/g')."""
    g = F.col("n") - F.col("bad")
    b = F.col("bad")
    L = F.log(F.when(b == 0, F.lit(0.5)).otherwise(b) / F.when(g == 0, F.lit(0.5)).otherwise(g))
    w = Window.partitionBy("feature")
    t = table.withColumn("_L", L)
    hi = F.max("_L").over(w)
    lo = F.min("_L").over(w)
    return t.select("feature", "bin", F.when(hi == lo, F.lit(None).cast("double"))
                    .otherwise(100 * (hi - F.col("_L")) / (hi - lo)).alias("points"))


class WoeModel:
    """Fitted bins plus the WoE of every bin: a scorecard's first stage.

    ``transform`` is a projection with literal lookups: no join, no shuffle.
    """

    def __init__(self, bins: NumericBins, woe: dict[str, dict[int, float]]):
        self.bins = bins
        self.woe = woe

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], label: str = "label",
            qnt_num: int = 10, min_block_size: int = 16, sentinel: float | None = -1.0) -> "WoeModel":
        bins = NumericBins.fit(df, features, qnt_num, min_block_size, sentinel)
        table = woe_table(df, bins, label)
        woe: dict[str, dict[int, float]] = {f: {} for f in features}
        for r in table.select("feature", "bin", "woe").collect():
            woe[r["feature"]][int(r["bin"])] = float(r["woe"])
        return cls(bins, woe)

    def woe_column(self, feature: str) -> Column:
        b = self.bins.bin_column(None, feature)
        expr = None
        for k, v in sorted(self.woe.get(feature, {}).items()):
            expr = (F.when(b == k, F.lit(v)) if expr is None else expr.when(b == k, F.lit(v)))
        return F.lit(None).cast("double") if expr is None else expr.otherwise(F.lit(None).cast("double"))

    def transform_wide(self, df: DataFrame, suffix: str = "_woe") -> DataFrame:
        return df.withColumns({f + suffix: self.woe_column(f) for f in self.bins.features})

    def transform_long(self, df: DataFrame, ids: Sequence[str] = ("app_id",)) -> DataFrame:
        wide = df.select(*ids, *[self.woe_column(f).alias(f) for f in self.bins.features])
        return wide.unpivot(list(ids), self.bins.features, "feature", "woe")

    def to_rows(self) -> list[tuple]:
        """(feature, bin, lower, upper, woe) rows; lower/upper null for -2 and -1."""
        rows = []
        edges = {(f, b): (lo, hi) for f, b, lo, hi in self.bins.edges()}
        for f in self.bins.features:
            bins_seen = set(self.woe.get(f, {}))
            all_bins = sorted(bins_seen | {b for (ff, b) in edges if ff == f})
            for b in all_bins:
                lo, hi = edges.get((f, b), (None, None))
                rows.append((f, int(b), lo, hi, self.woe.get(f, {}).get(b)))
        return rows

    @classmethod
    def from_rows(cls, rows, sentinel: float | None = -1.0) -> "WoeModel":
        cuts: dict[str, list[float]] = {}
        woe: dict[str, dict[int, float]] = {}
        for f, b, lo, hi, w in rows:
            cuts.setdefault(f, [])
            woe.setdefault(f, {})
            if b is not None and b > 0 and hi is not None and hi != float("inf"):
                cuts[f].append(float(hi))
            if w is not None:
                woe[f][int(b)] = float(w)
        cuts = {f: sorted(set(c)) for f, c in cuts.items()}
        features = list(cuts)
        return cls(NumericBins(cuts, sentinel, features), woe)


# -- single-feature WoE with special values ---------------------------------

class WoeError(ValueError):
    """Raised when a WoE fit is impossible (repeated edges, one class, bad labels)."""


def special_bucket_column(x: Column, specials: Sequence[float]) -> Column:
    expr = F.when(x.isNull() | F.isnan(x), F.lit("missing"))
    for s in specials:
        expr = expr.when(x == F.lit(float(s)), F.lit(f"special:{_fmt(s)}"))
    return expr


def _fmt(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else repr(float(v))


def bucket_expr(x: Column, edges: Sequence[float], specials: Sequence[float] = ()) -> Column:
    """Bucket label of x: 'missing', 'special:<v>', else '0' .. for (e_i, e_i+1] ('0' also takes e_0)."""
    regular = F.lit(None).cast("string")
    if len(edges) >= 2:
        expr = F.when(x <= F.lit(edges[1]), F.lit("0"))
        for i in range(2, len(edges)):
            expr = expr.when(x <= F.lit(edges[i]), F.lit(str(i - 1)))
        regular = expr.otherwise(F.lit(str(len(edges) - 2)))
    return F.coalesce(special_bucket_column(x, specials), regular)


def continuous_buckets(df: DataFrame, value: str, label: str, specials: Sequence[float] = (-1.0, -999.0),
                       qnt_num: int = 16, min_block_size: int = 16,
                       edges: Sequence[float] | None = None) -> DataFrame:
    """Buckets of one numeric column with its own buckets for gaps and special values.

    Null and NaN share 'missing'; each special value gets 'special:<v>'.  The
    rest (d distinct values) get q = floor(min(d / min_block_size, qnt_num)) + 1
    quantile buckets '0' .. 'q-1': '0' is [e0, e1], 'i' is (ei, ei+1].  Given
    ``edges`` replace the quantiles.  Returns (bucket, lower, upper, n, bad) with
    bad = sum of the label, so a probability label gives a soft count.

    Raises ``WoeError`` for repeated edges, a single class or labels outside [0, 1].
    """
    x = F.col(value).cast("double")
    y = F.col(label).cast("double")
    base = df.select(x.alias("x"), y.alias("y"))
    check = base.agg(F.min("y").alias("lo"), F.max("y").alias("hi"),
                     F.sum(F.when(F.col("y") > 0, 1).otherwise(0)).alias("pos"),
                     F.sum(F.when(F.col("y") < 1, 1).otherwise(0)).alias("neg")).collect()[0]
    if check["lo"] is None or check["lo"] < 0 or check["hi"] > 1:
        raise WoeError("labels must lie in [0, 1]")
    if not check["pos"] or not check["neg"]:
        raise WoeError("the label has one class only")
    special = special_bucket_column(F.col("x"), specials)
    tagged = base.withColumn("_sp", special)
    regular = tagged.filter(F.col("_sp").isNull()).select(F.lit("v").alias("feature"), F.col("x").alias("value"))
    if edges is None:
        def probs():
            q = (F.floor(F.least(F.col("d") / F.lit(float(min_block_size)), F.lit(float(qnt_num)))) + 1).cast("int")
            return F.transform(F.sequence(F.lit(0), q), lambda i: i / q)
        e = exact_quantiles(regular, ["feature"], "value", probs).orderBy("qi").collect()
        edge_list = [float(r["quantile"]) for r in e]
    else:
        edge_list = [float(v) for v in edges]
    if len(set(edge_list)) != len(edge_list):
        raise WoeError(f"repeated bucket edges {edge_list}")
    tagged = tagged.withColumn("bucket", bucket_expr(F.col("x"), edge_list, specials))
    counts = tagged.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("bad"))
    spark = df.sparkSession
    bounds = [(str(i), edge_list[i], edge_list[i + 1]) for i in range(len(edge_list) - 1)]
    for s in specials:
        bounds.append((f"special:{_fmt(s)}", float(s), float(s)))
    bounds.append(("missing", None, None))
    bdf = spark.createDataFrame(bounds, "bucket string, lower double, upper double")
    return counts.join(F.broadcast(bdf), "bucket", "left").select("bucket", "lower", "upper", "n", "bad")


def bucket_woe(counts: DataFrame, key: str = "bucket", bad_type: str = "long") -> DataFrame:
    """WoE and IV part per bucket of a single feature's (key, n, bad) counts."""
    out = with_woe(counts, by=())
    cols = [c for c in counts.columns] + ["woe", "iv_part"]
    return out.select(*cols).withColumn("bad", F.col("bad").cast(bad_type))


def merge_buckets(counts: DataFrame, first: str, second: str) -> DataFrame:
    """Merge two named buckets into the first: rows summed, lower of the first, upper of the second."""
    merged = counts.withColumn("bucket", F.when(F.col("bucket") == second, F.lit(first)).otherwise(F.col("bucket")))
    return merged.groupBy("bucket").agg(
        F.min(F.when(F.col("bucket") == first, F.col("lower"))).alias("_lo1"),
        F.first("lower").alias("_lo"),
        F.max("upper").alias("upper"),
        F.sum("n").alias("n"), F.sum("bad").alias("bad"),
    ).select("bucket", F.coalesce("_lo1", "_lo").alias("lower"), "upper", "n", "bad")


def level_counts_for_woe(df: DataFrame, level: str, label: str, soft: bool = False,
                         max_levels: int | None = 100) -> DataFrame:
    """(level, n, bad) per level; bad = label != 0, or the sum of a probability label."""
    bad = F.sum(F.col(label).cast("double")) if soft else \
        F.sum(F.when(F.col(label) != 0, 1).otherwise(0)).cast("long")
    counts = df.groupBy(F.col(level).alias("level")).agg(F.count(F.lit(1)).alias("n"), bad.alias("bad"))
    if max_levels is not None:
        k = counts.limit(max_levels + 1).count()
        if k > max_levels:
            raise WoeError(f"more than {max_levels} levels")
    return counts


__all__ = [
    "MISSING_BIN", "SENTINEL_BIN", "WoeModel", "WoeError", "woe_table", "iv_ranking", "bin_points",
    "with_woe", "woe_expr", "continuous_buckets", "bucket_woe", "merge_buckets", "level_counts_for_woe",
]
