"""Numeric binning: quantile cut points, bin assignment, small-bin merging.

Fitting is one distributed quantile job for all features at once (long form);
only the bounded cut lists reach the driver.  Applying bins is a projection
with literal cut points, so it needs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.binning import MISSING_BIN, SENTINEL_BIN, right_closed_bin
from scorekit.operators.ranking import exact_quantiles
from scorekit.sources.tables import long_form


def quantile_values(df: DataFrame, features: Sequence[str], sentinel: float | None = -1.0,
                    ids: Sequence[str] = ()) -> DataFrame:
    """Long form (ids..., feature, value) of the finite, non-sentinel cells."""
    long = long_form(df, list(ids), list(features))
    v = F.col("value")
    keep = v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    if sentinel is not None:
        keep = keep & (v != F.lit(float(sentinel)))
    return long.filter(keep)


def quantile_cuts(df: DataFrame, features: Sequence[str], qnt_num: int = 10,
                  min_block_size: int = 16, sentinel: float | None = -1.0,
                  contain_bound: bool = False) -> DataFrame:
    """Equal-frequency cut points per feature.

    With d distinct usable values, k = floor(min(d / min_block_size, qnt_num)),
    or d when that is 0; the cuts are the linear quantiles at i/k for
    i = 1 .. k-1, de-duplicated.  ``contain_bound`` also adds the minimum and
    maximum.  Returns (feature, cut_index, cut) with cut_index from 1.
    """
    values = quantile_values(df, features, sentinel)

    def probs():
        k0 = F.floor(F.least(F.col("d") / F.lit(float(min_block_size)), F.lit(float(qnt_num))))
        k = F.when(k0 == 0, F.col("d")).otherwise(k0).cast("int")
        inner = F.when(k > 1, F.transform(F.sequence(F.lit(1), k - 1), lambda i: i / k)) \
            .otherwise(F.array().cast("array<double>"))
        if contain_bound:
            return F.concat(F.array(F.lit(0.0)), inner, F.array(F.lit(1.0)))
        return inner

    q = exact_quantiles(values, ["feature"], "value", probs)
    cuts = q.groupBy("feature").agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("cuts"))
    return cuts.select("feature", F.posexplode("cuts").alias("pos", "cut")).select(
        "feature", (F.col("pos") + 1).cast("int").alias("cut_index"), "cut")


def collect_cuts(cuts: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Bring the bounded cut table to the driver as {feature: sorted cuts}."""
    out: dict[str, list[float]] = {f: [] for f in features}
    rows = cuts.select("feature", "cut_index", "cut").collect()
    for r in sorted(rows, key=lambda r: (r["feature"], r["cut_index"])):
        out.setdefault(r["feature"], []).append(float(r["cut"]))
    return out


@dataclass
class NumericBins:
    """Fitted right-closed bins per feature; -2 holds null/NaN, -1 the sentinel."""

    cuts: dict[str, list[float]]
    sentinel: float | None = -1.0
    features: list[str] = field(default_factory=list)

    def __post_init__(self):
        if not self.features:
            self.features = list(self.cuts)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], qnt_num: int = 10,
            min_block_size: int = 16, sentinel: float | None = -1.0) -> "NumericBins":
        cuts = quantile_cuts(df, features, qnt_num, min_block_size, sentinel)
        return cls(collect_cuts(cuts, features), sentinel, list(features))

    def bin_column(self, df: DataFrame, feature: str):
        return right_closed_bin(F.col(feature), self.cuts.get(feature, []), self.sentinel)

    def transform_wide(self, df: DataFrame, suffix: str = "_bin") -> DataFrame:
        """Add ``<feature><suffix>`` bin columns (one projection)."""
        return df.withColumns({f + suffix: self.bin_column(df, f) for f in self.features})

    def transform_long(self, df: DataFrame, ids: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
        """(ids..., keep..., feature, bin) rows, one per row and feature."""
        wide = df.select(*ids, *keep, *[self.bin_column(df, f).alias(f) for f in self.features])
        return wide.unpivot(list(ids) + list(keep), self.features, "feature", "bin")

    def edges(self) -> list[tuple[str, int, float, float]]:
        """(feature, bin, lower, upper) of every regular bin."""
        rows = []
        for f in self.features:
            c = self.cuts.get(f, [])
            bounds = [float("-inf")] + list(c) + [float("inf")]
            for i in range(len(bounds) - 1):
                rows.append((f, i + 1, bounds[i], bounds[i + 1]))
        return rows


def bin_counts(binned: DataFrame, label: str = "label", by: Sequence[str] = ("feature", "bin")) -> DataFrame:
    """Rows and bads per bin, bad meaning label != 0."""
    return binned.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col(label) != 0, 1).otherwise(0)).cast("long").alias("bad"),
    )


def merge_small_bins(counts: DataFrame, min_share: float = 0.05, min_bins: int = 2) -> DataFrame:
    """Merge the smallest adjacent bins of each feature until all are large enough.

    Input: (feature, bin, lower, upper, n[, bad]) over the regular bins of every
    feature.  While the smallest share is below ``min_share`` and more than
    ``min_bins`` bins remain, the first smallest bin merges into its neighbour
    of smaller share (the left one on ties; an end bin has one choice).

    The merge works on per-bin counts only, one feature per group, so it never
    rescans rows; a feature has at most a few dozen bins.
    """
    has_bad = "bad" in counts.columns
    schema = "feature string, bin int, lower double, upper double, n long" + (", bad long" if has_bad else "")

    def merge(pdf):
        import pandas as pd

        pdf = pdf.sort_values("lower").reset_index(drop=True)
        lower = list(pdf["lower"])
        upper = list(pdf["upper"])
        n = [int(v) for v in pdf["n"]]
        bad = [int(v) for v in pdf["bad"]] if has_bad else None
        total = sum(n)
        while len(n) > min_bins and total > 0:
            shares = [v / total for v in n]
            smallest = min(shares)
            if smallest >= min_share:
                break
            i = shares.index(smallest)
            if i == 0:
                j = 1
            elif i == len(n) - 1:
                j = i - 1
            else:
                j = i - 1 if shares[i - 1] <= shares[i + 1] else i + 1
            a, b = min(i, j), max(i, j)
            lower[a:b + 1] = [lower[a]]
            upper[a:b + 1] = [upper[b]]
            n[a:b + 1] = [n[a] + n[b]]
            if has_bad:
                bad[a:b + 1] = [bad[a] + bad[b]]
        out = {"feature": [pdf["feature"].iloc[0]] * len(n), "bin": list(range(1, len(n) + 1)),
               "lower": lower, "upper": upper, "n": n}
        if has_bad:
            out["bad"] = bad
        return pd.DataFrame(out)

    cols = ["feature", "bin", "lower", "upper", "n"] + (["bad"] if has_bad else [])
    return counts.select(*cols).groupBy("feature").applyInPandas(merge, schema)


def regular_bin_counts(df: DataFrame, bins: NumericBins, label: str | None = None) -> DataFrame:
    """Counts of every regular bin (1..k+1) of each feature, empty bins included."""
    binned = bins.transform_long(df, ["app_id"], [label] if label else [])
    binned = binned.filter(F.col("bin") > 0)
    agg = [F.count(F.lit(1)).alias("n")]
    if label:
        agg.append(F.sum(F.when(F.col(label) != 0, 1).otherwise(0)).cast("long").alias("bad"))
    counts = binned.groupBy("feature", "bin").agg(*agg)
    spark = df.sparkSession
    edges = spark.createDataFrame(bins.edges(), "feature string, bin int, lower double, upper double")
    out = edges.join(F.broadcast(counts), ["feature", "bin"], "left").fillna(0, ["n"] + (["bad"] if label else []))
    return out


__all__ = [
    "MISSING_BIN", "SENTINEL_BIN", "NumericBins", "quantile_cuts", "collect_cuts",
    "bin_counts", "merge_small_bins", "regular_bin_counts", "quantile_values",
]
