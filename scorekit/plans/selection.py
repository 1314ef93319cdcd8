"""Feature selection jobs: correlation of numeric features, and importance against shuffled labels.

Correlations are one aggregation over the rows for all feature pairs at once
(pairwise-complete: each pair uses the rows where both values are finite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.sources.tables import applications, is_finite

#: Numeric features whose pairwise correlation is reported.
CORRELATION_FEATURES = ["amount", "income", "risk_score", "model_score_a", "model_score_b", "loan_amount_ratio",
                        "phone_used_time"]


def correlation_matrix(spark: SparkSession, folder: str, features=tuple(CORRELATION_FEATURES)) -> DataFrame:
    """Pearson correlation of every ordered pair (diagonal 1), over rows where both values are finite."""
    feats = list(features)
    df = applications(spark, folder, feats)
    aggs = []
    for i, a in enumerate(feats):
        for b in feats[i:]:
            both = is_finite(F.col(a)) & is_finite(F.col(b))
            x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
            aggs += [F.count(F.when(both, 1)).alias(f"n|{a}|{b}"), F.corr(x, y).alias(f"c|{a}|{b}"),
                     F.var_pop(x).alias(f"va|{a}|{b}"), F.var_pop(y).alias(f"vb|{a}|{b}")]
    one = df.agg(*aggs)
    rows = []
    for i, a in enumerate(feats):
        for b in feats[i:]:
            n, c = F.col(f"`n|{a}|{b}`"), F.col(f"`c|{a}|{b}`")
            va, vb = F.col(f"`va|{a}|{b}`"), F.col(f"`vb|{a}|{b}`")
            corr = F.when((n < 2) | (va == 0) | (vb == 0), F.lit(None).cast("double")) \
                .when(F.lit(a == b), F.lit(1.0)).otherwise(c)
            for fa, fb in ((a, b), (b, a)) if a != b else ((a, b),):
                rows.append(F.struct(F.lit(fa).alias("feature_a"), F.lit(fb).alias("feature_b"),
                                     n.cast("long").alias("n"), corr.alias("corr")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
