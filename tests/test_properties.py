"""Properties of the shared kernels: quantiles, positions, AUC and PSI."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorekit.operators import drift as D
from scorekit.operators import metrics as M
from scorekit.operators.ranking import exact_quantiles, ordinal_positions
from scorekit.sources.tables import scored_rows


def _values(spark, seed, hot_share=0.35):
    # made-up values for the test: heavy ties and one hot value holding about a third of the rows
    rng = np.random.default_rng(seed)
    n = 3000
    v = np.round(rng.normal(size=n), 1)
    v[rng.random(n) < hot_share] = 0.5
    g = rng.integers(0, 3, size=n)
    return spark.createDataFrame([(int(a), float(b), i) for i, (a, b) in enumerate(zip(g, v))],
                                 "g int, value double, id long"), g, v


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_numpy(spark, seed):
    df, g, v = _values(spark, seed)
    probs = [0.0, 0.05, 0.25, 0.5, 0.9, 1.0]
    got = {(r["g"], r["qi"]): r["quantile"] for r in exact_quantiles(df, ["g"], "value", probs).collect()}
    for grp in range(3):
        want = np.percentile(v[g == grp], [p * 100 for p in probs])
        for i, w in enumerate(want):
            assert got[(grp, i)] == pytest.approx(w, abs=1e-12)


def test_positions_do_not_depend_on_partitioning(spark):
    df, _, _ = _values(spark, 3)
    a = {r["id"]: r["position"] for r in ordinal_positions(df, ["g"], "value", "id").collect()}
    b = {r["id"]: r["position"] for r in ordinal_positions(df.repartition(7), ["g"], "value", "id").collect()}
    assert a == b
    pdf = df.toPandas().sort_values(["g", "value", "id"])
    pdf["want"] = pdf.groupby("g").cumcount()
    assert all(a[i] == w for i, w in zip(pdf["id"], pdf["want"]))


def test_auc_is_unchanged_by_increasing_transforms(spark, sf01):
    s = scored_rows(spark, sf01)
    a = {r["model_name"]: r["auc"] for r in M.auc_ks(M.score_curve(s)).collect()}
    t = s.withColumn("score", F.exp(F.col("score") * 3) + 1)
    b = {r["model_name"]: r["auc"] for r in M.auc_ks(M.score_curve(t)).collect()}
    assert a == pytest.approx(b, abs=1e-12)


def test_psi_of_a_sample_with_itself_is_zero(spark):
    df, _, _ = _values(spark, 4)
    rows = df.select(F.lit("f").alias("feature"), F.lit("obs").alias("grp"), "value")
    both = rows.withColumn("is_base", F.lit(True)).unionByName(rows.withColumn("is_base", F.lit(False)))
    for smooth in (True, False):
        psi = D.numeric_psi(both, smooth_empty=smooth).collect()[0]["psi"]
        assert abs(psi) < 1e-12
