import math

import pandas as pd
import pytest

from scorekit.operators import merging as MG
from scorekit.operators.tree import tree_cuts
from scorekit.plans import binning as B
from tests.oracle import duck


def brute_fisher(a, b, c, d):
    r1, r2, c1, n = a + b, c + d, a + c, a + b + c + d

    def p(k):
        return math.comb(r1, k) * math.comb(r2, c1 - k) / math.comb(n, c1)

    obs = p(a)
    return min(1.0, sum(p(k) for k in range(max(0, c1 - r2), min(r1, c1) + 1) if p(k) <= obs * (1 + 1e-7)))


@pytest.mark.parametrize("table", [(3, 7, 8, 2), (0, 10, 5, 5), (12, 30, 40, 15), (1, 1, 1, 1), (50, 10, 20, 90)])
def test_fisher_matches_enumeration(table):
    assert abs(MG.fisher_two_sided(*table) - brute_fisher(*table)) < 1e-9


@pytest.mark.parametrize("table", [(200, 800, 240, 760), (240, 760, 200, 800), (900, 1100, 1200, 700), (500, 500, 500, 500)])
def test_fisher_stays_exact_with_large_cells(table):
    a, b, c, d = table
    weigh = lambda k: math.comb(a + b, k) * math.comb(c + d, a + c - k)
    whole = math.comb(a + b + c + d, a + c)
    exact = sum(w for w in map(weigh, range(max(0, a - d), min(a + b, a + c) + 1)) if w <= weigh(a)) / whole
    assert abs(MG.fisher_two_sided(*table) - exact) < 1e-8


def test_fisher_of_millions_agrees_with_the_normal_tail():
    a, b, c, d = 1_000_000, 9_000_000, 1_002_000, 8_998_000
    n = a + b + c + d
    chi2 = n * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
    assert abs(MG.fisher_two_sided(a, b, c, d) - math.erfc(math.sqrt(chi2 / 2))) < 1e-3


def _impurity(pos, n):
    p = pos / n if n else 0.0
    return 1 - p * p - (1 - p) ** 2


def brute_tree(rows, depth, min_leaf):
    """Exhaustive best-split recursion over distinct values (plain Python)."""
    rows = sorted(rows)
    if depth == 0 or len(rows) < 2 * min_leaf:
        return []
    values = sorted({v for v, _ in rows})
    n, pos = len(rows), sum(y for _, y in rows)
    best = None
    for i, v in enumerate(values[:-1]):
        left = [y for x, y in rows if x <= v]
        nl, pl = len(left), sum(left)
        nr, pr = n - nl, pos - pl
        if nl < min_leaf or nr < min_leaf:
            continue
        gain = round(_impurity(pos, n) - nl / n * _impurity(pl, nl) - nr / n * _impurity(pr, nr), 12)
        if gain > 1e-12 and (best is None or gain > best[0]):
            best = (gain, v, values[i + 1])
    if best is None:
        return []
    cut = (best[1] + best[2]) / 2
    left = [r for r in rows if r[0] <= best[1]]
    right = [r for r in rows if r[0] > best[1]]
    return sorted(brute_tree(left, depth - 1, min_leaf) + [cut] + brute_tree(right, depth - 1, min_leaf))


def test_tree_cuts_match_exhaustive_search(spark):
    # made-up rows for the test: a noisy step in the bad rate at 30 and at 70
    rows = [(float(v), int((v * 37) % 11 < (3 if v < 30 else 8 if v < 70 else 5))) for v in range(100)]
    rows += [(float(v), 1) for v in (5, 5, 5, 88)]
    df = spark.createDataFrame([("f", v, y) for v, y in rows], "feature string, value double, label int")
    got = tree_cuts(df, max_depth=3, min_samples_leaf=5)["f"]
    assert got == pytest.approx(brute_tree(rows, 3, 5))


def test_chimerge_bins_are_contiguous_and_merged(spark, sf01):
    pdf = B.bin_chimerge(spark, sf01).toPandas()
    for f, g in pdf.groupby("feature"):
        g = g.sort_values("bin")
        assert g["lower"].iloc[0] == -math.inf and g["upper"].iloc[-1] == math.inf
        assert (g["upper"].iloc[:-1].to_numpy() == g["lower"].iloc[1:].to_numpy()).all()
        if len(g) > 2:
            assert (g["n"] / g["n"].sum()).min() >= B.MIN_SHARE
            ps = [MG.pair_p_value(g.n.iloc[i], g.bad.iloc[i], g.n.iloc[i + 1], g.bad.iloc[i + 1])
                  for i in range(len(g) - 1)]
            assert max(ps) <= B.P_VALUE


def test_level_groups_partition_the_levels(spark, odd):
    pdf = B.bin_categories(spark, odd).toPandas()
    apps = duck("SELECT DISTINCT ON (app_id) * FROM applications WHERE label IS NOT NULL", odd)
    for f, g in pdf.groupby("feature"):
        assert g["n"].sum() == len(apps)
        members = [lv for levels in g["levels"] for lv in levels]
        assert len(members) == len(set(members))
        assert g["largest"].sum() == 1


def test_scorecard_covers_every_application_and_feature(spark, odd):
    pdf = B.chimerge_scorecard(spark, odd).toPandas()
    n_apps = duck("SELECT count(DISTINCT app_id) AS n FROM applications", odd)["n"][0]
    assert pdf.groupby("feature")["app_id"].nunique().eq(n_apps).all()
    assert pdf["woe"].notna().all()


def test_override_defaults_or_fails_on_unseen_levels(spark, odd):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("a",), ("b",), (None,)], "level string")
    out = df.select(B.override_woe(F.col("level"), {"a": 0.5, None: -1.0}, 0.0).alias("w")).collect()
    assert [r["w"] for r in out] == [0.5, 0.0, -1.0]
    with pytest.raises(Exception):
        df.select(B.override_woe(F.col("level"), {"a": 0.5}, None)).collect()


def test_optimized_buckets_count_every_labelled_row(spark, odd):
    pdf = B.woe_optimize(spark, odd).toPandas()
    n = duck("SELECT count(DISTINCT app_id) AS n FROM applications WHERE label IS NOT NULL", odd)["n"][0]
    assert pdf["n"].sum() == n


def test_bin_summary_p_values_start_null(spark, odd):
    pdf = B.bin_summary(spark, odd).toPandas()
    firsts = pdf.sort_values("pos").groupby("feature").head(1)
    assert firsts["p_value"].isna().all()
    assert pdf.groupby("feature")["share"].sum().sub(1).abs().max() < 1e-9
