import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorekit.plans import cleaning as C
from tests.oracle import duck
from tests.sqlcheck import check

CASES = [
    ("impute", ["app_id"]), ("impute_from_train", ["app_id"]), ("winsorize", ["app_id", "feature"]),
    ("clip_range", ["app_id"]), ("drop_values", ["app_id"]), ("scale_log", ["app_id"]),
    ("scale_zscore", ["app_id"]), ("scale_minmax", ["app_id"]), ("date_features", ["app_id"]),
]


@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql(spark, sf01, name, keys):
    check(spark, getattr(C, name), name, sf01, keys, rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql_on_odd_rows(spark, odd, name, keys):
    check(spark, getattr(C, name), name, odd, keys, rtol=1e-9, atol=1e-9)


def brute_gauss_rank(folder):
    apps = duck("SELECT DISTINCT app_id, loan_amount_ratio AS v FROM applications", folder)
    apps = apps[apps["v"].notna()].sort_values(["v", "app_id"]).reset_index(drop=True)
    n = len(apps)
    inv = NormalDist().inv_cdf
    out = {}
    for j, app in enumerate(apps["app_id"]):
        y = 1.998 * j / (n - 1) - 0.999 if n > 1 else None
        out[int(app)] = 0.0 if n == 1 else inv((y + 1) / 2) / math.sqrt(2)
    return out


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_gauss_rank_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {int(r["app_id"]): r["g"] for r in C.gauss_rank(spark, folder).collect()}
    want = brute_gauss_rank(folder)
    assert set(got) == set(want)
    worst = max(abs(got[k] - want[k]) for k in want)
    assert worst < 1e-9, worst


def test_gauss_rank_is_monotone_and_symmetric(spark, sf01):
    pdf = C.gauss_rank(spark, sf01).toPandas().sort_values("g")
    g = pdf["g"].to_numpy()
    assert abs(g[0] + g[-1]) < 1e-9
    assert (pd.Series(g).diff().dropna() > 0).all()


def test_fill_options(spark, odd):
    df = C.applications(spark, odd, ["income"])
    const = C.impute(spark, odd, value=-5.0).toPandas()
    raw = df.toPandas().set_index("app_id")["income"]
    got = const.set_index("app_id")["income_filled"]
    bad = raw.isna() | ~np.isfinite(raw.astype(float))
    assert (got[bad] == -5.0).all() and (got[~bad] == raw[~bad]).all()
    mean = C.fitted_fill(df, "income", "mean")
    assert mean == pytest.approx(raw[~bad].astype(float).mean())
    assert C.fitted_fill(df, "income", lambda x: F.max(x)) == raw[~bad].astype(float).max()


def test_drop_options(spark, odd):
    kept = C.winsorize(spark, odd, drop=True).toPandas()
    clipped = C.winsorize(spark, odd).toPandas()
    assert len(kept) < len(clipped)
    ages = C.clip_range(spark, odd, drop=True).toPandas()["age_clipped"].dropna()
    assert ages.between(18, 75).all()
    many = ["Unknown", "未知"] + [f"level{i}" for i in range(1200)]
    a = {r["app_id"] for r in C.drop_values(spark, odd, many).collect()}
    b = {r["app_id"] for r in C.drop_values(spark, odd).collect()}
    assert a == b
