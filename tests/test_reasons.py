import numpy as np
import pytest

from scorekit.operators import woe as W
from scorekit.plans import reasons as R
from scorekit.plans import scorecard
from scorekit.sources.tables import applications


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_reasons_are_the_gaps_to_the_safest_bin(spark, folder):
    best = scorecard.woe_table(spark, folder).toPandas().groupby("feature")["woe"].max()
    weights = scorecard.woe_transform(spark, folder).toPandas()
    weights["excess"] = (weights["feature"].map(best) - weights["woe"].fillna(0)).round(9)
    want = weights[weights["excess"] > 0].sort_values(["app_id", "excess", "feature"], ascending=[True, False, True])
    want["rank"] = want.groupby("app_id").cumcount() + 1
    got = R.score_reasons(spark, folder).toPandas().sort_values(["app_id", "rank"])
    assert got[["app_id", "feature", "rank"]].values.tolist() == want[["app_id", "feature", "rank"]].values.tolist()
    assert np.allclose(got["excess"], want["excess"], atol=2e-9)


def test_shifts_add_up_to_the_change_in_log_odds(spark, folder):
    scores = scorecard.batch_score(spark, folder).toPandas().merge(applications(spark, folder, ["apply_date"]).toPandas(), on="app_id")
    scores["z"] = np.log(scores["score"] / (1 - scores["score"]))
    base = scores.loc[scores["apply_date"] // 10000 == 2019, "z"].mean()
    want = scores[scores["apply_date"] >= 20200101].groupby(scores["apply_date"] // 100)["z"].agg(["size", "mean"])
    got = R.score_shift_drivers(spark, folder).toPandas().groupby("month").agg({"n": "max", "shift": "sum", "feature": "count"})
    assert got.index.tolist() == want.index.tolist() and (got["n"] == want["size"]).all() and (got["feature"] == 4).all()
    assert np.allclose(got["shift"], want["mean"] - base, atol=1e-9)


def test_missing_data_is_a_reason_and_unfitted_features_are_not(spark):
    # Made-up applications: x is missing in the risky ones; y has no fitted bin.
    apps = spark.createDataFrame([(1, None, 1.0), (2, -1.0, 1.0), (3, 5.0, None)], "app_id long, x double, y double")
    model = W.WoeModel(W.NumericBins({"x": [], "y": []}), {"x": {-2: -1.5, -1: 0.25, 1: 0.5}, "y": {}})
    assert sorted(map(tuple, R.explain_scores(apps, model).collect())) == [(1, "x", -2, 2.0, 1), (2, "x", -1, 0.25, 1)]
    assert R.explain_scores(apps, W.WoeModel(W.NumericBins({"y": []}), {"y": {}})).count() == 0
