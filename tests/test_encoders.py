import math

import pytest

from scorekit.plans import encoders as E
from tests.oracle import duck
from tests.sqlcheck import check

CASES = [
    ("encode_ordinal", ["app_id"]), ("encode_target_rate", ["app_id"]), ("encode_vocabulary", ["contact_id"]),
    ("encode_buckets", ["contact_id"]), ("encode_hash", ["contact_id"]), ("encode_cross", ["contact_id"]),
    ("encode_embedding", ["app_id"]),
]


@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql(spark, sf01, name, keys):
    check(spark, getattr(E, name), name, sf01, keys, rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql_on_odd_rows(spark, odd, name, keys):
    check(spark, getattr(E, name), name, odd, keys, rtol=1e-9, atol=1e-9)


def _smoothed(n, s, prior, k=1.0, smooth=0.2):
    if n == 0:
        return prior
    lam = 1 / (1 + math.exp(-(n - k) / smooth))
    return lam * s / n + (1 - lam) * prior


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_target_oof_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = E.encode_target_oof(spark, folder).toPandas()
    apps = duck("SELECT DISTINCT ON (app_id) * FROM applications", folder).set_index("app_id")
    train = got[got["side"] == "train"][["app_id", "fold"]].drop_duplicates().set_index("app_id")["fold"]
    # folds are balanced within each label class
    for _, grp in train.groupby(apps.loc[train.index, "label"]):
        sizes = grp.value_counts()
        assert sizes.max() - sizes.min() <= 1
    tl = apps.loc[train.index].assign(fold=train)
    for rec in got.sample(n=min(400, len(got)), random_state=1).to_dict("records"):
        f, level = rec["feature"], rec["level"]
        fit = tl if rec["side"] == "test" else tl[tl["fold"] != rec["fold"]]
        prior = fit["label"].mean()
        same = fit[fit[f].isna()] if level is None else fit[fit[f] == level]
        want = _smoothed(len(same), float(same["label"].sum()), prior)
        assert abs(rec["encoded"] - want) < 1e-9, (rec, want)
