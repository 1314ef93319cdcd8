import math
from collections import Counter

import pytest

from scorekit.plans import sequences as Q
from scorekit.plans import splits as S
from tests.oracle import duck
from tests.sqlcheck import check, sql_text

CASES = [
    (S, "split_random", ["uid"]), (S, "split_out_of_time", ["app_id"]), (S, "split_stratified", ["app_id"]),
    (S, "assign_batches", ["contact_id", "epoch"]), (S, "sample_evenly", ["uid", "pick"]),
    (Q, "build_vocabulary", ["token"]), (Q, "truncate_sequences", ["uid", "snapshot_date"]),
    (Q, "encode_sequences", ["uid", "snapshot_date"]),
]


@pytest.mark.parametrize("mod,name,keys", CASES)
def test_matches_sql(spark, sf01, mod, name, keys):
    check(spark, getattr(mod, name), name, sf01, keys)


@pytest.mark.parametrize("mod,name,keys", CASES)
def test_matches_sql_on_odd_rows(spark, odd, mod, name, keys):
    check(spark, getattr(mod, name), name, odd, keys)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_oversample_matches_sql_as_multiset(spark, request, which):
    folder = request.getfixturevalue(which)
    got = Counter(tuple(r) for r in S.oversample(spark, folder).collect())
    want = Counter(tuple(int(v) for v in r) for r in duck(sql_text("oversample"), folder).itertuples(index=False))
    assert got == want


def test_oversample_reaches_the_target(spark, sf01):
    rows = S.oversample(spark, sf01).collect()
    goods = sum(1 for r in rows if r["label"] == 0)
    bads = sum(1 for r in rows if r["label"] == 1)
    assert bads == round(0.2 * goods)
    distinct_bads = {r["app_id"] for r in rows if r["label"] == 1}
    labelled = duck("SELECT count(DISTINCT app_id) AS b FROM applications WHERE label = 1", sf01)["b"][0]
    assert len(distinct_bads) == labelled


def test_split_shares_are_within_tolerance(spark, sf01):
    sides = [r["side"] for r in S.split_random(spark, sf01).collect()]
    n = len(sides)
    share = sides.count("test") / n
    assert abs(share - 0.2) <= max(0.01, 3 * math.sqrt(0.16 / n))


def test_split_does_not_depend_on_partitioning(spark, sf01):
    a = {r["uid"]: r["side"] for r in S.split_random(spark, sf01).collect()}
    b = {r["uid"]: r["side"] for r in S.split_random(spark, sf01).repartition(7).collect()}
    assert a == b


def test_batches_are_permutations(spark, sf01):
    pdf = S.assign_batches(spark, sf01).toPandas()
    n = pdf["contact_id"].nunique()
    for _, g in pdf.groupby("epoch"):
        assert sorted(g["position"]) == list(range(n))
        assert g["batch"].value_counts().max() == 24
    e0 = pdf[pdf["epoch"] == 0].set_index("contact_id")["position"]
    e1 = pdf[pdf["epoch"] == 1].set_index("contact_id")["position"]
    assert (e0 != e1.loc[e0.index]).any()
