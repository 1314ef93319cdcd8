import numpy as np
import pytest

from scorekit.plans import blending as BL
from scorekit.plans import files as FL
from scorekit.plans import selection as SE
from tests.sqlcheck import check

CASES = [
    (FL, "file_manifest", ["path"]), (SE, "correlation_matrix", ["feature_a", "feature_b"]),
    (BL, "blend_fitness", ["cand_id"]),
]


@pytest.mark.parametrize("mod,name,keys", CASES)
def test_matches_sql(spark, sf01, mod, name, keys):
    check(spark, getattr(mod, name), name, sf01, keys, rtol=1e-8, atol=1e-9)


@pytest.mark.parametrize("mod,name,keys", CASES)
def test_matches_sql_on_odd_rows(spark, odd, mod, name, keys):
    check(spark, getattr(mod, name), name, odd, keys, rtol=1e-8, atol=1e-9)


def test_correlation_is_symmetric_with_unit_diagonal(spark, sf01):
    pdf = SE.correlation_matrix(spark, sf01).toPandas().set_index(["feature_a", "feature_b"])["corr"]
    for (a, b), c in pdf.items():
        if a == b:
            assert c == 1.0
        else:
            assert c == pytest.approx(pdf[(b, a)])


@pytest.mark.parametrize("w", [[0.9, 0.05, 0.05, 0.0, 0.0], [0.2] * 5, [1, 1, 1, 1, 1], [0.0] * 5])
def test_repair_keeps_bounds_and_sum(w):
    r = BL.repair(np.array(w, dtype=float))
    assert abs(r.sum() - 1) < 1e-9
    assert (r >= BL.LOW - 1e-12).all() and (r <= BL.HIGH + 1e-12).all()


def test_blend_search_beats_equal_weights(spark, sf01):
    row = BL.blend_search(spark, sf01, population=8, generations=3).collect()[0]
    w = row["weights"]
    assert abs(sum(w) - 1) < 1e-9 and all(BL.LOW - 1e-12 <= v <= BL.HIGH + 1e-12 for v in w)
    rows = BL.score_vectors(spark, sf01)
    eq = BL.candidate_fitness(rows, [(0, [0.2] * 5)]).collect()[0]["auc"]
    again = BL.candidate_fitness(rows, [(0, w)]).collect()[0]["auc"]
    assert again == pytest.approx(row["auc"], abs=1e-12)
    assert row["auc"] >= eq - 0.002


def test_equal_weights_on_worked_values(spark):
    rows = spark.createDataFrame([(1, [.5, .2, .4, .8]), (0, [.3, .5, .1, .2]), (0, [.4, .5, .2, .1]), (1, [.9, .2, .8, .8])],
                                 "y int, s array<double>")
    got = BL.candidate_fitness(rows, [(0, [0.25] * 4)]).collect()[0]
    assert got["auc"] == 1 and got["mse"] == pytest.approx(0.136719, abs=1e-6)
