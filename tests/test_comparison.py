import pytest
from pyspark.sql import functions as F

from scorekit.operators import cutoffs
from scorekit.plans import comparison as C
from scorekit.plans import targets as T
from tests.sqlcheck import check


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job, keys", [
    (C.champion_challenger, ["model_name"]), (C.swap_sets, ["old_model", "new_model"]),
    (C.score_calibration, ["model_name", "month", "band"]), (T.early_default_targets, ["target"])])
def test_matches_sql(spark, request, which, job, keys):
    check(spark, job, job.__name__, request.getfixturevalue(which), keys)


def test_cutoffs_with_ties_infinities_and_gaps(spark):
    # Made-up columns: distinct values, one value only, values with infinities, mostly null, and too few for a cut-off.
    rows = spark.range(0, 5000, 1, 8).select(
        F.pmod(F.col("id") * 7919, F.lit(5000)).cast("double").alias("plain"), F.lit(3.0).alias("same"),
        F.when(F.col("id") < 900, float("inf")).otherwise(-F.col("id").cast("double")).alias("endless"),
        F.when(F.col("id") % 50 == 0, F.col("id").cast("double")).alias("rare"),
        F.when(F.col("id") < 9, 1.0).alias("few"))
    got = cutoffs.top_cutoffs(rows, {c: F.col(c) for c in rows.columns})
    pdf = rows.toPandas()
    for c, (n, cut) in got.items():
        values = pdf[c].dropna().sort_values(ascending=False)
        assert n == len(values)
        assert cut == (values.iloc[n // 10 - 1] if n >= 10 else None)


def test_a_bracket_that_misses_is_widened(spark, monkeypatch):
    monkeypatch.setattr(cutoffs, "MARGIN", -0.05)  # brackets that can't hold the cut-off
    rows = spark.range(1000).select(F.col("id").cast("double").alias("x"))
    assert cutoffs.top_cutoffs(rows, {"x": F.col("x")}) == {"x": (1000, 900.0)}
