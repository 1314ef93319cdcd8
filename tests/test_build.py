import pytest
from pyspark.sql import functions as F

from scorekit.plans import build as B
from scorekit.sources.tables import read_table


def test_build_writes_a_checked_scorecard(spark, sf01, tmp_path):
    work = f"{tmp_path}/run"
    scores = B.scorecard_build(spark, sf01, work).toPandas()
    assert scores["app_id"].is_unique and scores["score"].between(0, 1).all()
    assert spark.read.parquet(f"{work}/quality").collect()[0]["auc"] >= 0.7
    ranking = spark.read.parquet(f"{work}/ranking").toPandas()
    assert len(ranking) == 17 and (ranking["selected"] == (ranking["iv"] >= 0.02)).all()
    assert spark.read.parquet(f"{work}/stability").collect()[0]["psi"] >= 0
    for part in ("bins", "correlations", "lift"):
        assert spark.read.parquet(f"{work}/{part}").count() > 0

    # The stored scorecard gives the same scores, and refitting with other held-out labels changes none.
    card = B.Scorecard.load(spark, f"{work}/scorecard")
    apps = read_table(spark, sf01, "applications")
    again = apps.dropDuplicates(["app_id"]).select("app_id", card.score_column().alias("again")).toPandas().merge(scores, on="app_id")
    assert (again["again"] - again["score"]).abs().max() < 1e-12
    changed = f"{tmp_path}/changed"
    apps.withColumn("label", F.when(F.col("apply_date") >= 20210101, 1 - F.col("label")).otherwise(F.col("label"))).write.parquet(
        f"{changed}/applications.parquet")
    other = B.scorecard_build(spark, changed).toPandas().merge(scores, on="app_id")
    assert (other["score_x"] - other["score_y"]).abs().max() < 1e-5


@pytest.mark.parametrize("labels, score", [([], 0.5), ([0, 0, 1, 0], 0.25)])
def test_without_telling_features_the_score_is_the_default_rate(spark, tmp_path, labels, score):
    train = spark.createDataFrame([(i, y, 1.0, "a") for i, y in enumerate(labels)], "app_id long, label int, x double, t string")
    card = B.fit_scorecard(train, ["x"], ["t"], f"{tmp_path}/run")
    new = spark.createDataFrame([(None, None), (-1.0, "-1"), (7.0, "new")], "x double, t string")
    assert [round(r[0], 9) for r in new.select(card.score_column()).collect()] == [score] * 3
