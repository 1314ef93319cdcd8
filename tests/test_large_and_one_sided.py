"""Groups of one class, counts in billions, hot groups, and repeated rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from scorekit.operators import metrics
from scorekit.operators.ranking import number_rows
from scorekit.plans import binning


def test_a_model_of_one_class_keeps_its_row(spark):
    rows = [("both", 0.1 * i, i % 2) for i in range(10)] + [("goods", 0.1 * i, 0) for i in range(5)]
    curve = metrics.score_curve(spark.createDataFrame(rows, "model_name string, score double, y int"))
    got = {r["model_name"]: r["value"] for r in metrics.weighted_tpr(curve).collect()}
    assert got["goods"] is None and got["both"] is not None


def test_auc_of_billions_of_rows(spark):
    many = 4_000_000_000
    counts = [("m", 0.2, 0, many), ("m", 0.8, many, 0)]
    rows = spark.createDataFrame(counts, "model_name string, score double, pos long, neg long").withColumns({
        "n": F.col("pos") + F.col("neg"), "tot_pos": F.lit(many), "tot_neg": F.lit(many), "tot_n": F.lit(2 * many),
        "cum_neg": F.lit(many), "pos_ge": F.lit(many), "neg_ge": F.col("neg")})
    assert metrics.auc_ks(rows).first()["auc"] == 1.0


def test_level_groups_do_not_depend_on_the_number_of_rows(spark):
    rows = [(f"level{i % 40}", int(i % 7 < (i % 40) / 8)) for i in range(2000)]
    once = spark.createDataFrame(rows, "kind string, label int")
    tenfold = once.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(10)))).drop("again")
    bins = lambda df: sorted((r["bin"], r["levels"]) for r in binning.level_groups(df, ["kind"], p_val=1.1).collect())
    assert bins(once) == bins(tenfold) and sum(len(x[1]) for x in bins(once)) == 40


def test_positions_match_a_window_with_one_hot_group(spark):
    df = spark.range(20000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("g"), (F.col("id") * 7919 % 20011).alias("k"))
    plain = df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy("k")).cast("long") - 1)
    assert number_rows(df, ["g"], ["k"], "p").exceptAll(plain).count() == 0
