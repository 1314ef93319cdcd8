import pandas as pd
import pytest

from scorekit.plans import scorecard as S
from tests.oracle import duck
from tests.sqlcheck import sql_text

CASES = [
    ("bin_quantile", ["feature", "cut_index"]), ("bin_apply", ["app_id", "feature"]),
    ("woe_table", ["feature", "bin"]), ("iv_ranking", ["feature"]), ("select_by_iv", ["feature"]),
    ("bin_score", ["feature", "bin"]), ("woe_transform", ["app_id", "feature"]),
    ("model_roundtrip", ["app_id", "feature"]), ("batch_score", ["app_id"]), ("iv_export", ["feature"]),
    ("encode_onehot", ["app_id", "indicator"]), ("woe_discrete", ["level"]), ("woe_soft_target", ["level"]),
    ("woe_continuous", ["bucket"]), ("woe_merge", ["bucket"]),
]


def brute_merge(lower, upper, n, min_share=0.05):
    lower, upper, n = list(lower), list(upper), list(n)
    total = sum(n)
    while len(n) > 2:
        shares = [v / total for v in n]
        if min(shares) >= min_share:
            break
        i = shares.index(min(shares))
        if i == 0:
            j = 1
        elif i == len(n) - 1:
            j = i - 1
        else:
            j = i - 1 if shares[i - 1] <= shares[i + 1] else i + 1
        a, b = sorted((i, j))
        lower[a:b + 1], upper[a:b + 1], n[a:b + 1] = [lower[a]], [upper[b]], [n[a] + n[b]]
    return lower, upper, n


def test_bin_merge_small_matches_brute_force(spark, sf01):
    got = S.bin_merge_small(spark, sf01).toPandas()
    cuts = duck(sql_text("bin_quantile"), sf01)
    apps = duck("SELECT DISTINCT app_id, amount, income, risk_score, loan_amount_ratio FROM applications", sf01)
    for f in S.FEATURES:
        c = sorted(cuts[cuts.feature == f].cut)
        edges = [float("-inf")] + c + [float("inf")]
        v = apps[f].dropna()
        v = v[v != -1]
        n = [int(((v > lo) & (v <= hi)).sum()) for lo, hi in zip(edges[:-1], edges[1:])]
        lo, hi, nn = brute_merge(edges[:-1], edges[1:], n)
        g = got[got.feature == f].sort_values("bin")
        assert list(g.n) == nn
        assert list(g.lower) == lo and list(g.upper) == hi
        assert (pd.Series(nn) / sum(nn) >= 0.05).all() or len(nn) == 2


def test_merge_small_bins_prefers_left_on_ties(spark):
    from scorekit.operators.bins import merge_small_bins

    rows = [("f", 1, float("-inf"), 1.0, 50), ("f", 2, 1.0, 2.0, 2), ("f", 3, 2.0, 3.0, 1),
            ("f", 4, 3.0, 4.0, 2), ("f", 5, 4.0, float("inf"), 45)]
    counts = spark.createDataFrame(rows, "feature string, bin int, lower double, upper double, n long")
    out = merge_small_bins(counts, 0.05).orderBy("bin").toPandas()
    lo, hi, n = brute_merge([r[2] for r in rows], [r[3] for r in rows], [r[4] for r in rows])
    assert list(out.n) == n and list(out.lower) == lo


def test_stream_is_exact_across_batches_and_restarts(spark, sf01, tmp_path):
    from scorekit.operators.woe import WoeModel
    from scorekit.sources.tables import applications, labelled_applications
    from scorekit.streaming.woe_stream import run_to_completion, woe_stream

    apps = applications(spark, sf01)
    model = WoeModel.fit(labelled_applications(spark, sf01), S.FEATURES)
    # Re-deliver every application once more in a later file, so copies span micro-batches.
    src = str(tmp_path / "src")
    raw = spark.read.parquet(f"{sf01}/applications.parquet")
    raw.repartition(4).write.parquet(src)
    stream = woe_stream(spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(src), model)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_to_completion(stream, out, ckpt)
    raw.limit(500).write.mode("append").parquet(src)
    stream = woe_stream(spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(src), model)
    run_to_completion(stream, out, ckpt)
    got = spark.read.parquet(out)
    expected = model.transform_long(apps, ["app_id"])
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stream_batches_and_state_do_not_grow_with_files_and_shuffle_partitions(spark, tmp_path):
    # applications made up for the test
    rows = spark.range(700).selectExpr(
        "id AS app_id", "cast(id % 97 AS double) AS amount", "cast(id % 89 AS double) AS income",
        "cast(id % 83 AS double) AS risk_score", "cast(id % 79 AS double) AS loan_amount_ratio",
        "cast(id % 3 = 0 AS int) AS label", "20200101 AS apply_date")
    rows.repartition(70).write.parquet(f"{tmp_path}/applications.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        out = S.woe_transform_stream(spark, str(tmp_path), f"{tmp_path}/work")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert out.count() == out.select("app_id", "feature").distinct().count() == 4 * 700
    checkpoint = tmp_path / "work" / "checkpoint"
    assert [p.name for p in (checkpoint / "commits").iterdir() if p.name.isdigit()] == ["0"]
    stores = [p for p in (checkpoint / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(stores) <= 2 * spark.sparkContext.defaultParallelism
