"""Blending the five production models: candidate fitness and a bounded weight search.

Rows are the applications scored by every model, with their score vector in
model order.  A set of candidate weight vectors (bounded: a fixed candidate
table, or one generation of the search) is expanded per row as a literal
array -- a projection, not a join -- and every metric is then an aggregation
grouped by candidate; AUC, KS and lift use the skew-safe score-curve kernel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.mathx import clip_prob
from scorekit.operators import metrics as M
from scorekit.operators.levels import row_count_at_most
from scorekit.sources.tables import MODEL_ORDER, read_table, scored_rows

#: Bounds of every blend weight.
LOW, HIGH = 0.05, 0.33
#: Share of top rows whose lift is reported.
LIFT_SHARE = 0.032
#: Largest candidate set evaluated in one job.
MAX_CANDIDATES = 10_000


def score_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """(app_id, y, s): applications scored by all five models, s in model order."""
    scored = scored_rows(spark, folder)
    wide = scored.groupBy("app_id", "y").pivot("model_name", MODEL_ORDER).agg(F.first("score"))
    every = F.lit(True)
    for m in MODEL_ORDER:
        every = every & F.col(m).isNotNull()
    complete = wide.filter(every)
    return complete.select("app_id", F.col("y").cast("int").alias("y"),
                           F.array(*[F.col(m).cast("double") for m in MODEL_ORDER]).alias("s"))


def blend(w: Column, s: Column) -> Column:
    """b = sum of w_i * s_i, added in model order."""
    return F.aggregate(F.zip_with(w, s, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def candidate_fitness(rows: DataFrame, candidates: list[tuple[int, list[float]]]) -> DataFrame:
    """(cand_id, log_loss, mse, lift, auc, ks) of each candidate over the score vectors."""
    if not candidates:
        spark = rows.sparkSession
        return spark.createDataFrame([], "cand_id bigint, log_loss double, mse double, lift double, auc double, "
                                         "ks double")
    lits = F.array(*[F.struct(F.lit(int(c)).cast("long").alias("cand_id"),
                              F.array(*[F.lit(float(v)) for v in w]).alias("w")) for c, w in candidates])
    ex = rows.select("y", "s", F.explode(lits).alias("c")).select(
        F.col("c.cand_id").alias("cand_id"), "y", blend(F.col("c.w"), F.col("s")).alias("b"))
    y = F.col("y").cast("double")
    p = clip_prob(F.col("b"))
    losses = ex.groupBy("cand_id").agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg(F.pow(F.col("b") - y, 2)).alias("mse"))
    curve = M.score_curve(ex, ["cand_id"], score="b", label="y")
    ranks = M.auc_ks(curve, ["cand_id"]).select("cand_id", "auc", "ks")
    lift = M.lift_at(curve, [LIFT_SHARE], ["cand_id"]).select("cand_id", "lift")
    return losses.join(ranks, "cand_id").join(lift, "cand_id")


def feasible(w) -> bool:
    return w is not None and len(w) == len(MODEL_ORDER) and all(v is not None and LOW <= v <= HIGH for v in w)


def blend_fitness(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss, squared error, lift at 3.2%, AUC and KS of every candidate weight vector."""
    cands = read_table(spark, folder, "blend_weights", ["cand_id", "weights"])
    if not row_count_at_most(cands, MAX_CANDIDATES):
        raise ValueError(f"more than {MAX_CANDIDATES} candidates")
    table = [(int(r["cand_id"]), list(r["weights"]) if r["weights"] is not None else None) for r in cands.collect()]
    ok = [(c, w) for c, w in table if feasible(w)]
    fit = candidate_fitness(score_vectors(spark, folder), ok)
    flags = spark.createDataFrame([(c, feasible(w)) for c, w in table], "cand_id bigint, feasible boolean")
    out = flags.join(fit, "cand_id", "left")
    return out.select("cand_id", "feasible", "log_loss", "mse", "lift", "auc", "ks")


def repair(w: np.ndarray, low: float = LOW, high: float = HIGH) -> np.ndarray:
    """Nearest-by-shifting weights inside [low, high] that sum to 1."""
    w = np.clip(np.asarray(w, dtype=float), low, high)
    for _ in range(100):
        r = 1.0 - w.sum()
        if abs(r) < 1e-13:
            break
        free = (w < high) if r > 0 else (w > low)
        if not free.any():
            break
        w[free] += r / free.sum()
        w = np.clip(w, low, high)
    return w


def _aucs(rows: DataFrame, population: list[np.ndarray]) -> list[float]:
    cands = [(i, [float(v) for v in w]) for i, w in enumerate(population)]
    fit = candidate_fitness(rows, cands).select("cand_id", "auc").collect()
    by_id = {int(r["cand_id"]): (r["auc"] if r["auc"] is not None else 0.0) for r in fit}
    return [by_id.get(i, 0.0) for i in range(len(population))]


def blend_search(spark: SparkSession, folder: str, population: int = 16, generations: int = 8,
                 stale_limit: int = 4, cross_prob: float = 0.3, mutation_prob: float = 0.4,
                 seed: int = 2019) -> DataFrame:
    """Blend weights within [0.05, 0.33] summing to 1 that maximise AUC, by a genetic search.

    Tournament selection of 3, two-point crossover renormalised into the
    bounds, shuffle mutation, and the best vector always kept; the search
    stops after ``generations`` rounds or ``stale_limit`` rounds without
    improvement.  Each round scores its population in one Spark job; the
    Spark driver only proposes weights.  Equal weights start the population.
    """
    rng = np.random.default_rng(seed)
    k = len(MODEL_ORDER)
    rows = score_vectors(spark, folder).cache()
    pop = [repair(np.full(k, 1.0 / k))] + [repair(rng.dirichlet(np.ones(k))) for _ in range(population - 1)]
    fit = _aucs(rows, pop)
    best_i = int(np.argmax(fit))
    best_w, best_auc = pop[best_i].copy(), fit[best_i]
    stale, rounds = 0, 0
    for _ in range(generations):
        rounds += 1
        children = [best_w.copy()]
        while len(children) < population:
            picks = [max(rng.choice(population, 3, replace=False), key=lambda j: fit[j]) for _ in range(2)]
            a, b = pop[picks[0]].copy(), pop[picks[1]].copy()
            if rng.random() < cross_prob:
                i, j = sorted(rng.choice(k + 1, 2, replace=False))
                a[i:j], b[i:j] = b[i:j].copy(), a[i:j].copy()
            for c in (a, b):
                if rng.random() < mutation_prob:
                    rng.shuffle(c)
                children.append(repair(c))
        pop = children[:population]
        fit = _aucs(rows, pop)
        i = int(np.argmax(fit))
        if fit[i] > best_auc + 1e-12:
            best_w, best_auc, stale = pop[i].copy(), fit[i], 0
        else:
            stale += 1
            if stale >= stale_limit:
                break
    rows.unpersist()
    return spark.createDataFrame([([float(v) for v in best_w], float(best_auc), rounds)],
                                 "weights array<double>, auc double, generations int")
