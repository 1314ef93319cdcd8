"""Single-feature decision-tree cut points, grown level by level on Spark.

Every feature's rows collapse to (value, n, bad) counts.  At each depth the
current cuts assign every distinct value to a node; the skew-safe running-sum
kernel gives, for each candidate split "value <= v", the left and right
counts inside its node; the best split per (feature, node) is one aggregation.
The cut is the midpoint between v and the next distinct value, as tree
learners place it.  Only the cut lists -- a few numbers per feature -- reach
the Spark driver between depths.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.operators.ranking import running_totals


def impurity(pos: Column, n: Column, criterion: str) -> Column:
    """Gini or entropy (bits) of a node with ``pos`` positives among ``n`` rows.

    For ``variance``, ``pos`` is the sum of a numeric label.  The sum of its squares is
    left out: a node and its two parts have the same, so it never changes a gain.
    """
    p = F.when(n > 0, pos / n).otherwise(F.lit(0.0))
    if criterion == "variance":
        return -p * p
    if criterion == "gini":
        return 1 - p * p - (1 - p) * (1 - p)
    if criterion == "entropy":
        def h(q: Column) -> Column:
            return F.when(q > 0, -q * F.log2(q)).otherwise(F.lit(0.0))
        return h(p) + h(1 - p)
    raise ValueError(f"unknown criterion {criterion!r}")


def _node_of(value: Column, cuts: dict[str, list[float]]) -> Column:
    expr = F.lit(0)
    for f, cs in cuts.items():
        if cs:
            expr = F.when(F.col("feature") == f, F.size(F.filter(F.array(*[F.lit(c) for c in cs]),
                                                                  lambda c: c < value))).otherwise(expr)
    return expr


def tree_cuts(values: DataFrame, max_depth: int = 3, min_samples_leaf: float = 0.05,
              criterion: str = "gini") -> dict[str, list[float]]:
    """Cut points per feature of a binary tree on (feature, value, label) rows.

    ``min_samples_leaf`` is a row count, or a fraction of the feature's rows
    when below 1.  A node splits when the best split leaves at least that many
    rows on each side and lowers the impurity.  ``gini`` and ``entropy`` ask whether
    a label is 0; ``variance`` fits a regression tree to labels such as shares.
    """
    # decimals add up alike in any order, so ties stay ties
    label = F.col("label").cast("decimal(22,16)") if criterion == "variance" else F.when(F.col("label") != 0, 1).otherwise(0)
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("pos")).cache()
    totals = {r["feature"]: int(r["n"]) for r in counts.groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    leaf = {f: (math.ceil(min_samples_leaf * n) if min_samples_leaf < 1 else int(min_samples_leaf))
            for f, n in totals.items()}
    leaf_col = F.lit(1)
    for f, m in leaf.items():
        leaf_col = F.when(F.col("feature") == f, F.lit(max(m, 1))).otherwise(leaf_col)
    cuts: dict[str, list[float]] = {f: [] for f in totals}
    for _ in range(max_depth):
        nodes = counts.withColumn("node", _node_of(F.col("value"), cuts))
        rows = running_totals(nodes, ["feature", "node"], ["value"], ["n", "pos"])
        left_n, left_pos = F.col("cum_n"), F.col("cum_pos")
        right_n, right_pos = F.col("tot_n") - left_n, F.col("tot_pos") - left_pos
        tot = F.col("tot_n")
        gain = (impurity(F.col("tot_pos").cast("double"), tot, criterion)
                - left_n / tot * impurity(left_pos.cast("double"), left_n, criterion)
                - right_n / tot * impurity(right_pos.cast("double"), right_n, criterion))
        ok = (left_n >= leaf_col) & (right_n >= leaf_col)
        cand = rows.filter(ok).withColumn("gain", gain).filter(F.col("gain") > 1e-12)
        best = cand.groupBy("feature", "node").agg(
            F.max(F.struct(F.round("gain", 12).alias("g"), (-F.col("value")).alias("neg_v"))).alias("b"))
        best = best.select("feature", "node", (-F.col("b.neg_v")).alias("v"))
        nxt = nodes.join(F.broadcast(best), ["feature", "node"]).filter(F.col("value") > F.col("v")) \
            .groupBy("feature", "node", "v").agg(F.min("value").alias("next"))
        found = nxt.collect()
        if not found:
            break
        for r in found:
            cuts[r["feature"]].append((float(r["v"]) + float(r["next"])) / 2)
        cuts = {f: sorted(c) for f, c in cuts.items()}
    counts.unpersist()
    return cuts


def cut_rows(cuts: dict[str, list[float]], features: Sequence[str]) -> list[tuple[str, int, float]]:
    return [(f, i + 1, c) for f in features for i, c in enumerate(sorted(cuts.get(f, [])))]
