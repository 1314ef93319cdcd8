"""Segments and loss buckets against exhaustive searches and their laws."""

import math
import random
from collections import Counter, defaultdict

import pytest

from scorekit.operators.merging import group_by_size
from scorekit.operators.segments import grow_segments
from scorekit.plans.segments import SEGMENT_NUMBERS, SEGMENT_TEXTS, loss_scorecard, segment_rules
from scorekit.sources.tables import SCORECARD_FEATURES, applications, labelled_applications


def test_levels_merge_by_size_alone():
    import pandas as pd

    pdf = pd.DataFrame({"feature": "f", "level": ["a", None, "b", "c", "d"], "n": [90, 1, 2, 3, 4], "bad": [0, 1, 0, 3, 0]})
    got = group_by_size(pdf, 0.05)
    assert sorted((n, b, sorted(map(str, x))) for x, n, b in zip(got["levels"], got["n"], got["bad"])) == [
        (10, 4, ["None", "b", "c", "d"]), (90, 0, ["a"])]


def test_first_split_is_the_best_of_all(spark):
    rng = random.Random(4)
    rows = [(rng.randint(0, 4), rng.randint(1, 4)) for _ in range(900)]
    rows = [(a, b, int(rng.random() < (0.6 if a in (0, 4) else 0.1 + 0.1 * (b == 2)))) for a, b in rows]
    every = {"a": frozenset(range(5)), "b": frozenset(range(1, 5))}
    two = grow_segments(spark.createDataFrame(rows, "a int, b int, bad int"), every, ["a"], depth=1, least=50)
    # the code 0 holds missing values, which may join the highest values
    assert sorted(sorted(s["a"]) for s in two) == [[0, 4], [1, 2, 3]]


def fits(r, v):
    if r["feature"] is None:
        return True
    if r["levels"] is not None:
        return v in r["levels"]
    return r["with_missing"] if v is None or v != v else r["lower"] is not None and r["lower"] < v <= r["upper"]


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_each_application_fits_one_segment(spark, request, name):
    folder = request.getfixturevalue(name)
    rules = defaultdict(list)
    for r in segment_rules(spark, folder).collect():
        rules[r["segment"]].append(r)
    counts, bads = Counter(), Counter()
    for a in labelled_applications(spark, folder, SEGMENT_NUMBERS + SEGMENT_TEXTS).collect():
        own = [s for s, rows in rules.items() if all(r["feature"] is None or fits(r, a[r["feature"]]) for r in rows)]
        assert len(own) == 1
        counts[own[0]] += 1
        bads[own[0]] += a["label"] != 0
    assert len(rules) > 3
    for s, rows in rules.items():
        assert all(r["n"] == counts[s] >= 200 and math.isclose(r["bad_rate"], bads[s] / counts[s]) for r in rows)


def exhaustive(pairs, depth):
    """Cuts of a regression tree, every cut tried at every node."""
    pairs = sorted(pairs)
    total, best = sum(y for _, y in pairs), None
    left = 0
    for i in range(1, len(pairs)):
        left += pairs[i - 1][1]
        if pairs[i][0] > pairs[i - 1][0] and min(i, len(pairs) - i) >= 16:
            gain = left ** 2 / i + (total - left) ** 2 / (len(pairs) - i) - total ** 2 / len(pairs)
            if gain > 1e-9 and (best is None or gain > best[0] + 1e-9):
                best = gain, i
    if best is None or not depth:
        return []
    i = best[1]
    return [*exhaustive(pairs[:i], depth - 1), (pairs[i - 1][0] + pairs[i][0]) / 2, *exhaustive(pairs[i:], depth - 1)]


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_loss_buckets_equal_an_exhaustive_search(spark, request, name):
    folder = request.getfixturevalue(name)
    apps = [a for a in applications(spark, folder, [*SCORECARD_FEATURES, "loss_rate"]).collect() if a["loss_rate"] is not None]
    got = {(r["feature"], r["bucket"]): r for r in loss_scorecard(spark, folder).collect()}
    for f in SCORECARD_FEATURES:
        regular = [(a[f], a["loss_rate"]) for a in apps if a[f] is not None and math.isfinite(a[f]) and a[f] not in (-1, -999)]
        cuts = exhaustive(regular, 3)
        found = sorted((r["lower"], r["upper"]) for (g, b), r in got.items() if g == f and b.isdigit())
        edges = [-math.inf, *cuts, math.inf]
        assert found == list(zip(edges, edges[1:]))
        own = [r for (g, _), r in got.items() if g == f]
        assert sum(r["n"] for r in own) == len(apps) and math.isclose(sum(r["bad"] for r in own), sum(a["loss_rate"] for a in apps))
        good, bad = sum(r["n"] - r["bad"] for r in own), sum(r["bad"] for r in own)
        for r in own:
            g, b = r["n"] - r["bad"], r["bad"]
            woe = math.log((g or 0.5) / (b or 0.5)) + math.log(max(bad, 0.5) / max(good, 0.5))
            assert math.isclose(r["woe"], woe, abs_tol=1e-9) and math.isclose(r["iv"], sum(x["iv_part"] for x in own), abs_tol=1e-9)
