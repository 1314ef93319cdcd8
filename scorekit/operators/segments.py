"""A shallow tree over the bins of several features, grown from counts.

Rows come as one small code per feature.  At each depth one aggregation counts rows
and bads per open node, feature and code.  That table is bounded by the nodes, features
and bins, so the best splits are chosen on it, and only they go back to the rows.  A
split divides the codes of one feature in two: ordered codes at a place in their order,
others at a place in the order of their bad rates.  The code of missing values may go to
either side.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Code of a missing value of an ordered feature.
MISSING = 0
#: The codes that a segment allows, per feature.
Segment = Mapping[str, frozenset[int]]


def _fits(segment: Segment, every: Segment) -> Column:
    fits = F.lit(True)
    for feature, codes in segment.items():
        if codes != every[feature]:
            fits &= F.col(feature).isin(sorted(codes))
    return fits


def _node(segments: Sequence[Segment], every: Segment) -> Column:
    number = F.lit(None).cast("int")
    for i, segment in enumerate(segments):
        number = F.when(_fits(segment, every), i).otherwise(number)
    return number


def _halves(codes: frozenset[int], counts: Mapping[int, tuple[int, int]], ordered: bool) -> Iterable[frozenset[int]]:
    """One side of every split of ``codes`` that is considered."""
    if ordered:
        line = sorted(codes - {MISSING})
        for k in range(len(line) + 1):
            yield frozenset(line[:k])
            if MISSING in codes:
                yield frozenset([MISSING, *line[:k]])
    else:
        line = sorted(codes, key=lambda c: (counts[c][1] / counts[c][0] if c in counts else 0.0, c))
        yield from (frozenset(line[:k]) for k in range(1, len(line)))


def _gini(n: int, bad: int) -> float:
    return 2 * bad * (n - bad) / n


def grow_segments(rows: DataFrame, every: Segment, ordered: Iterable[str], depth: int = 4, least: int = 200) -> list[Segment]:
    """Segments with distinct bad rates; each row of codes fits exactly one.

    ``rows`` has one column of codes per feature and ``bad`` (0 or 1); ``every`` has all
    codes of each feature.  No segment has fewer than ``least`` rows, unless all rows are fewer.
    """
    done: list[Segment] = []
    growing: list[Segment] = [every]
    ordered = set(ordered)
    for _ in range(depth):
        if not growing:
            break
        long = rows.withColumn("node", _node(growing, every)).filter("node is not null").unpivot(["node", "bad"], list(every), "feature", "code")
        found: dict[tuple[int, str], dict[int, tuple[int, int]]] = {}
        for r in long.groupBy("node", "feature", "code").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad")).collect():
            found.setdefault((r["node"], r["feature"]), {})[r["code"]] = (r["n"], int(r["bad"]))
        following: list[Segment] = []
        for i, segment in enumerate(growing):
            best: tuple[float, str, frozenset[int]] | None = None
            for feature, codes in segment.items():
                counts = found.get((i, feature), {})
                total, bads = (sum(c[k] for c in counts.values()) for k in (0, 1))
                for half in _halves(codes, counts, feature in ordered):
                    n, bad = (sum(counts[c][k] for c in half if c in counts) for k in (0, 1))
                    if min(n, total - n) < max(1, least):
                        continue
                    gain = _gini(total, bads) - _gini(n, bad) - _gini(total - n, bads - bad)
                    if gain > 1e-9 and (best is None or gain > best[0] + 1e-9):
                        best = gain, feature, half
            if best is None:
                done.append(segment)
            else:
                _, feature, half = best
                following += [{**segment, feature: half}, {**segment, feature: segment[feature] - half}]
        growing = following
    return done + growing
