"""Merging adjacent bins by size and by similarity of bad rates.

These functions work on one feature's per-bin counts (a few dozen rows) and
run inside ``groupBy(feature).applyInPandas``; the rows themselves are never
rescanned, because counts of merged bins are sums of counts.

Similarity of two adjacent bins is the p-value of Fisher's exact test (two-sided) on
their bad and good counts, at every size.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd

#: Tables summed at a time, and the share of the sum below which a term ends it.
TERMS, NEGLIGIBLE = 4096, 1e-17


def _log_comb(n: int, k: np.ndarray) -> np.ndarray:
    lg = np.vectorize(math.lgamma, otypes=[float])
    return math.lgamma(n + 1) - lg(k + 1) - lg(n - k + 1)


def fisher_two_sided(a: int, b: int, c: int, d: int) -> float:
    """Two-sided Fisher exact p-value of the table [[a, b], [c, d]].

    Tables with the same margins are most likely near their mean and ever less so
    away from it.  Those no likelier than the observed one are two tails.  Each is
    summed outward until its terms no longer count, so the cost follows the
    standard deviation, not the counts.
    """
    r1, r2, c1 = a + b, c + d, a + c
    lo, hi = max(0, c1 - r2), min(r1, c1)
    whole = float(_log_comb(r1 + r2, np.array([c1]))[0])

    def log_p(k: np.ndarray) -> np.ndarray:
        return _log_comb(r1, k) + _log_comb(r2, c1 - k) - whole

    def tail(start: int, step: int) -> float:
        total, k = 0.0, start
        while lo <= k <= hi:
            ks = np.arange(k, k + step * TERMS, step)
            p = np.exp(log_p(ks[(ks >= lo) & (ks <= hi)]))
            total += float(p.sum())
            if p[-1] <= NEGLIGIBLE * total:
                break
            k += step * TERMS
        return total

    mode = min(hi, max(lo, (r1 + 1) * (c1 + 1) // (r1 + r2 + 2)))
    most = float(log_p(np.array([a]))[0]) + 1e-7
    if float(log_p(np.array([mode]))[0]) <= most:
        return 1.0
    side = 1 if a > mode else -1
    # the nearest table beyond the mode that is no likelier than the observed one
    near, far = mode, (lo if side > 0 else hi)
    if float(log_p(np.array([far]))[0]) > most:
        return min(1.0, tail(a, side))
    while abs(far - near) > 1:
        middle = (near + far) // 2
        near, far = (near, middle) if float(log_p(np.array([middle]))[0]) <= most else (middle, far)
    return min(1.0, tail(a, side) + tail(far, -side))


def pair_p_value(n1: int, bad1: int, n2: int, bad2: int) -> float:
    """p-value that two bins share one bad rate, by the exact test at every size."""
    return fisher_two_sided(int(bad1), int(n1 - bad1), int(bad2), int(n2 - bad2))


def _merge_into(bins: list[dict], i: int, j: int) -> None:
    a, b = min(i, j), max(i, j)
    x, y = bins[a], bins[b]
    merged = {"n": x["n"] + y["n"], "bad": x["bad"] + y["bad"], "members": x["members"] + y["members"],
              "lower": x["lower"], "upper": y["upper"]}
    bins[a:b + 1] = [merged]


def merge_small(bins: list[dict], min_share: float, min_bins: int = 2, resort=None) -> list[dict]:
    """Merge the first smallest bin into its smaller neighbour while its share is under ``min_share``."""
    total = sum(b["n"] for b in bins)
    while len(bins) > min_bins and total > 0:
        shares = [b["n"] / total for b in bins]
        smallest = min(shares)
        if smallest >= min_share:
            break
        i = shares.index(smallest)
        if i == 0:
            j = 1
        elif i == len(bins) - 1:
            j = i - 1
        else:
            j = i - 1 if shares[i - 1] <= shares[i + 1] else i + 1
        _merge_into(bins, i, j)
        if resort:
            bins = resort(bins)
    return bins


def merge_similar(bins: list[dict], p_val: float, min_bins: int = 2, resort=None) -> list[dict]:
    """Merge the adjacent pair with the largest p-value while it exceeds ``p_val``."""
    while len(bins) > min_bins:
        ps = [pair_p_value(bins[i]["n"], bins[i]["bad"], bins[i + 1]["n"], bins[i + 1]["bad"])
              for i in range(len(bins) - 1)]
        best = max(ps)
        if best <= p_val:
            break
        i = ps.index(best)
        _merge_into(bins, i, i + 1)
        if resort:
            bins = resort(bins)
    return bins


def by_bad_rate(bins: list[dict]) -> list[dict]:
    """Order bins by bad rate, ties by their first member."""
    return sorted(bins, key=lambda b: (b["bad"] / b["n"] if b["n"] else 0.0, str(b["members"][0])))


def chimerge_numeric(pdf: pd.DataFrame, min_share: float, p_val: float) -> pd.DataFrame:
    """One feature's regular bins (lower, upper, n, bad) merged by size, then by similarity."""
    pdf = pdf.sort_values("lower").reset_index(drop=True)
    bins = [{"n": int(r.n), "bad": int(r.bad), "members": [int(r.bin)], "lower": float(r.lower),
             "upper": float(r.upper)} for r in pdf.itertuples()]
    bins = [b for b in bins if b["n"] > 0] or bins[:1]
    bins = merge_small(bins, min_share)
    bins = merge_similar(bins, p_val)
    feature = pdf["feature"].iloc[0]
    return pd.DataFrame({
        "feature": [feature] * len(bins), "bin": list(range(1, len(bins) + 1)),
        "lower": [bins[0]["lower"] if i == 0 else b["lower"] for i, b in enumerate(bins)],
        "upper": [b["upper"] for b in bins], "n": [b["n"] for b in bins], "bad": [b["bad"] for b in bins]})


def group_levels(pdf: pd.DataFrame, min_share: float, p_val: float) -> pd.DataFrame:
    """One feature's levels (level, n, bad) grouped by bad rate with the size and similarity rules."""
    bins = [{"n": int(r.n), "bad": int(r.bad), "members": [r.level], "lower": None, "upper": None}
            for r in pdf.itertuples()]
    bins = by_bad_rate(bins)
    bins = merge_small(bins, min_share, resort=by_bad_rate)
    bins = merge_similar(bins, p_val, resort=by_bad_rate)
    largest = max(range(len(bins)), key=lambda i: (bins[i]["n"], -i))
    feature = pdf["feature"].iloc[0]
    return pd.DataFrame({
        "feature": [feature] * len(bins), "bin": list(range(1, len(bins) + 1)),
        "levels": [sorted(b["members"], key=str) for b in bins], "n": [b["n"] for b in bins],
        "bad": [b["bad"] for b in bins], "largest": [i == largest for i in range(len(bins))]})


def neighbour_p_values(pdf: pd.DataFrame) -> pd.DataFrame:
    """p-value of each bin against the previous one (in the given ``pos`` order); the first is null."""
    pdf = pdf.sort_values("pos").reset_index(drop=True)
    ps = [None] + [pair_p_value(pdf.n[i - 1], pdf.bad[i - 1], pdf.n[i], pdf.bad[i]) for i in range(1, len(pdf))]
    return pd.DataFrame({"feature": pdf["feature"], "pos": pdf["pos"], "p_value": ps})


def group_by_size(pdf: pd.DataFrame, min_share: float, min_groups: int = 2) -> pd.DataFrame:
    """One feature's levels (level, n, bad) grouped by size alone.

    The two smallest groups merge until each holds ``min_share`` of the rows or
    ``min_groups`` remain; of equal groups the one with the lower level comes first.
    """
    rows = sorted(pdf.to_dict("records"), key=lambda r: (r["level"] is not None, r["level"]) if r["level"] is not None else (False, ""))
    heap = [(int(r["n"]), i, [r["level"]], int(r["bad"])) for i, r in enumerate(rows)]
    heapq.heapify(heap)
    least = min_share * sum(h[0] for h in heap)
    while len(heap) > min_groups and heap[0][0] < least:
        n, first, levels, bad = heapq.heappop(heap)
        other = heap[0]
        heapq.heapreplace(heap, (n + other[0], min(first, other[1]), levels + other[2], bad + other[3]))
    groups = sorted(heap, key=lambda h: h[1])
    return pd.DataFrame({"feature": pdf["feature"].iloc[0], "bin": range(1, len(groups) + 1), "levels": [g[2] for g in groups],
                         "n": [g[0] for g in groups], "bad": [g[3] for g in groups]})
