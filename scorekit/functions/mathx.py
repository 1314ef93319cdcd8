"""Numeric column expressions Spark lacks: inverse error function, clipping, logit."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-15


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip into [lo, hi], keeping nulls null (``least``/``greatest`` would skip them)."""
    return F.when(c.isNull(), c).when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def clip_prob(c: Column, eps: float = EPS) -> Column:
    return clip(c.cast("double"), eps, 1.0 - eps)


def _poly(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[0])
    for a in coefs[1:]:
        acc = acc * x + F.lit(a)
    return acc


# Coefficients of Wichura's algorithm AS241 (PPND16) for the normal quantile,
# listed from the highest power down, as published in Applied Statistics 37 (1988).
_A = [2509.0809287301226727, 33430.575583588128105, 67265.770927008700853,
      45921.953931549871457, 13731.693765509461125, 1971.5909503065514427,
      133.14166789178437745, 3.387132872796366608]
_B = [5226.495278852545925, 28729.085735721942674, 39307.89580009271061,
      21213.794301586595867, 5394.1960214247511077, 687.1870074920579083,
      42.313330701600911252, 1.0]
_C = [7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177,
      1.27045825245236838258, 3.64784832476320460504, 5.7694972214606914055,
      4.6303378461565452959, 1.42343711074968357734]
_D = [1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966,
      0.14810397642748007459, 0.68976733498510000455, 1.6763848301838038494,
      2.05319162663775882187, 1.0]
_E = [2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386,
      0.026532189526576123093, 0.29656057182850489123, 1.7848265399172913358,
      5.4637849111641143699, 6.6579046435011037772]
_F = [2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5,
      7.868691311456132591e-4, 0.0148753612908506148525, 0.13692988092273580531,
      0.59983220655588793769, 1.0]


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of p in (0, 1), as a JVM-side expression."""
    q = p - 0.5
    r_mid = 0.180625 - q * q
    mid = q * _poly(_A, r_mid) / _poly(_B, r_mid)
    r = F.sqrt(-F.log(F.least(p, 1 - p)))
    r1 = r - 1.6
    r2 = r - 5.0
    tail = F.when(r <= 5.0, _poly(_C, r1) / _poly(_D, r1)).otherwise(_poly(_E, r2) / _poly(_F, r2))
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, mid).otherwise(tail)


def erfinv(y: Column) -> Column:
    """Inverse error function on (-1, 1): erfinv(y) = Phi^-1((y + 1) / 2) / sqrt(2)."""
    return normal_quantile((y + 1) / 2) / F.lit(math.sqrt(2.0))


def safe_log(c: Column) -> Column:
    """Natural log that is null rather than failing for non-positive input."""
    return F.when(c > 0, F.log(c))
