"""Keyed pseudo-randomness that does not depend on partitioning or row order.

A row's draw is the first 8 hex digits of ``md5("<seed>:<key>")`` read as an
unsigned integer, so the same seed and key always give the same draw on any
cluster, and the same value can be recomputed in SQL engines with ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = float(2 ** 32)


def keyed_hash(seed: int | str, *keys: Column | str) -> Column:
    """Integer in [0, 2**32) fixed by the seed and the key columns."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.append(F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"),
                                F.lit("\u0000")))
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def keyed_uniform(seed: int | str, *keys: Column | str) -> Column:
    """Uniform draw in [0, 1) fixed by the seed and the key columns."""
    return keyed_hash(seed, *keys) / F.lit(_SPAN)
