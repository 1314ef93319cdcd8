"""Level tables: lookups against small tables and global numbering of levels.

A level table has one row per distinct value of a categorical column.  It is
usually small, but nothing guarantees that (free-text columns), so every helper
checks the size before broadcasting or numbering in one task, and falls back to
a distributed plan when the table is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.session import checkpoint_root

#: Tables up to this many rows are broadcast or numbered in a single task.
SMALL_TABLE_ROWS = 200_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit + 1 rows)."""
    return df.limit(limit + 1).count() <= limit


def join_lookup(big: DataFrame, small: DataFrame, on: Sequence[str] | Column, how: str = "left",
                limit: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Join a lookup table, broadcasting it only after its size has been checked."""
    side = F.broadcast(small) if row_count_at_most(small, limit) else small
    return big.join(side, on, how)


def sorted_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                     limit: int = SMALL_TABLE_ROWS) -> DataFrame:
    """0-based position of every row in the total order ``order`` (which must be unique).

    A small table is numbered with one window.  A large one is range-sorted
    over many tasks; each partition's row count gives its offset, as RDD
    ``zipWithIndex`` does.  The sorted table is checkpointed first so the
    offsets and the rows refer to the same partition layout even if a task is
    re-run.
    """
    if row_count_at_most(df, limit):
        return df.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1).cast("long"))
    checkpoint_root(df.sparkSession)
    s = df.orderBy(*order).select("*", F.spark_partition_id().alias("_pid"),
                                  F.monotonically_increasing_id().alias("_mid")).checkpoint()
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table.
    offsets = counts.select("_pid", "_m0", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    out = s.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_m0")).cast("long")) \
        .drop("_pid", "_mid", "_m0", "_off")


def bounded_distinct(df: DataFrame, column: str, limit: int = SMALL_TABLE_ROWS) -> list:
    """Sorted distinct non-null values of ``column``; fails beyond ``limit`` values."""
    rows = df.select(column).filter(F.col(column).isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return sorted(r[0] for r in rows)
