"""Stable assignment of keys to shards by jump consistent hashing.

A key walks through growing shard counts: from shard ``b`` it jumps to the next
count at which it would move, drawn from a random sequence that only the key
decides.  The last jump below the shard count is its shard.  So appending a shard
moves only the keys that land in it, and no ring table is kept.  Here the random
sequence is a 64-bit hash of the key and the jump's number.

Built-in functions only.  A null key hashes like any other value and goes to one
shard; equal keys share a shard; other columns are passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.operators.ranking import number_rows


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``.

    A key jumps about log(``shards``) times; every jump goes up by one at least,
    so ``shards`` steps always reach the end.
    """
    def jump(state: Column, number: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, number), 11) + 1) / F.lit(2.0 ** 53)
        further = F.floor(F.least((state["next"] + 1) / draw, F.lit(2.0 ** 53))).cast("long")
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("shard"), further.alias("next")))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["shard"].cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot``.

    ``slot`` numbers the rows of a shard without gaps from 0, in the order of the
    key.  It comes from one range sort over all shards, so no task holds a shard.
    """
    placed = rows.withColumns({"shard": jump_shard(F.col(key), shards), "grown_shard": jump_shard(F.col(key), shards + 1)})
    return number_rows(placed, ["shard"], [c for c in (key, *placed.columns) if c != "shard"], "slot")
