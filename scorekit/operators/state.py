"""Keyed current-state tables merged batch by batch.

A state table holds one row per key: the row that is greatest under a total
order of versions (newest first, then tie-breakers).  Taking that maximum is
associative, commutative and idempotent, so merging batches in any order, in
any grouping, or merging one batch twice gives the same table -- which is what
makes a stopped merge safe to resume.

The table is stored in hash buckets of the key.  A merge reads only the buckets its
batch touches and writes their new contents to a folder of its own.  Then one file in
the log names the new version of each, and from that moment readers see them.  Nothing
is overwritten, so a merge stopped at any point leaves the table as it was.  Superseded
versions stay until the whole table is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hash buckets of a state table; bounds the number of partitions a merge rewrites.
STATE_BUCKETS = 64


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (then in all columns, for determinism).

    A ``max`` over a struct is a partial aggregation, so a key with many
    versions is reduced map-side before the shuffle.
    """
    cols = [c for c in df.columns if c != key]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in cols])
    best = df.groupBy(key).agg(F.max(packed).alias("_s"))
    return best.select(key, *[F.col(f"_s.{c}").alias(c) for c in cols])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


_LOG = "number long, version string, bucket int"


def _live(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """Number of the last merge, and the current version of every bucket."""
    if not _exists(spark, f"{path}/log"):
        return 0, {}
    last = spark.read.schema(_LOG).parquet(f"{path}/log").groupBy("bucket").agg(F.max(F.struct("number", "version")).alias("v")).collect()
    return max((r["v"]["number"] for r in last), default=0), {r["bucket"]: r["v"]["version"] for r in last}


def read_buckets(spark: SparkSession, path: str, buckets: Iterable[int] | None = None) -> DataFrame | None:
    """Current rows of the given buckets, or of all; None if there are none."""
    live = _live(spark, path)[1]
    chosen = sorted(live if buckets is None else live.keys() & set(buckets))
    if not chosen:
        return None
    folders = [f"{path}/data/version={live[b]}/_bucket={b}" for b in chosen]
    return spark.read.option("basePath", f"{path}/data").parquet(*folders).drop("version")


def replace_buckets(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Make ``rows`` the contents of all buckets (column _bucket) that they name."""
    number = _live(spark, path)[0] + 1
    version = f"v{number}-{uuid.uuid4().hex}"
    target = f"{path}/data/version={version}"
    rows.repartition("_bucket").write.partitionBy("_bucket").parquet(target)
    written = [(number, version, r[0]) for r in spark.read.parquet(target).select("_bucket").distinct().collect()]
    switch_versions(spark, path, written)


def switch_versions(spark: SparkSession, path: str, written: list[tuple[int, str, int]]) -> None:
    """Let readers see new versions (number, version, bucket), all at once: they are one file."""
    spark.createDataFrame(written, _LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")


def bucket_of(key: Column, buckets: int = STATE_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def merge_batch(spark: SparkSession, state_path: str, batch: DataFrame, key: str,
                order: Sequence[Column | str], buckets: int = STATE_BUCKETS) -> None:
    """Merge ``batch`` into the state table at ``state_path`` (created on first use)."""
    batch = batch.withColumn("_bucket", bucket_of(F.col(key), buckets))
    touched = [r[0] for r in batch.select("_bucket").distinct().collect()]
    if not touched:
        return
    current = read_buckets(spark, state_path, touched)
    rows = batch if current is None else current.select(*batch.columns).unionByName(batch)
    replace_buckets(spark, state_path, latest_per_key(rows, key, order))


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """All current rows of a state table that has been merged into."""
    rows = read_buckets(spark, state_path)
    if rows is None:
        raise FileNotFoundError(f"no state table at {state_path}")
    return rows.drop("_bucket")
