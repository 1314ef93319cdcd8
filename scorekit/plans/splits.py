"""Splitting and sampling jobs: random, out-of-time and stratified splits, oversampling,
epoch batches and even picks from ordered histories.

Every random choice is a keyed draw (md5 of seed and key, see
:mod:`scorekit.functions.keyed`), so a split depends only on the seed and the
row's key -- never on partitioning, row order or the number of executors.
Orderings inside groups use the skew-safe ordinal kernel, so a user holding a
tenth of all events is still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.keyed import keyed_hash, keyed_uniform
from scorekit.operators.ranking import ordinal_positions
from scorekit.plans.encoders import stratified_folds
from scorekit.sources.tables import applications, read_table, unique_by

#: Seed of every split; change it to draw a different split.
SPLIT_SEED = 2019


def track_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """User sequences with repeated deliveries removed and null sequences dropped."""
    df = unique_by(read_table(spark, folder, "track_sequences"), "uid")
    return df.filter(F.col("sequence").isNotNull())


def split_random(spark: SparkSession, folder: str, test_share: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded train/test split of the labelled-or-not user sequences by uid."""
    df = track_sequences(spark, folder).select("uid")
    side = F.when(keyed_uniform(seed, "uid") < test_share, F.lit("test")).otherwise(F.lit("train"))
    return df.select("uid", side.alias("side"))


#: Applications from this date on form the out-of-time test set.
OOT_START = 20210701


def split_out_of_time(spark: SparkSession, folder: str, valid_share: float = 0.2,
                      seed: int = SPLIT_SEED) -> DataFrame:
    """'test' from 2021-07-01 on; earlier rows 'valid' or 'train' by a keyed draw on app_id."""
    df = applications(spark, folder, ["apply_date"])
    side = (F.when(F.col("apply_date") >= OOT_START, F.lit("test"))
            .when(keyed_uniform(seed, "app_id") < valid_share, F.lit("valid")).otherwise(F.lit("train")))
    return df.select("app_id", side.alias("side"))


def split_stratified(spark: SparkSession, folder: str, folds: int = 5, seed: int = SPLIT_SEED) -> DataFrame:
    """Five folds over labelled applications, balanced within each label class."""
    df = applications(spark, folder, ["label"]).filter(F.col("label").isNotNull())
    return stratified_folds(df, "label", folds, seed).select("app_id", F.col("label").cast("int"), "fold")


def round_half_even(x: float) -> int:
    return int(round(x))


def oversample(spark: SparkSession, folder: str, ratio: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    """Every labelled application, plus bads drawn with replacement until bads = round(ratio * goods).

    Bads are numbered by app_id with the ordinal kernel; draw d picks the bad
    at position hash(seed, d) mod B.  The draws are generated by
    ``spark.range`` and joined to the numbered bads, so no side of the work
    passes through one task.
    """
    df = applications(spark, folder, ["label"]).filter(F.col("label").isNotNull()) \
        .select("app_id", F.col("label").cast("int"))
    counts = df.groupBy().agg(F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("g"),
                              F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("b")).collect()[0]
    goods, bads = int(counts["g"] or 0), int(counts["b"] or 0)
    target = round_half_even(ratio * goods)
    if bads >= target or bads == 0:
        return df
    numbered = ordinal_positions(df.filter(F.col("label") == 1), [], "app_id", "app_id", name="_pos")
    draws = df.sparkSession.range(target - bads).select(
        F.pmod(keyed_hash(seed, "id"), F.lit(bads)).alias("_pos"))
    extra = draws.join(numbered, "_pos").select("app_id", "label")
    return df.unionByName(extra)


#: Rows per training batch.
BATCH_SIZE = 24
#: Number of epochs laid out.
EPOCHS = 3


def assign_batches(spark: SparkSession, folder: str, epochs: int = EPOCHS, batch_size: int = BATCH_SIZE,
                   seed: int = SPLIT_SEED) -> DataFrame:
    """A seeded permutation of the contacts per epoch, cut into batches of 24."""
    df = read_table(spark, folder, "campaign_contacts", ["contact_id"])
    rows = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    rows = rows.withColumn("_u", keyed_uniform(seed, "epoch", "contact_id"))
    pos = ordinal_positions(rows, ["epoch"], "_u", "contact_id")
    return pos.select("contact_id", F.col("epoch").cast("int"), "position",
                      F.floor(F.col("position") / batch_size).cast("long").alias("batch"))


def sample_evenly(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """n evenly spaced events from each user's history ordered by (event_ts, event_id).

    With L events and step = L div (n + 2), positions step, 2 step, ..., n step
    are kept; when step is 0 the first min(n, L) events are.
    """
    ev = unique_by(read_table(spark, folder, "behavior_events", ["event_id", "uid", "event_ts", "event_type"]),
                   "event_id")
    ev = ev.withColumn("_t", F.unix_micros("event_ts"))
    pos = ordinal_positions(ev, ["uid"], "_t", "event_id")
    step = (F.col("group_rows") / (n + 2)).cast("long")
    p = F.col("position")
    keep = F.when(step > 0, (p > 0) & (p % step == 0) & (p <= step * n)).otherwise(p < n)
    pick = F.when(step > 0, p / step).otherwise(p + 1)
    return pos.filter(keep).select("uid", pick.cast("int").alias("pick"), "event_id", "event_type")
