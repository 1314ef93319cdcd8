"""Encoders: ordinal codes, target encodings, vocabulary vectors, buckets, hashes, embeddings.

Fitting an encoder reduces the rows to a level table (one aggregation);
applying it is a projection with literals when the level table is small, or a
size-checked join when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.binning import left_closed_bucket
from scorekit.functions.keyed import keyed_hash, keyed_uniform
from scorekit.operators.levels import bounded_distinct, join_lookup, sorted_positions
from scorekit.operators.ranking import ordinal_positions
from scorekit.sources.tables import TRAIN_END, applications, read_table


def null_safe_key(c: Column) -> Column:
    """A join key that keeps null as its own value: (is null, value)."""
    return F.struct(c.isNull().alias("n"), c.alias("v"))


def encode_ordinal(spark: SparkSession, folder: str, column: str = "platform") -> DataFrame:
    """Code 0, 1, ... per level in order of first appearance (smallest app_id); null gets -1."""
    df = applications(spark, folder, [column])
    levels = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.min("app_id").alias("_first"))
    codes = sorted_positions(levels, [F.col("_first")], "code").select(column, F.col("code").cast("int"))
    out = join_lookup(df, codes, column, "left")
    return out.select("app_id", F.when(F.col(column).isNull(), F.lit(-1)).otherwise(F.col("code")).cast("int")
                      .alias("code"))


def encode_target_rate(spark: SparkSession, folder: str, column: str = "platform") -> DataFrame:
    """``<column>_tre``: rank of the level's bad rate, ascending; ties by level, null level last."""
    df = applications(spark, folder, [column, "label"]).withColumn("_k", null_safe_key(F.col(column)))
    rates = df.groupBy("_k").agg(F.avg(F.col("label").cast("double")).alias("rate"))
    rated = rates.filter(F.col("rate").isNotNull())
    ranks = sorted_positions(rated, [F.col("rate"), F.col("_k.n"), F.col("_k.v")], "_pos")
    ranks = ranks.select("_k", (F.col("_pos") + 1).cast("int").alias(f"{column}_tre"))
    return join_lookup(df, ranks, "_k", "left").select("app_id", f"{column}_tre")


#: Categorical contact columns, in vector order.
CONTACT_CATEGORICAL = ["job", "marital", "education", "in_default", "housing", "loan", "contact", "month",
                       "poutcome"]
#: Numeric contact columns appended after the indicator blocks.
CONTACT_NUMERIC = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]


def indicator_block(c: Column, vocabulary: Sequence[str]) -> Column:
    """1 + len(vocabulary) slots: slot 0 for null or unknown, slot 1 + i for the i-th level."""
    vocab = F.array(*[F.lit(v) for v in vocabulary]) if vocabulary else F.array().cast("array<string>")
    slot = F.coalesce(F.array_position(vocab, c), F.lit(0))
    return F.transform(F.sequence(F.lit(0), F.lit(len(vocabulary))),
                       lambda i: F.when(i == slot, F.lit(1.0)).otherwise(F.lit(0.0)))


def encode_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """One vector per contact: an indicator block per categorical vocabulary, then the numbers."""
    df = read_table(spark, folder, "campaign_contacts", ["contact_id", *CONTACT_CATEGORICAL, *CONTACT_NUMERIC])
    vocab = {c: bounded_distinct(df, c) for c in CONTACT_CATEGORICAL}
    blocks = [indicator_block(F.col(c), vocab[c]) for c in CONTACT_CATEGORICAL]
    numbers = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in CONTACT_NUMERIC])
    return df.select("contact_id", F.concat(*blocks, numbers).alias("features"))


#: Left-closed age boundaries of the contact age buckets.
AGE_BOUNDARIES = [18, 25, 30, 35, 40, 45, 50, 55, 60, 65]


def encode_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of age boundaries <= age (0 below 18, 10 from 65); null age gives null."""
    df = read_table(spark, folder, "campaign_contacts", ["contact_id", "age"])
    return df.select("contact_id", left_closed_bucket(F.col("age"), AGE_BOUNDARIES).cast("int").alias("bucket"))


#: Seed of the level hashes; changing it reshuffles every bucket.
HASH_SEED = "levels"


def hash_bucket(buckets: int, *keys: Column | str) -> Column:
    """A bucket in [0, buckets) fixed by the key values alone (null included)."""
    return F.pmod(keyed_hash(HASH_SEED, *keys), F.lit(buckets)).cast("int")


def encode_hash(spark: SparkSession, folder: str, buckets: int = 100) -> DataFrame:
    """Each job level hashed into one of 100 buckets."""
    df = read_table(spark, folder, "campaign_contacts", ["contact_id", "job"])
    return df.select("contact_id", "job", hash_bucket(buckets, "job").alias("bucket"))


def encode_cross(spark: SparkSession, folder: str, buckets: int = 1000) -> DataFrame:
    """Hashed cross of the age bucket and job into 1000 buckets."""
    df = read_table(spark, folder, "campaign_contacts", ["contact_id", "age", "job"])
    df = df.withColumn("age_bucket", left_closed_bucket(F.col("age"), AGE_BOUNDARIES).cast("int"))
    return df.select("contact_id", "age_bucket", "job", hash_bucket(buckets, "age_bucket", "job").alias("cross"))


def encode_embedding(spark: SparkSession, folder: str, column: str = "platform") -> DataFrame:
    """The stored vector of each application's level; null when absent."""
    df = applications(spark, folder, [column])
    vectors = read_table(spark, folder, "level_vectors", ["level", "vec"]).withColumnRenamed("level", column)
    return join_lookup(df, vectors, column, "left").select("app_id", "vec")


#: Categorical features of the target-mean encoding.
TARGET_FEATURES = ["product", "channel", "sex", "marry", "house_type", "degree", "platform"]


def stratified_folds(df: DataFrame, label: str, k: int, seed: int | str, id_col: str = "app_id") -> DataFrame:
    """Fold 0 .. k-1 per row, balanced within each label class.

    Rows are ordered within their class by a keyed random draw (ties by id) and
    dealt round-robin, so each class splits into k near-equal parts whatever
    the partitioning.
    """
    drawn = df.withColumn("_u", keyed_uniform(seed, id_col))
    pos = ordinal_positions(drawn, [label], "_u", id_col, name="_pos")
    return pos.withColumn("fold", F.pmod(F.col("_pos"), F.lit(k)).cast("int")).drop("_u", "_pos", "group_rows")


def smoothed_mean(n: Column, s: Column, prior: Column, k: float, smooth: float) -> Column:
    """lam * mean + (1 - lam) * prior with lam = sigmoid((n - k) / smooth); prior when n = 0."""
    lam = 1 / (1 + F.exp(-(n - F.lit(k)) / F.lit(smooth)))
    return F.when(n > 0, lam * (s / n) + (1 - lam) * prior).otherwise(prior)


def encode_target_oof(spark: SparkSession, folder: str, folds: int = 5, smooth: float = 0.2,
                      min_samples: float = 1.0, seed: int = 2019) -> DataFrame:
    """Smoothed target-mean encoding: out of fold on labelled train rows, fully fitted for the rest.

    Train rows are labelled applications before 2021, dealt into stratified
    folds.  A train row is encoded with the statistics of the other folds; every
    other row (test period or unlabelled) with all train rows.  A level unseen
    in the fitting rows takes the prior (the fitting rows' bad rate).
    Long form: (app_id, side, fold, feature, level, encoded); fold is null off train.
    """
    df = applications(spark, folder, ["apply_date", "label", *TARGET_FEATURES])
    is_train = (F.col("apply_date") < TRAIN_END) & F.col("label").isNotNull()
    train = stratified_folds(df.filter(is_train), "label", folds, seed)
    rest = df.filter(~is_train).withColumn("fold", F.lit(None).cast("int"))
    rows = train.withColumn("side", F.lit("train")).unionByName(rest.withColumn("side", F.lit("test")))
    long = rows.unpivot(["app_id", "side", "fold", "label"], TARGET_FEATURES, "feature", "level")
    long = long.withColumn("_k", null_safe_key(F.col("level")))
    y = F.col("label").cast("double")
    per_fold = long.filter(F.col("side") == "train").groupBy("feature", "_k", "fold").agg(
        F.count(F.lit(1)).alias("n_f"), F.sum(y).alias("s_f"))
    totals = per_fold.groupBy("feature", "_k").agg(F.sum("n_f").alias("n_t"), F.sum("s_f").alias("s_t"))
    fold_prior = train.groupBy("fold").agg(F.count(F.lit(1)).alias("fn"), F.sum(y).alias("fs"))
    all_prior = fold_prior.agg(F.sum("fn").alias("an"), F.sum("fs").alias("as_")).collect()[0]
    an, as_ = all_prior["an"] or 0, all_prior["as_"] or 0.0
    # One row per fold: bounded.
    priors = fold_prior.select("fold", ((F.lit(as_) - F.col("fs")) / (F.lit(an) - F.col("fn"))).alias("prior"))
    full_prior = F.lit(as_ / an if an else None).cast("double")
    # Level tables are small next to the rows: broadcast after a size check, so a
    # level holding a large share of the rows does not skew a shuffle join.
    enc = join_lookup(long, totals, ["feature", "_k"], "left")
    enc = join_lookup(enc, per_fold, ["feature", "_k", "fold"], "left").join(F.broadcast(priors), "fold", "left")
    n = F.coalesce(F.col("n_t"), F.lit(0)) - F.coalesce(F.col("n_f"), F.lit(0))
    s = F.coalesce(F.col("s_t"), F.lit(0.0)) - F.coalesce(F.col("s_f"), F.lit(0.0))
    oof = smoothed_mean(n, s, F.col("prior"), min_samples, smooth)
    full = smoothed_mean(F.coalesce(F.col("n_t"), F.lit(0)), F.coalesce(F.col("s_t"), F.lit(0.0)), full_prior,
                         min_samples, smooth)
    return enc.select("app_id", "side", "fold", "feature", "level",
                      F.when(F.col("side") == "train", oof).otherwise(full).alias("encoded"))
