"""Choosing what a new scorecard should predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.sources.tables import applications, read_table

#: Early targets: the installment looked at, and the days overdue above which it counts as bad.
EARLY_TARGETS = {"FPD10": (1, 10), "FPD30": (1, 30), "FPD60": (1, 60), "FPD90": (1, 90),
                 "SPD10": (2, 10), "SPD30": (2, 30), "TPD10": (3, 10), "TPD30": (3, 30)}
#: The target that any of these meets.
ANY_OVERDUE = ("OVD", ["FPD30", "SPD30", "TPD30"])


def early_default_targets(spark: SparkSession, folder: str) -> DataFrame:
    """How well an overdue first, second or third installment foretells an application's final default.

    An early target lets a scorecard learn from recent applications, but only if it
    agrees with the outcome.  Per target: the applications it can be told for, those it
    flags, the defaults among both, and the correlation of flag and default (null where either never varies).
    """
    installments = sorted({i for i, _ in EARLY_TARGETS.values()})
    rows = read_table(spark, folder, "repayments", ["app_id", "installment_no", "overdue_days"]).filter(
        F.col("installment_no").isin(installments))
    # The worst delay of each installment: null without one, -1 where no row names a delay.
    delay = F.coalesce("overdue_days", F.lit(-1))
    worst = rows.groupBy("app_id").agg(*[F.max(F.when(F.col("installment_no") == i, delay)).alias(f"worst_{i}") for i in installments])
    flags = {name: F.col(f"worst_{i}") > days for name, (i, days) in EARLY_TARGETS.items()}
    name, parts = ANY_OVERDUE
    told = F.lit(True)
    for part in parts:
        told &= flags[part].isNotNull()
    flags[name] = F.when(told, F.greatest(*[flags[part].cast("int") for part in parts]) == 1)
    sides = F.array(*[F.struct(F.lit(t).alias("target"), flag.cast("int").alias("flag")) for t, flag in flags.items()])
    outcomes = applications(spark, folder, ["label"]).filter(F.col("label").isin(0, 1))
    counts = worst.join(outcomes, "app_id").select("label", F.explode(sides).alias("s")).filter("s.flag is not null").groupBy(
        "s.target").agg(F.count(F.lit(1)).alias("n"), F.sum("s.flag").alias("flagged"), F.sum("label").alias("bads"),
                        F.sum(F.col("s.flag") * F.col("label")).alias("caught"))
    n, flagged, bads, caught = (F.col(c).cast("double") for c in ("n", "flagged", "bads", "caught"))
    spread = F.sqrt(flagged * (n - flagged)) * F.sqrt(bads * (n - bads))
    return spark.createDataFrame([(t,) for t in flags], "target string").join(counts, "target", "left").fillna(0).select(
        "target", "n", "flagged", "bads", "caught", F.when(spread > 0, (n * caught - flagged * bads) / spread).alias("corr"))
