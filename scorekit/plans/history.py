"""What was known about an applicant on the day of each application.

Everything that happened to an applicant is first summed up per day: the
applications made that day, and the repayment news that became usable then.  A
day's record is the running total of all earlier days.  An applicant thus has at
most one row per calendar day in any task, however often they apply, and no pair of
an application with an earlier one is ever made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.plans.cleaning import yyyymmdd_date
from scorekit.plans.ingest import strip_ws
from scorekit.sources.tables import applications, read_table


def utc_day(ts: Column) -> Column:
    """Days from 1970-01-01 to the UTC date of a timestamp, whatever the session's time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def repayment_news(apps: DataFrame, repayments: DataFrame) -> DataFrame:
    """Worst overdue days and write-offs per applicant and day from which they are known (applicant_id, day, overdue, written_off).

    News about an application can't count before the application itself, so a row
    dated earlier counts from the application's own day.
    """
    daily = repayments.filter(F.col("updated_at").isNotNull()).groupBy("app_id", utc_day(F.col("updated_at")).alias("seen")).agg(
        F.max("overdue_days").alias("overdue"),
        F.max((F.lower(strip_ws(F.col("status"))) == "written_off").cast("int")).alias("written_off"))
    return daily.join(apps.select("app_id", "applicant_id", "day"), "app_id").groupBy(
        "applicant_id", F.greatest("seen", "day").alias("day")).agg(
        F.max("overdue").alias("overdue"), F.max("written_off").alias("written_off"))


def earlier_record(apps: DataFrame, repayments: DataFrame) -> DataFrame:
    """Add to applications (app_id, applicant_id, day, amount) their applicant's record of all earlier days.

    ``day`` counts days from 1970-01-01.  Applications without an applicant have no record.
    """
    known = apps.filter(F.col("applicant_id").isNotNull())
    made = known.groupBy("applicant_id", "day").agg(
        F.count(F.lit(1)).alias("apps"), F.sum("amount").alias("amount"))
    days = made.withColumn("applied", F.col("day")).unionByName(repayment_news(known, repayments), allowMissingColumns=True).groupBy(
        "applicant_id", "day").agg(*[F.max(c).alias(c) for c in ("apps", "amount", "applied", "overdue", "written_off")])
    before = Window.partitionBy("applicant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    record = days.select(
        "applicant_id", "day", "apps",
        F.sum("apps").over(before).alias("prior_apps"), F.sum("amount").over(before).alias("prior_amount"),
        (F.col("day") - F.max("applied").over(before)).alias("days_since_prior"),
        F.max("overdue").over(before).alias("prior_max_overdue"),
        F.max("written_off").over(before).alias("prior_written_off")).filter("apps is not null").drop("apps")
    return apps.join(record, ["applicant_id", "day"], "left")


def applicant_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each application's earlier borrowing and repayment record, as known at the start of its day (UTC).

    Earlier applications count from the day after they were made, repayment
    updates from the day after they arrived.  Applications without a real date are left out.
    """
    apps = applications(spark, folder, ["applicant_id", "apply_date", "amount"]).select(
        "app_id", "applicant_id", F.unix_date(yyyymmdd_date(F.col("apply_date"))).alias("day"), "amount").filter("day is not null")
    repayments = read_table(spark, folder, "repayments", ["app_id", "overdue_days", "status", "updated_at"])
    return earlier_record(apps, repayments).select(
        "app_id", F.coalesce("prior_apps", F.lit(0)).cast("long").alias("prior_apps"), F.col("prior_amount").cast("double"),
        F.col("days_since_prior").cast("int"), F.col("prior_max_overdue").cast("int"),
        F.coalesce("prior_written_off", F.lit(0)).cast("int").alias("prior_written_off"))
