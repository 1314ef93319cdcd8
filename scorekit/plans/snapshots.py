"""What users had done in the app before an application, as input for sequence models.

A model trained on events that arrived later than the application would know the
future.  Each event therefore counts from the day after it had both happened and
arrived.  Events are first cut down to the last few of each user and day, so a very
active user brings a bounded list per calendar day to the task that joins the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators.ranking import number_rows
from scorekit.plans.cleaning import yyyymmdd_date
from scorekit.plans.history import utc_day
from scorekit.plans.ingest import strip_ws
from scorekit.sources.tables import applications, read_table, unique_by

#: Tokens kept of each user's history.
SNAPSHOT_TAIL = 36


def daily_tails(events: DataFrame, tail: int) -> DataFrame:
    """Per user, a list of days on which events became known: (day, n, last), with the day's last ``tail`` events.

    ``events``: uid, event_id, event_ts, ingest_ts, token.
    """
    known = events.withColumn("day", F.greatest(utc_day(F.col("event_ts")), utc_day(F.col("ingest_ts"))))
    placed = number_rows(known.drop("ingest_ts"), ["uid", "day"], ["event_ts", "event_id"], size="n")
    days = placed.filter(F.col("position") >= F.col("n") - tail).groupBy("uid", "day").agg(
        F.max("n").alias("n"), F.collect_list(F.struct("event_ts", "event_id", "token")).alias("last"))
    return days.groupBy("uid").agg(F.collect_list(F.struct("day", "n", "last")).alias("days"))


def histories_before(wanted: DataFrame, events: DataFrame, tail: int = SNAPSHOT_TAIL) -> DataFrame:
    """(uid, before, n_events, sequence) for the users and days ``wanted`` (uid, before): what was known when the day began.

    ``before`` counts days from 1970-01-01.  Users of whom nothing was known have no row.
    """
    earlier = F.filter("days", lambda d: d["day"] < F.col("before"))
    last = F.array_sort(F.flatten(F.transform("earlier", lambda d: d["last"])))
    recent = F.slice(last, F.greatest(F.size(last) - tail + 1, F.lit(1)), tail)
    return wanted.distinct().join(daily_tails(events, tail), "uid").withColumn("earlier", earlier).filter(F.size("earlier") > 0).select(
        "uid", "before", F.aggregate("earlier", F.lit(0).cast("long"), lambda n, d: n + d["n"]).alias("n_events"),
        F.array_join(F.transform(recent, lambda e: e["token"]), ";").alias("sequence"))


def sequence_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """For each application and each user who touched it: the user's event count and last tokens before the day of application (UTC).

    A user's whole history counts, whichever application an event names.
    Applications without a real date are left out.
    """
    rows = read_table(spark, folder, "behavior_events", ["event_id", "uid", "app_id", "event_ts", "ingest_ts", "event_type"])
    apps = applications(spark, folder, ["apply_date", "label"]).withColumn(
        "before", F.unix_date(yyyymmdd_date(F.col("apply_date")))).filter("before is not null")
    touched = rows.filter("app_id is not null").select("app_id", "uid").distinct().join(apps, "app_id")
    events = unique_by(rows, "event_id").select(
        "uid", "event_id", "event_ts", "ingest_ts", F.lower(strip_ws(F.col("event_type"))).alias("token")).filter("token <> ''")
    return touched.join(histories_before(touched.select("uid", "before"), events), ["uid", "before"]).select(
        "app_id", "uid", F.col("apply_date").alias("snapshot_date"), "n_events", "sequence", "label")
