"""A first look at an upload: every raw column as what it is meant to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators.ranking import exact_quantiles
from scorekit.plans.ingest import NUMERIC_CELLS, date_text, integral_count, numeric_text
from scorekit.sources.tables import read_table

DATE_CELL, TEXT_CELL = "apply_date_raw", "note_raw"
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def number_summary(cells: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, range and exact quartiles per column of (column_name, value)."""
    quartiles = exact_quantiles(cells, ["column_name"], "value", list(QUARTILES.values())).groupBy("column_name").agg(*[
        F.max(F.when(F.col("qi") == i, F.col("quantile"))).alias(name) for i, name in enumerate(QUARTILES)])
    return cells.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max")).join(quartiles, "column_name")


def text_summary(cells: DataFrame) -> DataFrame:
    """Count, distinct values and the most frequent one (the first in code point order among equals) per column of (column_name, value)."""
    return cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c")).groupBy("column_name").agg(
        F.sum("c").alias("count"), F.count(F.lit(1)).alias("unique"), F.min_by("value", F.struct(-F.col("c"), "value")).alias("top"),
        F.max("c").alias("freq"), F.min("value").alias("first"), F.max("value").alias("last"))


def intake_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw column, cast to its type and summarised as numbers, dates or text.

    Cells that don't parse are left out, but an empty cell of a numeric column counts
    as 0, and a missing note as empty text.
    """
    raw = read_table(spark, folder, "intake_raw", [*NUMERIC_CELLS, DATE_CELL, TEXT_CELL])

    def number(cell: str):
        value, _ = (integral_count if NUMERIC_CELLS[cell] == "count" else numeric_text)(F.col(cell))
        return F.when(F.coalesce(F.col(cell), F.lit("")) == "", F.lit(0.0)).otherwise(value.cast("double")).alias(cell)

    numbers = raw.select(*[number(c) for c in NUMERIC_CELLS]).unpivot([], list(NUMERIC_CELLS), "column_name", "value").filter("value is not null")
    texts = raw.select(F.date_format(date_text(F.col(DATE_CELL))[0], "yyyy-MM-dd").alias(DATE_CELL),
                       F.coalesce(TEXT_CELL, F.lit("")).alias(TEXT_CELL)).unpivot(
        [], [DATE_CELL, TEXT_CELL], "column_name", "value").filter("value is not null")
    types = spark.createDataFrame([*[(c, "Number") for c in NUMERIC_CELLS], (DATE_CELL, "Date"), (TEXT_CELL, "String")],
                                  "column_name string, type string")
    found = number_summary(numbers).unionByName(text_summary(texts), allowMissingColumns=True)
    is_date = F.col("type") == "Date"
    return types.join(found, "column_name", "left").select(
        "column_name", "type", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.when(F.col("type") != "Number", F.coalesce("unique", F.lit(0))).cast("long").alias("unique"), "top", "freq",
        "mean", "std", "min", *QUARTILES, "max",
        F.when(is_date, F.to_date(F.when(is_date, F.col("first")))).alias("first_date"),
        F.when(is_date, F.to_date(F.when(is_date, F.col("last")))).alias("last_date"))
