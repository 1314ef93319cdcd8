"""Uploaded delimited files as one typed table, with a census of their cells and a quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators.census import census
from scorekit.plans.ingest import date_text, integral_count, numeric_text, strip_ws
from scorekit.session import run_folder
from scorekit.sources.tables import read_table
from scorekit.sources.uploads import upload_records

#: Columns taken from an upload, and other headings that mean one of them.
COLUMNS = ["app_id", "amount", "income", "rate", "count", "apply_date", "note"]
HEADINGS = {"贷款金额": "amount", "月收入": "income"}


def whole_number(raw: Column) -> tuple[Column, Column]:
    """(value, rejected) of an identifier: whole numbers only, surrounding white space ignored."""
    text = strip_ws(raw)
    value = F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("long"))
    return value, F.coalesce((F.length(text) > 0) & value.isNull(), F.lit(False))


def read_delimited_uploads(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """One typed row per accepted record of the uploaded files.

    Writes under the run folder: ``records`` (cells as text), ``typed``, ``census``
    (cells of each kind per column), ``quarantine`` (path, record_no, column_name,
    raw_text of rejected cells) and ``rejected`` (path, record_no, reason; no
    record_no for a whole file).
    """
    work = work or run_folder(spark, "uploads")
    files = read_table(spark, folder, "upload_files", ["path", "encoding", "content"])
    upload_records(files, COLUMNS, HEADINGS).write.mode("overwrite").parquet(f"{work}/records")
    every = spark.read.parquet(f"{work}/records")
    every.filter("reason is not null").select("path", "record_no", "reason").write.mode("overwrite").parquet(f"{work}/rejected")
    records = every.filter("reason is null")
    census(records, COLUMNS, "path").write.mode("overwrite").parquet(f"{work}/census")

    readers = {"app_id": whole_number, "count": integral_count, "apply_date": date_text}
    parsed = {c: readers.get(c, numeric_text)(F.col(c)) for c in COLUMNS if c != "note"}
    rejects = F.filter(F.array(*[F.when(rejected, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")))
                                 for c, (_, rejected) in parsed.items()]), lambda r: r.isNotNull())
    records.select("path", "record_no", F.explode(rejects).alias("r")).select("path", "record_no", "r.*") \
        .write.mode("overwrite").parquet(f"{work}/quarantine")
    records.select("path", "record_no", *[value.alias(c) for c, (value, _) in parsed.items()], F.nullif("note", F.lit("")).alias("note")) \
        .write.mode("overwrite").parquet(f"{work}/typed")
    return spark.read.parquet(f"{work}/typed")
