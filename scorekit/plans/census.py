"""Raw-column census jobs on uploaded intake cells: kinds, types, violations, casts, distinct values.

The raw table keeps every uploaded cell as text.  Every cell becomes a row and is
classified (see :mod:`scorekit.operators.census`), one aggregation counts the
kinds per column, and everything else -- suggested types, violation counts,
the profile row -- is derived from that small count table.  Declared types
come from ``column_specs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators import census as C
from scorekit.sources.tables import read_table

RAW_TABLE = "intake_raw"
ID = "row_ref"
#: Kinds listed in a quarantine of cells that do not belong in a numeric column.
QUARANTINE_KINDS = ["String", "DateComplicateString", "NaN", "Unknown"]
#: Raw columns whose distinct values are listed.
DISTINCT_COLUMNS = ["amount_raw", "income_raw", "rate_raw", "apply_date_raw", "count_raw"]
#: A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _raw(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    df = read_table(spark, folder, RAW_TABLE)
    return df, [c for c in df.columns if c != ID]


def declared_types(spark: SparkSession, folder: str, table: str = RAW_TABLE) -> DataFrame:
    """(column_name, declared_type) of one table from ``column_specs``; null means infer."""
    specs = read_table(spark, folder, "column_specs", ["table_name", "column_name", "declared_type"])
    return specs.filter(F.col("table_name") == table).select("column_name", "declared_type")


def type_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each of the thirteen kinds per raw column, zeros included."""
    df, cols = _raw(spark, folder)
    return C.census(df, cols, ID)


def cells_by_type(spark: SparkSession, folder: str, kinds=tuple(QUARANTINE_KINDS)) -> DataFrame:
    """Row reference, column, kind and text of every raw cell of the chosen kinds."""
    df, cols = _raw(spark, folder)
    return C.kinds_long(df, cols, ID).filter(F.col("kind").isin(list(kinds))) \
        .select(ID, "column_name", "kind", F.col("text").alias("value"))


def suggest_types(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested type per raw column from its commonest informative kind; a declared type wins."""
    df, cols = _raw(spark, folder)
    return C.suggested_types(C.census(df, cols, ID), declared_types(spark, folder))


def basic_info(spark: SparkSession, folder: str, shares: bool = False) -> DataFrame:
    """One row per raw column: a count (or share) per kind, the total, the type and the valid share."""
    df, cols = _raw(spark, folder)
    cen = C.census(df, cols, ID)
    types = C.suggested_types(cen, declared_types(spark, folder))
    value = "share" if shares else "n"
    wide = cen.groupBy("column_name").pivot("kind", C.KINDS).agg(F.first(value))
    totals = cen.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("total"),
        F.try_divide(F.sum(F.when(~F.col("kind").isin(C.INVALID_KINDS), F.col("n")).otherwise(0)).cast("double"),
                     F.sum("n").cast("double")).alias("valid_share"))
    out = wide.join(totals, "column_name").join(types.select("column_name", "type"), "column_name")
    return out.select("column_name", *C.KINDS, "total", F.col("type").alias("suggested_type"), "valid_share")


def validate_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cells violating each raw column's declared or suggested type, per rejected kind."""
    df, cols = _raw(spark, folder)
    cen = C.census(df, cols, ID)
    return C.violations(cen, C.suggested_types(cen, declared_types(spark, folder)))


class TypeViolation(ValueError):
    """Raised by a strict cast when a column holds cells its type rejects."""


def cast_columns(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Every raw column cast to its declared or suggested type, one row per raw row.

    Number columns become doubles (empty cells 0), String columns text (null
    becomes ''), Date columns timestamps; cells that do not fit become null.
    With ``strict`` the cast first checks the violation counts and fails.
    """
    df, cols = _raw(spark, folder)
    cen = C.census(df, cols, ID)
    types = {r["column_name"]: r["type"] for r in
             C.suggested_types(cen, declared_types(spark, folder)).collect()}
    if strict:
        bad = C.violations(cen, C.suggested_types(cen, declared_types(spark, folder))).filter(F.col("n") > 0)
        found = bad.limit(20).collect()
        if found:
            raise TypeViolation(", ".join(f"{r['column_name']}: {r['n']} {r['kind']}" for r in found))
    schema = {f.name: f.dataType for f in df.schema.fields}
    out = [C.cast_cell(F.col(c), schema[c], types.get(c, "Other")).alias(c) for c in cols]
    return df.select(ID, *out)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values per raw column; decimal texts merge by numeric value ('4', ' 4 ', '4.0')."""
    df = read_table(spark, folder, RAW_TABLE, DISTINCT_COLUMNS)
    long = df.unpivot([], DISTINCT_COLUMNS, "column_name", "raw").filter(F.col("raw").isNotNull())
    s = F.regexp_replace(F.col("raw"), r"^\s+|\s+$", "")
    numeric = s.rlike(DECIMAL_PATTERN)
    vals = long.select("column_name", F.when(numeric, s.try_cast("double")).alias("num_value"),
                       F.when(~numeric, F.col("raw")).alias("text_value"))
    return vals.groupBy("column_name", "num_value", "text_value").agg(F.count(F.lit(1)).cast("long").alias("n"))
