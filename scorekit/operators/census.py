"""Cell kinds of raw columns: census, type suggestion, validation and casting.

Every cell falls into one of thirteen kinds, tested in this order for text:
null is Empty; '' is EmptyString; after removing ',', '%' and '$', only
digits is IntegerStoredAsString -- or DateString when it is eight digits that
form a real yyyymmdd date; text a float parser accepts (sign, digits with
optional '_', fraction, exponent, 'nan', 'inf', 'infinity', surrounding white
space) is FloatStoredAsString; text that reads as a date once 年, 月 and 日
become '-' is DateComplicateString; anything else is String.  Typed cells are
Integer (whole numbers, booleans), Float, NaN, Inf, DateObj (dates and
timestamps) or Unknown (arrays, maps, structs, binary).

The classifier is one ``when`` chain over a column of cells, evaluated JVM-side.
A census first turns every cell into a row, so that the generated code holds the
chain once, however many columns there are, and then counts (column, kind) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The thirteen cell kinds, numbered 1 .. 13 in this order.
KINDS = ["Integer", "Float", "String", "Empty", "NaN", "EmptyString", "Inf", "IntegerStoredAsString",
         "FloatStoredAsString", "DateString", "DateComplicateString", "DateObj", "Unknown"]
KIND_NUMBER = {k: i + 1 for i, k in enumerate(KINDS)}

#: Kinds that suggest each column type, and the kinds each type rejects.
NUMBER_KINDS = ["Integer", "Float", "IntegerStoredAsString", "FloatStoredAsString", "Inf"]
STRING_KINDS = ["String"]
DATE_KINDS = ["DateString", "DateComplicateString", "DateObj"]
REJECTED = {
    "Number": ["String", "NaN", "DateComplicateString", "DateObj", "Unknown"],
    "String": ["NaN", "DateObj", "Unknown"],
    "Date": [k for k in KINDS if k not in DATE_KINDS],
    "Other": [],
}
#: Kinds that count as missing, and those that are not valid values.
MISSING_KINDS = ["Empty", "EmptyString", "NaN"]
INVALID_KINDS = MISSING_KINDS + ["Inf"]

#: Text a float parser accepts: sign, digits (with '_' between), fraction, exponent, or nan/inf words.
FLOAT_TEXT = (r"^\s*[+-]?(((\d(_?\d)*)(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)([eE][+-]?\d(_?\d)*)?"
              r"|(?i:nan|inf|infinity))\s*$")
#: Date layouts recognised once 年/月/日 are replaced by '-' (Spark datetime patterns).
DATE_LAYOUTS = ["y-M-d", "y/M/d", "y.M.d", "y-M-d H:m:s", "y/M/d H:m:s", "y-M-d'T'H:m:s", "y-M-d H:m", "y-M"]


def remove_symbols(c: Column) -> Column:
    return F.regexp_replace(c, r"[,%$]", "")


def complicated_date(text: Column) -> Column:
    """A timestamp for text that reads as a date once 年, 月, 日 become '-'; null otherwise."""
    s = F.regexp_replace(F.regexp_replace(text, "[年月日]", "-"), r"^\s+|[\s-]+$", "")
    return F.coalesce(*[F.try_to_timestamp(s, F.lit(p)) for p in DATE_LAYOUTS])


def text_kind(x: Column) -> Column:
    cleaned = remove_symbols(x)
    digits = cleaned.rlike(r"^\d+$")
    is_date8 = (F.length(cleaned) == 8) & F.try_to_date(cleaned, "yyyyMMdd").isNotNull()
    return (F.when(x.isNull(), F.lit("Empty"))
            .when(F.length(x) == 0, F.lit("EmptyString"))
            .when(digits & is_date8, F.lit("DateString"))
            .when(digits, F.lit("IntegerStoredAsString"))
            .when(cleaned.rlike(FLOAT_TEXT), F.lit("FloatStoredAsString"))
            .when(complicated_date(x).isNotNull(), F.lit("DateComplicateString"))
            .otherwise(F.lit("String")))


def cell_kind(x: Column, dtype: T.DataType) -> Column:
    """Kind name of each cell of a column of type ``dtype``."""
    if isinstance(dtype, T.StringType):
        return text_kind(x)
    empty = F.when(x.isNull(), F.lit("Empty"))
    if isinstance(dtype, (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return empty.otherwise(F.lit("Integer"))
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        d = x.cast("double")
        return (empty.when(F.isnan(d), F.lit("NaN")).when(F.abs(d) == F.lit(float("inf")), F.lit("Inf"))
                .when(d == F.floor(d), F.lit("Integer")).otherwise(F.lit("Float")))
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return empty.otherwise(F.lit("DateObj"))
    return empty.otherwise(F.lit("Unknown"))


def kinds_long(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """(id, column_name, kind, text) per cell: an unpivot, then one projection for the text cells of all columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    typed = {c: F.lit(None).cast("string") if isinstance(types[c], T.StringType) else cell_kind(F.col(c), types[c]) for c in columns}
    cells = [F.struct(F.lit(c).alias("column_name"), typed[c].alias("kind"), F.col(c).cast("string").alias("text")) for c in columns]
    return df.select(id_col, F.explode(F.array(*cells)).alias("c")).select(
        id_col, "c.column_name", F.coalesce("c.kind", text_kind(F.col("c.text"))).alias("kind"), "c.text")


def census(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """(column_name, kind, kind_no, n, share) for every column and all 13 kinds, zeros included."""
    counts = kinds_long(df, columns, id_col).groupBy("column_name", "kind").agg(F.count(F.lit(1)).alias("c"))
    spark = df.sparkSession
    grid = spark.createDataFrame([(c, k, KIND_NUMBER[k]) for c in columns for k in KINDS],
                                 "column_name string, kind string, kind_no int")
    out = grid.join(counts, ["column_name", "kind"], "left").fillna(0, ["c"])
    total = out.groupBy("column_name").agg(F.sum("c").alias("_t"))
    out = out.join(F.broadcast(total), "column_name")
    return out.select("column_name", "kind", "kind_no", F.col("c").cast("long").alias("n"),
                      F.try_divide(F.col("c").cast("double"), F.col("_t").cast("double")).alias("share"))


def _in(kinds: Sequence[str]) -> Column:
    return F.col("kind").isin(list(kinds))


def suggested_types(census_table: DataFrame, declared: DataFrame | None = None) -> DataFrame:
    """(column_name, suggested_type, declared_type, type): the commonest informative kind's type.

    Informative kinds map to Number, String or Date; the others are skipped.
    Ties go to the lower kind number.  A declared type wins; with neither, Other.
    """
    informative = census_table.filter((F.col("n") > 0) & _in(NUMBER_KINDS + STRING_KINDS + DATE_KINDS))
    group = (F.when(_in(NUMBER_KINDS), F.lit("Number")).when(_in(STRING_KINDS), F.lit("String"))
             .otherwise(F.lit("Date")))
    best = informative.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("kind_no").alias("k"), group.alias("t"))).alias("b"))
    cols = census_table.select("column_name").distinct()
    out = cols.join(best, "column_name", "left").select(
        "column_name", F.coalesce(F.col("b.t"), F.lit("Other")).alias("suggested_type"))
    if declared is not None:
        out = out.join(declared.select("column_name", "declared_type"), "column_name", "left")
    else:
        out = out.withColumn("declared_type", F.lit(None).cast("string"))
    return out.withColumn("type", F.coalesce("declared_type", "suggested_type"))


def violations(census_table: DataFrame, types: DataFrame) -> DataFrame:
    """(column_name, type, kind, n) for each kind the column's type rejects, zeros included."""
    spark = census_table.sparkSession
    rules = spark.createDataFrame([(t, k) for t, ks in REJECTED.items() for k in ks], "type string, kind string")
    return (census_table.join(F.broadcast(types.select("column_name", "type")), "column_name")
            .join(F.broadcast(rules), ["type", "kind"])
            .select("column_name", "type", "kind", "n"))


def cast_text(x: Column, target: str) -> Column:
    """Cast one text cell to ``target``, testing only what tells the kinds that fit from the others."""
    cleaned = remove_symbols(x)
    number = cleaned.rlike(FLOAT_TEXT)
    if target == "Number":
        return (F.when(x.isNull() | (F.length(x) == 0), F.lit(0.0))
                .when(number, F.regexp_replace(cleaned, "_", "").try_cast("double")))
    if target == "String":
        return F.when(x.isNull(), F.lit("")).when(number | complicated_date(x).isNull(), x)
    if target == "Date":
        return F.when(number, F.when(F.length(cleaned) == 8, F.try_to_timestamp(x, F.lit("yyyyMMdd")))).otherwise(complicated_date(x))
    return x


def cast_cell(x: Column, dtype: T.DataType, target: str) -> Column:
    """Cast one raw cell to ``target`` (Number, String or Date) by its kind; kinds that do not fit give null.

    Number: finite numbers and numeric strings (symbols removed) as doubles,
    8-digit dates as their integer value, empty cells as 0.  String: text as stored,
    numbers in text form, null as ''.  Date: the three date kinds as timestamps.
    """
    if isinstance(dtype, T.StringType):
        return cast_text(x, target)
    kind = cell_kind(x, dtype)
    if target == "Number":
        number = isinstance(dtype, (T.NumericType, T.BooleanType))
        return F.when(kind == "Empty", F.lit(0.0)).when(kind.isin("Integer", "Float"), x.cast("double") if number else F.lit(None))
    if target == "String":
        return F.when(kind == "Empty", F.lit("")).when(kind.isin("Integer", "Float"), x.cast("string"))
    if target == "Date":
        return F.when(kind == "DateObj", x.cast("timestamp")) if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)) \
            else F.lit(None).cast("timestamp")
    return x.cast("string")
