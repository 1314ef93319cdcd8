"""Delimited text sources and sinks: CSV uploads in UTF-8 or GBK, and headed text exports.

Reading keeps every cell as text unless a schema is given, so dirty uploads
can be profiled (see :mod:`scorekit.plans.census`) before anything is cast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Charsets Spark decodes without the legacy Java charset switch.
STANDARD_CHARSETS = {"utf-8", "utf8", "us-ascii", "iso-8859-1", "utf-16", "utf-16be", "utf-16le", "utf-32"}


def read_delimited(spark: SparkSession, path: str, encoding: str = "utf-8", columns: Sequence[str] | None = None,
                   renames: Mapping[str, str] | None = None, schema: T.StructType | str | None = None,
                   sep: str = ",") -> DataFrame:
    """Read headed delimited text; optional column subset and renames.

    Charsets other than the standard ones (GBK for example) need Spark's
    ``spark.sql.legacy.javaCharsets`` switch, which is turned on for the
    session when such a charset is asked for.
    """
    if encoding.lower() not in STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", encoding) \
        .option("multiLine", False)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if columns is not None:
        df = df.select(*columns)
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    return df


def write_delimited(df: DataFrame, path: str, decimals: int | None = 6, header: bool = True,
                    single_file: bool = False) -> None:
    """Write ``df`` as headed CSV text, floating columns with a fixed number of decimals.

    ``single_file`` gathers the output into one part file, for small exports
    such as IV rankings.
    """
    cols = []
    for f in df.schema.fields:
        if decimals is not None and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.format_string(f"%.{decimals}f", F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = df.select(*cols)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", header).csv(path)
