"""Applying a stored WoE model to applications that arrive as a stream.

The model is a bounded table of cut points and WoE values, so the per-row work
is one projection; the only state the stream keeps is the set of application
ids already emitted, which makes re-delivered rows disappear exactly once.
Output goes to a Parquet file sink whose checkpoint makes a stopped stream
resume where it left off, without loss and without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators.woe import WoeModel

#: State partitions per core of a stream that runs to completion.
STATES_PER_CORE = 2


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 64,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<folder>/<name>.parquet``, a folder of part files or a single file.

    A single file is streamed from its parent folder through a file-name glob,
    since file sources watch folders.  With ``max_bytes_per_trigger`` a batch is limited
    by the size of its files instead of their number.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    limit = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger else \
        ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(schema).option(*limit)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def woe_stream(source: DataFrame, model: WoeModel, key: str = "app_id",
               watermark: tuple[str, str] | None = None) -> DataFrame:
    """(key, feature, woe) rows for every new key of ``source``.

    Without ``watermark`` the de-duplication state holds every key seen, which
    is exact whatever the arrival order.  A ``(time_column, delay)`` watermark
    bounds that state when re-deliveries are known to arrive within ``delay``.
    """
    features = model.bins.features
    rows = source.select(key, *features, *([watermark[0]] if watermark else []))
    if watermark:
        rows = rows.withWatermark(*watermark).dropDuplicatesWithinWatermark([key])
    else:
        rows = rows.dropDuplicates([key])
    return model.transform_long(rows, [key])


def run_to_completion(stream: DataFrame, output: str, checkpoint: str, query_name: str | None = None) -> None:
    """Write ``stream`` to Parquet at ``output``, processing everything available, then stop.

    Rerunning with the same checkpoint resumes after the last committed batch.
    Every batch loads and stores each state partition, however few rows it brings, so a new
    stream gets at most ``STATES_PER_CORE`` of them per core.
    """
    spark = stream.sparkSession
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    states = min(int(shuffles), STATES_PER_CORE * spark.sparkContext.defaultParallelism)
    writer = stream.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint).option("path", output).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    spark.conf.set("spark.sql.shuffle.partitions", states)
    try:
        query = writer.start()  # the query keeps its own copy of the settings
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
