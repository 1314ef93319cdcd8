"""File listings: a manifest of labelled image files for training jobs.

The listing may come from ``spark.read.format("binaryFile")`` (without reading
``content``) or from a stored table of (path, length, modified); the class of
a file is the name of its parent folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators.levels import join_lookup, sorted_positions
from scorekit.sources.tables import read_table

#: Image extensions kept, compared lower-cased.
IMAGE_EXTENSIONS = ["jpg", "jpeg", "png"]
#: Folder depth of a file inside a class folder: /<root>/<set>/<batch>/<class>/<file>.
MIN_SEGMENTS = 5


def labelled_files(listing: DataFrame) -> DataFrame:
    """(path, class) of image files that lie inside a class folder."""
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    name = F.element_at(parts, -1)
    ext = F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
    keep = (n - 1 >= MIN_SEGMENTS) & F.col("path").startswith("/") & ext.isin(IMAGE_EXTENSIONS) & name.contains(".")
    return listing.filter(keep).select("path", F.element_at(parts, -2).alias("class"))


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Path, class (parent folder as stored) and the class's 0-based index in code-point order."""
    files = labelled_files(read_table(spark, folder, "file_listing", ["path"]))
    classes = sorted_positions(files.select("class").distinct(), [F.col("class")], "class_index")
    out = join_lookup(files, classes, "class", "inner")
    return out.select("path", "class", F.col("class_index").cast("int"))


def read_file_listing(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """(path, length, modified) of the files under ``root``, without reading their bytes."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
            .load(root).select(F.regexp_replace("path", "^file:", "").alias("path"), "length",
                               F.col("modificationTime").alias("modified")))
