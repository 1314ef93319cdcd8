"""Free text in any script as codes of single characters, for sequence models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.session import run_folder
from scorekit.sources.tables import TRAIN_END, applications

#: Unicode white space.  Python also counts the four separators 1C to 1F, which Unicode doesn't.
WHITE_SPACE = frozenset(c for c in map(chr, range(0x3001)) if c.isspace()) - set("\x1c\x1d\x1e\x1f")


def character_counts(texts: DataFrame) -> DataFrame:
    """Occurrences (``n``) of every character but white space, by code point (``code``), in the only column of ``texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(text or "")
        kept = {ord(c): n for c, n in found.items() if c not in WHITE_SPACE}
        yield pa.RecordBatch.from_pydict({"code": pa.array(kept.keys(), pa.int32()), "n": pa.array(kept.values(), pa.int64())})

    return texts.mapInArrow(run, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))


def employer_char_codes(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """One id per character of every application's employer, in order.

    Ids run from 1 by descending occurrences in the train period.  White space and
    characters unknown then are 0; ``n_unknown`` counts the latter.  Writes ``vocabulary``
    (character, id, n) under the run folder.
    """
    work = work or run_folder(spark, "employer_codes")
    df = applications(spark, folder, ["apply_date", "employer"]).filter(F.length("employer") > 0)
    # at most one row per Unicode character
    counts = character_counts(df.filter(F.col("apply_date") < TRAIN_END).select("employer")).orderBy(F.desc("n"), "code").collect()
    spark.createDataFrame([(chr(r["code"]), i, r["n"]) for i, r in enumerate(counts, 1)], "character string, id int, n long") \
        .coalesce(1).write.mode("overwrite").parquet(f"{work}/vocabulary")
    number = np.zeros(0x110000, np.int32)
    number[[r["code"] for r in counts]] = np.arange(1, len(counts) + 1)
    blank = np.zeros(0x110000, bool)
    blank[[ord(c) for c in WHITE_SPACE]] = True
    tables = spark.sparkContext.broadcast((number, blank))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, is_blank = tables.value
        for batch in batches:
            codes = [np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in batch.column(1).to_pylist()]
            ids = [ids_of[c] for c in codes]
            unknown = [int(np.count_nonzero((i == 0) & ~is_blank[c])) for i, c in zip(ids, codes)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(unknown, pa.int32())],
                                             names=["app_id", "ids", "n_unknown"])

    return df.select("app_id", "employer").mapInArrow(run, "app_id long, ids array<int>, n_unknown int")
