"""Add computed columns to a table of texts, one bounded batch of whole texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text per batch; a longer text is a batch of its own.
BATCH_BYTES = 1_000_000


def pieces(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` cut between rows where its texts exceed BATCH_BYTES."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    begin = size = 0
    for i, n in enumerate(lengths):
        if i > begin and size + n > BATCH_BYTES:
            yield batch.slice(begin, i - begin)
            begin, size = i, 0
        size += n
    if begin < len(lengths):
        yield batch.slice(begin)


def add_columns(docs: DataFrame, text: str, schema: str,
                make: Callable[[], Callable[[list], dict[str, object]]]) -> DataFrame:
    """Add the columns of ``schema``, computed from the texts; columns of those names are replaced.

    ``make`` runs once per task and returns a function from a list of texts
    (null: None) to one list or array per new column.
    """
    new = StructType.fromDDL(schema)
    kept = [f for f in docs.schema.fields if f.name not in new.names]
    rows = docs if text in [f.name for f in kept] else docs.withColumnRenamed(text, "_text")
    source = text if rows is docs else "_text"
    at, places = rows.columns.index(source), [rows.columns.index(f.name) for f in kept]
    arrow = to_arrow_schema(StructType(kept + new.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in pieces(batch, at):
                found = compute(part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(i).cast(arrow.field(k).type) for k, i in enumerate(places)]
                    + [pa.array(found[f.name], type=arrow.field(f.name).type) for f in new.fields], schema=arrow)

    return rows.mapInArrow(run, StructType(kept + new.fields))
