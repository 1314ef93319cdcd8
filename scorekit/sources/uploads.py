"""Records of delimited files that arrive whole, as bytes in a table.

A file is decoded strictly in its declared encoding, then divided into records.
Quoted cells may hold commas, line breaks and doubled quotes, so a file can't be
divided before it is read; each is read by one task, record by record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

#: A quoted cell up to the next separator, or anything up to one.
CELL = re.compile(r'"([^"]*(?:""[^"]*)*)"(?=,|\r?\n|\r?\Z)|([^,\n]*)')
MARK = b"\xef\xbb\xbf"
ENCODINGS = ("utf-8", "gbk")
#: Records passed on at once.
ROWS = 10_000


def split_records(text: str) -> Iterator[list[str]]:
    """The cells of every record of ``text``; empty lines are left out."""
    at, cells = 0, []
    while at < len(text) or cells:
        found = CELL.match(text, at)
        at = found.end()
        quoted = found.group(1) is not None
        cell = found.group(1).replace('""', '"') if quoted else found.group(2)
        if text.startswith(",", at):
            cells.append(cell)
            at += 1
            continue
        if not quoted and cell.endswith("\r"):
            cell = cell[:-1]
        at = at + 2 if text.startswith("\r\n", at) else at + 1
        if cells or cell or quoted:
            yield [*cells, cell]
        cells = []


def upload_records(files: DataFrame, columns: Sequence[str], renames: Mapping[str, str]) -> DataFrame:
    """One row per data record of ``files`` (path, encoding, content).

    Columns: ``path``, ``record_no`` from 1, ``columns`` as text, and ``reason``, set
    where a record was rejected.  A rejected file is one row without ``record_no``.
    ``renames`` maps other headings to ``columns``; of equal headings the first counts.
    """
    names = ["path", "record_no", *columns, "reason"]
    types = pa.schema([("path", pa.string()), ("record_no", pa.int64()), *[(c, pa.string()) for c in columns], ("reason", pa.string())])

    def records(path: str, encoding: str, content: bytes) -> Iterator[tuple]:
        nothing = [None] * len(columns)
        if encoding.lower() not in ENCODINGS:
            yield path, None, *nothing, "unknown encoding"
            return
        try:
            text = content.removeprefix(MARK).decode(encoding.lower())
        except UnicodeDecodeError:
            yield path, None, *nothing, f"not valid {encoding.lower()}"
            return
        found = split_records(text)
        headings = [renames.get(h, h) for h in next(found, [])]
        places = [headings.index(c) if c in headings else None for c in columns]
        for number, cells in enumerate(found, 1):
            if len(cells) != len(headings):
                yield path, number, *nothing, f"{len(cells)} cells for {len(headings)} headings"
            else:
                yield path, number, *[None if p is None else cells[p] for p in places], None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                held = []
                for record in records(*(c[i].as_py() for c in batch.columns)):
                    held.append(record)
                    if len(held) == ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types.types)], names=names)
                        held = []
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types.types)], names=names)

    schema = ", ".join(["path string", "record_no long", *[f"`{c}` string" for c in columns], "reason string"])
    return files.select("path", "encoding", "content").mapInArrow(run, schema)
