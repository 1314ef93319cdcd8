"""Uploaded files against values written out by hand and, on whole tables, Python's own reader.  All uploads here are made up."""

import csv
import datetime as dt
import io

import pytest

from scorekit.plans.uploads import read_delimited_uploads
from scorekit.sources.tables import read_table
from scorekit.sources.uploads import split_records


@pytest.mark.parametrize("text,records", [
    ("", []), ("\n\r\n", []), ("a,b", [["a", "b"]]), ('a,"b,\n""c"""\r\n,\n\n""\n', [["a", 'b,\n"c"'], ["", ""], [""]]),
    ('x "y" z,"",\n', [['x "y" z', "", ""]]), ("a,\r\nb\r\n", [["a", ""], ["b"]]), ("a,", [["a", ""]]),
])
def test_records_are_divided_at_unquoted_line_ends(text, records):
    assert list(split_records(text)) == records


def test_uploads_are_typed_and_the_rest_is_set_aside(spark, tmp_path):
    good = "﻿note,贷款金额,app_id,rate,count,apply_date,operator,月收入\r\n" \
           '"first, line\nsecond ""line""","$1,200", 7 ,5%,2.0,2021年3月4日,x,nan\r\n\r\n,abc,1d,,2.5,20210230,,-\r\nshort,1\r\n 待定 ,,,,,,,\r\n'
    files = [("a", "UTF-8", good.encode()), ("b", "gbk", "app_id,note\n1,正常".encode("gbk")), ("c", "utf-8", "app_id,note\n1,正常".encode("gbk")),
             ("d", "latin-1", b"app_id\n1\n"), ("e", "utf-8", b""), ("f", "GBK", b"app_id,amount\n")]
    spark.createDataFrame(files, "path string, encoding string, content binary").write.parquet(f"{tmp_path}/in/upload_files.parquet")
    rows = {(r["path"], r["record_no"]): tuple(r)[2:] for r in read_delimited_uploads(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert rows == {
        ("a", 1): (7, 1200.0, None, 5.0, 2, dt.date(2021, 3, 4), 'first, line\nsecond "line"'),
        ("a", 2): (None, None, None, None, None, None, None),
        ("a", 4): (None, None, None, None, None, None, " 待定 "),
        ("b", 1): (1, None, None, None, None, None, "正常"),
    }
    read = lambda name: spark.read.parquet(f"{tmp_path}/out/{name}").collect()
    assert {(r["path"], r["record_no"]) for r in read("rejected")} == {("a", 3), ("c", None), ("d", None)}
    assert {(r["column_name"], r["raw_text"]) for r in read("quarantine")} == {
        ("amount", "abc"), ("app_id", "1d"), ("count", "2.5"), ("apply_date", "20210230"), ("income", "-")}
    kinds = {(r["column_name"], r["kind"]): r["n"] for r in read("census")}
    assert kinds["app_id", "IntegerStoredAsString"] == kinds["app_id", "FloatStoredAsString"] == 1 and kinds["note", "EmptyString"] == 1 and len(kinds) == 7 * 13


def test_whole_table_has_the_records_of_a_plain_reader(spark, sf01):
    want = {}
    for r in read_table(spark, sf01, "upload_files").collect():
        try:
            text = bytes(r["content"]).removeprefix(b"\xef\xbb\xbf").decode(r["encoding"].lower())
        except UnicodeDecodeError:
            continue
        records = [c for c in csv.reader(io.StringIO(text, newline="")) if c]
        note = records[0].index("note")
        want |= {(r["path"], k): c[note] or None for k, c in enumerate(records[1:], 1) if len(c) == len(records[0])}
    assert len(want) > 500
    assert {(r["path"], r["record_no"]): r["note"] for r in read_delimited_uploads(spark, sf01).collect()} == want
