import datetime as dt
import re

import pytest

from scorekit.operators import census as C
from scorekit.plans import census as P
from tests.oracle import duck
from tests.sqlcheck import check

_LAYOUTS = ["%Y-%m-%d", "%Y/%m/%d", "%Y.%m.%d", "%Y-%m-%d %H:%M:%S", "%Y/%m/%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S",
            "%Y-%m-%d %H:%M", "%Y-%m"]


def py_kind(x):
    """Plain-Python statement of the text kind rules."""
    if x is None:
        return "Empty"
    if len(x) == 0:
        return "EmptyString"
    cleaned = re.sub(r"[,%$]", "", x)
    if re.fullmatch(r"[0-9]+", cleaned):
        if len(cleaned) == 8:
            try:
                dt.datetime.strptime(cleaned, "%Y%m%d")
                return "DateString"
            except ValueError:
                pass
        return "IntegerStoredAsString"
    try:
        float(cleaned)
        return "FloatStoredAsString"
    except ValueError:
        pass
    s = re.sub(r"^\s+|[\s-]+$", "", re.sub("[年月日]", "-", x))
    for layout in _LAYOUTS:
        try:
            dt.datetime.strptime(s, layout)
            return "DateComplicateString"
        except ValueError:
            continue
    return "String"


# Made-up raw cells for the test, mixing every text kind.
CELLS = ["", " ", "42", " 42 ", "$1,234", "12.5%", "1.2e+03", "-5", "nan", "NaN", "inf", "-Infinity", "1_000",
         "20190314", "20191399", "2019-3-4", "2019年3月4日", "2019/12/31", "N/A", "NULL", "-", "1d", "0x1F", "待定",
         "abc", "12345678901", ".5", "5.", "e5", "2021-02-30", None]


def test_text_kinds_match_plain_python(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(CELLS)], "id int, x string")
    got = {r["id"]: r["kind"] for r in df.select("id", C.text_kind(df["x"]).alias("kind")).collect()}
    want = {i: py_kind(c) for i, c in enumerate(CELLS)}
    assert got == want


def test_kinds_of_raw_intake_cells_match_plain_python(spark, odd):
    long = C.kinds_long(spark.read.parquet(f"{odd}/intake_raw.parquet"),
                        ["amount_raw", "income_raw", "rate_raw", "apply_date_raw", "count_raw", "note_raw"], "row_ref")
    bad = [(r["text"], r["kind"], py_kind(r["text"])) for r in long.collect() if r["kind"] != py_kind(r["text"])]
    assert not bad, bad[:10]


def test_census_counts_every_cell_once(spark, sf01):
    cen = P.type_census(spark, sf01).toPandas()
    rows = duck("SELECT count(*) AS n FROM intake_raw", sf01)["n"][0]
    assert (cen.groupby("column_name")["n"].sum() == rows).all()
    assert (cen.groupby("column_name").size() == 13).all()
    assert abs(cen.groupby("column_name")["share"].sum() - 1).max() < 1e-12


def test_suggested_and_declared_types(spark, sf01):
    got = {r["column_name"]: r for r in P.suggest_types(spark, sf01).collect()}
    assert got["amount_raw"]["type"] == "Number"
    assert got["apply_date_raw"]["type"] == "Date"
    assert got["count_raw"]["declared_type"] is None and got["count_raw"]["type"] == "Number"
    assert got["line_no"]["suggested_type"] == "Number"


def test_violations_follow_the_type_rules(spark, sf01):
    v = P.validate_types(spark, sf01).toPandas()
    cen = P.type_census(spark, sf01).toPandas().set_index(["column_name", "kind"])["n"]
    amount = v[v["column_name"] == "amount_raw"].set_index("kind")["n"]
    assert set(amount.index) == set(C.REJECTED["Number"])
    for kind, n in amount.items():
        assert n == cen[("amount_raw", kind)]


def test_cast_and_basic_info_run(spark, odd):
    cast = P.cast_columns(spark, odd)
    assert dict(cast.dtypes)["amount_raw"] == "double"
    assert cast.count() == spark.read.parquet(f"{odd}/intake_raw.parquet").count()
    info = P.basic_info(spark, odd).toPandas()
    assert (info[C.KINDS].sum(axis=1) == info["total"]).all()
    with pytest.raises(P.TypeViolation):
        P.cast_columns(spark, odd, strict=True)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_values_match_sql(spark, request, which):
    check(spark, P.distinct_values, "distinct_values", request.getfixturevalue(which),
          ["column_name", "num_value", "text_value"])


def test_casts_agree_with_kinds(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(CELLS)], "id int, x string")
    rows = df.select("x", *[C.cast_text(df["x"], t).alias(t) for t in ("Number", "String", "Date")]).collect()
    numbers = {"IntegerStoredAsString", "FloatStoredAsString", "DateString"}
    for r in rows:
        kind = py_kind(r["x"])
        assert (r["Number"] is not None) == (kind in numbers | {"Empty", "EmptyString"}), r
        assert r["String"] == (None if kind == "DateComplicateString" else r["x"] or ""), r
        assert (r["Date"] is not None) == (kind in {"DateString", "DateComplicateString"}), r


def test_generated_code_compiles(spark, odd):
    spark.conf.set("spark.sql.codegen.fallback", "false")  # a failure to compile is an error now
    try:
        P.type_census(spark, odd).collect()
        P.cast_columns(spark, odd).collect()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
