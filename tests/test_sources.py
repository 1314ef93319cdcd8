import os
import tempfile

from scorekit.sources.files import read_delimited, write_delimited


def test_gbk_upload_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="gbk-")
    path = os.path.join(folder, "upload.csv")
    # made-up upload for the test, with Chinese text stored as GBK
    text = "app_id,amount_raw,note_raw\n1,\"$1,200\",待定\n2,12.5%,正常\n"
    with open(path, "wb") as fh:
        fh.write(text.encode("gbk"))
    df = read_delimited(spark, path, encoding="gbk", columns=["app_id", "note_raw"], renames={"note_raw": "note"})
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("1", "待定"), ("2", "正常")]


def test_write_fixed_decimals(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    df = spark.createDataFrame([("a", 0.1234567), ("b", 2.0)], "feature string, iv double")
    write_delimited(df, f"{folder}/iv", decimals=6, single_file=True)
    back = read_delimited(spark, f"{folder}/iv")
    assert sorted(tuple(r) for r in back.collect()) == [("a", "0.123457"), ("b", "2.000000")]
