"""Character codes against plain Python on whole tables."""

import unicodedata
from collections import Counter

import pytest

from scorekit.plans.characters import WHITE_SPACE, employer_char_codes
from scorekit.sources.tables import applications


def test_white_space_is_that_of_unicode():
    assert {" ", "\t", "\x85", "\xa0", " ", "　"} <= WHITE_SPACE and len(WHITE_SPACE) == 25
    assert all(unicodedata.category(c) in ("Cc", "Zs", "Zl", "Zp") for c in WHITE_SPACE)


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_codes_equal_a_plain_count(spark, request, tmp_path, name):
    folder = request.getfixturevalue(name)
    apps = [a for a in applications(spark, folder, ["apply_date", "employer"]).collect() if a["employer"]]
    counts = Counter(c for a in apps if a["apply_date"] < 20210101 for c in a["employer"] if c not in WHITE_SPACE)
    ids = {c: i for i, (c, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0])), 1)}
    got = {r["app_id"]: (r["ids"], r["n_unknown"]) for r in employer_char_codes(spark, folder, str(tmp_path)).collect()}
    assert got == {a["app_id"]: ([ids.get(c, 0) for c in a["employer"]], sum(c not in ids and c not in WHITE_SPACE for c in a["employer"])) for a in apps}
    assert {(r["character"], r["id"], r["n"]) for r in spark.read.parquet(f"{tmp_path}/vocabulary").collect()} == {(c, i, counts[c]) for c, i in ids.items()}
