import datetime as dt

import pytest

from scorekit.plans import snapshots as S
from tests.sqlcheck import check


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which):
    check(spark, S.sequence_snapshots, "sequence_snapshots", request.getfixturevalue(which), ["app_id", "uid"])


def test_late_events_count_once_they_arrived_and_in_their_place(spark):
    # Made-up events: the second one happens on day 1 but arrives on day 3.
    at = lambda day: dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    events = spark.createDataFrame(
        [("u", 1, at(0), at(0), "a"), ("u", 2, at(1), at(3), "late"), ("u", 3, at(2), at(2), "b"), ("u", 4, at(2), at(2), "c")],
        "uid string, event_id long, event_ts timestamp, ingest_ts timestamp, token string")
    wanted = spark.createDataFrame([("u", d) for d in (0, 1, 3, 4, 4)] + [("nobody", 4)], "uid string, before int")
    got = {r["before"]: (r["n_events"], r["sequence"]) for r in S.histories_before(wanted, events, tail=3).collect()}
    assert got == {1: (1, "a"), 3: (3, "a;b;c"), 4: (4, "late;b;c")}
