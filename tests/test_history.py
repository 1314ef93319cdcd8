import datetime as dt

import pytest

from scorekit.plans import history as H
from tests.sqlcheck import check


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which):
    check(spark, H.applicant_history, "applicant_history", request.getfixturevalue(which), ["app_id"])


def test_only_earlier_days_count(spark):
    # Made-up applications (id, applicant, day, amount) and repayment updates.
    apps = spark.createDataFrame(
        [(1, 7, 10, 100.0), (2, 7, 10, 50.0), (3, 7, 12, None), (4, 7, 20, 1.0), (5, None, 20, 1.0), (6, None, 30, 1.0)],
        "app_id long, applicant_id long, day int, amount double")
    at = lambda day, hour=0: dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, hours=hour)
    news = spark.createDataFrame(
        [(1, 5, "late", at(11, 23)), (1, 90, "late", at(12)), (2, 40, " Written_Off ", at(19, 23)), (3, 7, "open", at(3)),
         (4, 999, "late", at(1)), (1, 500, "written_off", None)],
        "app_id long, overdue_days int, status string, updated_at timestamp")
    got = {r["app_id"]: tuple(r)[4:] for r in H.earlier_record(apps, news).select(
        "app_id", "applicant_id", "day", "amount", "prior_apps", "prior_amount", "days_since_prior",
        "prior_max_overdue", "prior_written_off").collect()}
    nothing = (None,) * 5
    assert got == {1: nothing, 2: nothing, 3: (2, 150.0, 2, 5, 0), 4: (3, 150.0, 8, 90, 1), 5: nothing, 6: nothing}
