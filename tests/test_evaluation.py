import pytest

from scorekit.plans import evaluation as E
from tests.sqlcheck import check

CASES = [
    ("auc_ks", ["model_name"]), ("ks_two_sample", ["model_name"]), ("ks_weighted", ["model_name"]),
    ("roc_curve", ["model_name", "threshold"]), ("ks_curve", ["model_name", "score"]),
    ("pr_curve", ["model_name", "threshold"]), ("lift_at", ["model_name"]),
    ("lift_table", ["model_name", "pct"]), ("weighted_tpr", ["model_name"]),
    ("bad_capture", ["model_name"]), ("score_bands", ["model_name", "band"]),
    ("log_loss", ["model_name"]), ("weighted_log_loss", ["model_name"]), ("focal_loss", ["model_name"]),
    ("accuracy", ["model_name"]), ("objective_stats", ["model_name", "objective"]),
    ("focal_objective_stats", ["model_name"]), ("score_report", ["model_name"]),
    ("score_monitoring_report", ["model_name", "month"]),
]


@pytest.mark.parametrize("name,keys", [("auc_ks", ["model_name"]), ("lift_table", ["model_name", "pct"]),
                                       ("bad_capture", ["model_name"]), ("score_bands", ["model_name", "band"])])
def test_matches_sql_on_odd_rows(spark, odd, name, keys):
    check(spark, getattr(E, name), name, odd, keys, rtol=1e-8, atol=1e-9)
