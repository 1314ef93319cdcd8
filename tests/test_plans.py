"""Physical-plan checks: transforms stay JVM-side and shuffle-free, scans prune columns."""

from scorekit.plans import scorecard as S
from scorekit.plans import sequences as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_woe_transform_has_no_python_and_one_shuffle(spark, odd):
    plan = _plan(S.woe_transform(spark, odd))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # the only exchange is the de-duplication of re-delivered applications
    assert plan.count("Exchange hashpartitioning") <= 1


def test_bin_apply_prunes_the_scan(spark, odd):
    plan = _plan(S.bin_apply(spark, odd))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "employer" not in scan and "loaded_at" not in scan


def test_sequence_encoding_is_a_projection(spark, odd):
    plan = _plan(Q.encode_sequences(spark, odd))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
