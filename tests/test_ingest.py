import tempfile

import pytest
from pyspark.sql import functions as F

from scorekit.operators.state import merge_batch, read_state
from scorekit.streaming.event_sequences import merge_sequences, sequences_table


def test_sequences_do_not_depend_on_batches_and_rerun_batches_count_once(spark, odd):
    ev = spark.read.parquet(f"{odd}/behavior_events.parquet").dropDuplicates(["event_id"])
    one, many = tempfile.mkdtemp(prefix="seq-one-"), tempfile.mkdtemp(prefix="seq-many-")
    merge_sequences(spark, f"{one}/s", ev, 0)
    parts = [ev.filter(F.pmod(F.col("event_id"), F.lit(3)) == i) for i in range(3)]
    for i, p in enumerate(parts):
        merge_sequences(spark, f"{many}/s", p, i)
    merge_sequences(spark, f"{many}/s", parts[2], 2)
    a = sorted(tuple(r) for r in sequences_table(spark, f"{one}/s").collect())
    b = sorted(tuple(r) for r in sequences_table(spark, f"{many}/s").collect())
    assert a == b


def test_a_merge_stopped_before_its_switch_changes_nothing(spark, tmp_path, monkeypatch):
    from scorekit.operators import state

    rows = lambda *r: spark.createDataFrame(list(r), "k long, v long")
    read = lambda: sorted(tuple(r) for r in read_state(spark, f"{tmp_path}/s").collect())
    merge_batch(spark, f"{tmp_path}/s", rows((1, 1), (2, 1), (3, 1)), "k", ["v"])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(state, "switch_versions", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_batch(spark, f"{tmp_path}/s", rows((2, 5), (4, 5)), "k", ["v"])
    assert read() == [(1, 1), (2, 1), (3, 1)]
    merge_batch(spark, f"{tmp_path}/s", rows((2, 5), (4, 5)), "k", ["v"])
    merge_batch(spark, f"{tmp_path}/s", rows(), "k", ["v"])
    assert read() == [(1, 1), (2, 5), (3, 1), (4, 5)]
