import math
import tempfile

import numpy as np
import pytest

from scorekit.operators import metrics as M


def _auc(pairs):
    """Brute-force AUC over all (bad, good) pairs, ties half."""
    bad = [s for s, y in pairs if y == 1]
    good = [s for s, y in pairs if y == 0]
    wins = sum((b > g) + 0.5 * (b == g) for b in bad for g in good)
    return wins / (len(bad) * len(good))


def test_softmax_loss_matches_numpy(spark):
    # made-up logits for the test
    logits = [[1.0, 2.0, 0.5], [-3.0, 0.0, 10.0], [0.0, 0.0, 0.0]]
    labels = [1, 0, 2]
    df = spark.createDataFrame(list(zip(logits, labels)), "logits array<double>, label int")
    got = M.softmax_cross_entropy(df, "logits", "label").collect()[0]["loss"]
    want = np.mean([np.log(np.exp(np.array(z) - max(z)).sum()) - (z[y] - max(z)) for z, y in zip(logits, labels)])
    assert got == pytest.approx(want)
