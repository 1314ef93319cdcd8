"""Grade the toxicity of texts by cumulative-link ordinal regression.

Grades are ordered (0 clean, higher is worse).  One weight per word is shared by
all grades; ordered thresholds cut the weighted sum of a text into grades:
P(grade > k) = logistic(sum - threshold k).  The output is the expected grade.

Features are sparse: the distinct words of a text and their stems, as far as the
sampled texts show them to go with toxicity or against it.  Null and empty texts
have none, and get the grade of a text without any such word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from scorekit.llm.batches import add_columns

WORD = re.compile(r"\w+")
#: Letters of a stem.
STEM = 4
#: Labelled documents to learn from, and steps of the fit.
SAMPLE, STEPS = 12_000, 400
#: Fewest texts that hold a feature, and its least log-likelihood ratio (about 1 in 2,000 by chance).
LEAST_TEXTS, LEAST_RATIO = 3, 12.0
#: Words whose score a task remembers.
REMEMBERED = 500_000
#: Grades above 0 into which toxic texts are divided.
GRADES = 3


class WordScores(dict):
    """Score of a word, its own weight and that of its stem, worked out when first asked for."""

    def __init__(self, weights: dict[str, float]) -> None:
        self.weights = weights

    def __missing__(self, word: str) -> float:
        score = sum(self.weights.get(f, 0.0) for f in features(word))
        if len(self) < REMEMBERED:
            self[word] = score
        return score


def features(word: str) -> tuple[str, ...]:
    """The word itself, and its first letters for words that may be inflected."""
    return (word, word[:STEM] + "*") if len(word) > STEM else (word,)


def text_words(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


@dataclass
class OrdinalModel:
    """Feature weights shared by the ordered ``thresholds``."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def severity(self, texts: list, scores: WordScores) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade, and probability of a grade above 0."""
        sums = np.array([sum(map(scores.__getitem__, text_words(t))) for t in texts], dtype=np.float64)
        above = 1 / (1 + np.exp(-np.clip(sums[:, None] - self.thresholds, -30, 30)))
        return above.sum(axis=1), above[:, 0]


def marking_features(texts: list[str], toxic: np.ndarray) -> tuple[list[str], list[Counter]]:
    """Features that occur with toxicity more or less often than by chance (log-likelihood ratio), and those of every text."""
    counted = [Counter(f for w in text_words(t) for f in features(w)) for t in texts]
    inside, outside = Counter(), Counter()
    for c, bad in zip(counted, toxic):
        (inside if bad else outside).update(c.keys())
    bad, good = int((toxic > 0).sum()), int((toxic == 0).sum())
    names = sorted(f for f in inside.keys() | outside.keys() if inside[f] + outside[f] >= LEAST_TEXTS)
    a, b = (np.array([c[f] for f in names], dtype=np.float64) for c in (inside, outside))
    share = (a + b) / max(1, bad + good)
    ratio = sum(n * np.log(np.maximum(n, 1e-9) / np.maximum(e, 1e-9)) for n, e in (
        (a, bad * share), (bad - a, bad * (1 - share)), (b, good * share), (good - b, good * (1 - share))))
    marking = {f for f, r in zip(names, 2 * ratio) if r >= LEAST_RATIO}
    return [f for f in names if f in marking], [Counter({f: n for f, n in c.items() if f in marking}) for c in counted]


def fit(texts: list[str], toxic: list[int], grades: int = GRADES) -> OrdinalModel:
    """Learn from texts with a label of 0 (clean) or above (toxic).

    Labels that only say toxic or not are divided into ``grades`` by how many
    features marking toxicity a text has; labels with several grades are kept.
    Weights and thresholds minimise the cumulative logistic loss.  The thresholds
    are a first value and positive steps, which keeps them in order.
    """
    y = np.array(toxic, dtype=np.int64)
    if not (y > 0).any():
        return OrdinalModel({}, np.array([30.0]))
    words, counted = marking_features(texts, y)
    number = {w: k for k, w in enumerate(words)}
    row, column, value = np.array([(i, number[f], n) for i, c in enumerate(counted) for f, n in c.items()], dtype=np.int64).reshape(-1, 3).T
    if y.max() == 1 and grades > 1:
        marks = np.bincount(row, value, len(texts))
        y = np.where(y > 0, 1 + np.searchsorted(np.quantile(marks[y > 0], np.linspace(0, 1, grades + 1)[1:-1]), marks), 0)
    top = int(y.max())
    above = y[:, None] > np.arange(top)[None, :]
    w, first, steps = np.zeros(len(words)), 1.0, np.zeros(top - 1)
    speed, seen = np.zeros(len(words) + top), np.zeros(len(words) + top)
    for t in range(1, STEPS + 1):
        thresholds = first + np.concatenate([[0.0], np.cumsum(np.exp(steps))])
        s = np.bincount(row, w[column] * value, len(texts))
        gap = (1 / (1 + np.exp(-np.clip(s[:, None] - thresholds, -30, 30))) - above) / len(texts)
        later = np.cumsum(-gap.sum(axis=0)[::-1])[::-1]
        g = np.concatenate([np.bincount(column, gap.sum(axis=1)[row] * value, len(words)) + 1e-4 * w, [later[0]], later[1:] * np.exp(steps)])
        speed, seen = 0.9 * speed + 0.1 * g, 0.99 * seen + 0.01 * g * g
        move = 0.05 * (speed / (1 - 0.9 ** t)) / (np.sqrt(seen / (1 - 0.99 ** t)) + 1e-8)
        w, first, steps = w - move[:len(words)], first - move[len(words)], steps - move[len(words) + 1:]
    return OrdinalModel(dict(zip(words, w.tolist())), first + np.concatenate([[0.0], np.cumsum(np.exp(steps))]))


def grade_toxicity(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """Add ``severity`` (expected grade), ``probability`` of any toxicity, and ``toxic`` (1 where it is at least half)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[list], dict[str, object]]:
        fitted = shared.value
        scores = WordScores(fitted.weights)

        def compute(texts: list) -> dict[str, object]:
            severity, toxic = fitted.severity(texts, scores)
            return {"severity": severity, "probability": toxic, "toxic": (toxic >= 0.5).astype(np.int32)}

        return compute

    return add_columns(docs, text, "severity double, probability double, toxic int", make)
