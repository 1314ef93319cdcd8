"""Score document quality by a Bradley-Terry model learned from preference pairs.

A pair says that one document is better than another.  The chance of that is the
logistic function of the difference of their scores, and a score is the sum of
one weight per measure of the text, looked up in that measure's range.  The
weights minimise the logistic loss on the differences between paired documents.
Every labelled document is in a pair: those of the rarer kind take turns as partners
of the others.

A pair tells only which is better, not where good begins.  So the threshold is a
quantile of the scores: the share of worse documents among those it learned from.
Scores are reported as a logistic value that is 0.5 at the threshold.

Null and empty texts are scored like any other.  Without both kinds of
documents to pair, every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.llm.batches import add_columns
from scorekit.operators.ranking import exact_quantiles, number_rows
from scorekit.session import run_folder

MEASURES = ("words", "distinct", "neighbours", "commonest", "line_repeats", "word_length", "upper", "digits", "marks", "symbols", "other", "short_lines")
RANGES = 12
#: Weights of all ranges of all measures.
SIZE = len(MEASURES) * RANGES
#: Newton steps of the fit at most, the largest change of a weight in one, the change that ends it, and the penalty on squared weights.
STEPS, STRIDE, SETTLED, PENALTY = 15, 3.0, 1e-3, 1e-3


def _classes() -> np.ndarray:
    """Per character: 0 other letter, 1 lower, 2 upper, 3 digit, 4 blank, 5 mark, 6 symbol."""
    table = np.zeros(256, dtype=np.uint8)
    for c in range(128):
        ch = chr(c)
        table[c] = 1 if ch.islower() else 2 if ch.isupper() else 3 if ch.isdigit() else 4 if ch.isspace() else 5 if ch in ".,;:!?'\"()-" else 6
    return table


def measures(texts: list, table: np.ndarray) -> np.ndarray:
    """One row per text, one column per entry of MEASURES."""
    out = np.zeros((len(texts), len(MEASURES)), dtype=np.float64)
    for i, t in enumerate(texts):
        if not t:
            continue
        w = t.split()
        n = max(1, len(w))
        share = np.bincount(table[np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8)], minlength=7)
        solid = max(1, share.sum() - share[4])
        lines = [x for x in t.split("\n") if x.strip()]
        kinds = Counter(w)
        same = sum(map(str.__eq__, w, w[1:]))
        common = max(kinds.values(), default=0)
        out[i] = (np.log1p(len(w)), np.log1p(len(kinds)) / np.log1p(n), same / n, common / n, 1 - len(set(lines)) / max(1, len(lines)),
                  solid / n, share[2] / solid, share[3] / solid, share[5] / solid, share[6] / solid, share[0] / solid, len(lines) / n)
    return out


@dataclass
class PairwiseRanking:
    """Range edges and weights per measure; ``threshold`` and ``scale`` place a score between 0 and 1."""

    edges: list[np.ndarray]
    weights: np.ndarray
    threshold: float
    scale: float

    def places(self, x: np.ndarray) -> np.ndarray:
        """The range of every measure, numbered across measures."""
        return np.stack([k * RANGES + np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)], axis=1)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.weights[self.places(x)].sum(axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((self.raw(x) - self.threshold) / self.scale, -30, 30)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures of its texts in place of them (column ``measures``)."""
    def make() -> Callable[[list], dict[str, object]]:
        table = _classes()
        return lambda texts: {text: list(measures(texts, table))}

    return add_columns(docs, text, f"`{text}` array<double>", make).withColumnRenamed(text, "measures")


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of arrays, one value per measure, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, len(MEASURES))


def preference_pairs(placed: DataFrame) -> DataFrame:
    """Pairs of a document labelled 1 and one labelled 0 by their places (columns better and worse), as many as the commoner kind has documents."""
    numbered = number_rows(placed, ["label"], ["draw"], "position", "of")
    one, other = (numbered.filter(F.col("label") == k).select(F.col("places").alias(name), "position", "of") for k, name in ((1, "better"), (0, "worse")))
    fewest = min(r["count"] for r in placed.groupBy("label").count().collect())
    slot = (F.col("position") % fewest).alias("slot")
    return one.select("better", slot).join(other.select("worse", slot), "slot").select("better", "worse")


def _slopes(pairs: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the logistic loss, summed over all pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SIZE + 1, SIZE))
        for b in batches:
            difference = np.zeros((b.num_rows, SIZE), np.float32)
            row = np.arange(b.num_rows)[:, None]
            difference[row, _matrix(b.column("better"), int)] = 1
            difference[row, _matrix(b.column("worse"), int)] -= 1
            doubt = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
            total[0] -= doubt @ difference
            total[1:] += difference.T @ (difference * (doubt * (1 - doubt))[:, None].astype(np.float32))
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    total = np.zeros((SIZE + 1) * SIZE)
    for r in pairs.mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        total[r["at"]] = r["value"]
    return total[:SIZE], total[SIZE:].reshape(SIZE, SIZE)


def fit(labelled: DataFrame | list[tuple[str, int]]) -> PairwiseRanking:
    """Learn from all documents labelled 1 or 0: a table with ``measures`` and ``label``, or a list of texts and labels."""
    if isinstance(labelled, list):
        labelled = measure(SparkSession.active().createDataFrame(labelled, "text string, label int"))
    spark, folder = labelled.sparkSession, run_folder(labelled.sparkSession, "quality")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    known = stored(labelled.filter("label in (0, 1)").select("measures", F.col("label").cast("int").alias("label")), "measures")
    # edges at quantiles of both kinds alike, so that a rare kind gets ranges of its own
    q = np.linspace(0, 1, RANGES // 2 + 2)[1:-1].tolist()
    kinds = {r["label"]: r for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *[
        F.percentile_approx(F.col("measures")[k], q).alias(f"m{k}") for k in range(len(MEASURES))]).collect()}
    model = PairwiseRanking([np.zeros(0)] * len(MEASURES), np.zeros(SIZE), 0.0, 1.0)
    if len(kinds) < 2:
        return model
    model.edges = [np.unique([kinds[1][f"m{k}"], kinds[0][f"m{k}"]])[:RANGES - 1] for k in range(len(MEASURES))]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = model.places(_matrix(b.column("measures"), float))
            yield pa.RecordBatch.from_pydict({"label": b.column("label"), "draw": b.column("draw"), "places": pa.array(list(at), pa.list_(pa.int32()))})

    placed = stored(known.withColumn("draw", F.xxhash64("measures")).mapInArrow(places, "label int, draw long, places array<int>"), "places")
    pairs = stored(preference_pairs(placed), "pairs")
    count = max(kinds[0]["n"], kinds[1]["n"])
    for _ in range(STEPS):
        gradient, curvature = _slopes(pairs, model.weights)
        step = np.linalg.solve(curvature / count + PENALTY * np.eye(SIZE), gradient / count + PENALTY * model.weights)
        model.weights = model.weights - step * min(1.0, STRIDE / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < SETTLED:
            break

    weight = F.array(*[F.lit(float(w)) for w in model.weights])
    scores = stored(placed.select("label", F.aggregate("places", F.lit(0.0), lambda total, at: total + F.get(weight, at)).alias("score")), "scores")
    model.threshold = exact_quantiles(scores, [], "score", [kinds[0]["n"] / (kinds[0]["n"] + kinds[1]["n"])]).first()["quantile"]
    middle = {r["label"]: r["score"] for r in scores.groupBy("label").agg(F.percentile_approx("score", 0.5).alias("score")).collect()}
    # the quantile lies on a document; move it to the middle of the gap above or below that document
    gap = scores.agg(F.max(F.when(F.col("score") < model.threshold, F.col("score"))).alias("below"),
                     F.min(F.when(F.col("score") > model.threshold, F.col("score"))).alias("above")).first()
    if gap["below"] is not None and gap["above"] is not None:
        model.threshold = (gap["below"] + gap["above"]) / 2
    model.scale = max((middle[1] - middle[0]) / 8, 1e-3)
    return model


def rank_quality(docs: DataFrame, model: PairwiseRanking, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[list], dict[str, object]]:
        fitted, table = shared.value, _classes()

        def compute(texts: list) -> dict[str, object]:
            score = fitted.score(measures(texts, table))
            return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

        return compute

    return add_columns(docs, text, "score double, predicted int", make)
