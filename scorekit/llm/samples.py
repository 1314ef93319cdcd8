"""Labels of documents, and bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_labels(labels: DataFrame, label: str, key: str = "doc_id") -> DataFrame:
    """One row per key with a label (columns ``key`` and ``label``); keys with differing labels are left out."""
    return labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(
        F.min(label).alias("label"), F.max(label).alias("_high")).filter("label = _high").drop("_high")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id", text: str = "text") -> list[tuple[str, int]]:
    """At most ``most`` pairs of text and label, drawn by a hash of the key.

    Null labels are left out, and so are keys with differing labels.  The share
    kept follows from the number of labels, so the join moves the sample only.
    """
    known = known_labels(labels, label, key).select(F.col(key).alias("_key"), F.col("label").alias("_label"))
    share = min(1.0, 0.95 * most / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(drawn), "_key").limit(most)
    return [(r["_text"] or "", int(r["_label"])) for r in rows.select("_text", "_label").toLocalIterator()]
