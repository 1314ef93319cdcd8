"""Behaviour sequences: vocabulary, truncation and id encoding of ';'-joined event tokens.

The vocabulary is one distributed count over exploded tokens (partial
aggregation collapses frequent tokens before the shuffle) followed by a top-k;
only the capped vocabulary reaches the Spark driver, and encoding is then a
projection with a literal token-to-id map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.plans.splits import track_sequences

#: Largest vocabulary kept (the unknown id comes on top).
MAX_VOCABULARY = 5000
#: Tokens kept at the end of each sequence.
MAX_LENGTH = 50
#: Name of the unknown token.
UNKNOWN = "unk"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def tokens(c: Column) -> Column:
    """';'-separated parts with white space stripped, empty parts dropped."""
    parts = F.transform(F.split(c, ";"), strip_ws)
    return F.filter(parts, lambda t: F.length(t) > 0)


def vocabulary(seqs: DataFrame, column: str = "sequence", max_size: int = MAX_VOCABULARY) -> DataFrame:
    """(token, id, count): ids 1.. by count descending then token, plus the unknown row."""
    counts = seqs.select(F.explode(tokens(F.col(column))).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("token")).limit(max_size)
    # At most max_size rows: numbered in one small task.
    ranked = top.withColumn("id", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("token"))))
    ranked = ranked.select("token", F.col("id").cast("int"), F.col("count").cast("long"))
    size = ranked.agg(F.count(F.lit(1)).alias("k"))
    unk = size.select(F.lit(UNKNOWN).alias("token"), (F.col("k") + 1).cast("int").alias("id"),
                      F.lit(None).cast("long").alias("count"))
    return ranked.unionByName(unk)


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Token vocabulary of the user sequences, capped at 5000 tokens plus 'unk'."""
    return vocabulary(track_sequences(spark, folder))


def last_n(arr: Column, n: int) -> Column:
    """The last n elements (all of them when shorter)."""
    return F.when(F.size(arr) > n, F.slice(arr, F.size(arr) - n + 1, n)).otherwise(arr)


def truncate_sequences(spark: SparkSession, folder: str, n: int = MAX_LENGTH) -> DataFrame:
    """The last 50 raw ';' parts of each sequence, space-joined and stripped."""
    df = track_sequences(spark, folder)
    kept = last_n(F.split(F.col("sequence"), ";"), n)
    return df.select("uid", "snapshot_date", strip_ws(F.array_join(kept, " ")).alias("feature"), "label")


def encode_with(vocab: dict[str, int], unknown_id: int, c: Column, n: int = MAX_LENGTH) -> Column:
    """Token ids (unknown id for the rest), the last n kept, left-padded with 0 to length n."""
    if vocab:
        keys = list(vocab)
        lookup = F.map_from_arrays(F.lit(keys), F.lit([vocab[k] for k in keys]))
        ids = F.transform(tokens(c), lambda t: F.coalesce(F.element_at(lookup, t), F.lit(unknown_id)))
    else:
        ids = F.transform(tokens(c), lambda t: F.lit(unknown_id))
    tail = last_n(ids, n)
    return F.concat(F.array_repeat(F.lit(0), F.lit(n) - F.size(tail)), tail).cast("array<int>")


def encode_sequences(spark: SparkSession, folder: str, n: int = MAX_LENGTH) -> DataFrame:
    """Each user's tokens as vocabulary ids, the last 50 kept and left-padded with zeros."""
    df = track_sequences(spark, folder)
    rows = vocabulary(df).collect()
    vocab = {r["token"]: int(r["id"]) for r in rows if r["count"] is not None}
    unknown_id = len(vocab) + 1
    return df.select("uid", "snapshot_date", encode_with(vocab, unknown_id, F.col("sequence"), n).alias("ids"))
