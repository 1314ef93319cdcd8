"""Streaming per-user event sequences: one ordered token sequence per user.

The stream drops repeated event_ids (its de-duplication state holds every id
seen, so duplicates arriving days apart still disappear) and hands each
micro-batch to :func:`merge_sequences`, which upserts per-user summaries --
event count, first and last event time and the last ``TAIL`` tokens -- into a
bucketed state table.  Combining summaries is associative and commutative, so
the final table does not depend on arrival order or batch boundaries; late
events simply land at their event-time position in the tail.

Exactly-once: every state row remembers the last micro-batch merged into it.
If a batch is re-run after a failure, users it already reached are left as
they are, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators.ranking import ordinal_positions
from scorekit.operators.state import STATE_BUCKETS, bucket_of, read_buckets, read_state, replace_buckets

#: Tokens kept at the end of each user's sequence.
TAIL = 100

_TAIL_TYPE = "array<struct<ts:bigint,event_id:bigint,token:string>>"


def event_tokens(events: DataFrame) -> DataFrame:
    """(uid, event_id, event_ts, token): event_type stripped and lower-cased; empty tokens dropped."""
    token = F.lower(F.regexp_replace(F.col("event_type"), r"^\s+|\s+$", ""))
    return events.select("uid", "event_id", "event_ts", token.alias("token")).filter(
        F.col("token").isNotNull() & (F.length("token") > 0))


def keep_last(arr: Column, n: int) -> Column:
    sorted_arr = F.array_sort(arr)
    return F.when(F.size(sorted_arr) > n, F.slice(sorted_arr, F.size(sorted_arr) - n + 1, n)).otherwise(sorted_arr)


def user_summaries(tokens: DataFrame, tail: int = TAIL) -> DataFrame:
    """(uid, n_events, first_ts, last_ts, tail) of a batch of unique events.

    The tail is found with the skew-safe ordinal kernel (a user holding a
    tenth of the events is ranked by many tasks), so only ``tail`` rows per
    user are ever gathered into one array.
    """
    t = tokens.withColumn("_ts", F.unix_micros("event_ts"))
    pos = ordinal_positions(t, ["uid"], "_ts", "event_id")
    last = pos.filter(F.col("position") >= F.col("group_rows") - tail)
    tails = last.groupBy("uid").agg(
        F.collect_list(F.struct(F.col("_ts").alias("ts"), "event_id", "token")).alias("tail"))
    stats = t.groupBy("uid").agg(F.count(F.lit(1)).alias("n_events"), F.min("event_ts").alias("first_ts"),
                                 F.max("event_ts").alias("last_ts"))
    return stats.join(tails, "uid").withColumn("tail", keep_last(F.col("tail"), tail).cast(_TAIL_TYPE))


def merge_sequences(spark: SparkSession, state_path: str, batch: DataFrame, batch_id: int,
                    tail: int = TAIL, buckets: int = STATE_BUCKETS) -> None:
    """Upsert the summaries of one micro-batch of unique events into the user state table."""
    part = user_summaries(event_tokens(batch), tail).withColumn("_bucket", bucket_of(F.col("uid"), buckets))
    cols = ["uid", "n_events", "first_ts", "last_ts", "tail", "last_batch", "_bucket"]
    touched = [r[0] for r in part.select("_bucket").distinct().collect()]
    if not touched:
        return
    cur = read_buckets(spark, state_path, touched)
    if cur is None:
        cur = spark.createDataFrame([], f"uid string, n_events bigint, first_ts timestamp, last_ts timestamp, "
                                        f"tail {_TAIL_TYPE}, last_batch bigint, _bucket int")
    cur = cur.select(*cols)
    s = cur.alias("s")
    p = part.alias("p")
    j = s.join(p, F.col("s.uid") == F.col("p.uid"), "full_outer")
    has_s, has_p = F.col("s.uid").isNotNull(), F.col("p.uid").isNotNull()
    skip = has_s & (F.col("s.last_batch") >= F.lit(batch_id))
    use_p = has_p & ~skip

    def pick(a: Column, b: Column, both: Column) -> Column:
        return F.when(use_p & has_s, both).when(use_p, b).otherwise(a)

    merged = j.select(
        F.coalesce("s.uid", "p.uid").alias("uid"),
        pick(F.col("s.n_events"), F.col("p.n_events"), F.col("s.n_events") + F.col("p.n_events")).alias("n_events"),
        pick(F.col("s.first_ts"), F.col("p.first_ts"), F.least("s.first_ts", "p.first_ts")).alias("first_ts"),
        pick(F.col("s.last_ts"), F.col("p.last_ts"), F.greatest("s.last_ts", "p.last_ts")).alias("last_ts"),
        pick(F.col("s.tail"), F.col("p.tail"), keep_last(F.concat("s.tail", "p.tail"), tail)).alias("tail"),
        F.when(use_p, F.lit(batch_id).cast("long")).otherwise(F.col("s.last_batch")).alias("last_batch"),
        F.coalesce("s._bucket", "p._bucket").alias("_bucket"))
    replace_buckets(spark, state_path, merged)


def sequences_table(spark: SparkSession, state_path: str) -> DataFrame:
    """(uid, n_events, first_ts, last_ts, sequence) from the state table."""
    st = read_state(spark, state_path)
    return st.select("uid", "n_events", "first_ts", "last_ts",
                     F.array_join(F.transform("tail", lambda x: x["token"]), ";").alias("sequence"))


def run_event_sequences(source: DataFrame, state_path: str, checkpoint: str) -> None:
    """Run the stream over everything available, upserting into ``state_path``, then stop.

    Re-running with the same checkpoint resumes after the last committed batch.
    """
    unique = source.select("event_id", "uid", "event_ts", "event_type").dropDuplicates(["event_id"])
    query = (unique.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, bid: merge_sequences(df.sparkSession, state_path, df, bid))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
