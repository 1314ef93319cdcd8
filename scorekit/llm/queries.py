"""The operators applied to whole tables of a folder, with their production parameters.

Each function takes (spark, folder) and returns one row per document with counts,
flags and digests of the operator's output, which are small enough to compare
between runs.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.llm import bpe, decontamination, divergence, language_id, packing, phrases, quality_ranking, quality_rules, repeats, samples, secrets, sharding, toxicity
from scorekit.sources.tables import read_table

SHARDS = 24
TOKENIZER = "word_bpe_49k.json"
RANKS = "byte_bpe_50k.tiktoken"


def _remainder(divisor: int) -> Column:
    """The remainder that assigns a document to a fold."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def _text(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"], F.lit(""))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of known and of random-looking secrets in every document."""
    found = secrets.find_secrets(read_table(spark, folder, "documents", ["doc_id", "text"]))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, place in the shard, and shard after growth by one, of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    sized = docs.select("doc_id", (F.octet_length(_text(docs)) + 8).cast("long").alias("size"), F.crc32(_text(docs)).alias("text_crc32"))
    return sharding.assign_shards(sized, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of every document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    sample = samples.labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", toxicity.SAMPLE)
    model = toxicity.fit([t for t, _ in sample], [y for _, y in sample])
    return toxicity.grade_toxicity(docs, model).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = samples.known_labels(read_table(spark, folder, "labels").filter(_remainder(3) != 1), "quality")
    model = quality_ranking.fit(quality_ranking.measure(docs).join(labels, "doc_id"))
    return quality_ranking.rank_quality(docs, model).select(
        "doc_id", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances to the language's histograms and the verdict for every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    return quality_rules.quality_signals(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _token_digests(encoder: bpe.FragmentEncoder, ids: list[int]) -> dict:
    number = encoder.numbers
    return {"n_tokens": len(ids), "ids_sha256": sha256(" ".join([number[i] for i in ids]).encode()).hexdigest(),
            "decoded_sha256": sha256(encoder.decode(ids).encode()).hexdigest()}


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return bpe.encode_texts(docs, tokenizer_path(), schema="n_tokens long, ids_sha256 string, decoded_sha256 string",
                            output=_token_digests).drop("text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a passage of the benchmark, and the items concerned."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select("doc_id", "n_words", decontamination.words_hit(F.col("matches")).alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    model = language_id.train(docs.filter(_remainder(5) != 0))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "entropy", "rejected")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that lie in passages which occurred before, and a digest of what remains."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return packing.pack_examples(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset", "loss_tokens")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of every language, and the terms that each source overuses."""
    return divergence.audit_sources(read_table(spark, folder, "documents", ["text", "lang", "source"]))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The word phrases of every language that hold together best."""
    return phrases.find_collocations(read_table(spark, folder, "documents", ["text", "lang"]))
