"""Packing against the tokenizer's own ids, and the limits of every sequence.  All texts are made up for these tests."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorekit.llm.packing import Limits, pack_examples

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
ODD = [None, "", " ", "\n\n  x\t\n y  ", "a<|endoftext|> b", "it's I'LL 12½ naïve 你好 \x1c!\x1d   🙂", "  " * 50, "word " * 1500, "z" * 5000, "word " * 1500]


@pytest.fixture(scope="module")
def ids():
    model = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return lambda text: [*model.encode(text or "", add_special_tokens=False).ids, 0]


def sequences_of(rows):
    found = defaultdict(list)
    for r in rows:
        found[r["sequence_id"]].append(r)
    for pieces in found.values():
        pieces.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in pieces] == [sum(q["length"] for q in pieces[:k]) for k in range(len(pieces))]
    return found


def check_whole(rows, expected):
    of = defaultdict(list)
    for r in rows:
        of[r["doc_id"]].append(r)
    assert of.keys() == expected.keys()
    for key, own in of.items():
        own.sort(key=lambda r: r["start"])
        assert all(r["length"] > 0 and r["example_tokens"] == len(expected[key]) for r in own)
        assert [i for r in own for i in np.frombuffer(r["ids"], "<u4")] == expected[key]
        assert [r["start"] for r in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]


def test_every_id_lies_in_one_piece_and_nothing_is_padded(spark, ids):
    texts = [*ODD, *("some words of a text number %d " % i * (i % 40) for i in range(3000))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    found = pack_examples(spark.createDataFrame(rows, "doc_id long, text string, ids string, key int").repartition(2), RANKS).collect()
    check_whole(found, {i: ids(t) for i, t in enumerate(texts)})
    for pieces in sequences_of(found).values():
        total = sum(r["length"] for r in pieces)
        assert total <= 1024 and total & total - 1 == 0 and len(pieces) <= 256


def test_instructions_keep_three_limits_and_are_not_cut(spark, ids):
    limits = Limits(tokens=64, segments=3, loss=40)
    rows = [(i, "ask " * (i % 23), "answer " * (i * 7 % 31)) for i in range(400)]
    examples = spark.createDataFrame(rows, "doc_id long, question string, text string").repartition(1)
    found = pack_examples(examples, RANKS, prompt="question", limits=limits, cut=False).collect()
    check_whole(found, {i: ids(q)[:-1] + ids(a) for i, q, a in rows})
    assert len(found) == len(rows)
    packed = sequences_of(found).values()
    for pieces in packed:
        assert sum(r["length"] for r in pieces) <= 64 and len(pieces) <= 3 and sum(r["loss_tokens"] for r in pieces) <= 40
    for i, _, answer in rows:
        assert next(r["loss_tokens"] for r in found if r["doc_id"] == i) == len(ids(answer))
    least = max(sum(r["length"] for r in found) / 64, len(found) / 3, sum(r["loss_tokens"] for r in found) / 40)
    assert len(packed) <= 1.15 * least


def test_a_very_long_text_and_an_empty_table(spark, ids):
    text = "a long line of words, and  more\n" * 70_000
    found = pack_examples(spark.createDataFrame([(1, text)], "doc_id long, text string"), RANKS).collect()
    check_whole(found, {1: ids(text)})
    assert pack_examples(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
