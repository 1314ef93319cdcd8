"""Pack examples into training sequences by vector bin packing.

An example is a prompt, whose tokens bear no loss, followed by a text, whose tokens
do, and an end token.  A sequence has three limits at once: tokens, segments
(examples or pieces of one) and loss-bearing tokens.  Sequences are filled one
after another.  Each takes, of the examples that fit all three limits, the one
whose needs have the largest dot product with the room that is left, every limit
weighted by how scarce it is among the examples at hand.

With ``cut``, an example longer than a sequence fills as many as it can alone, and
the last gap of a sequence is filled with the beginning of another example.  What
can't fill a sequence at the end is dealt to sequences whose lengths are powers of
two, which need no padding.  Without ``cut``, only examples beyond a limit are
divided, and gaps remain.

Every task packs the examples of its own partition, a bounded pool at a time, so
nothing is shuffled and a repeated task gives the same sequences.

Null and empty texts are an end token alone.  A very long text is encoded piece by
piece.  Repeated rows are packed each on its own.  Other columns are left out, and
an empty table gives an empty one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm.batches import pieces

#: Characters encoded at once.
CHUNK = 1_000_000
#: Examples that wait for a place at once.
POOL = 2048
#: Id after every example.
END = 0
SPECIAL = {"<|endoftext|>": 50256}
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"


@dataclass(frozen=True)
class Limits:
    """What a sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss: int = 1024


class ByteEncoder:
    """Encodes with a byte-level vocabulary given as a file of ranks."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

        def encoding(blanks: str) -> tiktoken.Encoding:
            return tiktoken.Encoding("ranks", pat_str=f"{WORDS}|{blanks}", mergeable_ranks=ranks, special_tokens=SPECIAL)

        # looking ahead is slow, and only matters where blanks follow each other
        self.single, self.several = encoding(r"\s+"), encoding(r"\s+(?!\S)|\s+")

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` as unsigned 32-bit numbers."""
        found, begin = [], 0
        while begin < len(text):
            # no token reaches over a blank that follows another character
            cut = re.compile(r"\S(?= )").search(text, begin + CHUNK) if len(text) - begin > CHUNK else None
            part = text[begin:cut.end() if cut else len(text)]
            begin += len(part)
            model = self.several if re.search(r"\s\s", part) else self.single
            found.append(model.encode_to_numpy(part, allowed_special="all"))
        return np.concatenate(found) if found else np.zeros(0, np.uint32)


@lru_cache(maxsize=1)
def encoder(path: str) -> ByteEncoder:
    """The encoder of a file, loaded once per process."""
    return ByteEncoder(path)


def divide(length: int, silent: int, limits: Limits) -> Iterator[tuple[int, int]]:
    """Start and length of the pieces of an example, each within the limits; ``silent`` tokens at its beginning bear no loss."""
    start = 0
    while start < length:
        size = min(length - start, limits.tokens, max(0, silent - start) + limits.loss)
        yield start, size
        start += size


class Pool:
    """Pieces that wait for a place: row, start, length and how many of their first tokens bear no loss.

    ``prompts`` has the tokens without loss of every row.
    """

    def __init__(self, limits: Limits, cut: bool) -> None:
        self.limits, self.cut = limits, cut
        self.prompts: dict[int, int] = {}
        self.size = np.array([limits.tokens, limits.segments, limits.loss], dtype=float)
        self.row, self.start, self.length, self.silent = np.zeros((4, 0), np.int64)

    def add(self, waiting: list[tuple[int, int, int, int]]) -> None:
        """Take in more pieces."""
        new = np.array(waiting, np.int64).reshape(-1, 4).T
        self.row, self.start, self.length, self.silent = np.hstack([[self.row, self.start, self.length, self.silent], new])

    def _take(self, i: int, length: int) -> tuple[int, int, int]:
        """Cut the first ``length`` tokens off piece ``i``."""
        piece = int(self.row[i]), int(self.start[i]), length
        self.start[i] += length
        self.length[i] -= length
        self.silent[i] = max(0, self.silent[i] - length)
        return piece

    def _needs(self) -> np.ndarray:
        return np.stack([self.length, np.ones_like(self.length), np.maximum(0, self.length - self.silent)]).astype(float)

    def sequences(self, least: int) -> Iterator[list[tuple[int, int, int]]]:
        """Fill sequences until at most ``least`` pieces wait; each is a list of (row, start, length)."""
        while True:
            waits = self.length > 0
            self.row, self.start, self.length, self.silent = (x[waits] for x in (self.row, self.start, self.length, self.silent))
            if len(self.row) <= least:
                return
            needs, room, chosen = self._needs(), self.size.copy(), []
            weight = needs.mean(axis=1) / self.size ** 3
            while room[0] and room[1]:
                fits = (self.length > 0) & (needs <= room[:, None]).all(axis=0)
                if not fits.any():
                    break
                best = int(np.argmax(np.where(fits, (weight * room) @ needs, -1.0)))
                room -= needs[:, best]
                chosen.append((best, self._take(best, int(self.length[best]))))
            if self.cut and room[0] and room[1] and self.length.any():
                longest = int(np.argmax(self.length))
                length = int(min(room[0], self.silent[longest] + room[2], self.length[longest]))
                if length:
                    chosen.append((longest, self._take(longest, length)))
            yield self._closed(chosen)

    def _closed(self, chosen: list[tuple[int, tuple[int, int, int]]]) -> list[tuple[int, int, int]]:
        """The pieces of a sequence; if it isn't full and may be cut, only as many tokens as the next lower power of two."""
        total = sum(length for _, (_, _, length) in chosen)
        if not self.cut or total == self.limits.tokens:
            return [piece for _, piece in chosen]
        room, kept, rest = 1 << total.bit_length() - 1, [], []
        for _, (row, start, length) in chosen:
            now = min(length, room)
            room -= now
            if now:
                kept.append((row, start, now))
            if now < length:
                rest.append((row, start + now, length - now))
        self.add([(row, start, length, max(0, self.prompts[row] - start)) for row, start, length in rest])
        return kept


def pack_examples(examples: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", prompt: str | None = None,
                  limits: Limits = Limits(), cut: bool = True) -> DataFrame:
    """One row per piece of an example.

    ``key``; ``start``, ``length`` and ``ids`` (little-endian, 32 bits each) of the
    piece; ``example_tokens``; ``loss_tokens`` of the piece; ``sequence_id`` and the
    piece's ``offset`` in that sequence.  ``tokenizer`` is a file of ranks.
    """
    kind = dict(examples.dtypes)[key]
    rows = examples.select(F.col(key).alias("key"), F.col(text).alias("text"), (F.col(prompt) if prompt else F.lit("")).alias("prompt"))
    names = ["key", "start", "length", "ids", "example_tokens", "loss_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        pool = Pool(limits, cut)
        held: dict[int, tuple[object, np.ndarray, int, int]] = {}
        number = row = 0
        first = TaskContext.get().partitionId() << 40
        key_type = None

        def rows_of(sequences: Iterator[list[tuple[int, int, int]]]) -> Iterator[tuple]:
            nonlocal number
            for sequence in sequences:
                offset = 0
                for r, start, length in sequence:
                    name, ids, begin, total = held[r]
                    yield (name, start, length, ids[start - begin:start - begin + length].tobytes(), total,
                           length - min(length, max(0, pool.prompts[r] - start)), first + number, offset)
                    offset += length
                number += 1

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [key_type, *types])], names=names)

        for whole in batches:
            key_type = whole.schema.field("key").type
            for batch in pieces(whole, 1):
                found, waiting = [], []
                for name, body, before in zip(*(c.to_pylist() for c in batch.columns)):
                    silent = encode(before or "")
                    ids = np.concatenate([silent, encode(body or ""), np.array([END], np.uint32)])
                    held[row], pool.prompts[row] = (name, ids, 0, len(ids)), len(silent)
                    divided = list(divide(len(ids), len(silent), limits))
                    found += rows_of(iter([[(row, start, length)] for start, length in divided if length == limits.tokens]))
                    own = [(row, start, length, max(0, len(silent) - start)) for start, length in divided if length < limits.tokens]
                    waiting += own
                    begin = own[0][1] if own else len(ids)
                    held[row] = (name, ids[begin:].copy(), begin, len(ids))
                    row += 1
                pool.add(waiting)
                if len(pool.row) >= POOL:
                    found += rows_of(pool.sequences(POOL // 4))
                    waits = set(pool.row.tolist())
                    held, pool.prompts = {r: held[r] for r in waits}, {r: pool.prompts[r] for r in waits}
                yield batch_of(found)
        if key_type is not None:
            yield batch_of(list(rows_of(pool.sequences(0))))

    return rows.mapInArrow(run, f"key {kind}, start long, length long, ids binary, example_tokens long, loss_tokens long, sequence_id long, offset long").withColumnRenamed("key", key)
