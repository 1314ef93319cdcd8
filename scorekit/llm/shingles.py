"""Hash the word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

#: Words of a shingle.
SIZE = 5
_RNG = np.random.default_rng(20240229)
#: A random number for every byte; capital ASCII letters share that of their lower-case letter.
_BYTES = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_PLACES = _RNG.integers(0, 2**63, SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the number of words of each text."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)
    ends = np.cumsum([len(r) + 1 for r in raw])
    solid = ~_BLANK[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[False], solid, [False]]).view(np.int8)))
    first, last = edge[::2], edge[1::2]
    counts = np.diff(np.concatenate([[0], np.searchsorted(first, ends)])) if len(raw) else np.zeros(0, np.int64)
    if not len(first):
        return np.zeros(0, dtype=np.uint64), counts
    size = last - first
    begin = np.cumsum(size) - size
    powers = np.multiply.accumulate(np.full(int(size.max()), _STEP))
    within = np.arange(int(size.sum())) - np.repeat(begin, size)
    return mix(np.add.reduceat(_BYTES[data[solid]] * powers[within], begin)), counts


def shingle_sets(texts: list) -> list[np.ndarray]:
    """The distinct shingles of every text as ascending hashes.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    count = max(0, len(words) - SIZE + 1)
    rolled = mix(sum((words[k:k + count] * _PLACES[k] for k in range(SIZE)), np.zeros(count, dtype=np.uint64)))
    out = []
    for end, n in zip(ends.tolist(), counts.tolist()):
        if n >= SIZE:
            out.append(np.unique(rolled[end - n:end - SIZE + 1]))
        elif n:
            own = words[end - n:end]
            out.append(mix((own * _PLACES[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n)))
        else:
            out.append(words[:0])
    return out
