"""Encode texts with a byte-pair vocabulary and decode them again.

A merge only ever makes a vocabulary token.  So a pair of neighbouring bytes that
occurs inside no token can't be merged across: it marks a certain cut.  Words are
split at these forced boundaries, the fragments are encoded independently, and
their ids are concatenated.

All fragments of the new words of a batch are merged together: every round merges
the pair of lowest rank in each fragment, so a batch takes as many rounds as its
longest merge sequence.  A worker remembers words from one batch and task to the
next, up to a bound.

The tokenizer file is one of the ``tokenizers`` library with a byte-level BPE
model that splits words by letters, digits and signs.  Texts of Latin letters are
split here by an equal pattern; others by the library's own normalizer and
splitter, which take ten times as long.  A null text is empty.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from scorekit.llm.batches import add_columns

#: Distinct words remembered by a worker process.
REMEMBERED = 100_000
#: Words merged at a time; it bounds the working memory of a batch with many new words.
TOGETHER = 10_000
NEVER = np.int32(2**31 - 1)
#: Characters on which the patterns below and the library's agree: ASCII, and composed Latin letters.
_LATIN = "a-zß-öø-ÿ"
_OTHER = re.compile("[^\t\n\r\x20-\x7EÀ-ÖØ-öø-ÿ]")
_WORDS = re.compile(f"[{_LATIN}]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^\\s0-9{_LATIN}]+")


def byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class FragmentEncoder:
    """Byte-pair encoding with one tokenizer, by fragments between forced boundaries."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        library, config = Tokenizer.from_str(definition), json.loads(definition)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        model, letters = config["model"], byte_letters()
        ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.byte = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in config.get("added_tokens", [])}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        names = {i: t for t, i in {**ids, **self.special}.items()}
        self.tokens = [names.get(i, "") for i in range(max(names) + 1)]
        self.numbers = [str(i) for i in range(len(self.tokens))]
        self.shared = list(range(len(self.tokens)))  # one object per id, whatever the number of words with it
        self.single = np.array([[ids[c], ids[c + end]] for c in letters], dtype=np.int64)

        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.made = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)

        self.joined = np.zeros((256, 256), dtype=bool)
        for token in ids:
            inside = [self.byte[c] for c in token.removesuffix(end)]
            self.joined[inside[:-1], inside[1:]] = True
        self.words: dict[str, tuple[int, ...]] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens; NEVER where there is none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NEVER).astype(np.int32)

    def merge(self, token: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge neighbouring tokens within each fragment (``part``, ascending) as far as possible."""
        done = []
        rank = np.full(len(token), NEVER, dtype=np.int32)
        inner = np.flatnonzero(part[1:] == part[:-1])
        rank[inner] = self.ranks(token[inner], token[inner + 1])
        while len(token):
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            size = np.diff(np.append(first, len(token)))
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            if not (open_ := best < NEVER).all():
                done.append((token[~open_], part[~open_]))
                token, part, rank, best = token[open_], part[open_], rank[open_], best[open_]
                if not len(token):
                    break
            chosen = rank == best
            if (chosen[1:] & chosen[:-1]).any():  # aaa: from the left, every second pair
                at = np.arange(len(chosen))
                since = at - np.maximum.accumulate(np.where(chosen, -1, at))
                chosen &= since % 2 == 1
            at = np.flatnonzero(chosen)
            token[at] = self.made[rank[at]]
            keep = np.ones(len(token), dtype=bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            token, part, rank = token[keep], part[keep], rank[keep]
            for i in (at, at[at > 0] - 1):
                more = i < len(token) - 1
                more[more] = part[i[more]] == part[i[more] + 1]
                rank[i] = NEVER
                rank[i[more]] = self.ranks(token[i[more]], token[i[more] + 1])
        tokens, parts = (np.concatenate(x) for x in zip(*done)) if done else (token, part)
        order = np.argsort(parts, kind="stable")
        return tokens[order], parts[order]

    def learn(self, new: list[str]) -> None:
        """Encode words not met before."""
        raw = [w.encode() for w in new]
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        size = np.array([len(r) for r in raw])
        word = np.repeat(np.arange(len(raw)), size)
        last = np.zeros(len(data), dtype=np.int64)
        last[np.cumsum(size) - 1] = 1
        cut = np.ones(len(data), dtype=bool)
        cut[1:] = (word[1:] != word[:-1]) | ~self.joined[data[:-1], data[1:]]
        part = np.cumsum(cut) - 1
        tokens, parts = self.merge(self.single[data, last], part)
        count = np.bincount(word[cut][parts], minlength=len(raw))
        ends, ids = np.cumsum(count).tolist(), [self.shared[i] for i in tokens.tolist()]
        begin = 0
        for w, end in zip(new, ends):
            self.words[w] = tuple(ids[begin:end])
            begin = end

    def split_words(self, text: str) -> list[str]:
        if _OTHER.search(text):
            return [bytes([self.byte[c] for c in w]).decode() for w, _ in self.split(self.normalize(text))]
        return _WORDS.findall(text.lower())

    def encode(self, texts: list) -> list[list[int]]:
        """Ids of every text; the special tokens' own strings count as those tokens."""
        rows: list[list[str]] = []
        for t in texts:
            if self.marks and "<|" in (t or ""):
                rows.append([w for p in self.marks.split(t) if p for w in ([p] if p in self.special else self.split_words(p))])
            else:
                rows.append(self.split_words(t) if t else [])
        met = set(chain.from_iterable(rows))
        if len(self.words) + len(met) > REMEMBERED:
            self.words.clear()
        new = list(met - self.words.keys() - self.special.keys())
        for i in range(0, len(new), TOGETHER):
            self.learn(new[i:i + TOGETHER])
        self.words.update({t: (i,) for t, i in self.special.items()})
        look = self.words.__getitem__
        return [list(chain.from_iterable(map(look, row))) for row in rows]

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` with a blank between them, as a tokenizer without a decoder joins them."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in ids])


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> FragmentEncoder:
    """One encoder per worker process, whose words later tasks find again."""
    return FragmentEncoder(definition)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", schema: str = "ids array<int>, decoded string",
                 output: Callable[[FragmentEncoder, list[int]], dict] | None = None) -> DataFrame:
    """Add the token ids and the decoded text of every document.

    ``tokenizer`` is the path of the tokenizer file, read on the Spark driver.
    ``output`` may replace both columns by others of ``schema``, made from the
    ids of one text while they are at hand.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    names = [c.split()[0] for c in schema.split(", ")]

    def make() -> Callable[[list], dict[str, object]]:
        encoder = shared_encoder(definition.value)
        row = output or (lambda e, ids: {"ids": ids, "decoded": e.decode(ids)})

        def compute(texts: list) -> dict[str, object]:
            rows = [row(encoder, ids) for ids in encoder.encode(texts)]
            return {k: [r[k] for r in rows] for k in names}

        return compute

    return add_columns(docs, text, schema, make)
