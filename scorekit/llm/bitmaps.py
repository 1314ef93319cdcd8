"""Sets of hashes as bitmaps of fixed size, small enough to broadcast whatever the number of hashes.

A bitmap may hold hashes that were never put in, more so the more it holds, but
never misses one.  So it only thins out rows on which an exact step follows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Leading bits of a hash that name its bit: 32 MB.
BITS = 28


#: Words of 64 bits that reach the driver as one value.
RUN = 4096


def bitmap(rows: DataFrame, name: str) -> np.ndarray:
    """The bits of all values of the hash column ``name``."""
    word = F.shiftrightunsigned(name, 64 - BITS + 6)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({name}, {64 - BITS}) & 63 as int))")
    words = rows.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))

    def dense(key: tuple, found: pa.Table) -> pa.Table:
        run = np.zeros(RUN, dtype=np.int64)
        run[found["word"].to_numpy() % RUN] = found["bits"].to_numpy()
        return pa.table({"run": pa.array([key[0].as_py()], pa.int32()), "bits": [run.tobytes()]})

    out = np.zeros((1 << BITS - 6) // RUN * RUN, dtype=np.int64)
    for run, bits in words.groupBy(F.floor(F.col("word") / RUN).cast("int").alias("run")).applyInArrow(dense, "run int, bits binary").collect():
        out[run * RUN:(run + 1) * RUN] = np.frombuffer(bits, np.int64)
    return out.view(np.uint64)


def contains(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash (unsigned 64-bit) is set."""
    word = bits[hashes >> np.uint64(64 - BITS + 6)]
    return (word >> (hashes >> np.uint64(64 - BITS) & np.uint64(63)) & np.uint64(1)).astype(bool)
