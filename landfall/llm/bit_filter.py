"""A filter of fixed size for hashes, so that most rows without a partner never reach a join.

Every wanted hash sets two bits of a table, picked by its own leading bits.  The
table is as large for a small set as for one beyond counting; a full one only
lets more through, and the join that follows decides.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_for(wanted: DataFrame, bits: int = 24) -> Broadcast:
    """Broadcast table of 2^``bits`` bits for the 64-bit hashes in the only column of ``wanted``."""
    first, second = (F.shiftrightunsigned(wanted.columns[0], 64 - n * bits).bitwiseAND(2**bits - 1) for n in (1, 2))
    words = (wanted.select(F.explode(F.array(first, second)).alias("slot"))
             .select(F.shiftright("slot", 6).alias("word"), F.col("slot").bitwiseAND(63).cast("int").alias("bit"))
             .select("word", F.expr("shiftleft(1L, bit)").alias("set")).groupBy("word")
             .agg(F.bit_or("set").alias("set")).toPandas())
    table = np.zeros(2 ** (bits - 6), np.int64)
    table[words["word"].to_numpy(np.int64)] = words["set"]
    return wanted.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the ``hashes`` (any shape) may be wanted: all that are, and a few others."""
    bits = len(table).bit_length() + 5
    found = np.ones(hashes.shape, bool)
    for n in (1, 2):
        slot = hashes.view(np.uint64) >> np.uint64(64 - n * bits) & np.uint64(2**bits - 1)
        found &= (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found
