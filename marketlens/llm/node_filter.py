"""A bitmap of fixed size that tells which hashed items may be wanted.

Lets a scan pass on only the texts that a later join needs. When the bitmap
fills up, more items pass than needed; none is lost.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 26


def broadcast_nodes(nodes: DataFrame) -> Broadcast:
    """The bitmap of a table's ``node`` column (64-bit hashes)."""
    slot = F.col("node").bitwiseAND((1 << _BITS) - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    rows = nodes.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (_BITS - 6), dtype=np.int64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return nodes.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def may_contain_each(bitmap: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each of the nodes, whether the bitmap may hold it."""
    slots = nodes.view(np.uint64) & np.uint64((1 << _BITS) - 1)
    return (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
