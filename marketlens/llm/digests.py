"""SHA-256 of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def ordered_digests(pieces: DataFrame, key: str, order: str, piece: str, separator: bytes = b"") -> DataFrame:
    """``(key, sha256)``: the digest of each key's pieces in order, joined by ``separator``.

    A digest can only be taken from front to back, so one task reads the pieces
    of a key; it holds no more than one batch of them at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(keys: list, hashes: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array([h.hexdigest() for h in hashes], pa.string())], [key, "sha256"])

        keys, hashes, key_type = [], [], None
        for batch in batches:
            key_type = batch.column(0).type
            for at, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if keys and keys[-1] == at:
                    hashes[-1].update(separator)
                else:
                    keys.append(at)
                    hashes.append(hashlib.sha256())
                hashes[-1].update(text)
            if len(keys) > 1:
                yield finished(keys[:-1], hashes[:-1])
                keys, hashes = keys[-1:], hashes[-1:]
        if keys:
            yield finished(keys, hashes)

    rows = pieces.select(key, order, pieces[piece].cast("binary").alias(piece))
    dealt = rows.repartition(key).sortWithinPartitions(key, order).select(key, piece)
    return dealt.mapInArrow(digest, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string")
