"""SHA-256 of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_sha256(rows: DataFrame, key: str, order: list[str], joint: str) -> DataFrame:
    """``key, sha256``: lower-case hex digest of each key's ``piece`` strings, joined by ``joint`` in ``order``.

    The pieces stream through the task of their key, so that it never holds
    more than one batch of them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            keys, done = [], []
            for name, piece in zip(batch.column(key).to_pylist(), batch.column("piece").to_pylist()):
                if state is None or name != current:
                    if state is not None:
                        keys.append(current)
                        done.append(state.hexdigest())
                    current, state = name, hashlib.sha256()
                else:
                    state.update(joint.encode())
                state.update(piece.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(done, pa.string())], [key, "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])], [key, "sha256"])

    kind = rows.select(key).limit(0).toArrow().schema.field(0).type
    return (rows.repartition(key).sortWithinPartitions(key, *order).select(key, "piece")
            .mapInArrow(digest, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string"))
