"""Helpers for numpy work between Spark's shuffles.

``slices`` deals sorted 64-bit keys to hash ranges, one packed binary value
for each range instead of one row for each key; ``store`` cuts lineage with a
table in the shared folder; ``added`` sums arrays; ``grouped`` reads sorted rows group by group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kedai.session import new_location

ROW_BITS = np.uint64(0xFFFF)
PACKED = "slice int, ids binary, packed binary"
SUMMING_TASKS = 8


def width(frame: DataFrame) -> int:
    """Number of hash ranges: the session's shuffle width."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def store(frame: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """The frame as a table written to the shared folder: it survives lost
    executors and is computed once."""
    path = new_location(frame.sparkSession, "llm", name)
    frame.write.option("compression", codec).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def added(parts: DataFrame, kind: type) -> tuple[int, np.ndarray]:
    """The sum of binary arrays of one fixed size, added up in a few tasks and then here; empty without parts."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            for k, counts in zip(batch.column("n").to_pylist(), batch.column("counts").to_pylist()):
                n, total = n + k, np.frombuffer(counts, kind) + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch({"n": [n], "counts": pa.array([total.tobytes()], pa.binary())})

    rows = parts.repartition(SUMMING_TASKS).mapInArrow(add, "n long, counts binary").collect()
    return sum(r.n for r in rows), reduce(np.add, [np.frombuffer(r.counts, kind) for r in rows]) if rows else np.zeros(0, kind)


def pack(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Keys with their last 16 bits replaced by the row within the slab, sorted."""
    packed = (keys & ~ROW_BITS) | rows.astype(np.uint64)
    packed.sort()
    return packed


def slices(packed: np.ndarray, ids: np.ndarray, n: int) -> pa.RecordBatch:
    """One row for each of n equal ranges of keys that has any, with the ids its keys belong to."""
    edges = np.array([-(-(i << 48) // n) << 16 for i in range(1, n)], np.uint64)
    cuts = [0, *np.searchsorted(packed, edges).tolist(), len(packed)]
    full = [i for i in range(n) if cuts[i + 1] > cuts[i]]
    ids = ids.astype(np.int64)
    owners, dealt = [], []
    for i in full:
        part = packed[cuts[i]:cuts[i + 1]]
        rows, at = np.unique(part & ROW_BITS, return_inverse=True)
        owners.append(ids[rows.astype(np.int64)].tobytes())
        dealt.append((part & ~ROW_BITS | at.astype(np.uint64)).tobytes())
    return pa.record_batch({"slice": pa.array(full, pa.int32()), "ids": pa.array(owners, pa.binary()),
                            "packed": pa.array(dealt, pa.binary())})


def unpack(parts: Sequence[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of one range in ascending order, and the id that each belongs to."""
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    packed = [np.frombuffer(p, np.uint64) for _, p in parts]
    ids = np.concatenate([np.frombuffer(i, np.int64)[(p & ROW_BITS).astype(np.int64)]
                          for (i, _), p in zip(parts, packed)])
    keys = np.concatenate(packed) >> np.uint64(16)
    order = np.argsort(keys, kind="stable")
    return keys[order], ids[order]


def grouped(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal integer keys, as one table for each group."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            now = tuple(values[:, a].tolist())
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = now
    if held:
        yield pa.Table.from_batches(held)
