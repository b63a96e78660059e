"""A Bloom filter of the hashes that may occur more than once.

Each task sets three bits per hash in a first plane, and in a second plane the
bits that it had already set.  Planes of different tasks are merged the same
way, so a hash that occurs twice anywhere has all its bits in the second
plane.  Hashes without them are unique for certain.  The planes travel and are
merged in blocks, and their size has a fixed bound: beyond it the filter fills
up and lets more unique hashes through, which costs work but no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_HASH = 16
MAX_BITS = 1 << 29  # 64 MiB for the plane that is broadcast
BLOCK_BYTES = 1 << 15


def _positions(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """Three positions for each hash; ``bits`` is a power of two."""
    h = hashes.view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return [((h + np.uint64(i) * step) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) & np.uint64(bits - 1)
            for i in range(3)]


def _set_bits(plane: np.ndarray, positions: np.ndarray) -> None:
    """Set sorted, distinct positions."""
    if len(positions):
        byte = positions >> np.uint64(3)
        first = np.flatnonzero(np.r_[True, byte[1:] != byte[:-1]])
        plane[byte[first]] |= np.bitwise_or.reduceat(
            np.left_shift(1, positions & np.uint64(7), dtype=np.uint64).astype(np.uint8), first)


def _has_bits(plane: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (plane[positions >> np.uint64(3)] >> (positions & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def bits_for(count: int) -> int:
    return min(MAX_BITS, 1 << max(18, (BITS_PER_HASH * count - 1).bit_length()))


def repeated_bits(hashes: DataFrame, bits: int, plane_name: str = "twice") -> np.ndarray:
    """The second plane for the single bigint column of ``hashes``, merged on the executors.

    With "once", the first plane: a plain Bloom filter of all the hashes.
    """
    name = hashes.columns[0]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            # The positions of one hash can coincide; count each of them once.
            own = np.sort(np.stack(_positions(values, bits), axis=1), axis=1)
            keep = np.c_[np.ones(len(own), bool), own[:, 1:] != own[:, :-1]]
            found, counts = np.unique(own[keep], return_counts=True)
            _set_bits(twice, found[(counts > 1) | _has_bits(once, found)])
            _set_bits(once, found)
        yield from _blocks({b: (once[b * BLOCK_BYTES:(b + 1) * BLOCK_BYTES], twice[b * BLOCK_BYTES:(b + 1) * BLOCK_BYTES])
                            for b in range(-(-len(once) // BLOCK_BYTES))})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for block, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
                once, twice = planes.get(block, (np.zeros_like(a), np.zeros_like(b)))
                planes[block] = (once | a, twice | b | (once & a))
        yield from _blocks(planes)

    schema = "block int, once binary, twice binary"
    merged = (hashes.select(name).mapInArrow(fill, schema).repartition("block").mapInArrow(merge, schema)
              .select("block", F.col(plane_name).alias("bits")))
    plane = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        plane[row.block * BLOCK_BYTES:row.block * BLOCK_BYTES + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return plane


def _blocks(planes: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Blocks with any bit set, a few at a time."""
    used = [b for b, (once, _) in planes.items() if once.any()]
    for i in range(0, len(used), 256):
        part = used[i:i + 256]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), *(pa.array([planes[b][k].tobytes() for b in part], pa.binary()) for k in (0, 1))],
            ["block", "once", "twice"])


def marked_among(df: DataFrame, plane: np.ndarray, hashes_column: Column) -> Column:
    """Each array without the hashes that are not in the filter; the plane is broadcast."""
    shared = df.sparkSession.sparkContext.broadcast(plane)

    @F.arrow_udf("array<bigint>")
    def among(lists: pa.Array) -> pa.Array:
        values, bits = lists.flatten(), len(shared.value) * 8
        found = np.logical_and.reduce([_has_bits(shared.value, p) for p in _positions(values.to_numpy(zero_copy_only=False), bits)])
        ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))]
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(found)][ends].astype(np.int32)), values.filter(pa.array(found)))

    return among(hashes_column)


def may_repeat(df: DataFrame, plane: np.ndarray, hash_column: Column) -> Column:
    """Whether each hash may occur more than once; the plane is broadcast."""
    shared = df.sparkSession.sparkContext.broadcast(plane)

    @F.arrow_udf("boolean")
    def test(hashes: pa.Array) -> pa.Array:
        values, bits = shared.value, len(shared.value) * 8
        found = [_has_bits(values, p) for p in _positions(hashes.to_numpy(zero_copy_only=False), bits)]
        return pa.array(found[0] & found[1] & found[2])

    return test(hash_column)
