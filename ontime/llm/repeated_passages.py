"""Removing passages that occur more than once, byte for byte.

A byte is removed when a string of ``LENGTH`` bytes that covers it also starts
anywhere else, in the same document or another.

Strings are brought together by their minimizer: of the short grams in a
string, the one with the smallest hash.  Equal strings have the same one, and
neighbouring strings mostly share it, so a document falls into few stretches of
strings with a common minimizer.

1. Minimizers that occur once are set aside; those that repeat go into a Bloom
   filter of bounded size.  A full filter only lets more stretches through.
2. Stretches with a repeated minimizer are compared: equal ones are repeated
   as a whole, and among different ones with the same minimizer a suffix array
   finds the strings that occur twice.  Stretches are aggregated before the
   shuffle, and a minimizer with very many is compared in pairs of blocks.
3. The strings found are cut out of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm.blocks import with_block_pairs
from ontime.llm.repeat_filter import _has_bits, _positions, bits_for, repeated_bits
from ontime.llm.shared import join_hub, stored, table, text_or_empty
from ontime.llm.suffixes import repeated_starts

LENGTH = 200
GRAM = 64  # a power of two
STEP = 1 << 17  # positions handled at a time; their low bits break ties between grams
BLOCK = 4096
CHUNK_BYTES = 1 << 22
_BYTES = np.random.default_rng(1).integers(1 << 62, size=256, dtype=np.uint64)
_FACTORS = np.random.default_rng(2).integers(1 << 62, size=16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def stretches(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Minimizer, first and last start of each run of strings that share one.

    ``bounds`` are the documents' borders in ``data``; no string crosses them.
    """
    grams = length - GRAM + 1
    for begin in range(0, len(data) - length + 1, STEP):
        hashes = _BYTES[data[begin:begin + STEP + length - 1]]
        size = 1
        while size < GRAM:
            hashes = hashes[:-size] * _FACTORS[size.bit_length()] + hashes[size:]
            size *= 2
        hashes ^= hashes >> np.uint64(33)
        hashes *= _FACTORS[0]
        hashes ^= hashes >> np.uint64(29)
        low = hashes & ~np.uint64(2 * STEP - 1) | np.arange(len(hashes), dtype=np.uint64)
        size = 1
        while 2 * size <= grams:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        if grams > size:
            low = np.minimum(low[:size - grams], low[grams - size:])
        place = (low & np.uint64(2 * STEP - 1)).astype(np.int64)
        valid = np.ones(len(place), bool)
        first = np.searchsorted(bounds, begin, side="right")
        last = np.searchsorted(bounds, begin + len(place) + length, side="left")
        for border in (bounds[first:last + 1] - begin).tolist():
            valid[max(0, border - length + 1):max(0, border)] = False
        new = np.r_[True, (place[1:] != place[:-1]) | (valid[1:] != valid[:-1])]
        starts = np.flatnonzero(new)
        ends = np.r_[starts[1:], len(place)] - 1
        used = valid[starts]
        yield hashes[place[starts[used]]].view(np.int64), begin + starts[used], begin + ends[used]


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts together and the borders between them."""
    column = column.cast(pa.binary()).fill_null(b"")
    borders = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[borders[0]:borders[-1]] if data else np.zeros(0, np.uint8)
    return data, borders - borders[0]


def _minimizers(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, _, _ in stretches(*_joined(batch.column("text")), length):
                yield pa.RecordBatch.from_arrays([pa.array(hashes)], ["minimizer"])
    return run


def _repeated_stretches(length: int, filter_bits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plane = filter_bits.value
        for batch in batches:
            data, bounds = _joined(batch.column("text"))
            keys = batch.column("key").to_numpy()
            for hashes, first, last in stretches(data, bounds, length):
                found = [_has_bits(plane, p) for p in _positions(hashes, len(plane) * 8)]
                kept = found[0] & found[1] & found[2]
                hashes, first, last = hashes[kept], first[kept], last[kept]
                doc = np.searchsorted(bounds, first, side="right") - 1
                texts = [data[a:b].tobytes() for a, b in zip(first.tolist(), (last + length).tolist(), strict=True)]
                digests = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), pa.array(digests), pa.array(keys[doc]), pa.array(first - bounds[doc]),
                     pa.array(last - first + 1), pa.array(texts, pa.binary())],
                    ["minimizer", "digest", "key", "start", "strings", "text"])
    return run


def _compare(length: int):
    """Within a unit (minimizer and pair of blocks), the strings of each stretch that another one also has."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        names = [rows.column(c).to_numpy() for c in ("minimizer", "_low", "_high")]
        new = np.zeros(rows.num_rows, bool)
        for n in names:
            new[1:] |= n[1:] != n[:-1]
        data, bounds = _joined(rows.column("text").combine_chunks())
        size = np.diff(bounds)
        valid = np.ones(len(data), bool)
        for i in range(1, length):
            valid[bounds[1:] - i] = False  # every stretch has at least this many bytes
        marks = repeated_starts(data, length, valid, np.repeat(np.cumsum(new), size))
        edges = np.diff(np.r_[False, marks, False].astype(np.int8))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        row = np.searchsorted(bounds, first, side="right") - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(names[0][row]), pa.array(rows.column("digest").to_numpy()[row]), pa.array(first - bounds[row]),
             pa.array(last - bounds[row])], ["minimizer", "digest", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("text").nbytes
            if size >= CHUNK_BYTES:
                rows = pa.Table.from_batches(held).combine_chunks()
                units = [rows.column(c).to_numpy() for c in ("minimizer", "_low", "_high")]
                whole = np.flatnonzero(np.any([u != u[-1] for u in units], axis=0))
                if len(whole):
                    cut = int(whole[-1]) + 1  # the last unit may go on
                    yield compare(rows.slice(0, cut))
                    held = pa.table(rows.slice(cut).take(pa.array(np.arange(rows.num_rows - cut)))).to_batches()
                    size = sum(b.column("text").nbytes for b in held)
        if held:
            yield compare(pa.Table.from_batches(held))

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the found strings; ``spans`` are the removed runs of bytes."""
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
            text, runs = (text.as_py() or "").encode("utf-8", "surrogatepass"), []
            for a, b in sorted((f["first"], f["last"]) for f in found.as_py() or []):
                if runs and a <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], b)
                else:
                    runs.append([a, b])
            ends = [0, *(b for _, b in runs)]
            kept.append(b"".join(text[e:a] for e, a in zip(ends, [*(a for a, _ in runs), len(text)], strict=True)))
            spans.append([{"first": a, "last": b} for a, b in runs])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(kept, pa.binary()),
             pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))], ["id", "kept", "spans"])


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``kept`` (the remaining bytes; a cut
    can fall inside a character) and ``spans`` (removed runs, from ``first`` up
    to before ``last``).

    A null text counts as empty.  Rows repeated with their id are copies like
    any others and lose all they share.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text).alias("key"), text_or_empty(text).alias("text"))
    repeated = stored(rows.select("text").mapInArrow(_minimizers(length), "minimizer bigint")
                      .groupBy("minimizer").count().where("count > 1").select("minimizer"), "minimizers")
    plane = docs.sparkSession.sparkContext.broadcast(repeated_bits(repeated, bits_for(repeated.count()), "once"))
    found = stored(rows.select("key", "text").mapInArrow(
        _repeated_stretches(length, plane), "minimizer bigint, digest bigint, key bigint, start bigint, strings bigint, text binary"),
        "stretches")

    own = ["minimizer", "digest"]
    distinct = stored(found.groupBy(*own).agg(F.count("*").alias("copies"), F.first("strings").alias("strings"), F.first("text").alias("text")),
                      "distinct-stretches")
    several = distinct.groupBy("minimizer").count().where("count > 1").select("minimizer")
    unit = ["minimizer", "_low", "_high"]
    # Strings that a stretch shares with others matter only if it has no copy itself, but copies count as the others.
    parts = (with_block_pairs(join_hub(distinct.select(*own, "text"), several, "minimizer"), "minimizer", "digest", BLOCK)
             .repartition(*unit).sortWithinPartitions(*unit).select(*unit, "digest", "text")
             .mapInArrow(_compare(length), "minimizer bigint, digest bigint, first bigint, last bigint"))
    copied = distinct.where("copies > 1").select(*own, F.lit(0).cast("long").alias("first"), F.col("strings").alias("last"))
    strings = stored(parts.union(copied), "repeated-strings")
    spans = (found.select(*own, "key", "start").join(strings, own)
             .select("key", F.struct((F.col("start") + F.col("first")).alias("first"),
                                     (F.col("start") + F.col("last") + length - 1).alias("last")).alias("span"))
             .groupBy("key").agg(F.collect_set("span").alias("found")))
    kind = docs.schema[id_column].dataType.simpleString()
    return (rows.join(spans, "key", "left").select("id", "text", "found")
            .mapInArrow(_cut, f"id {kind}, kept binary, spans array<struct<first: bigint, last: bigint>>").withColumnRenamed("id", id_column))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all stored documents without passages of 200 bytes that occur again."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"])
    return (remove_repeated_passages(table(spark, folder, "documents"))
            .select("doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                    F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))
