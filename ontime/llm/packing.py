"""Packing documents into fixed windows of tokens with little padding.

Each document is cut into whole windows and a remainder.  Remainders are
packed by minimum bin slack: a subset-sum over a bit set finds which multiset
of remaining lengths fills a window closest to its capacity, and the counts
are read back from the stages of the sum.  A pattern is used as often as the
remaining lengths allow.  When no multiset fills a window exactly, one more
remainder is cut to fill it.  What is left at the end of a group is cut into
windows whose lengths are powers of two, which need no padding.

A group holds the documents of one task, up to ``GROUP_TOKENS`` tokens, so
nothing is shuffled and memory is bounded.
"""

from __future__ import annotations

import os
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ontime.llm.shared import table
from ontime.llm.tokens import encoded

WINDOW = 2048
END_ID = 1
GROUP_TOKENS = 1 << 21
TOKENIZER = "word_bpe_49k.json"

PIECES = ("{id} {type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def closest_fill(counts: dict[int, int], lengths: list[int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum is as near to ``capacity`` as possible, never above it."""
    full, reach, stages = (1 << capacity + 1) - 1, 1, []
    for length in reversed(lengths):
        before, left, some = reach, min(counts[length], capacity // length), 1
        stages.append((length, before))
        while left:
            some = min(some, left)
            reach |= reach << some * length & full
            left -= some
            some *= 2
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(stages):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def pack_lengths(totals: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Pieces of documents with these lengths: document, start, length, sequence and offset, in document order."""
    whole = totals // window
    doc = np.repeat(np.arange(len(totals)), whole)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)) * window
    pieces = [(d, s, window, i, 0) for i, (d, s) in enumerate(zip(doc.tolist(), start.tolist(), strict=True))]
    sequence = len(pieces)

    waiting: dict[int, list[tuple[int, int]]] = {}  # length -> remainders, as document and start
    for d, (total, n) in enumerate(zip(totals.tolist(), whole.tolist(), strict=True)):
        if rest := total - n * window:
            waiting.setdefault(rest, []).append((d, n * window))
    lengths = sorted(waiting)
    counts = {length: len(waiting[length]) for length in lengths}
    left = sum(length * n for length, n in counts.items())

    def take(length: int) -> tuple[int, int]:
        counts[length] -= 1
        if not counts[length]:
            lengths.remove(length)
        return waiting[length].pop()

    while left >= window:
        fill = closest_fill(counts, lengths, window)
        slack = window - sum(length * n for length, n in fill.items())
        for _ in range(1 if slack else min(counts[length] // n for length, n in fill.items())):
            offset = 0
            for length, n in fill.items():
                for _ in range(n):
                    d, s = take(length)
                    pieces.append((d, s, length, sequence, offset))
                    offset += length
            if slack:  # every length left is longer than the slack, or it would have been taken
                length = lengths[0]
                d, s = take(length)
                pieces.append((d, s, slack, sequence, offset))
                rest = length - slack
                if not counts.get(rest):
                    insort(lengths, rest)
                counts[rest] = counts.get(rest, 0) + 1
                waiting.setdefault(rest, []).append((d, s + slack))
            sequence += 1
            left -= window

    room = 1 << left.bit_length() - 1 if left else 0
    offset = 0
    for length in list(lengths):
        for d, s in waiting[length]:
            end = s + length
            while s < end:
                part = min(end - s, room - offset)
                pieces.append((d, s, part, sequence, offset))
                s, offset, left = s + part, offset + part, left - part
                if offset == room:
                    sequence, offset, room = sequence + 1, 0, 1 << left.bit_length() - 1 if left else 0
    columns = np.array(pieces, np.int64).reshape(-1, 5)
    return tuple(columns[np.lexsort((columns[:, 1], columns[:, 0]))].T)


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID,
                   id_column: str = "doc_id", text: str = "text", words: int | None = None) -> DataFrame:
    """One row per piece of a document: the id, ``start`` (its tokens before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (with the end id), ``sequence_id`` and ``offset`` within the sequence.

    A null or empty text holds the end id alone.  Every row is packed, also
    rows that repeat an id or have none.  Sequences have ``window`` tokens or a
    smaller power of two.  Other columns are not read.  ``words`` is the number of
    words whose ids a worker remembers: more of them take memory and save time.
    """
    kind = docs.schema[id_column].dataType
    key_type = to_arrow_type(kind)
    schema = PIECES.format(id=f"`{id_column}`", type=kind.simpleString())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 36
        keys, parts, size = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal base
            totals = np.array([len(p) for p in parts], np.int64)
            doc, start, length, sequence, offset = pack_lengths(totals, window)
            # In document order the pieces follow each other in the joined ids.
            bounds = np.r_[0, np.cumsum(length) * 4].astype(np.int32)
            ids = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(bounds), pa.py_buffer(np.concatenate(parts))])
            out = [pa.array(keys, key_type).take(pa.array(doc)), start, length, ids, totals[doc], base + sequence, offset]
            base += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays([pa.array(c) for c in out],
                                              [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for key, ids in encoded(batches, tokenizer_file, end_id, words):
            keys.append(key)
            parts.append(ids)
            size += len(ids)
            if size >= GROUP_TOKENS:
                yield flush()
                keys, parts, size = [], [], 0
        if parts:
            yield flush()

    return docs.select(id_column, text).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Pieces of all stored documents in windows of 2048 tokens, each with the checksum of its ids."""
    tokenizer_file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(table(spark, folder, "documents"), tokenizer_file, words=1_000_000).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
