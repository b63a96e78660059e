"""Token files: one zstandard frame per document and a seek table at the end.

A file holds, in this order,

- one independent zstandard frame per document, with its ids as little-endian
  unsigned 32-bit integers;
- a skippable frame with the documents' ids (64-bit, and a byte that is 1 for
  a null id);
- the seek table of zstandard's seekable format, a skippable frame with each
  document frame's compressed size, decompressed size and checksum (the low 32
  bits of the XXH64 of its content).

Readers find a document in the seek table and decompress its frame alone;
ordinary zstandard tools decompress the whole file.

Documents are written in ascending id order, null ids last.  Every writing
task uses a file name of its own and the index table lists the files of the
tasks that ended well, so a retried task leaves no repeated document.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Collection, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm.shared import table
from ontime.llm.tokens import encoded
from ontime.session import fresh_path

END_ID = 2
TOKENIZER = "word_bpe_49k.json"
IDS_MAGIC, SEEK_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
OUT_TOKENS = 1 << 22


def write_file(path: str, documents: Iterator[tuple[int | None, np.ndarray]]) -> tuple[int, int]:
    """Write one file; return its numbers of documents and tokens."""
    system, name = fs.FileSystem.from_uri(path)
    compress = zstandard.ZstdCompressor(level=3).compress
    keys, entries, tokens = [], [], 0
    with system.open_output_stream(name, compression=None) as out:
        for key, ids in documents:
            content = ids.astype("<u4", copy=False).tobytes()
            frame = compress(content)
            out.write(frame)
            keys.append(key)
            entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
            tokens += len(ids)
        body = np.array([k or 0 for k in keys], "<i8").tobytes() + bytes(k is None for k in keys)
        out.write(struct.pack("<II", IDS_MAGIC, len(body)) + body)
        seek = np.array(entries, ENTRY).tobytes() + FOOTER.pack(len(entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        out.write(struct.pack("<II", SEEK_MAGIC, len(seek)) + seek)
    return len(keys), tokens


def read_file(path: str, wanted: Collection[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """Id, tokens before it in the file, and ids of each document, or of the wanted ones only.

    Raises ValueError when a file or a frame is damaged.
    """
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        size = file.size()
        count, flags, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError(f"{path} has no seek table")
        seek_at = size - FOOTER.size - count * ENTRY.itemsize
        entries = np.frombuffer(file.read_at(count * ENTRY.itemsize, seek_at), ENTRY)
        ids_at = seek_at - 8 - 9 * count
        keys = np.frombuffer(file.read_at(8 * count, ids_at), "<i8").tolist()
        nulls = file.read_at(count, ids_at + 8 * count)
        at = np.cumsum(entries["stored"], dtype=np.int64) - entries["stored"]
        before = (np.cumsum(entries["size"], dtype=np.int64) - entries["size"]) // 4
        decompress = zstandard.ZstdDecompressor().decompress
        for i, (key, null) in enumerate(zip(keys, nulls, strict=True)):
            if wanted is not None and (null or key not in wanted):
                continue
            content = decompress(file.read_at(int(entries["stored"][i]), int(at[i])))
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != entries["checksum"][i]:
                raise ValueError(f"{path}: document {i} is damaged")
            yield None if null else key, int(before[i]), content


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID,
                      id_column: str = "doc_id", text: str = "text", words: int | None = None) -> None:
    """Encode every text and write the files and their index (``<folder>/index``) to a new folder.

    ``id_column`` holds integers.  Null texts are empty: they hold the end id
    alone.  Rows that repeat an id are all written, in the order of their text.
    Tasks write to ``folder`` directly, so it lies in storage that all of them
    share.  Other columns are not read.  ``words`` is the number of words whose
    ids a worker remembers: more of them take memory and save time.
    """
    fs_system, name = fs.FileSystem.from_uri(folder)
    fs_system.create_dir(name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = f"{uuid.uuid4().hex}.zst"
        count, tokens = write_file(f"{folder}/{file}", encoded(batches, tokenizer_file, end_id, words))
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "file": file,
                                           "documents": count, "tokens": tokens}])

    order = [F.asc_nulls_last(id_column), F.asc_nulls_last("_ties")]
    rows = docs.select(F.col(id_column).cast("long"), text, F.xxhash64(text).alias("_ties"))
    (rows.repartitionByRange(*order).sortWithinPartitions(*order, text).select(id_column, text)
     .mapInArrow(write, "part bigint, file string, documents bigint, tokens bigint").write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str, wanted: Collection[int] | None = None,
                     id_column: str = "doc_id") -> DataFrame:
    """One row per stored document, or per wanted one: its id, ``start`` (tokens
    of all documents before it) and ``ids`` (little-endian unsigned 32-bit)."""
    files = spark.read.parquet(f"{folder}/index").where("documents > 0").orderBy("part").collect()
    starts = accumulate((f.tokens for f in files), initial=0)
    rows = [(f"{folder}/{f.file}", start) for f, start in zip(files, starts, strict=False)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(part: list) -> pa.RecordBatch:
            columns = zip(*part, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(next(columns), pa.int64()), pa.array(next(columns), pa.int64()),
                                               pa.array(next(columns), pa.binary())], [id_column, "start", "ids"])

        for given in batches:
            for path, start in zip(*(c.to_pylist() for c in given.columns), strict=True):
                part, size = [], 0
                for key, before, ids in read_file(path, wanted):
                    part.append((key, start + before, ids))
                    size += len(ids)
                    if size > 4 * OUT_TOKENS:
                        yield batch(part)
                        part, size = [], 0
                if part:
                    yield batch(part)

    return (spark.createDataFrame(rows, "path string, start bigint").repartition(max(1, len(rows)))
            .mapInArrow(read, f"`{id_column}` bigint, start bigint, ids binary"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write all stored documents to token files and return what the files hold for each document."""
    tokenizer_file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER)
    files = fresh_path(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), files, tokenizer_file, words=600_000)
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
