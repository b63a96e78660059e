"""Near-duplicate documents: a grouped prefix join on word shingles.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  The steps:

1. Documents with the same set count as one.
2. The shingles of every set are put in one global order.  Sets that reach the
   threshold share a shingle among the first few of each, their prefixes.  The
   order is by hash, with frequent shingles last, so that common phrases stay
   out of the prefixes.
3. Sets with the same prefix and size form a group, which takes part in the
   join once per shingle of its prefix.
   Shingles that only one set has can't link anything and are left out.
   A long set takes part in slices, the ranges of its hashes: of two linked
   sets, at least one pair of slices reaches the threshold as well.
4. Groups that share a shingle and are near enough in size are expanded, and
   their members compared by parity sketches: bit strings whose difference is
   a lower bound of the sets' difference, so no link is lost.  The groups of a
   shingle with many members are dealt out in pairs of blocks.
5. Sets connected by possible links are compared exactly, in blocks of bounded
   size.  Pairs that are connected already are skipped, so a large group of
   near copies doesn't cost all its pairs.

Only links that connect something new are written, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm.blocks import Groups, with_block_pairs
from ontime.llm.components import components
from ontime.llm.repeat_filter import bits_for, marked_among, may_repeat, repeated_bits
from ontime.llm.shared import join_hub, kept, releasing, stored, table, unused

GROUP_MEMBERS = 64
BLOCK = 1024  # sets of a cluster that are compared at a time
BLOCK_SHINGLES = 1 << 22  # and the shingles that they have together
POSTING_BLOCK = 4096  # members of one shingle in a block
LIST_MEMBERS = 1 << 16  # members of postings that are compared at a time
POSTING_BITS = 2048  # of a sketch at most, as a long text has many postings, each with one; sets that need more are sliced
FREQUENT_SAMPLE = 4000  # documents, chosen by hash, in which frequent shingles are looked for
MAX_WORDS = 1 << 17  # hashes of words that a worker remembers
LATE = np.uint64(1 << 63)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct 63-bit hashes of the runs of ``width`` words, with A-Z in lower case; of all words if fewer."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(kept("word-hashes", _WordHashes).__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed >> np.uint64(1))


def _ordered(values: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The set in the global order."""
    if len(frequent):
        late = frequent[np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)] == values
        return np.concatenate([values[~late], values[late] | LATE])
    return values


def _sketch_bits(size: int, percent: int) -> int:
    """A power of two: enough bits for unrelated sets to differ in far more than linked ones may."""
    return 1 << max(6, int(3.4 * size * 2 * (100 - percent) / (100 + percent)).bit_length())


def _sketch(values: np.ndarray, bits: int) -> np.ndarray:
    odd = np.bincount((values * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(40)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little")


def _slices(values: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """A sorted set in slices that a sketch of ``POSTING_BITS`` can tell apart: how many there are, and the values of each.

    Sets in reach of one another must be sliced alike, so a set is sliced for
    each size from the smallest it may link to up to its own.
    """
    count, most = (max(1, _sketch_bits(n, percent) // POSTING_BITS) for n in (-(-percent * len(values) // 100), len(values)))
    while count <= most:
        bounds = np.searchsorted(values >> np.uint64(64 - count.bit_length()), np.arange(count + 1, dtype=np.uint64))
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            yield count, values[bounds[i]:bounds[i + 1]]
        count *= 2


class Members:
    """Sets with their sizes and sketches; tells which pairs may link."""

    def __init__(self, sizes: np.ndarray, sketches: list[bytes], percent: int) -> None:
        self.sizes, self.percent = sizes.astype(np.int64), percent
        self.bits = np.fromiter((8 * len(s) for s in sketches), np.int64, len(sketches))
        self._tables, self._place = {}, np.zeros(len(sketches), np.int64)
        for bits in np.unique(self.bits).tolist():
            own = np.flatnonzero(self.bits == bits)
            self._place[own] = np.arange(len(own))
            self._tables[bits] = np.frombuffer(b"".join(sketches[i] for i in own), np.uint64).reshape(len(own), -1)

    def _rows(self, which: np.ndarray, bits: int, to: int) -> np.ndarray:
        rows = self._tables[bits][self._place[which]]
        while bits > to:  # folding halves keeps every difference possible
            half = rows.shape[1] // 2
            rows, bits = rows[:, :half] ^ rows[:, half:], bits // 2
        return rows

    def may_link(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        small, large = np.minimum(self.sizes[i], self.sizes[j]), np.maximum(self.sizes[i], self.sizes[j])
        possible = 100 * small >= self.percent * large
        found = np.zeros(len(i), bool)
        for a in self._tables:
            for b in self._tables:
                these = np.flatnonzero(possible & (self.bits[i] == a) & (self.bits[j] == b))
                for part in (these[k:k + 65536] for k in range(0, len(these), 65536)):
                    x, y = self._rows(i[part], a, min(a, b)), self._rows(j[part], b, min(a, b))
                    apart = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
                    found[part] = (100 + self.percent) * apart <= (100 - self.percent) * (small[part] + large[part])
        return found


def describe(docs: DataFrame, width: int, percent: int, frequent: np.ndarray, whole: bool) -> DataFrame:
    """``text`` replaced by its set's size, digest and ``slices``, each with its size, sketch and prefix.

    With ``whole``, the only slice has the whole set in place of a prefix.
    """
    kept = [f for f in docs.schema.fields if f.name != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, ends, lengths, sketches, values = [], [], [0], [], [], []
            for text in batch.column("text"):
                own = shingles(text.as_py() or "", width)
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                for count, some in [(1, own)] if whole else _slices(own, percent):
                    n = len(some)
                    lengths.append(n)
                    bits = _sketch_bits(n, percent)
                    sketches.append(_sketch(some, bits if whole else min(bits, POSTING_BITS)).tobytes())
                    # Shifted by the count, so that only sets that are sliced alike meet.
                    values.append(some if whole else _ordered(some, shared.value)[:n + percent * -n // 100 + 1] + np.uint64(count - 1))
                ends.append(len(lengths))
            bounds = np.r_[0, np.cumsum([len(v) for v in values])].astype(np.int32)
            flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
            slices = pa.StructArray.from_arrays(
                [pa.array(lengths, pa.int64()), pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))],
                ["size", "sketch", "shingles"])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), slices)],
                [*(f.name for f in kept), "size", "digest", "slices"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    return docs.mapInArrow(releasing(run), ", ".join([*columns, "size bigint, digest binary",
                                                      "slices array<struct<size: bigint, sketch: binary, shingles: array<bigint>>>"]))


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Shingles in at least 1 of 200 documents of a bounded sample; they only affect the order."""
    step = -(-docs.count() // FREQUENT_SAMPLE) or 1
    sample = docs.where(F.pmod("key", F.lit(step)) == 0).select("text")
    found = (describe(sample, width, 90, np.zeros(0, np.uint64), True).select(F.explode(F.flatten("slices.shingles")).alias("shingle"))
             .groupBy("shingle").count().where(F.col("count") >= max(3, FREQUENT_SAMPLE // 200)).select("shingle"))
    return np.sort(np.array([r.shingle for r in found.collect()], np.int64).view(np.uint64))


def _merge_possible(members: Members, groups: Groups, i: int, rest: np.ndarray) -> None:
    """Merge ``i`` with those of ``rest`` that it may link to; most near copies are connected after the first few."""
    step = 64
    while len(rest := rest[groups.root[groups.root[rest]] != groups.find(i)]):
        some, rest = rest[:step], rest[step:]
        for other in some[members.may_link(np.full(len(some), i), some)].tolist():
            groups.merge(i, other)
        step *= 8


def _possible_links(percent: int):
    """Connect sets that share a shingle of their prefixes and may link; rows come sorted by shingle, blocks and size."""
    unit = ("shingle", "_low", "_high")

    def near(rows: pa.Table) -> np.ndarray:
        """Whether each group and the next one of its shingle and blocks are near enough in size."""
        size = rows.column("size").to_numpy()
        found = 100 * size[:-1] >= percent * size[1:]
        for name in unit:
            values = rows.column(name).to_numpy()
            found &= values[1:] == values[:-1]
        return found

    def connect(rows: pa.Table) -> pa.RecordBatch:
        # Groups come by size, so one that isn't near its neighbours is near no other.
        next_near = near(rows)
        rows = rows.filter(pa.array(np.r_[False, next_near] | np.r_[next_near, False] | (rows.column("members").to_numpy() > 1)))
        sizes, counts, block, low, high = (rows.column(c).to_numpy() for c in ("size", "members", "_block", "_low", "_high"))
        node = np.fromiter(chain.from_iterable(rows.column("nodes").to_pylist()), np.int64, int(counts.sum()))
        every = list(chain.from_iterable(rows.column("sketches").to_pylist()))
        # Each slice of a set is a member of its own, told apart by the first 64 bits of its sketch.
        own, head = (np.unique(v, return_inverse=True)[1] for v in (node, np.frombuffer(b"".join(s[:8] for s in every), np.int64)))
        _, first, code = np.unique(own * len(node) + head, return_index=True, return_inverse=True)
        names = node[first]
        members = Members(np.repeat(sizes, counts)[first], [every[i] for i in first.tolist()], percent)
        groups = Groups(len(names))
        at = np.r_[0, np.cumsum(counts)]
        begin = np.flatnonzero(np.r_[True, ~near(rows)][:len(rows)])
        end = np.r_[begin[1:], len(rows)][:len(begin)]
        few = at[end] - at[begin] <= 32
        pairs = []
        for n in np.unique((end - begin)[few]).tolist():
            i, j = np.triu_indices(n)
            base = begin[few & (end - begin == n)][:, None]
            pairs.append(np.stack([(base + i).ravel(), (base + j).ravel()]))
        if pairs:
            g, h = np.concatenate(pairs, axis=1)
            fits = (100 * sizes[g] >= percent * sizes[h]) & ((g != h) | (counts[g] > 1)) & ((low[g] == high[g]) | (block[g] != block[h]))
            g, h = g[fits], h[fits]
            total = counts[g] * counts[h]
            nth = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total)
            g, h = np.repeat(g, total), np.repeat(h, total)
            i, j = np.sort(np.stack([code[at[g] + nth // counts[h]], code[at[h] + nth % counts[h]]]), axis=0)
            both = np.unique(i[i != j] * len(names) + j[i != j])
            i, j = both // len(names), both % len(names)
            fits = members.may_link(i, j)
            for a, b in zip(i[fits].tolist(), j[fits].tolist(), strict=True):
                groups.merge(a, b)
        for b, e in zip(begin[~few].tolist(), end[~few].tolist(), strict=True):
            limit = at[b + np.searchsorted(sizes[b:e], sizes[b:e] * 100 // percent, side="right")]
            owner = np.repeat(block[b:e], counts[b:e])
            for g in range(b, e):
                for k in range(at[g], at[g + 1]):
                    rest = code[k + 1:limit[g - b]]
                    if low[g] != high[g]:
                        rest = rest[owner[k + 1 - at[b]:limit[g - b] - at[b]] != block[g]]
                    _merge_possible(members, groups, int(code[k]), rest)
        root = groups.roots()
        used = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(names[used]), pa.array(names[root[used]])], ["node", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        count = 0
        for batch in batches:
            held.append(batch)
            count += pc.sum(batch.column("members")).as_py() or 0
            if count >= LIST_MEMBERS:
                rows = pa.Table.from_batches(held)
                last = np.ones(len(rows), bool)  # the last shingle and blocks may go on
                for name in unit:
                    values = rows.column(name).to_numpy()
                    last &= values == values[-1]
                cut = int(last.argmax())
                if cut:
                    yield connect(rows.slice(0, cut))
                    held = rows.slice(cut).to_batches()
                    count = pc.sum(rows.column("members").slice(cut)).as_py()
        if held:
            yield connect(pa.Table.from_batches(held))

    return run


def _postings(sets: DataFrame) -> DataFrame:
    """Groups of sets, or slices of them, with the same prefix and size, once per shingle of the prefix and pair of blocks.

    Most shingles belong to one set.  They are told apart by bare counts, so
    that sketches are only shuffled with shingles that several sets have.
    """
    counts = stored(sets.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("members"))
                    .where("members > 1"), "shared-shingles")
    plane = repeated_bits(counts.select("shingle"), bits_for(counts.count()), "once")
    # Large groups are divided, so that a posting has few members.
    prefix = F.xxhash64("size", "prefix")
    large = sets.groupBy(prefix.alias("same")).agg(F.ceil(F.count("*") / GROUP_MEMBERS).alias("parts")).where("parts > 1")
    groups = (sets.withColumn("same", prefix).join(large, "same", "left")
              .withColumn("part", F.coalesce(F.pmod(F.xxhash64("node"), "parts"), F.lit(0)))
              .groupBy("same", "size", "part").agg(F.first("prefix").alias("prefix"), F.collect_list(F.struct("node", "sketch")).alias("own")))
    postings = groups.select(F.explode(marked_among(groups, plane, F.col("prefix"))).alias("shingle"), "size", F.size("own").alias("members"),
                             F.col("own.node").alias("nodes"), F.col("own.sketch").alias("sketches"))
    return with_block_pairs(postings, "shingle", F.array_min("nodes"), POSTING_BLOCK, counts)


def _verified_links(percent: int):
    def verify(group: pa.Table) -> pa.Table:
        kept("near-links", dict)  # words are not needed any more
        low, high = group.column("_low")[0].as_py(), group.column("_high")[0].as_py()
        node = group.column("node").to_numpy()
        names, order = np.unique(node, return_index=True)
        group = group.take(pa.array(order))
        block = group.column("_block").to_numpy()
        values = group.column("shingles").combine_chunks()
        bounds, flat = values.offsets.to_numpy(), values.values.to_numpy()

        def shared_by(i: int, j: int) -> int:
            both = np.concatenate([flat[bounds[i]:bounds[i + 1]], flat[bounds[j]:bounds[j + 1]]])
            both.sort(kind="stable")  # merges the two sorted sets
            return int(np.count_nonzero(both[1:] == both[:-1]))

        members, groups = Members(group.column("size").to_numpy(), group.column("sketch").to_pylist(), percent), Groups(len(names))
        others = np.flatnonzero(block == high)
        for i in np.flatnonzero(block == low).tolist():
            rest = others[others > i] if low == high else others
            rest = rest[groups.root[rest] != groups.find(i)]
            for j in rest[members.may_link(np.full(len(rest), i), rest)].tolist():
                if groups.find(i) != groups.find(j):
                    shared = shared_by(i, j)
                    if 100 * shared >= percent * (members.sizes[i] + members.sizes[j] - shared):
                        groups.merge(i, j)
        root = groups.roots()
        used = root != np.arange(len(root))
        return pa.table({"node": names[used], "root": names[root[used]]})

    return verify


def link_rows(docs: DataFrame, width: int, percent: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Id, ``key`` (a hash of id and text), ``n_shingles``, ``component_id`` and
    ``kept`` (one key of each component) of every row; see ``link_documents``."""
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text).alias("key"), F.col(text).alias("text"))
    frequent = frequent_shingles(keyed, width)
    rows = stored(describe(keyed, width, percent, frequent, False).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    sets = stored(rows.where("size > 0").groupBy("digest").agg(
        F.min("row").alias("node"), F.min(F.struct(F.isnull("id").alias("last"), "id", "key")).alias("first"),
        F.first("slices").alias("slices")), "distinct-sets")

    sliced = sets.select("node", F.inline("slices")).withColumnRenamed("shingles", "prefix")
    possible = (_postings(sliced).sortWithinPartitions("shingle", "_low", "_high", "size")
                .mapInArrow(releasing(_possible_links(percent)), "node bigint, root bigint"))
    near = components(possible)
    near = near.union(near.select("root", "root").distinct()).toDF("node", "cluster")

    wanted = stored(near.join(sets.select("node", "first.key", F.col("digest").alias("own")), "node"), "near-sets")
    # Most texts have no near copy; a Bloom filter keeps them out of the shuffle.
    plane = repeated_bits(wanted.select("key"), bits_for(wanted.count()), "once")
    # Stored, as a stage with two Python functions would need twice the workers, and their memory.
    texts = stored(keyed.select("key", "text").where(may_repeat(keyed, plane, F.col("key"))).join(wanted, "key"), "near-texts")
    near_sets = (describe(texts, width, percent, np.zeros(0, np.uint64), True).where("digest = own")
                 .select("cluster", "node", F.inline("slices")))
    blocks = with_block_pairs(stored(near_sets, "near-shingles"), "cluster", "node", BLOCK,
                              load=F.greatest(F.lit(1.0), F.col("size") * BLOCK / BLOCK_SHINGLES))
    links = blocks.groupBy("cluster", "_low", "_high").applyInArrow(_verified_links(percent), "node bigint, root bigint")

    known = sets.select("digest", "node", "first").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = known.groupBy("root").agg(F.min("first").alias("least"))
    named = stored(join_hub(known, smallest, "root").select("digest", "least"), "document-groups")
    alone = rows.where("size = 0").select("id", "key", F.col("size").alias("n_shingles"), F.col("id").alias("component_id"),
                                          F.lit(True).alias("kept"))
    return (rows.where("size > 0").join(named, "digest")
            .select("id", "key", F.col("size").alias("n_shingles"), F.col("least.id").alias("component_id"),
                    (F.col("key") == F.col("least.key")).alias("kept")).union(alone).withColumnRenamed("id", id_column))


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``,
    the smallest id reachable by links of at least ``percent`` similarity.

    A text with fewer than ``width`` words has all of them as its one shingle.
    Rows without words link with nothing; their component is their own id.
    Rows with a null id take part, and a component without any id has none.
    Other columns are not read.
    """
    return link_rows(docs, width, percent, id_column, text).drop("key", "kept")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of linked ones, that with the smallest id, with the columns of ``docs``.

    Rows without words stay.  Rows that repeat both id and text stay or go
    together, so drop exact duplicates first.
    """
    key = unused("_key", docs)
    dropped = stored(link_rows(docs, width, percent, id_column, text).where("not kept").select(F.col("key").alias(key)).distinct(), "dropped")
    return docs.withColumn(key, F.xxhash64(id_column, text)).join(dropped, key, "left_anti").select(*(f"`{c}`" for c in docs.columns))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of stored documents that share 90% of their three-word shingles."""
    return link_documents(table(spark, folder, "documents"), width=3, percent=90)
