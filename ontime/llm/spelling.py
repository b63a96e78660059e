"""Groups the spelling variants of words: rare words point to a much more common one a single letter away.

Two words that differ by one inserted, deleted or replaced letter have their
first or their last half in common, so only words that share a half are compared.

Within a task, the words form a position index: for every position and letter, a
bitset of the words with that letter there.  A query word is compared with all of
them at once, letter by letter.  Three bitsets are carried along: words without
an error so far, words with one replaced letter, and words with one more letter,
whose positions are shifted by one from there on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.llm.shared import stored

LETTERS = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS, LEAST_USES = 5, 3
MORE_COMMON = 2  # a word's form is used at least this many times as often
COUNTED_WORDS = 500_000  # words a task counts before it passes them on
INDEXED = 16_384  # words in an index
INDEX_BYTES = 32 << 20
QUERIES = 256  # compared at a time


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and its number of uses ``n``, over whole texts; A to Z count as lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    counts.update(LETTERS.findall(value.as_py().encode().lower().decode()))  # bytes lower ASCII only
                if len(counts) > COUNTED_WORDS:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    return docs.select(text).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter[str]) -> pa.RecordBatch:
    words = [w for w in counts if len(w) >= LEAST_LETTERS]
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])


def _halves() -> Column:
    """The halves by which a word meets others: of its own length, and as the longer word of a pair."""
    size = F.length("word")

    def half(length: Column, last: bool) -> Column:
        kept = F.floor(length / 2).cast("int")
        part = F.right("word", length - kept) if last else F.left("word", kept)
        return F.struct(length.alias("length"), F.lit(last).alias("last"), part.alias("half"))

    return F.array(*(half(size - longer, last) for longer in (0, 1) for last in (False, True)))


def _entries(words: DataFrame) -> DataFrame:
    """A row per word, half and index that the word is kept in (``indexed``) or looked up in (``asks``).

    A half that very many words share has several indexes.
    """
    entries = words.select("word", "n", F.inline(_halves())).where(F.col("length") >= LEAST_LETTERS)
    key = ["length", "last", "half"]
    asks = F.length("word") == F.col("length")
    groups = stored(entries.groupBy(*key).agg(F.count("*").alias("members"), F.count_if(asks).alias("asking"))
                    .where("members > 1 and asking > 0").withColumn("indexes", F.ceil(F.col("members") / INDEXED).cast("int")), "word-halves")
    spread = (entries.join(groups, key).withColumn("own", F.pmod(F.xxhash64("word"), "indexes").cast("int"))
              .withColumn("index", F.explode(F.sequence(F.lit(0), F.col("indexes") - 1)))
              .withColumn("indexed", F.col("index") == F.col("own")).withColumn("asks", asks))
    spread = stored(spread.where("indexed or asks").select(*key, "index", "word", "n", "indexed", "asks"), "word-entries")
    return spread.repartition(max(1, -(-spread.count() // INDEXED)), *key, "index")


def _bits(rows: np.ndarray) -> np.ndarray:
    """Boolean rows as rows of 64-bit words."""
    packed = np.packbits(rows, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def _codes(words: list[str], width: int) -> np.ndarray:
    """Code points by word and position, zero after a word's end."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def one_letter_apart(queries: list[str], words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of queries and of words that are one replaced letter, or one more letter, away.

    Queries have ``length`` letters, words ``length`` or one more.
    """
    asked, known = _codes(queries, length), _codes(words, length + 1)
    equal, longer = _bits((known[:, -1] == 0)[None]), _bits((known[:, -1] != 0)[None])
    index = []
    for position in range(length):
        letters, letter = np.unique(asked[:, position], return_inverse=True)
        index.append((letter.reshape(-1), _bits(known[:, position] == letters[:, None]), _bits(known[:, position + 1] == letters[:, None])))
    left, right = [], []
    for start in range(0, len(queries), QUERIES):
        part = slice(start, start + QUERIES)
        exact = np.full((len(queries[part]), equal.shape[1]), ~np.uint64(0))
        replaced, inserted = np.zeros_like(exact), exact
        for letter, here, shifted in index:
            same = here[letter[part]]
            replaced = (replaced & same) | (exact & ~same)
            exact = exact & same
            inserted = (inserted & shifted[letter[part]]) | exact
        near = (replaced & equal) | (inserted & longer)
        row, block = np.nonzero(near)
        hit, bit = np.nonzero(np.unpackbits(near[row, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left.append(row[hit] + start)
        right.append(block[hit] * 64 + bit)
    return np.concatenate(left), np.concatenate(right)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among the entries of a task, in both directions: ``word``, ``near`` and its number of uses."""
    entries = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
    if not entries:
        return
    lengths = entries["length"].to_numpy()
    for length in np.unique(lengths).tolist():
        rows = entries.take(pa.array(np.flatnonzero(lengths == length))).to_pydict()
        word, n, half, index, last = (rows[c] for c in ("word", "n", "half", "index", "last"))
        asking = [i for i, asks in enumerate(rows["asks"]) if asks]
        indexed = [i for i, kept in enumerate(rows["indexed"]) if kept]
        if not asking or not indexed:
            continue
        step = max(64, min(INDEXED, 8 * INDEX_BYTES // (2 * length * min(90, len(asking)))))  # long words take more room
        first = length // 2
        for start in range(0, len(indexed), step):
            part = indexed[start:start + step]
            left, right = one_letter_apart([word[i] for i in asking], [word[i] for i in part], length)
            found = []
            for i, j in zip(left.tolist(), right.tolist(), strict=True):
                i, j = asking[i], part[j]
                # Other halves share the task; and a pair with equal first halves counts there only.
                if half[i] == half[j] and last[i] == last[j] and index[i] == index[j] and not (last[i] and word[i][:first] == word[j][:first]):
                    found.append((word[i], word[j], n[j]))
                    if len(word[j]) > length:  # the longer word doesn't ask for shorter ones
                        found.append((word[j], word[i], n[i]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["word", "near", "near_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to.  Steps double, and uses double with each form, so rounds are few."""
    links, more = stored(forms.select("word", F.col("form").alias("root")), "word-roots"), True
    while more:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.isnotnull("next").alias("moved")), "word-roots")
        more = not links.where("moved").isEmpty()
        links = links.drop("moved")
    return links


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words of at least 5 letters and 3 uses, with the word that each is probably a variant of.

    ``n`` counts a word's uses and ``n_near`` the words one letter away.  ``form``
    is the most used of these (of equally used ones, the first in code-point order) if it is
    used at least twice as often as the word, else null; ``form_n`` counts its uses.
    ``root`` is where following the forms ends, the word itself if it has none.

    Null texts hold no words; repeated rows count as often as they occur; other
    columns are not read.
    """
    words = stored(count_words(docs, text).where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_USES)), "words")
    pairs = _entries(words).mapInArrow(_compare, "word string, near string, near_n bigint")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    common = -F.col("best.rank") >= MORE_COMMON * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.rank")).alias("form_n")), "word-forms")
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
