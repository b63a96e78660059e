"""Encoding whole texts with a ``tokenizers`` file inside Spark tasks.

Where white space separates a tokenizer's words, each distinct word is encoded
once per worker and looked up afterwards, which is several times faster than
encoding every text anew and gives the same ids.  Words that differ only in
ASCII case or in a final comma or full stop share that work where the tokenizer
treats them alike.  Other tokenizers encode each text directly.
"""

from __future__ import annotations

import os
import re
import string
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from ontime.llm.shared import kept

MARK = "\x01"  # stands between words that are encoded together
MAX_WORDS = 200_000  # remembered by a worker, unless more are asked for; a million words take about 300 MB
SLICE_CHARS = 1 << 20
SPACE = re.compile(r"\s")  # what str.split() splits at


class _Words(dict):
    """Numbers words in the order they first appear and remembers the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class _Lists:
    """Numbered lists of token ids in one growing array."""

    def __init__(self) -> None:
        self._flat, self._used = np.zeros(1 << 16, np.uint32), 0
        self._starts = self._lengths = np.zeros(0, np.int64)

    def extend(self, flat: np.ndarray, lengths: np.ndarray) -> None:
        end = self._used + len(flat)
        if end > len(self._flat):
            self._flat = np.concatenate([self._flat, np.zeros(end, np.uint32)])
        self._flat[self._used:end] = flat
        self._starts = np.concatenate([self._starts, self._used + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._used = end

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The joined ids of these lists and each list's length."""
        lengths = self._lengths[numbers]
        shift = np.repeat(self._starts[numbers] - np.cumsum(lengths) + lengths, lengths)
        return self._flat[np.arange(len(shift)) + shift], lengths


class TextEncoder:
    def __init__(self, path: str, words: int | None = None) -> None:
        self._most = words or MAX_WORDS
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        two = self._ids("a b")
        self._by_word = two == self._ids("a") + self._ids("b") and len(self._ids(MARK)) == 1
        # Characters at which Python splits words and the tokenizer doesn't.
        spaces = filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
        self._odd = [c for c in spaces if self._ids(f"a{c}b") != two] if self._by_word else []
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._folds = self._ids("Ab") == self._ids("ab")
        self._stops = {c: self._ids(c)[0] for c in ",." if self._ids(f"ab{c}") == self._ids("ab") + self._ids(c)}
        # Words of these letters reach the model as they are, so the steps before it can be left out.
        letters = string.ascii_lowercase
        normal, split = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        self._direct = ((normal is None or normal.normalize_str(letters) == letters)
                        and split is not None and [w for w, _ in split.pre_tokenize_str(letters)] == [letters])
        self._words, self._word_ids, self._uses = _Words(), _Lists(), np.zeros(0, np.int64)
        self._stems, self._stem_ids = _Words(), _Lists()

    def _forget(self) -> None:
        """Keep the half of the words that is used most; many others never come back."""
        names, ids = list(self._words), self._word_ids
        kept = np.sort(np.argsort(-self._uses, kind="stable")[:self._most // 2])
        self._words, self._word_ids, self._uses = _Words(), _Lists(), self._uses[kept] // 2
        self._words.update((names[k], i) for i, k in enumerate(kept.tolist()))
        self._word_ids.extend(*ids.take(kept))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self) -> None:
        """Find the ids of the new words from those of their stems."""
        words, self._words.new = self._words.new, []
        if not words:
            return
        stems, stops = [], []
        for word in words:
            stop = self._stops.get(word[-1], -1) if word[-2:-1].isalpha() else -1
            stem = word[:-1] if stop >= 0 else word
            if self._folds and stem.isascii():
                lower = stem.lower()
                # In lower case, capitals can become a special token, or a special token plain text.
                stem = stem if any(s in lower or s in stem for s in self._special) else lower
            stems.append(self._stems[stem])
            stops.append(stop)
        new, self._stems.new = self._stems.new, []
        if new:
            self._stem_ids.extend(*self._encode_words(new))
        ids, lengths = self._stem_ids.take(np.array(stems))
        stopped = np.array(stops) >= 0
        ids = np.insert(ids, np.cumsum(lengths)[stopped], np.array(stops)[stopped])
        self._word_ids.extend(ids, lengths + stopped)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Joined ids of words and the number of each word's ids."""
        model = self._tokenizer.model
        alone = {}
        for word in words:
            if self._direct and word.isascii() and word.isalpha() and word.islower():
                alone[word] = [t.id for t in model.tokenize(word)]
            elif MARK in word or any(s in word for s in self._special):
                alone[word] = self._ids(word)
        together = [w for w in words if w not in alone]
        ids = np.array(self._ids(f" {MARK} ".join(together)) if together else [], np.uint32)
        marks = np.flatnonzero(ids == self._ids(MARK)[0])
        parts = iter(np.split(np.delete(ids, marks), marks - np.arange(len(marks))))
        found = [alone[w] if w in alone else next(parts) for w in words]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text, without special tokens around it."""
        found: list[np.ndarray | None] = [None] * len(texts)
        short = []
        for i, text in enumerate(texts):
            if not self._by_word or any(c in text for c in self._odd):
                found[i] = np.array(self._ids(text), np.uint32)
            elif len(text) > 2 * SLICE_CHARS:
                # A part that is still too long has no white space to cut it at.
                found[i] = np.concatenate([self._look_up([part])[0] if len(part) <= 2 * SLICE_CHARS
                                           else np.array(self._ids(part), np.uint32) for part in _slices(text)])
            else:
                short.append(i)
        for i, ids in zip(short, self._look_up([texts[i] for i in short]), strict=True):
            found[i] = ids
        return found

    def _look_up(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of texts, word by word.  Words are forgotten only here, before any is numbered."""
        if not texts:
            return []
        if len(self._words) > self._most:
            self._forget()
        if len(self._stems) > self._most:
            self._stems, self._stem_ids = _Words(), _Lists()
        numbers = []
        for text in texts:
            words = text.split()
            numbers.append(np.fromiter(map(self._words.__getitem__, words), np.int64, len(words)))
        self._learn()
        every = np.concatenate(numbers)
        uses = np.bincount(every, minlength=len(self._words))
        uses[:len(self._uses)] += self._uses
        self._uses = uses
        ids, lengths = self._word_ids.take(every)
        return np.split(ids, np.r_[0, np.cumsum(lengths)][np.cumsum([len(n) for n in numbers])[:-1]])


def _slices(text: str) -> Iterator[str]:
    """Parts of a long text that end at white space."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + SLICE_CHARS)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


def encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int, words: int | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """Id and token ids of each row of (id, text) batches, with the end id appended; a null text is empty.

    A worker keeps its encoder, which remembers up to ``words`` words, for the tasks that follow.
    """
    encode = kept(("encoder", path, words), lambda: TextEncoder(path, words)).encode
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            keys.append(key.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size > SLICE_CHARS:
                yield from ((k, np.append(ids, np.uint32(end_id))) for k, ids in zip(keys, encode(texts), strict=True))
                keys, texts, size = [], [], 0
    yield from ((k, np.append(ids, np.uint32(end_id))) for k, ids in zip(keys, encode(texts), strict=True))
