"""The corpus operators against plain Python, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ontime.llm import (chat, embedding_dedup, exact_dedup, mixing, packing, quality, repeated_passages, sharding, shared,
                        shingle_join, suffixes, token_files, tokens)
from ontime.session import fresh_path

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, key string, row string, shard string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def _texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, long, short, empty and null ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = text(60)
    base = text(300).split()
    near = []
    for i in range(40):
        own = list(base)
        for _ in range(i % 9):
            own[rng.randrange(len(own))] = "changed"
        near.append(" ".join(own))
    return [*(text(rng.randint(1, 400)) for _ in range(60)), *near, *(f"{text(30)} {shared} {text(30)}" for _ in range(12)),
            *["The same  text\tagain, and again."] * 20, "the same text again, and again.", text(30000), "-" * 900, "ab " * 400,
            "", "", None, None, " \n\t ", "One", "two words", "<|endoftext|> x\x01y a\x1cb Σας ǅ don't, stop.",
            "a <|ENDOFTEXT|> b <|endoftext|> c<|EndOfText|>."]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    found = [(i, t, "en", ["a", "b", None, "é"][i * i % 4], "x", "y", "z", "s") for i, t in enumerate(texts)]
    return [*found, *found[:3], (None, texts[0], None, None, None, None, None, None), (None, "no id", None, "a", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).coalesce(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, nothing):
    digest = lambda t: hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", t or "").encode()).hexdigest()
    groups = defaultdict(list)
    for r in rows:
        groups[digest(r[1])].append(r[0])
    found = exact_dedup.mark_duplicates(docs).collect()
    assert Counter((r.doc_id, r.text_sha256, r.keep_id, r.group_size) for r in found) == Counter(
        (r[0], d, min((i for i in groups[d] if i is not None), default=None), len(groups[d])) for r in rows for d in [digest(r[1])])
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.mark_duplicates(nothing).count() == exact_dedup.drop_duplicates(nothing).count() == 0


def test_encoder_gives_the_tokenizers_ids(rows):
    from tokenizers import Tokenizer

    texts = [r[1] or "" for r in rows]
    for name in (packing.TOKENIZER, "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
        assert [x.tolist() for x in tokens.TextEncoder(path).encode(texts)] == expected


def test_encoder_stays_right_when_it_forgets_words(rows, monkeypatch):
    texts = [r[1] or "" for r in rows]
    encoder = tokens.TextEncoder(TOKENIZER)
    expected = [x.tolist() for x in encoder.encode(texts)]
    monkeypatch.setattr(tokens, "MAX_WORDS", 50)
    encoder = tokens.TextEncoder(TOKENIZER)
    assert [encoder.encode([t])[0].tolist() for t in texts] == expected


def test_encoder_forgets_no_words_in_use(rows, monkeypatch):
    texts = [r[1] or "" for r in rows]
    expected = [x.tolist() for x in tokens.TextEncoder(TOKENIZER).encode(texts)]
    monkeypatch.setattr(tokens, "MAX_WORDS", 50)
    monkeypatch.setattr(tokens, "SLICE_CHARS", 1000)  # short texts stand before sliced ones
    encoder = tokens.TextEncoder(TOKENIZER)
    assert [x.tolist() for x in encoder.encode(texts)] == expected
    assert [x.tolist() for x in encoder.encode(texts)] == expected


@pytest.mark.parametrize("text", ["one\ntwo\tthree, " * 40 + "four\n" * 300, "漢字かな" * 400, "a b " * 200 + "QUJD" * 900 + "\u3000c d" * 300])
def test_encoder_cuts_long_texts_without_spaces(text, monkeypatch):
    expected = tokens.TextEncoder(TOKENIZER).encode([text])[0].tolist()
    monkeypatch.setattr(tokens, "SLICE_CHARS", 100)
    assert tokens.TextEncoder(TOKENIZER).encode([text])[0].tolist() == expected


@pytest.mark.parametrize(("limit", "left"), [("64m", "4194304"), ("3000", "3000"), ("512kb", "512kb")])
def test_tables_of_texts_lower_the_batch_limit(spark, sf001, limit, left):
    before = spark.conf.get(shared.BATCH_SETTING)
    spark.conf.set(shared.BATCH_SETTING, limit)
    try:
        shared.table(spark, sf001, "documents")
        assert spark.conf.get(shared.BATCH_SETTING) in (left, f"{left}b")
    finally:
        spark.conf.set(shared.BATCH_SETTING, before)


def test_packing_covers_every_token_once(docs, rows, nothing):
    encode = tokens.TextEncoder(TOKENIZER).encode
    pieces = packing.pack_documents(docs, TOKENIZER, window=256).collect()
    sequences = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 256 or end < 256 and end & (end - 1) == 0
    whole = Counter()
    by_doc = defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, p.ids))
    for key, parts in by_doc.items():
        whole[key] = sum(len(ids) for _, ids in parts)
    expected = Counter()
    for r, ids in zip(rows, encode([r[1] or "" for r in rows]), strict=True):
        expected[r[0]] += 4 * (len(ids) + 1)
    assert whole == expected
    single = [k for k, n in Counter(r[0] for r in rows).items() if n == 1]
    texts = dict(r[:2] for r in rows)
    for key in single[:40]:
        joined = b"".join(ids for _, ids in sorted(by_doc[key]))
        assert joined == np.append(encode([texts[key] or ""])[0], np.uint32(1)).tobytes()
    assert packing.pack_documents(nothing, TOKENIZER).count() == 0


def test_closest_fill_is_the_best_subset_sum():
    rng = random.Random(2)
    for _ in range(50):
        lengths = Counter(rng.randint(1, 30) for _ in range(rng.randint(1, 8)))
        sums = {0}
        for length in lengths.elements():
            sums |= {s + length for s in sums}
        taken = packing.closest_fill(dict(lengths), sorted(lengths), 64)
        assert all(n <= lengths[k] for k, n in taken.items())
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= 64)


def test_token_files_round_trip(spark, docs, rows, nothing, tmp_path):
    folder = fresh_path(spark, "token-files")
    token_files.write_token_files(docs, folder, TOKENIZER)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    encode = tokens.TextEncoder(TOKENIZER).encode
    assert Counter((r.doc_id, r.ids) for r in found) == Counter(
        (r[0], np.append(ids, np.uint32(2)).tobytes()) for r, ids in zip(rows, encode([r[1] or "" for r in rows]), strict=True))
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: (i is None, i or 0))
    end = 0
    for r in found:
        assert r.start == end
        end += len(r.ids) // 4
    assert {r.doc_id for r in token_files.read_token_files(spark, folder, {7, 9}).collect()} == {7, 9}
    path = str(tmp_path / "one.zst")
    token_files.write_file(path, iter([(1, np.arange(900, dtype=np.uint32)), (2, np.arange(5, dtype=np.uint32))]))
    data = bytearray(open(path, "rb").read())
    data[12] ^= 255  # deliberate damage to the first frame
    open(path, "wb").write(data)
    assert [r[0] for r in token_files.read_file(path, {2})] == [2]
    with pytest.raises(Exception):
        list(token_files.read_file(path))
    folder = fresh_path(spark, "token-files")
    token_files.write_token_files(nothing, folder, TOKENIZER)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_mixture_reaches_its_targets(docs, rows, nothing):
    found = mixing.draw_documents(docs).collect()
    assert len(found) == len(rows)
    taken, aims, largest = Counter(), {}, Counter()
    for r in found:
        assert r["size"] == len(re.findall("[^\x20\x09-\x0d]+", r.text or "")) and len(r.draws) <= 3
        taken[r.source] += r["size"] * len(r.draws)
        aims[r.source] = r.target
        largest[r.source] = max(largest[r.source], r["size"])
    assert sum(aims.values()) == pytest.approx(sum(r["size"] for r in found))
    for source, aim in aims.items():
        # Whole documents come no nearer than half the largest one.
        assert abs(taken[source] - aim) <= max(0.02 * aim, largest[source] / 2)
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.text or "")
    assert sorted(found, key=key) == sorted(mixing.draw_documents(docs).collect(), key=key)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.draws) for r in found)
    assert mixing.draw_documents(nothing).count() == mixing.mix_documents(nothing).count() == 0


def test_targets_stop_at_three_times_the_source():
    assert mixing.targets([10, 100, 1000], [5, 2, 1]) == [30.0, 300.0, 780.0]
    assert mixing.targets([0, 0], [5, 2]) == [0.0, 0.0]


def test_shards_are_even_and_keep_copies_together(docs, rows, nothing):
    found = sharding.assign_shards(docs, 4).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter(
        (r[0], len(t) + 1, zlib.crc32(t)) for r in rows for t in [(r[1] or "").encode()])
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    homes = defaultdict(set)
    for r in found:
        homes[r["size"], r.text_crc32].add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 3
    assert sharding.assign_shards(nothing, 4).count() == 0


def _linked(ids: list, sets: list[frozenset], percent: int) -> list[tuple]:
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((ids[i] for i in range(len(ids)) if group[i] == g and ids[i] is not None), default=None) for g in set(group)}
    return [(ids[i], len(s), least[group[i]]) for i, s in enumerate(sets)]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates(docs, rows, nothing, width, percent):
    sets = []
    for r in rows:
        words = (r[1] or "").encode().lower().split()
        n = min(width, len(words))
        sets.append(frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if n else frozenset())
    expected = _linked([r[0] for r in rows], sets, percent)
    assert Counter(map(tuple, shingle_join.link_documents(docs, width, percent).collect())) == Counter(expected)
    if width == 5:
        kept = shingle_join.drop_near_duplicates(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} - {None} == {i for i, _, c in expected if i == c and i is not None}
        assert shingle_join.link_documents(nothing).count() == shingle_join.drop_near_duplicates(nothing).count() == 0


def test_near_duplicates_deal_out_a_common_shingle(spark, docs, monkeypatch):
    expected = Counter(map(tuple, shingle_join.link_documents(docs, 5, 80).collect()))
    monkeypatch.setattr(shingle_join, "GROUP_MEMBERS", 2)
    monkeypatch.setattr(shingle_join, "POSTING_BLOCK", 10)
    assert Counter(map(tuple, shingle_join.link_documents(docs, 5, 80).collect())) == expected
    # 300 sets share a shingle and differ in another.
    sets = spark.range(300).selectExpr("id AS node", "100L AS size", "X'0000000000000000' AS sketch", "array(-1L, id) AS prefix")
    dealt = shingle_join._postings(sets).where("shingle = -1").groupBy("_low", "_high").agg({"members": "sum"}).collect()
    assert len(dealt) == 30 * 31 / 2 and max(r[2] for r in dealt) < 60


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(3)
    for n in (1, 2, 50, 400):
        for letters in (1, 2, 5):
            text = rng.integers(97, 97 + letters, n).astype(np.uint8)
            order, data = suffixes.suffix_array(text, 24), text.tobytes()
            keys = [data[i:i + 24].ljust(24, b"\0") for i in order]
            assert keys == sorted(keys) and sorted(order.tolist()) == list(range(n))


def test_repeated_passages(docs, rows, nothing):
    texts = [(r[1] or "").encode() for r in rows]
    starts = Counter(t[p:p + 200] for t in texts for p in range(len(t) - 199))
    expected = Counter()
    for r, t in zip(rows, texts, strict=True):
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 199):
            if starts[t[p:p + 200]] > 1:
                gone[p:p + 200] = True
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        expected[r[0], kept, int((np.diff(np.r_[0, gone]) == 1).sum())] += 1
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert Counter((r.doc_id, bytes(r.kept), len(r.spans)) for r in found) == expected
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_embedding_links(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(700, 32))
    vectors = np.concatenate([centres, centres[:300] + rng.normal(scale=0.3, size=(300, 32)), np.tile(centres[:1], (200, 1)),
                              centres[1] + rng.normal(scale=0.2, size=(200, 32)),
                              np.pad(rng.normal(size=(600, 2)), ((0, 0), (0, 30)))]).astype(np.float32)  # the last vary in two directions only
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 32), (5003, [float("nan")] * 32), (5004, [None] * 32), (None, rng.normal(size=32).tolist())]
    found = {r.vec_id: r for r in embedding_dedup.link_embeddings(
        spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    expected = near.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(vectors))])
    assert (got == expected).all()
    assert found[0].kept and found[1000].component_id == 0
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(5000, 5005))
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert embedding_dedup.link_embeddings(empty).count() == 0


def test_quality_on_held_out_documents(spark, sf001, nothing):
    scores = quality.document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    pairs = scores.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in pairs) / len(pairs) > 0.9
    assert quality.score_documents(nothing, labels).count() == 0
    assert {r.score for r in quality.score_documents(spark.read.parquet(f"{sf001}/documents.parquet").limit(3), labels.limit(0)).collect()} == {0.5}


def test_chats_keep_the_longest_log(spark):
    # Made-up conversations: 2 continues 1, 3 repeats 2, 4 differs in its first turn.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 2, "user", "bye"),
             (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (3, 2, "user", "bye"), (3, 2, "user", "bye"), (4, 0, None, "<|im_end|>"),
             (4, None, "assistant", None), (None, 0, "user", "lost")]
    found = {r.conv_id: r for r in chat.format_chats(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert set(found) == {2, 4, None}
    assert found[2].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye<|im_end|>\n")
    assert (found[2].n_turns, found[2].n_logged) == (3, 2)
    assert found[4].text == "<|im_start|>user\n< |im_end| ><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert chat.format_chats(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0


def test_chat_turns_without_an_id_stay_apart(spark):
    # Made-up turns: the one that says "hi" begins conversation 1.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (None, 5, "user", "hi"), (None, 0, "user", "lost"), (None, 3, "user", "lost"),
             (None, 1, "assistant", "found"), (None, None, None, None)]
    found = chat.format_chats(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert Counter(map(tuple, found)) == Counter([
        (1, 2, 1, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"),
        (None, 1, 2, "<|im_start|>user\nlost<|im_end|>\n"), (None, 1, 1, "<|im_start|>assistant\nfound<|im_end|>\n"),
        (None, 1, 1, "<|im_start|>user\n<|im_end|>\n")])
