"""Vector codes, importance sampling and token files against brute force and round trips; all inputs are made up for the tests."""

import itertools
import math
import os
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest

from deedlake.llm import importance, token_files, vector_codes
from deedlake.session import shared_path

VECTORS = "vec_id long, label int, v array<long>, key string"


def codes_by_hand(vectors, entries, rounds):
    parts = np.array(vectors).reshape(len(vectors), 4, -1)
    books = parts[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distance = np.stack([((parts[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(4)], axis=1)
        codes = distance.argmin(axis=2)
        if step < rounds:
            for p, entry in itertools.product(range(4), range(len(books[0]))):
                mine = parts[codes[:, p] == entry, p]
                books[p, entry] = mine.sum(axis=0) // len(mine) if len(mine) else books[p, entry]
    return [bytes(c) for c in codes.astype(np.uint8)], distance.min(axis=2).sum(axis=1).tolist(), books


@pytest.mark.parametrize("scale", [3, 1_000, 2**26])
def test_codes_equal_those_worked_out_by_hand(spark, scale):
    rng = np.random.default_rng(scale)
    centres = rng.integers(-scale, scale, (9, 16))
    vectors = [(centres[i % 9] + rng.integers(-2, 3, 16)).tolist() for i in range(700)] + [[scale] * 16] * 600
    rows = [(i, i % 3 or None, v, "x") for i, v in enumerate(vectors)]
    coded, books = vector_codes.learn_and_encode(spark.createDataFrame(rows, VECTORS).repartition(3), entries=20, rounds=3)
    codes, errors, expected = codes_by_hand(vectors, 20, 3)
    got = sorted(coded.collect())
    assert [bytes(r["code"]) for r in got] == codes and [r["error"] for r in got] == errors
    assert (books == expected).all() and [r["label"] for r in got] == [r[1] for r in rows]


def test_a_tight_box_leaves_one_entry_and_ties_stay_listed():
    book = np.array([[0, 0], [100, 0], [0, 0], [-50, 7]])
    assert vector_codes.shortlist(np.array([95, 0]), np.array([99, 2]), book).tolist() == [1]
    assert vector_codes.shortlist(np.array([0, 0]), np.array([1, 1]), book).tolist() == [0, 2]
    assert vector_codes.nearest_entries(np.array([[50, 0]]), book)[0].tolist() == [0]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array(list(itertools.product(range(4), repeat=3)))
    keys = vector_codes.hilbert_keys(cells, 2)
    assert sorted(keys.tolist()) == list(range(64))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_few_repeated_and_no_vectors(spark):
    rows = [(None, None, [1, 2, 3, 4], "x"), (7, 1, [1, 2, 3, 4], "x"), (7, 1, [1, 2, 3, 4], "x")]
    coded, books = vector_codes.learn_and_encode(spark.createDataFrame(rows, VECTORS))
    assert sorted((r["vec_id"] or 0, bytes(r["code"]), r["error"]) for r in coded.collect()) == [(0, b"\0" * 4, 0)] + [(7, b"\0" * 4, 0)] * 2
    coded, books = vector_codes.learn_and_encode(spark.createDataFrame([], VECTORS))
    assert coded.collect() == [] and books.size == 0
    with pytest.raises(ValueError, match="too large"):
        vector_codes.learn_and_encode(spark.createDataFrame([(1, 1, [2**40] * 4, "x")], VECTORS))


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("order", [1, 2])
def test_weights_and_ranks_equal_brute_force(spark, order):
    def features(text):
        words = words_of(text)
        return [" ".join(words[i:i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1)]

    rng = np.random.default_rng(order)
    vocabulary = ["Zebra", "étude", "x1", "a", "the", "MATH", "proof", "ß", "İ", "sum"]
    texts = [None, "", " ,; ", "one", "w " * 50_000] + [", ".join(rng.choice(vocabulary, rng.integers(1, 60))) for _ in range(150)]
    target = ["proof sum math", None, "proof, the sum"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, score int, range string")
    got = {r["doc_id"]: r for r in importance.resample(
        docs.repartition(3), spark.createDataFrame([(t,) for t in target], "text string"), 25, 20, order, buckets=50).collect()}

    def bucket(feature):
        return zlib.crc32(feature.encode()) % 50

    corpus, wanted = (Counter(bucket(f) for t in group for f in features(t)) for group in (texts, target))
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 50) / ((corpus[b] + 1) * (wanted.total() + 50)))) for b in range(50)]
    assert {i: (r["n_words"], r["n_features"], r["weight"]) for i, r in got.items()} == {
        i: (len(words_of(t)), len(features(t)), sum(gain[bucket(f)] for f in features(t))) for i, t in enumerate(texts)}
    long_enough = sorted((r for r in got.values() if r["n_words"] >= 20), key=lambda r: (-r["score"], r["doc_id"]))
    drawn = {r["doc_id"]: n for n, r in enumerate(long_enough[:len(long_enough) // 4], 1)}
    assert len(drawn) > 10 and {i: r["rank"] for i, r in got.items() if r["rank"]} == drawn


def test_resampling_odd_and_empty_tables(spark):
    kind = "doc_id long, text string"
    rows = [(None, "w " * 30), (None, None), (1, "w " * 30), (1, "w " * 30)]
    got = importance.resample(spark.createDataFrame(rows, kind), spark.createDataFrame([], kind), percent=100).collect()
    assert len(got) == 4 and sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3]
    assert importance.resample(spark.createDataFrame([], kind), spark.createDataFrame([], kind)).collect() == []


def test_equal_hashes_do_not_merge_different_words(monkeypatch):
    monkeypatch.setattr(importance.xxhash, "xxh64_intdigest", lambda gram: len(gram))
    grams = [b"ab", b"cd", b"ab", b"ef", b"cd", b"xyz", b"ab"]
    slots, owner = importance.intern(grams)
    assert [grams[owner[s]] for s in slots] == grams and len(set(slots.tolist())) == 4


@pytest.mark.parametrize("top", [1, 2, 300, 60_000, 2**31, 2**60, 2**64 - 1])
def test_packed_ids_come_back(top):
    rng = np.random.default_rng(7)
    for n in (0, 1, 119, 121, 5_000):
        ids = (rng.random(n) ** 8 * float(top)).astype(np.uint64)
        ids[n // 2:n // 2 + 1] = top
        words, apart = token_files.pack(ids)
        assert (token_files.unpack(words, apart, n) == ids).all() and len(apart) == (ids >= 2**60).sum()
    assert len(token_files.pack(np.zeros(240, np.uint64))[0]) == 2


def test_texts_tokenise_alike_in_pieces(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_CHARS", 100)
    tokenizer = token_files.PieceTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    signs = ["word", "it's", "'s", " ", "  ", "\n", "\n\n", "\t", "12", "²3", "é", "ü", "...", "<|endoftext|>", "\u00a0", "\x1c", "\u0301", "_", "日本", "😀"]
    rng = np.random.default_rng(3)
    texts = ["", " ", *("".join(rng.choice(signs + [" "] * 10, 40)) for _ in range(2_000))]
    whole = tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)
    got = [ids.tolist() for start in range(0, len(texts), 500) for ids in tokenizer.ids(texts[start:start + 500])]
    assert got == [e.ids for e in whole]


def test_token_files_hold_every_document_in_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, f"Text {i} " * (i % 7), "x") for i in range(50)] + [(60, "long text " * 80_000, "x"), (3, "Another", "x"), (None, None, "x"), (2**60 + 1, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(4)
    folder = shared_path(spark, "token-test", uuid.uuid4().hex)
    manifest = token_files.write_tokens(docs, folder, path, file_bytes=100_000).collect()
    got = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    tokenizer = token_files.load_tokenizer(path)
    assert len(manifest) > 1 and sum(r["documents"] for r in manifest) == len(rows)
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    expected = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t, _ in rows)
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in got) == expected
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1].tolist()]
    empty = shared_path(spark, "token-test", uuid.uuid4().hex)
    token_files.write_tokens(docs.limit(0), empty, path)
    assert token_files.read_tokens(spark, empty).collect() == []
