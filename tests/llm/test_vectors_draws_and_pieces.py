"""Whitening, importance resampling and SentencePiece ids against plain versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from roadlake.llm import importance, jobs, sentence_pieces, whitening

VECTORS = "vec_id long, embedding array<float>, whitened string"


@pytest.fixture(scope="module")
def model_path():
    return jobs.tokenizer_path(jobs.PIECE_FILE)


# -- whitening ---------------------------------------------------------------------


@pytest.mark.parametrize("repeated", [False, True])
def test_leading_components_equal_a_full_decomposition(repeated):
    rng = np.random.default_rng(4)
    basis, _ = np.linalg.qr(rng.standard_normal((30, 30)))
    values = np.array([9.0, 9, 9, 5, 5] + [2.0] * 25) if repeated else np.arange(30, 0, -1.0)
    matrix = (basis * values) @ basis.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 12)
    assert np.allclose(found, values[:12], rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11)


def test_whitening_equals_a_plain_version(spark):
    rng = random.Random(7)
    rows = [(i, [rng.gauss(0, 1 + k) for k in range(6)], "x") for i in range(80)]
    rows += [(100 + i, rows[0][1], "copy") for i in range(50)]  # copies count once in the fit
    odd = [(200, None, None), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (202, [float("nan")] * 6, "x"), (203, [float("inf")] * 6, "x"),
           (204, [], "x"), (205, [1.0, 2.0], "other length"), (None, rows[3][1], "x")]
    vectors = spark.createDataFrame(rows + odd, VECTORS)
    model = whitening.fit_whitening(vectors, components=4)
    as_float = {i: [float(np.float32(c)) for c in v] for i, v, _ in rows + odd[-1:]}
    steps = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in as_float.items()}
    fit = np.array(sorted(set(map(tuple, steps.values()))))
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = {r["vec_id"]: r for r in whitening.whiten(vectors, model, "vec_id").collect()}
    assert model.count == n == 80 and found.keys() == steps.keys() and model.identity_error < 1e-9
    for vec_id, x in steps.items():
        assert int(found[vec_id]["deviation"]) == sum((n * a - int(s)) ** 2 for a, s in zip(x, sums))
        plain = (np.array(x) - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(found[vec_id]["whitened"]), np.abs(plain), atol=1e-8)


def test_whitening_of_very_large_entries_is_exact(spark):
    rows = [(1, [1e15, 0.0], "x"), (2, [-1e15, 1.0], "x"), (3, [3.0, 5.0], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    model = whitening.fit_whitening(vectors)
    steps = [[math.floor(64 * c) + 1_000_000 for c in v] for _, v, _ in rows]
    sums = [sum(column) for column in zip(*steps)]
    found = {r["vec_id"]: int(r["deviation"]) for r in whitening.whiten(vectors, model, "vec_id").collect()}
    assert found == {i + 1: sum((3 * a - s) ** 2 for a, s in zip(x, sums)) for i, x in enumerate(steps)}


def test_whitening_without_variance_or_rows(spark):
    assert whitening.fit_whitening(spark.createDataFrame([], VECTORS)) is None
    same = whitening.fit_whitening(spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, VECTORS))
    assert same.count == 1 and same.explained == []
    line = whitening.fit_whitening(spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0], "x") for i in range(9)], VECTORS))
    assert len(line.explained) == 1 and line.explained[0] == pytest.approx(1)


# -- importance resampling -----------------------------------------------------------


def test_equal_runs_share_a_slot_and_others_do_not(monkeypatch):
    runs = [run.encode() for run in "a b c a dd b a".split()]
    slots, holder = importance.intern_runs(runs)
    assert [slots[0] == s for s in slots] == [r == b"a" for r in runs] and (holder >= 0).sum() == 4
    # Words with one and the same key are still told apart, by their bytes.
    monkeypatch.setattr(importance.xxhash, "xxh64_intdigest", lambda run: 5)
    slots, holder = importance.intern_runs(runs)
    assert len(set(slots.tolist())) == (holder >= 0).sum() == 4
    assert all(runs[holder[s]] == run for s, run in zip(slots, runs))


def _plain_draw(docs, target, percent, longest, buckets, least_words, seed):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        spans = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(s.encode()) % buckets for s in spans]

    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(runs(text)[1])
    for text in target:
        wanted.update(runs(text)[1])
    s_all, t_all = sum(source.values()) + buckets, sum(wanted.values()) + buckets
    scored = []
    for doc_id, text in docs:
        words, own = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in own)
        drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        scored.append((words < least_words, -weight - noise, doc_id is None, doc_id or 0, len(own), weight))
    scored.sort()
    draw = percent * sum(not row[0] for row in scored) // 100
    return sorted((-1 if none else i, size, weight, -score, place + 1 if place < draw else 0)
                  for place, (short, score, none, i, size, weight) in enumerate(scored))


def test_resampling_equals_a_plain_version(spark):
    rng = random.Random(11)
    words = ["Road", "ROAD", "café", "naïve", "x1", "漢字", "speed", "flow", "the", "of"]
    docs = [(i, ", ".join(rng.choices(words, k=rng.randrange(0, 30)))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "!?"), (403, "speed " * 5000), (None, "flow of " * 10), (2**60 + 1, "speed flow " * 9)]
    docs += [(404, "the road " * 8)] * 40
    target = ["speed flow", "Speed of flow", None, ""]
    found = importance.resample(
        spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, weight string").repartition(7),
        spark.createDataFrame([(t,) for t in target], "text string"),
        percent=25, longest=2, buckets=50, least_words=8, seed=3).collect()
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_features"], r["weight"], r["score"], r["rank"] or 0) for r in found)
    assert got == _plain_draw(docs, target, 25, 2, 50, 8, 3)
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 1 + sum(r["rank"] is not None for r in found)))


def test_resampling_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert importance.resample(none, some).count() == 0
    assert [r["rank"] for r in importance.resample(some, none, percent=100, least_words=1).collect()] == [1]


# -- SentencePiece ids ------------------------------------------------------------------


def test_piece_ids_equal_the_library(model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    model = sentence_pieces.SentencePieces(model_path)
    rng = random.Random(2)
    alphabets = ["ab", "aab \n", "abcdefgh ", "the rein of ", "  \t\n.,-=", "=-_*#/", "éñü漢字ab😀 ", "0123456789 ", "▁ x"]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 80))) for _ in range(4000)]
    texts += ["", " ", "\x00", "<s> </s> <0x0A> <unk>", "a" * 5001, " " * 3001, "ab" * 3000, "́" * 50]
    for text in texts:
        ids = model.encode(text)
        assert ids == library.encode(text, add_eos=True), text[:80]
        assert model.decode(ids) == library.decode(ids)


def test_forgetting_words_changes_no_ids(model_path, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "KNOWN", 3)
    text = "one road and another road with one more lane"
    forgetful = sentence_pieces.SentencePieces(model_path)
    assert forgetful.encode(text) == forgetful.encode(text) == forgetful.library.encode(text, add_eos=True)
    assert len(forgetful.known) <= 3 and len(forgetful.pairs) <= 3


def test_encoded_documents_of_odd_rows(spark, model_path):
    rows = [(1, None, "a"), (2, "", "a"), (3, "some words", "a"), (3, "some words", "a"), (None, "x " * 9000, None), (2**60 + 1, "é", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = sentence_pieces.encode_documents(docs, model_path).collect()
    assert sorted((r["doc_id"] or 0, r["decoded"]) for r in found) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert sentence_pieces.encode_documents(docs.limit(0), model_path).count() == 0


def test_queries_over_the_small_tables(spark, sf0001):
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_path(jobs.PIECE_FILE))
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    found = jobs.piece_digests(spark, sf0001).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row["doc_id"]], add_eos=True)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    white = jobs.whitened_embeddings(spark, sf0001)
    per_vector = white.groupBy("vec_id").count().agg(F.min("count"), F.max("count")).first()
    assert tuple(per_vector) == (16, 16) and white.first()["identity_error"] < 1e-4
    drawn = jobs.benchmark_like_documents(spark, sf0001)
    assert drawn.count() == len(texts) and drawn.where("rank is not null").count() > 0
