"""Embedding operators and sharding against plain Python. All rows are made up."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from batchgate.llm.sharding import EIGHT_SHARDS, shard_documents, shards, weight, with_region
from batchgate.llm.vector_codes import Slices, compress_vectors
from batchgate.llm.whitening import cross_products, whiten

SCHEMA = "vec_id long, embedding array<double>, label int, n string, component string, code string"
ODD = [None, [], [0.5], [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [0.0] * 15]


def vector_rows(n, seed):
    """Vectors in a few clusters, some of them equal, between odd ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (5, 16))
    vectors = [(centres[k % 5] + rng.normal(0, 0.1, 16)).tolist() for k in range(n)]
    vectors[7] = vectors[3] = vectors[n - 1]
    rows = [(k, v, None if k % 7 == 0 else k % 3) for k, v in enumerate(vectors)]
    return rows, [*rows, *[(1000 + k, v, 1) for k, v in enumerate(ODD)]]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("low, high", [(0, 1), (-700, 900), (-(1 << 40), 1 << 40)])
def test_cross_products_are_exact(low, high):
    values = np.random.default_rng(1).integers(low, high, (131, 5))
    exact = values.astype(object)
    assert (cross_products(values) == exact.T @ exact).all()


def test_whitened_vectors_equal_plain_algebra(spark):
    whole, rows = vector_rows(300, 2)
    found = {(r.vec_id, r.component): r for r in whiten(frame(spark, rows)).collect()}
    x = np.floor(1024 * np.array([v for _, v, _ in whole])).astype(np.int64) + 100000
    n, sums = len(x), x.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == n * 8
    for c in range(1, 9):
        expected = (x - sums / n) @ directions[:, -c] / np.sqrt(variances[-c])
        got = np.array([found[k, c].whitened for k in range(n)])
        assert np.allclose(got, expected * np.sign(got @ expected), atol=1e-9)
        assert found[0, c].explained == pytest.approx(variances[-c] / variances.sum())
    assert all(found[k, 1].deviation == sum(int(v) ** 2 for v in n * x[k] - sums) for k in range(n))
    assert {r.n for r in found.values()} == {n} and max(r.identity_error for r in found.values()) < 1e-9


def test_directions_without_variance_are_no_components(spark):
    rows = [(k, [float(k % 2), float(k % 3), 1.0, 0.0], None) for k in range(12)]
    assert {r.component for r in whiten(frame(spark, rows)).collect()} == {1, 2}
    assert whiten(frame(spark, rows[:1])).collect() == []


def test_slices_find_the_nearest_entry():
    rng = np.random.default_rng(3)
    entries = rng.integers(-20, 20, (16, 4))
    entries[9] = entries[2]
    parts = np.concatenate([entries, rng.integers(-60, 60, (2000, 4))])
    squares = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    entry, distance = Slices(entries).nearest(parts)
    assert (entry == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()


@pytest.mark.parametrize("n", [300, 12])
def test_codes_equal_plain_clustering(spark, n):
    whole, rows = vector_rows(n, 4)
    x = np.floor(4096 * np.array([v for _, v, _ in whole])).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(x, 8, axis=1):
        entries = part[:16].copy()
        measure = lambda: ((part[:, None] - entries[None]) ** 2).sum(axis=2)
        for _ in range(6):
            nearest = measure().argmin(axis=1)
            for k in set(nearest):
                entries[k] = part[nearest == k].sum(axis=0) // (nearest == k).sum()
        codes.append(measure().argmin(axis=1))
        errors = errors + measure().min(axis=1)
        books += entries.ravel().tolist()
    labels = Counter()
    for (_, _, label), error in zip(whole, errors):
        labels[label] += int(error)
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    expected = {(k, label, "".join(f"{c[k]:02x}" for c in codes), int(errors[k]), labels[label], digest) for k, _, label in whole}
    assert {tuple(r) for r in compress_vectors(frame(spark, rows)).collect()} == expected


@pytest.mark.parametrize("operator", [whiten, compress_vectors])
def test_no_usable_vectors(spark, operator):
    assert operator(frame(spark, [(1, None, 1)])).collect() == []
    assert operator(frame(spark, [(1, None, 1)]).limit(0)).collect() == []


def test_shards_number_their_documents(spark):
    rng = random.Random(5)
    texts = [None, "", "é" * 50_000, *["text " * rng.randint(0, 9) for _ in range(4000)]]
    # One id has a third of all rows.
    rows = [(k if k % 3 else None, text, "clash") for k, text in enumerate(texts)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)).collect()
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == expected
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    own = Counter(r.shard for r in found if r.doc_id is not None)
    assert set(own) == set(range(8)) and all(abs(n - 333) < 80 for n in own.values())
    assert len({r.shard for r in found if r.doc_id is None}) == 1


def moves(spark, before, after):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'' as text")
    return Counter((r.shard, r.grown_shard) for r in shard_documents(docs, before, after).collect() if r.shard != r.grown_shard)


def test_a_new_shard_takes_from_all_and_nothing_else_moves(spark):
    found = moves(spark, EIGHT_SHARDS, with_region(EIGHT_SHARDS, 8))
    assert set(found) == {(shard, 8) for shard in range(8)}
    assert sum(found.values()) == pytest.approx(20_000 / 9, rel=0.1)


def test_a_changed_weight_moves_rows_of_its_subtree_only(spark):
    heavier = {**EIGHT_SHARDS, "region 1": {"rack 0": {4: 1.0, 5: 1.0}, "rack 1": {6: 1.0, 7: 3.0}}}
    assert weight(heavier) == 10 and shards(heavier) == list(range(8))
    found = moves(spark, EIGHT_SHARDS, heavier)
    # Region 1 grew and, within it, rack 1 and shard 7: nothing moves within region 0 or between 4 and 5.
    assert all(new >= 4 for _, new in found) and not {(4, 5), (5, 4), (7, 6), (6, 5), (7, 4)} & set(found)
    emptied = {**EIGHT_SHARDS, "region 1": {"rack 0": {4: 0.0, 5: 0.0}, "rack 1": {6: 1.0, 7: 1.0}}}
    found = set(moves(spark, EIGHT_SHARDS, emptied))
    # Region 1 weighs less now, so all its shards give rows away, but 6 and 7 none to each other.
    assert all(old >= 4 and new not in (4, 5) for old, new in found) and not {(6, 7), (7, 6)} & found


def test_no_documents_have_no_shards(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
