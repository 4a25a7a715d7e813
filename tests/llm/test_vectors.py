"""Exact vector search and vector codes, against every pair of vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from siteflow.llm import maxscore
from siteflow.llm.vector_codes import codebook_digest, compress_vectors

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label STRING, score INT, code INT"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Made-up vectors with copies, ties, missing components, a large and a short one."""
    rng = np.random.default_rng(3)
    found = [(int(i) * 3 % 1001, rng.normal(0, 0.2, 8).round(1).tolist()) for i in range(700)]
    found += [(2000 + i, found[5][1]) for i in range(40)]
    found += [(3000, None), (3020, [None] * 8), (3040, [1.0] * 7 + [math.nan]), (3060, [math.inf] * 8), (None, [0.5] * 8)]
    found += [(3080, [9e9] + [0.1] * 7), (3100, [0.5, -0.5]), (3120, [])]
    return [(i, v, "ab"[n % 2] if n % 3 else None, n, n) for n, (i, v) in enumerate(found)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame(vectors, SCHEMA).repartition(3)


def integers(vectors: list[tuple], scale: int) -> dict:
    """Whole-number components by id; vectors with missing components are left out."""
    fine = {i: v for i, v, *_ in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    whole = lambda x: max(-(1 << 24), min(1 << 24, math.floor(float(np.float32(x)) * scale)))
    return {i: np.array([whole(x) for x in v] + [0] * (8 - len(v)), np.int64) for i, v in fine.items()}


@pytest.mark.parametrize("queries_per_round", [50_000, 7])
def test_top_k_equals_all_products(spark, vectors, table, monkeypatch, queries_per_round):
    monkeypatch.setattr(maxscore, "QUERIES_PER_ROUND", queries_per_round)
    monkeypatch.setattr(maxscore, "BLOCK_ROWS", 50)
    whole = {i: v for i, v in integers(vectors, 64).items() if i is not None}
    want = {}
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores, 1)}
    got = maxscore.top_k(spark, table, "vec_id % 20 = 0", k=5).collect()
    assert len(got) == len(want)
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got} == want


def test_top_k_of_few_rows(spark, table):
    assert maxscore.top_k(spark, table.where("vec_id IN (20, 40, 41)"), "vec_id % 20 = 0", k=5).count() == 4
    assert maxscore.top_k(spark, table.where("vec_id = 20"), "vec_id % 20 = 0").count() == 0
    assert maxscore.top_k(spark, table.where("vec_id < 0"), "vec_id % 20 = 0").count() == 0


def test_codes_equal_plain_k_means(spark, vectors, table):
    whole = integers(vectors, 256)
    order = sorted(whole, key=lambda i: (i is None, i or 0))
    parts = np.stack([whole[i] for i in order]).reshape(-1, 4, 2)
    books = parts[:16].transpose(1, 0, 2).copy()
    assign = lambda: np.stack([((parts[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(4)], 1)
    for _ in range(2):
        codes = assign()
        for p in range(4):
            for k in set(codes[:, p]):
                mine = parts[codes[:, p] == k, p]
                books[p, k] = mine.sum(0) // len(mine)
    codes = assign()
    errors = sum(((parts[:, p] - books[p][codes[:, p]]) ** 2).sum(1) for p in range(4))
    rows, found = compress_vectors(spark, table, n_parts=4, n_entries=16)
    assert (found == books).all() and len(codebook_digest(found)) == 64
    got = {r["vec_id"]: (list(r["code"]), r["error"]) for r in rows.collect()}
    assert got == {i: (code.tolist(), error) for i, code, error in zip(order, codes, errors.tolist())}


def test_codes_of_few_vectors(spark, table):
    rows, _ = compress_vectors(spark, table.where("vec_id IN (3, 6)"), n_parts=3)
    assert {r["error"] for r in rows.collect()} == {0}
    rows, books = compress_vectors(spark, table.where("vec_id < 0"))
    assert rows.count() == 0 and books.size == 0
