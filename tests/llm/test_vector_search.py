"""Test top-k vector search against brute-force scoring of all pairs."""

import math
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import vector_search
from feedloom.llm.vector_cells import Cells, score_top_k_candidates
from tests.llm.corpora import together
from tests.support import make_df, rows

RNG = np.random.default_rng(5)
RANDOM_VECTORS = list(enumerate(RNG.normal(0, 0.2, (300, 12)).tolist()))
DUPLICATE_VECTORS = [(1000 + n, RANDOM_VECTORS[0][1]) for n in range(150)]
DISCRETE_VECTORS = [
    (2000 + n, vector)
    for n, vector in enumerate((RNG.integers(-1, 2, (60, 12)) / 2).tolist())
]
EDGE_CASE_VECTORS = [
    (3000, []),
    (3010, [0.0] * 12),
    (3020, [0.5, -0.001]),
    (3030, [0.1] * 40),
    (3041, [1e9, -1e9, 1 / 256]),
    (3050, [0.1] * 12),
    (3050, [0.2] * 12),
    (-(2**63), [0.3] * 12),
    (2**63 - 1, [0.3] * 12),
    *(
        (4000 + 10 * n, [9.0, invalid_value])
        for n, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ),
    (4100, None),
    (None, [9.0] * 12),
]
CASES = {
    "one block": (
        RANDOM_VECTORS + DUPLICATE_VECTORS + DISCRETE_VECTORS + EDGE_CASE_VECTORS,
        {"k": 5},
    ),
    "many blocks": (
        RANDOM_VECTORS + DUPLICATE_VECTORS + DISCRETE_VECTORS + EDGE_CASE_VECTORS,
        {"k": 5, "block_vectors": 12},
    ),
    "one bit": (
        RANDOM_VECTORS + DISCRETE_VECTORS,
        {"k": 1, "bits": 1, "block_vectors": 50},
    ),
    "fewer than k": (RANDOM_VECTORS[:3], {"k": 5, "block_vectors": 1}),
    "only empty vectors": ([(0, []), (1, [])], {"k": 5}),
    "only the query": (RANDOM_VECTORS[:1], {"k": 5}),
    "no queries": (RANDOM_VECTORS[1:4], {"k": 5}),
    "no vectors": ([], {"k": 5}),
}


def make_quantized_vectors(records):
    df = make_df("vec_id bigint, embedding array<double>", records)
    return vector_search.quantize(
        df.select("*", *(F.lit(1).alias(name) for name in ("vector", "rank", "x")))
    )


def run_search(records, options):
    vectors_df = make_quantized_vectors(records)
    return rows(
        vector_search.search(
            vector_search.build_approximation_file(vectors_df, **options),
            vectors_df.filter("vec_id % 10 = 0"),
        )
    )


def brute_force(records, k):
    valid_records = [
        row
        for row in records
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    vectors = dict(
        sorted(
            (vec_id, [math.floor(256 * x) for x in vector])
            for vec_id, vector in valid_records
        )
    )
    for query_id in (vec_id for vec_id in vectors if vec_id % 10 == 0):
        candidates = (
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        )


@pytest.fixture(scope="module")
def results():
    return dict(
        zip(CASES, together(*(partial(run_search, *case) for case in CASES.values())))
    )


@pytest.mark.parametrize("name", CASES)
def test_search_matches_brute_force(results, name):
    records, options = CASES[name]
    assert results[name] == list(brute_force(records, options["k"]))


def test_search_prunes_most_blocks():
    vectors_df = make_quantized_vectors(RANDOM_VECTORS)
    approximation_file = vector_search.build_approximation_file(
        vectors_df, k=2, block_vectors=6
    )
    assert (
        vector_search._find_candidate_blocks(
            approximation_file, vectors_df.filter("vec_id < 6")
        ).count()
        < 6 * approximation_file.block_count / 5
    )


@pytest.mark.parametrize("bits", range(1, 9))
def test_score_estimates_are_within_error_bounds(bits):
    vectors, queries = np.random.default_rng(bits).integers(-500, 500, (2, 99, 7))
    estimates, error_bounds = Cells.of(np.arange(99), vectors, bits).estimates(
        np.arange(99) + 99, queries
    )
    assert (np.abs(queries @ vectors.T - estimates) <= error_bounds[:, None]).all()


def test_few_candidates_require_exact_scoring():
    ids = np.arange(2000)
    vectors = np.random.default_rng(0).normal(0, 32, (2000, 64)).astype(np.int64)
    scored_candidates = score_top_k_candidates(
        Cells.of(ids, vectors, 6),
        vectors,
        ids[:20],
        vectors[:20],
        np.full(20, -np.inf),
        5,
    )
    assert 20 * 5 <= scored_candidates.shape[1] < 20 * len(vectors) / 50


def test_raises_on_int64_score_overflow():
    ids = np.arange(2)
    vectors = np.full((2, 2), 2**31)
    with pytest.raises(OverflowError):
        score_top_k_candidates(
            Cells.of(ids, vectors, 6), vectors, ids, vectors, np.full(2, -np.inf), 1
        )
