import math

import numpy as np
import pytest

from starsift.llm import queries, queries_sql, vector_search
from starsift.llm.vector_search import build_vector_index, to_fixed_point, search
from tests.support import assert_same_rows, rows_of

VECTOR_SCHEMA = "vec_id long, vector array<long>, row string, score string"
QUERY_SCHEMA = VECTOR_SCHEMA.replace("vec_id", "query_id")


def brute_force(rows, query_rows, k):
    def get_valid_vectors(records):
        return {
            (i, tuple(v)) for i, v in records if None not in (i, v) and None not in v
        }

    for query_id, query in get_valid_vectors(query_rows):
        candidates = [
            (i, vector) for i, vector in get_valid_vectors(rows) if i != query_id
        ]
        scores = sorted(
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in candidates
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        )


def build_and_search(frame, rows, query_rows, **index_options):
    vectors = frame([(*row, "a", "b") for row in rows], VECTOR_SCHEMA)
    query_vectors = frame([(*row, "a", "b") for row in query_rows], QUERY_SCHEMA)
    return search(build_vector_index(vectors, **index_options), query_vectors)


@pytest.mark.parametrize("cells", [8, 256])
def test_results_are_exact_regardless_of_cell_count(frame, monkeypatch, cells):
    monkeypatch.setattr(vector_search, "_QUERIES_PER_BLOCK", 5)
    random_vectors = np.random.default_rng(0).integers(-900, 900, (300, 6)).tolist()
    duplicates = [(1000 + n, [800] * 6) for n in range(150)]
    edge_cases = [
        (-1, [0] * 6),
        (-2, []),
        (-3, [999]),
        (-4, None),
        (-5, [1, None]),
        (None, [900] * 6),
    ]
    rows = [
        *enumerate(random_vectors),
        *duplicates,
        *edge_cases,
        duplicates[0],
        (0, random_vectors[0]),
    ]
    query_rows = [
        *rows[:5],
        duplicates[0],
        duplicates[-1],
        *edge_cases,
        rows[0],
        (5000, [1] * 9),
    ]
    assert_same_rows(
        build_and_search(frame, rows, query_rows, k=3, cells=cells),
        brute_force(rows, query_rows, 3),
    )


def test_prunes_most_candidates_before_exact_scoring(frame, monkeypatch):
    pair_counts = []
    exact_scores = vector_search._exact_scores

    def exact_scores_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return exact_scores(pairs, *args)

    monkeypatch.setattr(vector_search, "_exact_scores", exact_scores_spy)
    rows = list(
        enumerate(np.random.default_rng(1).integers(-900, 900, (3000, 16)).tolist())
    )
    assert_same_rows(
        build_and_search(frame, rows, rows[:10]), brute_force(rows, rows[:10], 10)
    )
    assert sum(pair_counts) < 0.01 * 10 * len(rows)


def test_handles_fewer_than_k_candidates_and_empty_input(frame):
    rows = [(0, [1, 2]), (1, [-3, 1])]
    assert rows_of(build_and_search(frame, rows, rows[:1])) == [(0, 1, 1, -1)]
    assert (
        build_and_search(frame, [], rows).isEmpty()
        and build_and_search(frame, rows, []).isEmpty()
    )


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_vectors(frame):
    float_vectors = [[0.5, -0.0001], [], None, [None], [math.nan], [1.0, -math.inf]]
    result = frame([(v,) for v in float_vectors], "v array<float>").select(
        to_fixed_point("v")
    )
    assert [v for (v,) in rows_of(result)] == [[512, -1], [], None, None, None, None]


def test_nearest_embeddings_match_sql_on_sample_data(spark, sample_dir, sample_sql):
    expected = sample_sql(queries_sql.NEAREST_EMBEDDINGS)
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir), expected)
