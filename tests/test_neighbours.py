"""Tests that compare pruned nearest-neighbour search with brute-force search."""

import numpy as np
import pytest

from starsift.operators.neighbours import top_cosine_neighbours, top_inner_products
from starsift.operators.vector_index import by_length, by_pivot
from starsift.sources.scratch import materialize
from starsift.sources.sizing import SMALL_INPUT_SETTING
from tests.support import assert_same_rows, measure_shuffle_writes


def vectors(prefix, count, seed, signed):
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(count, 4)) * rng.lognormal(sigma=0.3, size=(count, 1))
    matrix[0] = 0
    matrix[1 : count // 3] = matrix[1]
    rows = (matrix if signed else abs(matrix)).tolist()
    return {f"{prefix}{i}": row for i, row in enumerate(rows)}


def directions(items):
    return {i: np.divide(v, np.linalg.norm(v) or 1).tolist() for i, v in items.items()}


def brute_force(queries, items, k, excluded):
    rows = []
    for query, query_vector in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query_vector, item_vector, strict=True)), item)
            for item, item_vector in items.items()
            if (query, item) not in excluded
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        rows += [(query, rank, item, -score) for rank, (score, item) in top_k]
    return rows


@pytest.mark.parametrize(
    ("cell_size", "signed"), [(4, False), (25, True), (10_000, False)]
)
def test_search_is_exact_with_duplicates_zero_vectors_and_exclusions(
    frame, cell_size, signed
):
    queries = vectors("q", 150, 1, signed)
    items = vectors("i", 600, 2, signed)
    top_matches = brute_force(queries, items, 3, set())
    excluded = {(query, item) for query, _, item, _ in top_matches[::2]}
    excluded |= {("q60", item) for item in items} | {
        ("q61", item) for item in list(items)[4:]
    }
    excluded |= {("q62", "no such item"), ("no such query", "i1")}

    actual = top_inner_products(
        frame(queries.items(), "query string, vector array<double>"),
        frame(items.items(), "item string, vector array<double>"),
        frame(excluded, "query string, item string"),
        k=10,
        cell_size=cell_size,
    )
    assert_same_rows(actual, brute_force(queries, items, 10, excluded))


def test_exclusions_for_pruned_items_are_not_shuffled(spark, frame, configure):
    configure({SMALL_INPUT_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": 1})
    queries = {f"q{n}": [1.0, 1.0 + n / 100] for n in range(100)}
    items = {f"i{n}": [0.99**n, 0.99**n] for n in range(1_000)}
    excluded = [
        (query, f"i{n}") for query in queries for n in (3, 3, *range(500, 1_000))
    ]
    actual = []

    def run_search():
        top_k_df = top_inner_products(
            frame(queries.items(), "query string, vector array<double>"),
            frame(items.items(), "item string, vector array<double>"),
            materialize(frame(excluded, "query string, item string")),
            k=10,
            cell_size=64,
        )
        actual.extend(map(tuple, top_k_df.collect()))

    shuffled_rows, _ = measure_shuffle_writes(spark, run_search)
    assert_same_rows(actual, brute_force(queries, items, 10, set(excluded)))
    assert shuffled_rows < len(excluded) / 4


@pytest.mark.parametrize(("cell_size", "signed"), [(3, True), (25, False)])
def test_cosine_search_is_exact_with_duplicate_and_zero_vectors(
    frame, at_scale, cell_size, signed
):
    items = directions(vectors("i", 400, 3, signed))
    items_df = frame(items.items(), "item string, vector array<double>")
    assert_same_rows(
        top_cosine_neighbours(items_df, 10, cell_size),
        brute_force(items, items, 10, set()),
    )


def test_approximate_search_shuffles_few_candidates_beyond_top_k(
    spark, frame, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    matrix = abs(np.random.default_rng(8).normal(size=(3_000, 6)))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    items = [(str(i), vector) for i, vector in enumerate(matrix.tolist())]
    items_df = frame(items, "item string, vector array<double>")
    actual = []
    shuffled_rows, _ = measure_shuffle_writes(
        spark,
        lambda: actual.extend(
            top_cosine_neighbours(items_df, 10, exact=False).collect()
        ),
    )

    index, assignments_df = by_pivot(items_df)
    cells = np.array(sorted(assignments_df.selectExpr("int(item)", "cell").collect()))[
        :, 1
    ]
    candidate_mask = index.promising(matrix, np.full(len(matrix), 10))[:, cells]
    expected = [
        (str(query), rank, str(item), cosines[item])
        for query, cosines in enumerate(np.where(candidate_mask, matrix @ matrix.T, -1))
        for rank, item in enumerate(np.argsort(-cosines)[:10], start=1)
    ]
    assert_same_rows([*map(tuple, actual)], expected)
    assert shuffled_rows < 3 * len(expected)


def test_multi_block_cells_are_fully_searched(frame, at_scale):
    items = directions(vectors("i", 20_000, 4, True))
    queries = dict(list(vectors("q", 12, 5, True).items())[3:])
    actual = top_inner_products(
        frame(queries.items(), "query string, vector array<double>"),
        frame(items.items(), "item string, vector array<double>"),
        frame([], "query string, item string"),
        k=5,
    )
    assert_same_rows(actual, brute_force(queries, items, 5, set()))


@pytest.mark.parametrize(
    ("build_index", "prepare"), [(by_length, dict), (by_pivot, directions)]
)
def test_indexes_prune_most_items(frame, build_index, prepare):
    items = prepare(dict(list(vectors("i", 6000, 6, False).items())[2000:]))
    index, _ = build_index(
        frame(items.items(), "item string, vector array<double>"), 32
    )
    matrix = np.array(list(items.values()))
    thresholds = np.sort(matrix[:100] @ matrix.T, axis=1)[:, -10]
    assert (index.reachable(matrix[:100], thresholds) @ index.sizes).mean() < len(
        items
    ) / 10


def test_probing_nearest_cells_has_high_recall_and_sublinear_cost(frame):
    def measure_candidates_per_query(count):
        matrix = abs(np.random.default_rng(7).normal(size=(count, 10)))
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        rows = [(str(i), vector) for i, vector in enumerate(matrix.tolist())]
        index, assignments_df = by_pivot(
            frame(rows, "item string, vector array<double>")
        )
        cells = np.array(
            sorted(assignments_df.selectExpr("int(item)", "cell").collect())
        )[:, 1]
        probe_mask = index.promising(matrix[:200], np.full(200, 11))
        neighbours = np.argsort(matrix[:200] @ matrix.T, axis=1)[:, -11:-1]
        assert np.take_along_axis(probe_mask, cells[neighbours], axis=1).mean() > 0.95
        return (probe_mask @ index.sizes).mean()

    assert measure_candidates_per_query(50_000) < 6 * measure_candidates_per_query(
        2_000
    )
