"""Tests for block-partitioned matrix factorization: factors, shuffle volume and scratch cleanup."""

import pathlib
import random
from urllib.parse import urlparse

import numpy as np
import pytest

from starsift.models import recommender
from starsift.models.factorization import FactorizationConfig, prepared
from starsift.models.least_squares import refit_rule
from starsift.operators import arrays
from starsift.operators.blocks import UpdateRule, in_tiles
from starsift.operators.joins import HOT_KEY_SETTING
from starsift.sources.scratch import materialize
from starsift.sources.sizing import SMALL_INPUT_SETTING
from tests.support import assert_same_rows, measure_shuffle_writes


def make_dense_ratings(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "concat('u', pmod(hash(id, 1), 300)) AS user_id",
        "concat('b', pmod(hash(id, 2), 200)) AS business_id",
        "double(1 + pmod(hash(id, 3), 5)) AS stars",
    )


@pytest.mark.parametrize("busy_from", [1_000, 25])
def test_each_node_aggregates_over_all_its_edges(frame, configure, busy_from):
    configure({HOT_KEY_SETTING: busy_from, SMALL_INPUT_SETTING: -1})
    randrange = random.Random(0).randrange
    edges = [
        (randrange(40), randrange(30), float(randrange(5))) for _ in range(200)
    ] + [(1, 2, 3.0)] * 60
    sum_rule = UpdateRule(np.multiply, lambda sums, state, constants: sums, shown=1)
    with in_tiles(frame(edges, "source long, target long, weight double")) as (
        sources,
        targets,
    ):
        initial_state = sources.nodes().selectExpr(
            "node", "array(double(node)) AS state"
        )
        result = sources.receive(
            sum_rule, targets.relay(sum_rule, sources.send(sum_rule, initial_state))
        )
        matrix = np.zeros((40, 30))
        for source, target, weight in edges:
            matrix[source, target] += weight
        sums = matrix @ matrix.T @ np.arange(40)
        expected = {(source, sums[source]) for source, _, _ in edges}
        assert_same_rows(result.selectExpr("node", "state[0]"), expected)


def test_fit_shuffles_factors_but_not_ratings(spark, configure):
    configure({SMALL_INPUT_SETTING: -1})
    with prepared(make_dense_ratings(spark, 30_000)) as factorizer:
        shuffle_rows, shuffle_bytes = measure_shuffle_writes(
            spark, lambda: factorizer.fit(FactorizationConfig(iterations=2))
        )
    assert 0 < shuffle_rows < 30_000 and shuffle_bytes < 80 * 30_000


def test_fit_does_not_shuffle_initial_or_final_user_factors(spark, configure):
    configure({SMALL_INPUT_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    ratings = spark.range(20_000).selectExpr(
        "string(id) AS user_id",
        "string(id % 3) AS business_id",
        "1 + id / 5e3 AS stars",
    )
    with prepared(ratings) as factorizer:
        index = factorizer.index()
        results = []
        config = FactorizationConfig(iterations=1)
        shuffle_rows, shuffle_bytes = measure_shuffle_writes(
            spark, lambda: results.append(factorizer.fit(config))
        )
    assert shuffle_rows < 1.5 * 20_000 and shuffle_bytes < 40 * 20_000
    assert_same_rows(results[0].filter("size(factor) = 10").drop("factor"), index)


def test_ratings_with_null_id_produce_no_factors(frame, configure):
    configure({SMALL_INPUT_SETTING: -1})
    rows = [
        ("u", "b", 4.0),
        (None, "c", 1.0),
        *[(f"v{n}", None, 2.0) for n in range(20)],
    ]
    ratings = frame(rows, "user_id string, business_id string, stars double")
    factors = recommender.train(ratings, FactorizationConfig(iterations=1)).factors
    assert_same_rows(factors.select("kind", "id"), [("user", "u"), ("business", "b")])


def test_user_factors_are_preaggregated_for_popular_businesses(frame):
    rng = np.random.default_rng(0)
    user_factors = rng.random((3_000, 10))
    rule = refit_rule(10, 0.2)
    pairs = [(user, user % 3) for user in range(3_000)] + [
        (n, 3 + n % 20) for n in range(60)
    ]
    edges = [(*pair, float(rng.integers(1, 6)), 1.0) for pair in pairs + pairs[::50]]
    edges_df = frame(edges, "source long, target long, stars double, times double")
    with in_tiles(edges_df) as (users, businesses):
        initial_state = frame(
            enumerate(user_factors.tolist()), "node long, state array<double>"
        )
        messages = users.send(rule, initial_state)
        assert (
            sum(len(message.numbers) for message in messages.collect())
            < user_factors.size / 5
        )
        business_factors = dict(businesses.receive(rule, messages).collect())
    assert len(business_factors) == 23
    for business, factor in business_factors.items():
        in_edges = [edge for edge in edges if edge[1] == business]
        matrix = user_factors[[edge[0] for edge in in_edges]]
        stars = [edge[2] for edge in in_edges]
        gradient = matrix.T @ (matrix @ factor - stars) / len(
            in_edges
        ) + 0.2 * np.array(factor)
        assert abs(np.minimum(gradient, factor)).max() < 1e-10


@pytest.mark.parametrize(
    "numbers",
    [
        np.empty(0),
        np.array([0.0, -0.0, 5e-324, np.nan, -np.inf]),
        np.random.default_rng(0).normal(size=(20_000, 10)).T,
        np.arange(-5, 70_000, dtype=np.int32)[::3],
    ],
)
def test_array_serialization_round_trip_is_lossless(numbers):
    deserialized = arrays.from_bytes(arrays.to_bytes(numbers))
    assert (
        deserialized.dtype == numbers.dtype
        and deserialized.tobytes() == numbers.tobytes()
    )


def test_shuffled_factors_are_smaller_than_raw_doubles(spark, frame):
    user_factors = np.random.default_rng(0).random((3_000, 10))
    rule = refit_rule(10, 0.2)
    edges = spark.range(3_000).selectExpr(
        "id AS source", "id AS target", "3D AS stars", "1D AS n"
    )
    with in_tiles(edges) as (users, businesses):
        initial_state = frame(
            enumerate(user_factors.tolist()), "node long, state array<double>"
        )
        messages = materialize(users.send(rule, initial_state))
        _, shuffle_bytes = measure_shuffle_writes(
            spark, businesses.receive(rule, messages).collect
        )
    assert 0 < shuffle_bytes < 0.9 * user_factors.nbytes


def test_tuning_cleans_up_trial_scratch_data(spark):
    scratch_dir = pathlib.Path(
        urlparse(materialize(spark.range(1)).inputFiles()[0]).path
    ).parents[1]
    existing_markers = set(scratch_dir.rglob("_SUCCESS"))
    ratings = make_dense_ratings(spark, 1_000)
    trials = recommender.tune(ratings, ratings, ranks=[2], penalties=[0.1, 0.2])
    assert [trial.validation_rows for trial in trials] == [1_000, 1_000]
    for marker in set(scratch_dir.rglob("_SUCCESS")) - existing_markers:
        assert not {"factor", "stars"} & set(
            spark.read.parquet(str(marker.parent)).columns
        )
