"""Tests for the rating model and its recommendations, checked with NumPy on the saved factors."""

import collections
import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from starsift.jobs import export
from starsift.models import least_squares, recommendations, recommender
from starsift.models.fold_in import fold_in
from starsift.models.ratings import filter_valid_ratings
from starsift.models.recommender import RatingModel
from starsift.operators import joins
from starsift.operators.joins import HOT_KEY_SETTING
from starsift.plans import recommending
from starsift.plans.recommending_sql import RATINGS
from starsift.sources.scratch import materialize
from starsift.sources.sizing import SMALL_INPUT_SETTING
from starsift.sources.tables import Tables
from tests.support import assert_same_rows, rows_of, run_sql, measure_shuffle_writes

RATING_SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, lot long"
)
FACTOR_SCHEMA = (
    "kind string, id string, idx long, train_rows long, factor array<double>"
)


def get_model_factors(model):
    factors = {"user": {}, "business": {}}
    for row in model.factors.collect():
        factors[row.kind][row.id] = np.array(row.factor)
    return factors["user"], factors["business"]


def get_top_unrated_businesses(model, rating_rows):
    """Return each user's top ten unrated businesses as ``(business, score)`` pairs."""
    users, businesses = get_model_factors(model)
    rated = {(user, business) for _, user, business, _, _ in rating_rows}
    return {
        user: sorted(
            (
                (b, (user_factor * v).sum())
                for b, v in businesses.items()
                if (user, b) not in rated
            ),
            key=lambda candidate: (-candidate[1], candidate[0]),
        )[:10]
        for user, user_factor in users.items()
    }


@pytest.fixture(scope="module")
def ratings(sample_dir):
    rows = rows_of(run_sql(RATINGS, sample_dir))
    return [row for row in rows if row[-1] < 80], [row for row in rows if row[-1] >= 80]


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("recommender"))
    factor_rows = rows_of(recommending.train_recommender(spark, sample_dir, model_dir))
    return RatingModel.load(spark, model_dir), factor_rows


@pytest.fixture(scope="module")
def model(trained):
    return trained[0]


def test_training_fits_non_negative_factors_for_every_id(trained, ratings):
    (model, factor_rows), (train, _) = trained, ratings
    counts = collections.Counter(("user", row[1]) for row in train)
    counts += collections.Counter(("business", row[2]) for row in train)
    assert {row[:2]: row[2] for row in factor_rows} == counts
    assert all(len(row[3:]) == 10 and min(row[3:]) >= 0 for row in factor_rows)
    users, businesses = get_model_factors(model)
    errors = [stars - users[u] @ businesses[b] for _, u, b, stars, _ in train]
    assert math.sqrt(np.mean(np.square(errors))) < 0.8 * np.std(
        [row[3] for row in train]
    )


def test_predictions_cover_known_ids_and_beat_mean_baseline(
    spark, sample_dir, model, ratings
):
    users, businesses = get_model_factors(model)
    expected = [
        (review, user, business, stars, users[user] @ businesses[business])
        for review, user, business, stars, _ in ratings[1]
        if user in users and business in businesses
    ]
    assert len(expected) < len(ratings[1])
    assert_same_rows(recommending.predict_ratings(spark, sample_dir), expected)
    stars, predictions = np.array([row[3:] for row in expected]).T
    assert math.sqrt(np.mean((stars - predictions) ** 2)) < 0.87 * stars.std()


def test_model_saves_without_shuffle_and_round_trips(spark, frame, tmp_path):
    rows = [
        (kind, str(n), n, 1, [n / 2, 1.0])
        for kind in ("user", "business")
        for n in range(9)
    ]
    fitted = RatingModel(materialize(frame(rows, FACTOR_SCHEMA).repartition(3)))
    assert measure_shuffle_writes(spark, lambda: fitted.save(str(tmp_path))) == (0, 0)
    loaded = RatingModel.load(spark, str(tmp_path))
    rating = ("r", "2", "6", 5.0, 0)
    assert_same_rows(loaded.factors, rows)
    assert_same_rows(loaded.predict(frame([rating], RATING_SCHEMA)), [(*rating, 4.0)])


def test_errors_are_bucketed_by_training_row_count(spark, sample_dir, trained, ratings):
    (users, businesses), buckets = get_model_factors(
        trained[0]
    ), collections.defaultdict(list)
    train_counts = {row[:2]: row[2] for row in trained[1]}
    for _, user, business, stars, _ in ratings[1]:
        if user in users and business in businesses:
            for entity_key in (("user", user), ("business", business)):
                bucket = entity_key[0], 1 << (train_counts[entity_key].bit_length() - 1)
                buckets[bucket].append((stars, users[user] @ businesses[business]))
    expected = []
    for bucket, pairs in buckets.items():
        stars, predictions = np.array(pairs).T
        mse = np.mean((stars - predictions) ** 2)
        r2 = 1 - mse / stars.var() if stars.var() else None
        expected.append((*bucket, len(pairs), math.sqrt(mse), r2))
    assert_same_rows(recommending.rating_error_by_activity(spark, sample_dir), expected)


def test_factors_are_independent_of_salting_and_partitioning(
    frame, model, ratings, configure
):
    configure(
        {
            HOT_KEY_SETTING: 300,
            SMALL_INPUT_SETTING: -1,
            "spark.sql.shuffle.partitions": 3,
        }
    )
    salted = recommender.train(frame(ratings[0][::-1], RATING_SCHEMA))
    for actual, expected in zip(
        get_model_factors(salted), get_model_factors(model), strict=True
    ):
        assert actual.keys() == expected.keys()
        assert max(abs(actual[key] - expected[key]).max() for key in expected) < 1e-9


def test_rmse_is_comparable_to_mllib_als(frame, model, ratings):
    def to_als_input(rows):
        return frame(rows, RATING_SCHEMA).selectExpr(
            "hash(user_id) AS user", "hash(business_id) AS item", "stars AS rating"
        )

    als = ALS(
        maxIter=8, regParam=0.2, nonnegative=True, coldStartStrategy="drop", seed=1
    )
    predictions = (
        als.setNumBlocks(2)
        .fit(to_als_input(ratings[0]))
        .transform(to_als_input(ratings[1]))
    )
    count, rmse = predictions.selectExpr(
        "count(*)", "sqrt(avg(pow(rating - prediction, 2)))"
    ).first()
    metrics = model.evaluate(frame(ratings[1], RATING_SCHEMA)).first()
    assert metrics.n == count and metrics.rmse < 1.02 * rmse


def test_nnls_solver_reaches_constrained_minimum():
    rng = np.random.default_rng(0)
    gram_factors = rng.normal(size=(5000, 10, 4))
    linear = rng.normal(size=(5000, 10))
    quadratic = gram_factors @ gram_factors.transpose(0, 2, 1) + 0.01 * np.eye(10)
    solutions = least_squares._solve_nnls(quadratic, linear)
    gradient = np.einsum("uij,uj->ui", quadratic, solutions) - linear
    assert solutions.min() == 0 and abs(np.minimum(gradient, solutions)).max() < 1e-8


def test_recommends_top_unreviewed_businesses(spark, sample_dir, model, ratings):
    expected = [
        (user, rank, *candidate)
        for user, top_k in get_top_unrated_businesses(
            model, [*ratings[0], *ratings[1]]
        ).items()
        for rank, candidate in enumerate(top_k, start=1)
    ]
    assert_same_rows(recommending.recommend_businesses(spark, sample_dir), expected)


def test_users_with_few_candidates_get_fewer_recommendations(
    spark, odd_dir, at_scale, tmp_path
):
    actual = recommending.recommend_businesses(spark, odd_dir, str(tmp_path))
    user_recs = get_top_unrated_businesses(
        RatingModel.load(spark, str(tmp_path)), rows_of(run_sql(RATINGS, odd_dir))
    )
    assert {len(top_k) for top_k in user_recs.values()} >= {0, 1, 6}
    expected = [
        (u, rank, *c)
        for u, top_k in user_recs.items()
        for rank, c in enumerate(top_k, start=1)
    ]
    assert_same_rows(actual, expected)


def test_ranking_quality_matches_reference_ndcg(spark, sample_dir, model, ratings):
    (train, test), (users, businesses) = ratings, get_model_factors(model)
    rated = {row[1:3] for row in train}
    relevant_by_user = collections.defaultdict(set)
    for _, user, business, stars, _ in test:
        if (
            stars > 3
            and user in users
            and business in businesses
            and (user, business) not in rated
        ):
            relevant_by_user[user].add(business)
    user_recs = get_top_unrated_businesses(model, train)
    expected = []
    for user, relevant in relevant_by_user.items():
        ranked_ids = [business for business, _ in user_recs[user]]
        gains = [
            1 / math.log2(i + 2)
            for i, business in enumerate(ranked_ids)
            if business in relevant
        ]
        idcg = sum(1 / math.log2(i + 2) for i in range(min(10, len(relevant))))
        expected.append(
            (user, len(relevant), ",".join(ranked_ids), len(gains), sum(gains) / idcg)
        )
    assert_same_rows(
        recommending.recommender_ranking_quality(spark, sample_dir), expected
    )


def test_ranking_quality_does_not_shuffle_ids_of_train_only_pairs(
    spark, frame, configure
):
    configure({SMALL_INPUT_SETTING: -1})
    ids = [hashlib.sha256(bytes(i)).hexdigest() for i in range(2_000)]
    rows = [("user", user_id, n, 1, [1.0]) for n, user_id in enumerate(ids[:200])]
    rows += [
        ("business", business_id, n, 1, [2_000.0 - n])
        for n, business_id in enumerate(ids)
    ]
    model = RatingModel(frame(rows, FACTOR_SCHEMA))
    users = model.factors.filter("kind = 'user'").selectExpr("id AS user_id")
    low_score_df = model.factors.filter("idx >= 1500").selectExpr("id AS business_id")
    train = materialize(
        users.crossJoin(low_score_df).orderBy(F.hash("user_id", "business_id"))
    )
    positives = [(None, ids[0], ids[n], 5.0, 0) for n in (2, 2, 50, 1_600)]
    test = frame([*positives, (None, ids[1], ids[1_700], 5.0, 0)], RATING_SCHEMA)
    actual = []

    _, shuffled_bytes = measure_shuffle_writes(
        spark,
        lambda: actual.extend(
            recommendations.ranking_metrics(model, train, test).collect()
        ),
    )
    assert_same_rows(
        actual, [(ids[0], 2, ",".join(ids[:10]), 1, 0.5 / (1 + 1 / math.log2(3)))]
    )
    assert shuffled_bytes < 30 * train.count()


def test_subtract_rows_handles_hash_collisions(frame, at_scale):
    # Spark's hash skips nulls, so the first two left rows have the same hash as a right row.
    left = [("a", None), (None, "a"), ("a", "b"), ("b", "a"), ("b", "a")]
    right = [(None, "a"), *[("a", "b")] * 5, ("c", "c")]
    actual = joins.subtract_rows(
        *(frame(rows, "one string, two string") for rows in (left, right))
    )
    assert_same_rows(actual, [row for row in left if row != ("a", "b")])


def test_similar_businesses_have_highest_cosine_similarity(spark, sample_dir, model):
    _, businesses = get_model_factors(model)
    unit_vectors = {
        b: vector / (np.linalg.norm(vector) or 1) for b, vector in businesses.items()
    }
    actual = rows_of(recommending.similar_businesses(spark, sample_dir))
    assert len({(business, other) for business, _, other, _ in actual}) == 10 * len(
        unit_vectors
    )
    cosines = {
        a: sorted(
            (unit_vectors[a] @ unit_vectors[b] for b in unit_vectors if b != a),
            reverse=True,
        )
        for a in unit_vectors
    }
    for business, rank, other, similarity in actual:
        assert other != business and 0 <= similarity <= 1
        assert similarity == pytest.approx(
            unit_vectors[business] @ unit_vectors[other], abs=1e-12
        )
        assert similarity == pytest.approx(cosines[business][rank - 1], abs=1e-12)


def test_similar_businesses_have_high_recall_with_approximate_search(spark, sample_dir):
    large_sample_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    model = recommender.train(
        filter_valid_ratings(Tables(spark, large_sample_dir).reviews)
    )
    _, businesses = get_model_factors(model)
    unit_vectors = np.array(
        [vector / (np.linalg.norm(vector) or 1) for vector in businesses.values()]
    )
    thresholds = dict(
        zip(
            businesses,
            np.sort(unit_vectors @ unit_vectors.T, axis=1)[:, -11],
            strict=True,
        )
    )
    actual = rows_of(recommendations.similar_businesses(model))
    assert len(actual) == 10 * len(businesses) > 20_000
    assert (
        np.mean(
            [cosine >= thresholds[business] - 1e-12 for business, *_, cosine in actual]
        )
        > 0.95
    )


def test_duplicate_and_zero_factors_break_ties_by_id(frame):
    factors = {
        **{f"t{n}": [2.0, 0.0] for n in range(5)},
        "up": [3.0, 4.0],
        "zero": [0.0, 0.0],
    }
    rows = [("business", business, factor) for business, factor in factors.items()]
    model = RatingModel(frame(rows, "kind string, id string, factor array<double>"))
    similarity = {"up": 0.6, "zero": 0.0}
    expected = [
        (business, rank, neighbour, similarity.get(business, 1.0))
        for business in factors
        for rank, neighbour in enumerate(
            [b for b in ("t0", "t1", "t2") if b != business][:2], start=1
        )
    ]
    assert_same_rows(recommendations.similar_businesses(model, k=2), expected)


def test_fold_in_minimises_user_loss_and_preserves_other_factors(frame, model, ratings):
    train, (users, businesses) = ratings[0], get_model_factors(model)
    existing_user, business_id = train[0][1:3]
    added = [(existing_user, business_id, 1.0)] * 2 + [
        ("newcomer", business_id, 5.0),
        ("grump", business_id, 0.0),
    ]
    added += [("newcomer", business, 2.0) for business in list(businesses)[:12]]
    new_rows = [
        (None, *rating, 0) for rating in [*added, ("stranger", "unknown business", 4.0)]
    ]
    refreshed, losses = fold_in(
        model, frame(train, RATING_SCHEMA), frame(new_rows, RATING_SCHEMA)
    )

    new_users, new_businesses = get_model_factors(refreshed)
    expected = []
    for user in (existing_user, "newcomer", "grump"):
        old_ratings = [row[1:4] for row in train if row[1] == user]
        user_ratings = old_ratings + [rating for rating in added if rating[0] == user]
        matrix, stars = np.array([businesses[b] for _, b, _ in user_ratings]), [
            s for _, _, s in user_ratings
        ]
        old_factor, new_factor = users.pop(user, np.zeros(10)), new_users.pop(user)
        gradient = (
            matrix.T @ (matrix @ new_factor - stars) / len(user_ratings)
            + 0.2 * new_factor
        )
        assert abs(np.minimum(gradient, new_factor)).max() < 1e-8
        loss = [
            np.mean((matrix @ x - stars) ** 2) + 0.2 * x @ x
            for x in (old_factor, new_factor)
        ]
        expected.append(
            (user, len(old_ratings), len(user_ratings) - len(old_ratings), *loss)
        )
    assert_same_rows(losses, expected)
    np.testing.assert_equal((new_users, new_businesses), (users, businesses))
    indexes = [row.idx for row in refreshed.factors.filter("kind = 'user'").collect()]
    assert sorted(indexes) == list(range(len(users) + 3))


def test_fold_in_shuffles_ratings_once_by_user_and_once_by_business(
    spark, frame, configure
):
    configure({SMALL_INPUT_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": 1})
    factors = np.random.default_rng(0).random((200, 10))
    rows = [
        (kind, str(i), i, 200, factor)
        for kind in ("user", "business")
        for i, factor in enumerate(factors.tolist())
    ]
    schema = "kind string, id string, idx long, train_rows long, factor array<double>"
    train = spark.range(40_000).selectExpr(
        "string(id % 200) AS user_id",
        "string(id div 200) AS business_id",
        "3D AS stars",
    )
    model = RatingModel(frame(rows, schema))
    new_ratings = train.filter("business_id = '0'")
    losses = []
    shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: losses.append(fold_in(model, train, new_ratings)[1])
    )

    business_factors = factors[[0, *range(200)]]
    expected = [
        (
            str(i),
            200,
            1,
            np.mean((business_factors @ old_factor - 3) ** 2)
            + 0.2 * old_factor @ old_factor,
        )
        for i, old_factor in enumerate(factors)
    ]
    assert_same_rows(losses[0].drop("loss_after"), expected)
    assert shuffled_rows < 2.5 * 40_000


def test_fitted_and_exported_models_share_test_set_shuffles(spark, configure, tmp_path):
    configure({SMALL_INPUT_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    columns = (
        "string(id % 21) AS user_id",
        "string(id % 20) AS business_id",
        "3D AS stars",
    )
    train, test = (spark.range(size).selectExpr(*columns) for size in (20, 21_000))
    actual = []

    def collect_scores():
        scored_df = export._score_rating_model_export(
            train, test, str(tmp_path / "export")
        )
        actual.extend(rows_of(scored_df.select("fitted", "exported")))

    shuffled_rows, _ = measure_shuffle_writes(spark, collect_scores)
    assert len(actual) == 20_000 and all(
        0 < fitted == exported for fitted, exported in actual
    )
    assert shuffled_rows < 2.5 * 21_000


def test_tuning_saves_model_with_lowest_rmse_hyperparameters(
    spark, sample_dir, ratings, tmp_path
):
    trials = recommending.recommender_tuning(spark, sample_dir, str(tmp_path)).collect()
    fit_rows = [row for row in ratings[0] if row[-1] < 64]
    users = {row[1] for row in fit_rows}
    businesses = {row[2] for row in fit_rows}
    stars = [
        s
        for _, u, b, s, bucket in ratings[0]
        if bucket >= 64 and u in users and b in businesses
    ]
    assert [(t.fit_rows, t.validation_rows) for t in trials] == [
        (len(fit_rows), len(stars))
    ] * 6
    (best_trial,) = [trial for trial in trials if trial.best]
    assert best_trial.rmse == min(trial.rmse for trial in trials) < np.std(stars)
    saved_users, _ = get_model_factors(RatingModel.load(spark, str(tmp_path)))
    assert saved_users.keys() == {row[1] for row in ratings[0]}
    assert {len(factor) for factor in saved_users.values()} == {best_trial.rank}


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (recommending.predict_ratings, 0),
        (recommending.recommender_ranking_quality, 0),
        (recommending.similar_businesses, 0),
        (recommending.recommender_refresh, 0),
        (recommending.recommender_tuning, 6),
    ],
)
def test_queries_handle_empty_tables(spark, empty_dir, query, rows):
    assert len(rows_of(query(spark, empty_dir))) == rows
