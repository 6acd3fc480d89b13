"""Test distributions, fits, confidence bands and sketches against NumPy or exact counts."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.analytics import words
from starsift.functions.columns import to_aliased_columns
from starsift.operators import distributions, evaluation, regression
from starsift.operators.bootstrap import bootstrap_bands
from starsift.plans import (
    common_sql,
    places,
    places_sql,
    trends,
    users,
    users_sql,
    vocabulary,
)
from tests.support import assert_same_rows, rows_of, run_sql


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    x = rng.lognormal(size=400).round(1)
    return x, 2 * x + rng.normal(size=400) * (1 + x)


@pytest.fixture(scope="module")
def table(frame, points):
    rows = [(x, y, 0.1, None) for x, y in zip(*points, strict=True)] + [
        (None, None, None, None)
    ]
    return frame(rows, "x double, y double, constant double, missing double")


@pytest.mark.parametrize("bins", [None, 7])
def test_histogram_matches_numpy(table, points, bins):
    y = points[1]
    n_bins = bins or min(
        len(np.histogram_bin_edges(y, "fd")) - 1, distributions.MAX_BINS
    )
    (counts, edges), (densities, _) = np.histogram(y, n_bins), np.histogram(
        y, n_bins, density=True
    )
    expected = [
        ("y", i + 1, *edges[i : i + 2], counts[i], densities[i]) for i in range(n_bins)
    ]
    histogram_df = distributions.histogram(table, ["y", "constant", "missing"], bins)
    assert_same_rows(histogram_df, [*expected, ("constant", 1, 0.1, 0.1, 400, None)])


def test_histogram_falls_back_to_sqrt_rule_when_iqr_is_zero(frame):
    histogram_df = distributions.histogram(frame([(0,)] * 10 + [(9,)], "n int"), ["n"])
    assert_same_rows(histogram_df.select("bin", "count"), [(1, 10), (2, 0), (3, 1)])


def test_density_integrates_to_one_and_requires_two_distinct_values(table):
    curve_df = distributions.density_curve(table, ["y", "constant", "missing"]).orderBy(
        "point"
    )
    features, _, x, density = zip(*rows_of(curve_df), strict=True)
    assert features == ("y",) * 100
    assert np.dot(np.diff(x), density[1:]) == pytest.approx(1, abs=1e-3)


def test_impute_mean_preserves_mean_and_skips_all_null_columns(frame):
    df = frame([(3, None), (2, None), (None, None)], "a long, b long")
    expected = [(3.0, None, False), (2.0, None, False), (2.5, None, True)]
    assert_same_rows(distributions.impute_mean(df, ["a", "b"], "imputed"), expected)


def test_fits_and_correlations_match_numpy_and_are_null_where_undefined(table, points):
    x, y = points
    slope, intercept = np.polyfit(x, y, 1)
    r, sxx = np.corrcoef(x, y)[0, 1], x.var() * 400
    residual_std_error = np.sqrt(((y - slope * x - intercept) ** 2).sum() / 398)
    pairs = [("x", "y"), ("constant", "y"), ("x", "constant"), ("x", "missing")]
    assert_same_rows(
        regression.linear_fits(table, pairs),
        [
            ("x", "y", 400, slope, intercept, r * r, residual_std_error, x.mean(), sxx),
            ("constant", "y", 400, None, None, None, None, 0.1, 0.0),
            ("x", "constant", 400, 0.0, 0.1, None, 0.0, x.mean(), sxx),
            ("x", "missing", 0, None, None, None, None, None, None),
        ],
    )
    correlations = {("x", "x"): 1.0, ("y", "y"): 1.0, ("x", "y"): r, ("y", "x"): r}
    columns = ["x", "y", "constant"]
    expected = [(a, b, correlations.get((a, b))) for a in columns for b in columns]
    assert_same_rows(regression.correlation_matrix(table, columns), expected)


def test_bootstrap_band_matches_numpy_resampling(table, points):
    bands_df = bootstrap_bands(table, [("x", "y"), ("constant", "y")]).orderBy("point")
    x_value, fitted, lo, hi = np.array([row[3:] for row in rows_of(bands_df)]).T
    x, y = points
    np.testing.assert_allclose(x_value, np.linspace(x.min(), x.max(), 100))
    np.testing.assert_allclose(fitted, np.polyval(np.polyfit(x, y, 1), x_value))

    resamples = np.random.default_rng(0).integers(400, size=(5000, 400))
    predictions = np.array(
        [np.polyval(np.polyfit(x[idx], y[idx], 1), x_value) for idx in resamples]
    )
    for tail_fraction in (
        (predictions < lo).mean(axis=0),
        (predictions > hi).mean(axis=0),
    ):
        assert ((tail_fraction > 0.005) & (tail_fraction < 0.06)).all()


@pytest.mark.parametrize(
    ("band", "fit"),
    [
        (users.user_fit_bootstrap_band, users.user_linear_fits),
        (trends.trending_fit_bootstrap_band, trends.trending_linear_fit),
    ],
)
def test_bootstrap_bands_contain_fitted_lines(spark, odd_dir, empty_dir, band, fit):
    fits = {(row.x, row.y): row for row in fit(spark, odd_dir).collect()}
    rows = rows_of(band(spark, odd_dir))
    assert len(rows) == 100 * len(fits)
    for x, y, _, x_value, fitted, lo, hi in rows:
        assert fitted == pytest.approx(
            fits[x, y].intercept + fits[x, y].slope * x_value
        )
        assert lo < fitted < hi
    assert rows_of(band(spark, empty_dir)) == []


def test_approx_quantiles_are_within_rank_error_bound(spark, sample_dir, empty_dir):
    values = collections.defaultdict(list)
    for feature, value in rows_of(run_sql(users_sql.USER_FEATURE_VALUES, sample_dir)):
        values[feature].append(value)
    estimates = rows_of(users.approx_user_quantiles(spark, sample_dir))
    assert len(estimates) == 24
    for feature, percent, n, value in estimates:
        ranks = [
            rank
            for rank, v in enumerate(sorted(values[feature]), start=1)
            if v == value
        ]
        assert n == len(values[feature])
        assert min(abs(rank - n * percent / 100) for rank in ranks) <= n / 1000 + 1
    assert rows_of(users.approx_user_quantiles(spark, empty_dir)) == []


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_city_audience_is_close_to_exact_count(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = sorted(rows_of(run_sql(places_sql.CITY_AUDIENCE, data_dir)))
    estimated = sorted(rows_of(places.approx_city_audience(spark, data_dir)))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=0.05, abs=3
        )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_word_sketches_are_exact_within_capacity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""
    SELECT polarity, row_number() OVER (PARTITION BY polarity ORDER BY count(*) DESC, word) AS rank,
        word, count(*) AS estimate,
        (sum(count(*)) OVER (PARTITION BY polarity))::BIGINT AS total_words
    FROM ({common_sql.WORDS}) GROUP BY polarity, word QUALIFY rank <= 100
    """
    assert_same_rows(
        vocabulary.approx_top_words(spark, data_dir), run_sql(exact_sql, data_dir)
    )


@pytest.mark.parametrize("frequent", [150, 3])
def test_word_sketches_stay_within_error_bound_over_capacity(spark, frame, frequent):
    text = F.format_string("rare%d common%d", "id", F.col("id") % frequent)
    reviews_df = spark.range(300_000).select(
        F.lit(5.0).alias("stars"), text.alias("text")
    )
    top_words = words.approx_leading_words(
        reviews_df, frame([], "word string")
    ).collect()
    assert len({row.word for row in top_words}) == 100
    assert sum(row.word.startswith("common") for row in top_words) == min(frequent, 100)
    for row in top_words:
        true_count = 300_000 / frequent if row.word.startswith("common") else 1
        assert row.total_words == 600_000 and abs(row.estimate - true_count) <= 300


def test_precision_and_recall_of_hard_predictions(frame):
    scored_df = frame(
        [(1, 1), (1, 1), (1, 0), (0, 1), (0, 0)], "prediction double, positive double"
    )
    curve_df = evaluation.precision_recall_curve(
        evaluation.score_counts(scored_df, "prediction")
    )
    assert_same_rows(
        curve_df, [(1.0, 3, 2, 5, 3, 2 / 3, 2 / 3), (0.0, 5, 3, 5, 3, 0.6, 1.0)]
    )


def test_roc_auc_matches_pairwise_concordance(frame, points, at_scale):
    scores, labels = points[0], points[1] > 2
    scored_df = frame(
        zip(scores, labels * 1.0, strict=True), "score double, positive double"
    )
    margins = scores[labels][:, None] - scores[~labels]
    two_class_auc_df, single_class_auc_df = (
        evaluation.roc_auc(evaluation.score_counts(df, "score"))
        for df in (scored_df, scored_df.filter("positive = 1"))
    )
    assert_same_rows(two_class_auc_df, [(400, (np.sign(margins).mean() + 1) / 2)])
    assert_same_rows(single_class_auc_df, [(labels.sum(), None)])


def test_regression_metrics(frame):
    scored_df = frame([(5, 4), (3, 3), (1, 2)], "stars double, prediction double")
    metrics = to_aliased_columns(evaluation.regression_metrics("stars", "prediction"))
    assert_same_rows(scored_df.agg(*metrics), [(3, 8 / 3, (2 / 3) ** 0.5, 0.75)])
    assert_same_rows(scored_df.filter("stars = 5").agg(*metrics), [(1, 0.0, 1.0, None)])
    assert_same_rows(
        scored_df.filter("stars = 0").agg(*metrics), [(0, None, None, None)]
    )
