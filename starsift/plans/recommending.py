"""Queries for rating model data preparation, training, evaluation and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import training
from starsift.models import ratings, recommendations, recommender
from starsift.models.factorization import DEFAULT_FACTORIZATION_CONFIG
from starsift.models.recommender import RatingModel
from starsift.operators.split import DEFAULT_SPLIT
from starsift.sources.scratch import new_scratch_path
from starsift.sources.tables import Tables


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense indexes to user and business IDs, most frequent first."""
    return ratings.index_ids(_load_ratings(spark, data_dir), DEFAULT_SPLIT)


def train_recommender(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the rating model, and return its user and business factors."""
    train_df, _ = _split(spark, data_dir)
    factor_cols = [
        F.col("factor")[i].alias(f"f{i}")
        for i in range(DEFAULT_FACTORIZATION_CONFIG.rank)
    ]
    model = RatingModel.load(spark, _train_and_save(train_df, output))
    return model.factors.select("kind", "id", "train_rows", *factor_cols)


def predict_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload the rating model, then predict test ratings where possible."""
    train_df, test_df = _split(spark, data_dir)
    return RatingModel.load(spark, _train_and_save(train_df, output)).predict(test_df)


def rating_error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test error grouped by the user's or business's number of training ratings."""
    train_df, test_df = _split(spark, data_dir)
    return recommender.train(train_df).evaluate_by_activity(test_df)


def rating_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R-squared for mean-rating baselines on the model's evaluation set."""
    return ratings.baseline_metrics(*_split(spark, data_dir))


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test ratings by whether their user and business appear in the training set."""
    return ratings.cold_start_coverage(*_split(spark, data_dir))


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean business ratings adjusted for user bias, and vice versa."""
    return ratings.rating_biases(_load_ratings(spark, data_dir))


def recommender_tuning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune rank and regularization on the validation set, and save the best model."""
    model_dir = output or new_scratch_path(spark, "recommender")
    return training.tune_recommender(Tables(spark, data_dir).reviews, model_dir)


def recommend_businesses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each known user's top ten unreviewed businesses by predicted rating."""
    train_df, _ = _split(spark, data_dir)
    model = RatingModel.load(spark, _train_and_save(train_df, output))
    return recommendations.recommend(model, rated=_load_ratings(spark, data_dir))


def recommender_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user's top ten recommendations against their positive test ratings."""
    train_df, test_df = _split(spark, data_dir)
    return recommendations.ranking_metrics(
        recommender.train(train_df), train_df, test_df
    )


def similar_businesses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each business's ten nearest neighbors in the rating model's factor space."""
    train_df, _ = _split(spark, data_dir)
    model = RatingModel.load(spark, _train_and_save(train_df, output))
    return recommendations.similar_businesses(model)


def recommender_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the rating model, then update it with the delivered ratings without retraining."""
    train_df, _ = _split(spark, data_dir)
    model_dir = _train_and_save(train_df, output)
    return training.refresh_recommender(
        model_dir, train_df, Tables(spark, data_dir).delivery_lines
    )


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.filter_valid_ratings(Tables(spark, data_dir).reviews)


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return DEFAULT_SPLIT.train_test(_load_ratings(spark, data_dir))


def _train_and_save(train_df: DataFrame, output: str | None) -> str:
    model_dir = output or new_scratch_path(train_df.sparkSession, "recommender")
    recommender.train(train_df).save(model_dir)
    return model_dir
