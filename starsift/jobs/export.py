"""Export both models in formats that plain Spark can load, and validate the exports.

The classifier is a standard ``PipelineModel`` from raw ``text`` to a prediction. The rating model
is a Parquet table of ``(id, factor, kind)``, where ``kind`` is ``user`` or ``business``; a rating
is the dot product of the two factors.
"""

import posixpath
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.concurrency import run_concurrently
from starsift.models import recommender, sentiment
from starsift.models.ratings import filter_valid_ratings
from starsift.models.recommender import RatingModel
from starsift.operators.split import DEFAULT_SPLIT, Split
from starsift.sources import filesystem
from starsift.sources.literals import literal_frame

# Exported and fitted scores that differ by more than this count as a mismatch.
TOLERANCE = 1e-4

_EXPORTED_NAMES = {"metadata", "stages", "kind=user", "kind=business", "_SUCCESS"}


def export_classifier(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save the classifier so that ``PipelineModel.load`` can load ``folder`` directly."""
    _replace_export(spark, folder, model.save)


def export_rating_model(model: RatingModel, folder: str) -> None:
    """Save the model's factors so that ``spark.read.parquet`` can read ``folder`` directly."""
    writer = model.factors.select("id", "factor", "kind").write.partitionBy("kind")
    _replace_export(model.factors.sparkSession, folder, writer.parquet)


def run_export_job(
    reviews: DataFrame, output_dir: str, split: Split = DEFAULT_SPLIT
) -> DataFrame:
    """Fit both models, export them to ``sentiment`` and ``recommender``, and validate the exports.

    Returns ``(model, train_rows, test_rows, scored_rows, differing_rows, error)``, where ``error``
    is the classifier's misclassification rate or the rating model's RMSE on the test set.
    """

    def export_and_validate(
        name: str, df: DataFrame, score_fn: Callable, error: Column
    ) -> tuple:
        train, test = split.train_test(df)
        scored = score_fn(train, test, filesystem.join(output_dir, name))
        mismatch_count = F.count_if(
            F.abs(F.col("exported") - F.col("fitted")) > TOLERANCE
        )
        split_counts = df.agg(
            F.count_if(split.trains()), F.count_if(~split.trains())
        ).first()
        return (
            name,
            *split_counts,
            *scored.agg(F.count("*"), mismatch_count, error).first(),
        )

    error_rate = F.avg((F.col("prediction") != F.col("positive")).cast("double"))
    rmse = F.sqrt(F.avg((F.col("exported") - F.col("stars")) ** 2))
    results = run_concurrently(
        reviews.sparkSession,
        lambda: export_and_validate(
            "sentiment",
            sentiment.labelled_reviews(reviews),
            _score_classifier_export,
            error_rate,
        ),
        lambda: export_and_validate(
            "recommender",
            filter_valid_ratings(reviews),
            _score_rating_model_export,
            rmse,
        ),
    )
    count_fields = (
        "train_rows long, test_rows long, scored_rows long, differing_rows long"
    )
    return literal_frame(
        reviews.sparkSession, results, f"model string, {count_fields}, error double"
    )


def _score_classifier_export(
    train: DataFrame, test: DataFrame, folder: str
) -> DataFrame:
    """Train and export the classifier; return ``fitted`` and ``exported`` test probabilities."""
    model = sentiment.train(train)
    export_classifier(train.sparkSession, model, folder)
    fitted = sentiment.score(model, test).selectExpr(
        "text", "positive", "probability AS fitted"
    )
    scored = PipelineModel.load(folder).transform(fitted)
    return scored.withColumn("exported", vector_to_array(F.col("probability"))[1])


def _score_rating_model_export(
    train: DataFrame, test: DataFrame, folder: str
) -> DataFrame:
    """Train and export the rating model; return ``fitted`` and ``exported`` test predictions."""
    model = recommender.train(train)
    export_rating_model(model, folder)
    reader = train.sparkSession.read.schema(
        "id string, factor array<double>, kind string"
    )

    def join_exported_factors(df: DataFrame, kind: str) -> DataFrame:
        factors = reader.parquet(folder).filter(F.col("kind") == kind).drop("kind")
        return df.join(factors.toDF(f"{kind}_id", f"exported_{kind}"), f"{kind}_id")

    # Match the model's join order (user, then business) so both sets of joins share their shuffles.
    fitted = model.predict(join_exported_factors(test, "user"), probe=test)
    joined = join_exported_factors(
        fitted.withColumnRenamed("prediction", "fitted"), "business"
    )
    products = F.zip_with("exported_user", "exported_business", lambda a, b: a * b)
    return joined.withColumn(
        "exported", F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    )


def _replace_export(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Stage an export next to ``folder``, archive any previous export there, then publish."""
    folder = str(folder).rstrip("/")
    if not set(filesystem.list_names(spark, folder)) <= _EXPORTED_NAMES:
        raise FileExistsError(f"{folder} holds something other than an export")
    parent_dir = posixpath.dirname(folder)
    with filesystem.draft_in(spark, parent_dir) as staging_dir:
        write(staging_dir)
        filesystem.archive_existing(spark, folder, parent_dir)
        filesystem.publish(spark, staging_dir, folder)
