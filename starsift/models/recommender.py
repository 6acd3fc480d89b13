"""The rating model: non-negative user and business factors whose dot product predicts stars."""

import dataclasses
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.concurrency import map_concurrently
from starsift.functions.columns import to_aliased_columns, explode_records
from starsift.functions.ratings import ENTITY_KINDS
from starsift.functions.vectors import dot
from starsift.models.factorization import (
    DEFAULT_FACTORIZATION_CONFIG,
    FactorizationConfig,
    prepared,
)
from starsift.models.ratings import join_user_and_business
from starsift.operators.evaluation import regression_metrics
from starsift.sources import filesystem
from starsift.sources.scratch import materialize, release, short_lived_shuffles
from starsift.sources.versioned import VersionedTable

TUNING_RANKS = (5, 10)
TUNING_PENALTIES = (0.05, 0.2, 0.5)


class Trial(NamedTuple):
    """One hyperparameter combination and its validation results."""

    rank: int
    reg: float
    fit_rows: int
    validation_rows: int
    rmse: float | None


@dataclass(frozen=True)
class RatingModel:
    """``factors`` has one ``(kind, id, idx, train_rows, factor)`` row per user and per business.

    ``folded`` holds any ratings that were folded in after training.
    """

    factors: DataFrame
    folded: DataFrame | None = None

    def predict(self, ratings: DataFrame, probe: DataFrame | None = None) -> DataFrame:
        """Add the unclipped ``prediction``. Rows of unknown users or businesses are dropped.

        ``probe`` is passed to :func:`join_user_and_business`.
        """
        prediction = dot("user_factor", "business_factor").alias("prediction")
        joined = join_user_and_business(ratings, self.factors, "factor", probe=probe)
        return joined.select(*ratings.columns, prediction)

    def evaluate(self, ratings: DataFrame) -> DataFrame:
        """Return one ``(n, variance, rmse, r2)`` row over the ratings the model can predict."""
        return self.predict(ratings).agg(
            *to_aliased_columns(regression_metrics("stars", "prediction"))
        )

    def evaluate_by_activity(self, ratings: DataFrame) -> DataFrame:
        """Return ``(kind, min_train_rows, n, rmse, r2)`` metrics bucketed by training row count.

        Each rating counts once for its user and once for its business, in the bucket for that id's
        training row count: 1, 2 to 3, 4 to 7 and so on.
        """
        factors = self.factors.withColumn("known", F.struct("train_rows", "factor"))
        activity_records = [
            {"kind": kind, "rows": F.col(f"{kind}_known.train_rows")}
            for kind in ENTITY_KINDS
        ]
        predictions = join_user_and_business(ratings, factors, "known").withColumn(
            "prediction", dot("user_known.factor", "business_known.factor")
        )
        bucket = F.expr("shiftleft(1L, length(bin(rows)) - 1)").alias("min_train_rows")
        return (
            predictions.select(explode_records(activity_records), "stars", "prediction")
            .groupBy("kind", bucket)
            .agg(*to_aliased_columns(regression_metrics("stars", "prediction")))
            .drop("variance")
        )

    def save(self, model_dir: str) -> None:
        """Save the model to ``model_dir``. A failed save leaves the previous model intact."""
        spark, metadata = self.factors.sparkSession, {}
        if self.folded is not None:
            folded_table = _folded_ratings(spark, model_dir)
            folded_table.replace(self.folded)
            metadata["folded_version"] = folded_table.version
        VersionedTable(spark, model_dir, "kind", gather=False).replace(
            self.factors, **metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RatingModel":
        """Load the latest model saved to ``model_dir``."""
        table = VersionedTable(spark, model_dir)
        manifest, folded = table.manifest(), None
        if "folded_version" in manifest:
            folded = _folded_ratings(spark, model_dir).read(
                version=manifest["folded_version"]
            )
        return cls(table.read(version=manifest["version"]), folded)


def train(
    ratings: DataFrame, config: FactorizationConfig = DEFAULT_FACTORIZATION_CONFIG
) -> RatingModel:
    """Index the ids of ``ratings`` and fit their factors."""
    with prepared(ratings) as factorizer:
        return RatingModel(factorizer.fit(config))


def tune(
    training: DataFrame,
    validation: DataFrame,
    ranks: Sequence[int] = TUNING_RANKS,
    penalties: Sequence[float] = TUNING_PENALTIES,
) -> list[Trial]:
    """Grid-search ranks and penalties concurrently. Returns the trials from best to worst RMSE.

    The ratings are indexed once for all fits. Ties go to the smaller rank, then the
    smaller penalty.
    """
    validation = materialize(validation)

    def run_trial(config: FactorizationConfig) -> Trial:
        factors = factorizer.fit(config)
        metrics = RatingModel(factors).evaluate(validation).first()
        release(factors)
        return Trial(
            config.rank, config.reg, factorizer.size(), metrics.n, metrics.rmse
        )

    grid = [
        dataclasses.replace(DEFAULT_FACTORIZATION_CONFIG, rank=rank, reg=reg)
        for rank in sorted(ranks)
        for reg in sorted(penalties)
    ]
    with prepared(training) as factorizer, short_lived_shuffles(training.sparkSession):
        trials = map_concurrently(training.sparkSession, run_trial, grid)
    release(validation)
    return sorted(
        trials, key=lambda trial: math.inf if trial.rmse is None else trial.rmse
    )


def _folded_ratings(spark: SparkSession, model_dir: str) -> VersionedTable:
    return VersionedTable(spark, filesystem.join(model_dir, "_folded_ratings"))
