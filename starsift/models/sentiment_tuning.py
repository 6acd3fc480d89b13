"""Tune the classifier's regularization and stop-word removal on a validation set."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.concurrency import map_concurrently
from starsift.models.sentiment import TrainingSet
from starsift.models.text_features import TextFeatures
from starsift.operators.evaluation import roc_auc, score_counts
from starsift.sources.scratch import materialize
from starsift.sources.sizing import ensure_parallelism

PENALTIES = (0.0, 0.01, 0.1)


class Trial(NamedTuple):
    """A hyperparameter combination and its validation result."""

    remove_stop_words: bool
    reg: float
    fit_rows: int
    validation_rows: int
    auc: float | None


def tune(
    train_df: DataFrame,
    validation_df: DataFrame,
    stop_words: Sequence[str],
    penalties: Sequence[float] = PENALTIES,
) -> list[Trial]:
    """Grid search over penalties and stop-word removal, returning trials from best to worst.

    Features are computed once per stop-word setting, and models are fitted concurrently. Ties in
    AUC are broken in favour of the smaller penalty, then of keeping stop words.
    """
    spark = train_df.sparkSession
    texts = ensure_parallelism(validation_df.select("text", "positive"))

    def run_trials(remove_stop_words: bool) -> list[Trial]:
        features = TextFeatures(
            stop_words=tuple(stop_words) if remove_stop_words else ()
        )
        training_set = TrainingSet.of(train_df, features)
        featurized = PipelineModel(training_set.stages).transform(texts)
        vectors = materialize(featurized.select("features", "positive"))

        def run_trial(reg: float) -> Trial:
            margin = vector_to_array(F.col("rawPrediction"))[1]
            scored = (
                training_set.fit(reg).transform(vectors).withColumn("margin", margin)
            )
            row_count, auc = roc_auc(score_counts(scored, "margin")).first()
            return Trial(remove_stop_words, reg, training_set.size, row_count, auc)

        return map_concurrently(spark, run_trial, penalties)

    with_stop_words, without_stop_words = map_concurrently(
        spark, run_trials, (False, True)
    )
    return sorted(with_stop_words + without_stop_words, key=_trial_sort_key)


def _trial_sort_key(trial: Trial) -> tuple[float, float, bool]:
    return (
        math.inf if trial.auc is None else -trial.auc,
        trial.reg,
        trial.remove_stop_words,
    )
