"""Rating utilities that need no latent factors: id indexes, baselines and biases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import all_not_null, parse_sort_keys
from starsift.functions.ratings import ENTITY_KINDS, explode_entity_ids
from starsift.operators import graphs
from starsift.operators.aggregation import aggregate_rows
from starsift.operators.evaluation import regression_metrics
from starsift.operators.joins import lookup
from starsift.operators.ranking import running_totals
from starsift.operators.split import Split
from starsift.sources.literals import literal_frame
from starsift.sources.scratch import materialize


def filter_valid_ratings(reviews: DataFrame, *columns: str) -> DataFrame:
    """Select the ids, stars and ``columns`` of reviews with non-null user, business and stars."""
    valid = reviews.filter(all_not_null("user_id", "business_id", "stars"))
    return valid.select("review_id", "user_id", "business_id", "stars", *columns)


def select_kind(table: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Select one kind from a ``(kind, id, ...)`` table as ``<kind>_id`` and ``<kind>_<column>``."""
    renamed = [F.col(column).alias(f"{kind}_{column}") for column in ("id", *columns)]
    return table.filter(F.col("kind") == kind).select(*renamed)


def join_user_and_business(
    ratings: DataFrame,
    table: DataFrame,
    column: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add ``user_<column>`` and ``business_<column>`` from a ``(kind, id, column)`` table.

    If ``ratings`` is costly to compute, pass a cheaper frame with the same hot keys as ``probe``.
    """
    joined = ratings
    probe = ratings if probe is None else probe
    for kind in ENTITY_KINDS:
        joined = lookup(
            joined, select_kind(table, kind, column), f"{kind}_id", how, probe
        )
    return joined


def index_ids(ratings: DataFrame, split: Split | None = None) -> DataFrame:
    """Index each kind's ids from 0, most training rows first: ``(kind, id, train_rows, idx)``.

    Without a ``split``, all ratings are training rows. Test-only ids share the first unused index.
    The index stays distributed, whereas ``StringIndexer`` would collect every id to the driver.
    """
    is_train = F.lit(True) if split is None else split.trains()
    counts = (
        ratings.withColumn("trains", is_train)
        .select(explode_entity_ids(), "trains")
        .groupBy("kind", "id")
        .agg(F.count_if("trains").alias("train_rows"))
    )
    has_train_rows = (F.col("train_rows") > 0).cast("long")
    numbered = running_totals(
        counts, parse_sort_keys("-train_rows", "id"), {"seen": has_train_rows}, ["kind"]
    )
    return numbered.select(
        *counts.columns, (F.col("seen") - has_train_rows).alias("idx")
    )


def baseline_metrics(train: DataFrame, test: DataFrame, decimals: int = 6) -> DataFrame:
    """Return ``(predictor, n, rmse, r2)`` for the global, user and business mean baselines.

    Only test rows whose user and business both appear in ``train`` are evaluated.
    """
    means, global_mean = _mean_stars(train)
    scored = join_user_and_business(test, means, "mean").withColumn(
        "global_mean", F.lit(global_mean).cast("double")
    )
    predictors = [
        {"predictor": name, **regression_metrics("stars", name)}
        for name in ("global_mean", "user_mean", "business_mean")
    ]
    rounded = [F.round(metric, decimals).alias(metric) for metric in ("rmse", "r2")]
    return aggregate_rows(scored, predictors).select("predictor", "n", *rounded)


def cold_start_coverage(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count test ratings, users and businesses by whether user and business appear in ``train``."""
    flags = [
        all_not_null(f"{kind}_mean").alias(f"{kind}_known") for kind in ENTITY_KINDS
    ]
    segments = (
        join_user_and_business(test, _mean_stars(train)[0], "mean", "left")
        .groupBy(*flags)
        .agg(F.count("*"), F.count_distinct("user_id"), F.count_distinct("business_id"))
    )
    counts = {
        (user, business): (0, 0, 0)
        for user in (True, False)
        for business in (True, False)
    }
    counts.update({row[:2]: row[2:] for row in segments.collect()})
    total = sum(ratings for ratings, _, _ in counts.values())
    return literal_frame(
        test.sparkSession,
        [
            (*segment, *stats, stats[0] / total if total else None)
            for segment, stats in counts.items()
        ],
        "user_known boolean, business_known boolean, ratings long, users long, businesses long, "
        "share double",
    )


def rating_biases(ratings: DataFrame, reg: float = 0.2) -> DataFrame:
    """Fit user and business biases, returning ``(kind, id, ratings, raw_mean, adjusted_mean)``.

    ``adjusted_mean`` is the global mean ``m`` plus the id's bias, for the biases ``u`` and ``b``
    that minimise the sum of ``(stars - m - u - b)^2 + reg * (u^2 + b^2)`` over all ratings.
    """
    means, global_mean = _mean_stars(ratings)
    global_mean = F.lit(global_mean).cast("double")
    nodes = graphs.with_node_ids(means)
    equations = nodes.select(
        "node",
        ((1 + reg) * F.col("ratings")).alias("scale"),
        ((F.col("mean") - global_mean) * F.col("ratings")).alias("constant"),
    )
    edges = (
        join_user_and_business(ratings, nodes, "node")
        .groupBy(
            F.col("user_node").alias("source"), F.col("business_node").alias("target")
        )
        .agg((-F.count("*")).cast("double").alias("weight"))
    )
    biases = graphs.solve_on_graph(
        equations, graphs.symmetrize_edges(edges), 1 / (1 + reg)
    )
    return nodes.join(biases, "node").select(
        "kind",
        "id",
        "ratings",
        F.col("mean").alias("raw_mean"),
        (global_mean + F.col("value")).alias("adjusted_mean"),
    )


def _mean_stars(ratings: DataFrame) -> tuple[DataFrame, float | None]:
    """Return a materialized ``(kind, id, ratings, mean)`` table and the global mean rating."""
    sums = materialize(
        ratings.select(explode_entity_ids(), "stars")
        .groupBy("kind", "id")
        .agg(F.count("*").alias("ratings"), F.sum("stars").alias("stars"))
    )
    (global_mean,) = sums.agg(F.sum("stars") / F.sum("ratings")).first()
    mean = (F.col("stars") / F.col("ratings")).alias("mean")
    return sums.select("kind", "id", "ratings", mean), global_mean
