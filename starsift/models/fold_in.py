"""Incrementally update the rating model with new ratings, without retraining it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import parse_sort_keys
from starsift.models.factorization import DEFAULT_FACTORIZATION_CONFIG
from starsift.models.least_squares import solve_factors
from starsift.models.ratings import select_kind
from starsift.models.recommender import RatingModel
from starsift.operators.joins import filter_by_keys, hot_keys, lookup
from starsift.operators.ranking import with_rank
from starsift.sources.scratch import materialize, release


def fold_in(
    model: RatingModel,
    train_ratings: DataFrame,
    new_ratings: DataFrame,
    reg: float = DEFAULT_FACTORIZATION_CONFIG.reg,
) -> tuple[RatingModel, DataFrame]:
    """Refit users with ``new_ratings`` of known businesses on those and their ``train_ratings``.

    Ratings from earlier fold-ins are stored with the model and included too. Factors of businesses
    and other users are unchanged. Returns the updated model and, for each refitted user,
    ``(user_id, old_ratings, new_ratings, loss_before, loss_after)``.
    """
    rank, user_count = model.factors.agg(
        F.coalesce(F.max(F.size("factor")), F.lit(1)),
        F.count_if(F.col("kind") == "user"),
    ).first()
    added = materialize(
        lookup(
            new_ratings, select_kind(model.factors, "business"), "business_id", "semi"
        )
    )
    history = _with_is_new(train_ratings, is_new=False)
    folded = added
    if model.folded is not None:
        history = history.union(_with_is_new(model.folded, is_new=False))
        folded = model.folded.unionByName(added, allowMissingColumns=True)
    users = materialize(added.select("user_id").distinct())
    user_history = filter_by_keys(history, users, "user_id")
    ratings = materialize(
        _with_is_new(added, is_new=True).dropna(subset="user_id").union(user_history)
    )

    refitted = materialize(_refit_users(model, users, ratings, rank, reg))
    release(users, ratings)
    losses = refitted.drop("kind", "factor").withColumnRenamed("id", "user_id")
    return (
        RatingModel(_upsert_user_factors(model, refitted, user_count), folded),
        losses,
    )


def _refit_users(
    model: RatingModel, users: DataFrame, ratings: DataFrame, rank: int, reg: float
) -> DataFrame:
    """Return each user's rating counts, losses and new ``factor``. New users start from zeros."""
    business_factors = select_kind(model.factors, "business", "factor").toDF(
        "business_id", "fixed"
    )
    joined = lookup(ratings, business_factors, "business_id").withColumnRenamed(
        "user_id", "id"
    )
    initial_factors = filter_by_keys(
        select_kind(model.factors, "user", "factor"), users, "user_id"
    )
    refitted = solve_factors(
        joined, initial_factors, rank, reg, hot_keys(ratings, "user_id")
    )
    return refitted.withColumn("kind", F.lit("user"))


def _with_is_new(ratings: DataFrame, is_new: bool) -> DataFrame:
    return ratings.select(
        "user_id", "business_id", "stars", F.lit(is_new).alias("is_new")
    )


def _upsert_user_factors(
    model: RatingModel, refitted: DataFrame, user_count: int
) -> DataFrame:
    """Upsert the refitted users into the factors. New users are indexed after existing ones."""
    keys = ["kind", "id"]
    train_rows = (F.col("old_ratings") + F.col("new_ratings")).alias("train_rows")
    upserts = refitted.select(*keys, train_rows, "factor")
    updated = upserts.join(model.factors.select(*keys, "idx"), keys)
    new_users = with_rank(
        upserts.join(model.factors, keys, "anti"), parse_sort_keys("-train_rows", "id")
    )
    inserted = new_users.withColumn("idx", F.col("rank") + (user_count - 1)).drop(
        "rank"
    )
    unchanged = model.factors.join(upserts, keys, "anti")
    return unchanged.unionByName(updated).unionByName(inserted)
