"""Top-k user recommendations and similar businesses from the rating model."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import parse_sort_keys
from starsift.functions.ratings import is_positive
from starsift.functions.vectors import l2_normalize
from starsift.models.ratings import select_kind, join_user_and_business
from starsift.models.recommender import RatingModel
from starsift.operators.joins import hot_keys, lookup, salted_join, subtract_rows
from starsift.operators.neighbours import top_cosine_neighbours, top_inner_products
from starsift.operators.ranking import top_k_per_group
from starsift.sources.scratch import materialize

_PAIR = ["user_id", "business_id"]


def recommend(
    model: RatingModel, rated: DataFrame, k: int = 10, users: DataFrame | None = None
) -> DataFrame:
    """Find each user's top ``k`` businesses by exact search, excluding the pairs in ``rated``.

    Returns ``(user_id, rank, business_id, score)`` for all of the model's users, or for those whose
    ``user_id`` is in ``users``.
    """
    user_factors = select_kind(model.factors, "user", "factor")
    if users is not None:
        user_factors = user_factors.join(users, "user_id", "semi")
    recommendations = top_inner_products(
        user_factors.toDF("query", "vector"),
        select_kind(model.factors, "business", "factor").toDF("item", "vector"),
        rated.select(*_PAIR).toDF("query", "item"),
        k,
    )
    return recommendations.toDF("user_id", "rank", "business_id", "score")


def ranking_metrics(
    model: RatingModel, train: DataFrame, test: DataFrame, k: int = 10
) -> DataFrame:
    """Evaluate top-``k`` recommendations against held-out positive ratings.

    Returns ``(user_id, relevant, recommended, hits, ndcg)`` for each known user with a positive
    test rating of a known business that they had not rated in training.
    """
    positives = subtract_rows(test.filter(is_positive()).select(*_PAIR), train)
    known = join_user_and_business(positives, model.factors, "idx", probe=test)
    relevant = materialize(known.select(*_PAIR).distinct())

    # The search output is already partitioned by user, so join the relevant businesses to it.
    recommendations = recommend(model, train, k, relevant.select("user_id").distinct())
    ranked_ids = F.sort_array(F.collect_list(F.struct("rank", "business_id")))[
        "business_id"
    ]
    ranked_lists = recommendations.groupBy("user_id").agg(ranked_ids.alias("list"))
    rank = F.nullif(F.array_position("list", F.col("business_id")), F.lit(0))
    user_metrics = (
        lookup(relevant, ranked_lists, "user_id")
        .groupBy("user_id", F.array_join("list", ",").alias("recommended"))
        .agg(
            F.count("*").alias("relevant"),
            F.count(rank).alias("hits"),
            F.sum(F.coalesce(1 / F.log2(rank + 1), F.lit(0.0))).alias("gain"),
        )
    )
    ideal_dcgs = list(
        itertools.accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1))
    )
    ideal_dcg = F.element_at(
        F.lit(ideal_dcgs), F.least("relevant", F.lit(k)).cast("int")
    )
    return user_metrics.select(
        "user_id",
        "relevant",
        "recommended",
        "hits",
        (F.col("gain") / ideal_dcg).alias("ndcg"),
    )


def similar_businesses(model: RatingModel, k: int = 10) -> DataFrame:
    """Find each business's ``k`` nearest neighbours by cosine similarity.

    Returns ``(business_id, rank, similar_id, similarity)``. The search is approximate: it probes
    only the nearest cells of a k-means index. Businesses with the same few ratings get identical
    factors. Only the ``k + 1`` smallest ids among such duplicates are searched, as no other could
    win a tie; the rest reuse their result.
    """
    businesses = select_kind(model.factors, "business", "factor").select(
        "business_id", l2_normalize("business_factor").alias("vector")
    )
    businesses = materialize(businesses.withColumn("twins", F.md5(F.to_json("vector"))))
    candidates = materialize(
        top_k_per_group(businesses, ["twins"], parse_sort_keys("business_id"), k + 1)
    )
    representatives = candidates.filter(F.col("rank") == 1).select(
        F.col("business_id").alias("query"), "twins"
    )
    items = candidates.select(F.col("business_id").alias("item"), "vector")
    neighbours = top_cosine_neighbours(items, k + 1, exact=False).join(
        representatives, "query"
    )
    ids = businesses.drop("vector")
    similar_pairs = (
        salted_join(ids, neighbours, "twins", left_hot=hot_keys(ids, "twins"))
        .filter(F.col("item") != F.col("business_id"))
        .select(
            "business_id",
            F.col("item").alias("similar_id"),
            F.least("score", F.lit(1.0)).alias("similarity"),
        )
    )
    return top_k_per_group(
        similar_pairs, ["business_id"], parse_sort_keys("-similarity", "similar_id"), k
    )
