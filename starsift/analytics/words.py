"""Review text analytics: word frequencies, distinctive words and TF-IDF keywords."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.analytics.cities import business_cities
from starsift.functions import text
from starsift.functions.columns import (
    all_not_null,
    parse_sort_keys,
    explode_records,
    sum_or_zero,
)
from starsift.functions.ratings import polarity
from starsift.operators.joins import (
    hot_keys,
    hot_keys_from_counts,
    keys_fit_broadcast,
    lookup,
    salted_join,
    salted_repartition,
)
from starsift.operators.ranking import top_k_per_group
from starsift.sources.literals import literal_frame
from starsift.sources.scratch import materialize
from starsift.sources.sizing import (
    repartition_for_expansion,
    is_small,
    shuffle_partitions,
    ensure_parallelism,
)

# A sketch of this size has 16,384 counters and an error below 1/4,680 of the total word count.
_SKETCH_ITEMS = 12_288

# Scores are rounded to this precision for ranking, so floating-point error does not break ties.
_SCORE_DECIMALS = 9


def get_texts_with_polarity(reviews: DataFrame, *columns: str) -> DataFrame:
    """Select ``polarity``, ``text`` and ``columns`` from reviews with non-null stars and text."""
    valid_reviews = reviews.filter(all_not_null("stars", "text"))
    return ensure_parallelism(
        valid_reviews.select(polarity().alias("polarity"), "text", *columns)
    )


def explode_words(
    texts: DataFrame,
    group_cols: Sequence[str] = ("polarity",),
    empty_word: bool = False,
) -> DataFrame:
    """Return ``group_cols`` and the lowercase ``word`` per occurrence, including stop words."""
    words = texts.select(
        *group_cols, F.explode(text.words(F.col("text"), empty_word)).alias("word")
    )
    return words.withColumn("word", F.lower("word"))


def remove_stop_words(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose ``word`` is a stop word.

    Spark would push an anti join below the aggregation, costing one lookup per occurrence. An outer
    join stays above the aggregation and costs one lookup per distinct word.
    """
    flagged = counts.join(
        stop_words.select("word", F.lit(True).alias("_stop")), "word", "left"
    )
    return flagged.filter(F.col("_stop").isNull()).select(*counts.columns)


def count_words_by_polarity(reviews: DataFrame, empty_word: bool = True) -> DataFrame:
    """Count each ``(polarity, word)``, including stop words. ``reviews`` may be a stream."""
    words = explode_words(get_texts_with_polarity(reviews), empty_word=empty_word)
    return words.groupBy("polarity", "word").count()


def word_counts(
    reviews: DataFrame, stop_words: DataFrame, empty_word: bool = True
) -> DataFrame:
    """Count each ``(polarity, word)``, excluding stop words."""
    return remove_stop_words(count_words_by_polarity(reviews, empty_word), stop_words)


def leading_words(counts: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent words per polarity as ``(polarity, rank, word, count)``."""
    return top_k_per_group(counts, ["polarity"], parse_sort_keys("-count", "word"), k)


def approx_leading_words(
    reviews: DataFrame, stop_words: DataFrame, k: int = 100
) -> DataFrame:
    """Estimate each polarity's ``k`` most frequent words with frequent-item sketches.

    Returns ``(polarity, rank, word, estimate, total_words)``. Each task builds one fixed-size
    sketch per polarity. Sketches are merged in two stages so no single task has to merge them all.
    """
    words = remove_stop_words(
        explode_words(get_texts_with_polarity(reviews)), stop_words
    )
    merge_bucket = F.pmod(F.spark_partition_id(), F.lit(shuffle_partitions(words)))
    sketches = (
        words.withColumn("merger", merge_bucket)
        .groupBy("polarity", "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {_SKETCH_ITEMS})").alias("sketch"),
            F.count("*").alias("words"),
        )
        .groupBy("polarity")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {_SKETCH_ITEMS})").alias("all"),
            F.sum("words"),
        )
        .withColumn("all", F.expr(f"approx_top_k_estimate(all, {_SKETCH_ITEMS})"))
    )

    rows = []
    for label, estimates, total in sketches.collect():
        # A sketch only reports words whose count exceeds its error bound. All other counts are
        # within that bound of 1, so a short result can be padded with any of the other words.
        if len(estimates) < k and sum(count for _, count in estimates) < total:
            padding_words = _sample_words_by_hash(
                words.filter(F.col("polarity") == label)
            )
            estimates = (dict.fromkeys(padding_words, 1) | dict(estimates)).items()
        top_words = sorted(estimates, key=lambda estimate: (-estimate[1], estimate[0]))[
            :k
        ]
        rows += [
            (label, rank, *entry, total)
            for rank, entry in enumerate(top_words, start=1)
        ]
    schema = "polarity string, rank long, word string, estimate long, total_words long"
    return literal_frame(reviews.sparkSession, rows, schema)


def _sample_words_by_hash(words: DataFrame) -> list[str]:
    """Return the lexicographically smallest word in each of a fixed number of hash buckets."""
    buckets = words.groupBy(F.pmod(F.hash("word"), F.lit(_SKETCH_ITEMS)))
    return [word for _, word in buckets.agg(F.min("word")).collect()]


def distinctive_words(
    reviews: DataFrame, stop_words: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` words most overrepresented in each polarity relative to the other.

    ``ratio`` is the ratio of the word's two relative frequencies, both with add-one smoothing.
    """
    opposites = {"positive": "negative", "negative": "positive"}
    count_exprs = [
        F.count_if(F.col("polarity") == label).alias(label) for label in opposites
    ]
    all_counts = (
        explode_words(get_texts_with_polarity(reviews))
        .groupBy("word")
        .agg(*count_exprs)
    )
    counts = materialize(remove_stop_words(all_counts, stop_words))
    totals = counts.agg(
        *[sum_or_zero(F.col(label) + 1).alias(label) for label in opposites]
    ).first()
    frequency = {label: (F.col(label) + 1) / totals[label] for label in opposites}
    polarity_stats = explode_records(
        {
            "polarity": label,
            "count": F.col(label),
            "other_count": F.col(other_label),
            "ratio": frequency[label] / frequency[other_label],
        }
        for label, other_label in opposites.items()
    )
    candidates = counts.select("word", polarity_stats).filter(F.col("count") > 0)
    odds = (F.col("count") + 1) / (F.col("other_count") + 1)
    return top_k_per_group(candidates, ["polarity"], [odds.desc(), F.asc("word")], k)


def city_top_words(
    businesses: DataFrame, reviews: DataFrame, stop_words: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent words per city and polarity."""
    texts = lookup(
        get_texts_with_polarity(reviews, "business_id"),
        business_cities(businesses),
        "business_id",
        probe=reviews,
    )
    group_cols = ["city", "polarity"]
    counts = explode_words(texts, group_cols).groupBy(*group_cols, "word").count()
    filtered_counts = remove_stop_words(counts, stop_words)
    return top_k_per_group(
        filtered_counts, group_cols, parse_sort_keys("-count", "word"), k
    )


def business_keywords(
    reviews: DataFrame, stop_words: DataFrame, k: int = 5, min_reviews: int = 5
) -> DataFrame:
    """Return each business's top ``k`` TF-IDF tokens found in at least ``min_reviews`` reviews."""
    texts = reviews.filter(all_not_null("text")).select("business_id", "text")
    tokens = text.tokens(F.col("text"))
    # Append an empty sentinel token to every text; its document frequency is the document count.
    distinct_tokens = F.explode(F.array_append(F.array_distinct(tokens), ""))
    doc_tokens = ensure_parallelism(texts).select(distinct_tokens.alias("token"))
    doc_freqs = materialize(doc_tokens.groupBy("token").agg(F.count("*").alias("rows")))
    (doc_count,) = doc_freqs.agg(F.max("rows")).first()
    idf_weights = (
        doc_freqs.filter(F.col("rows") >= min_reviews)
        .join(stop_words, F.col("token") == F.col("word"), "anti")
        .select(
            "token", F.log((F.lit(doc_count) + 1) / (F.col("rows") + 1)).alias("idf")
        )
    )

    def count_tokens(partitioned: DataFrame) -> DataFrame:
        exploded = partitioned.select("business_id", F.explode(tokens).alias("token"))
        return exploded.groupBy("business_id", "token").count()

    # Repartitioning texts by business is far cheaper than shuffling their exploded tokens.
    # Only hot keys are salted across tasks, so only their counts need a second shuffle.
    keyed_texts = texts.filter(all_not_null("business_id"))
    hot_ids = hot_keys(reviews.filter(all_not_null("business_id")), "business_id")
    is_hot = F.col("business_id").isin(*hot_ids)
    counts = count_tokens(
        repartition_for_expansion(keyed_texts.filter(~is_hot), "business_id")
    )
    if hot_ids:
        counts = counts.union(
            count_tokens(salted_repartition(keyed_texts.filter(is_hot), "business_id"))
        )

    if not is_small(texts) and keys_fit_broadcast(idf_weights, "token"):
        weighted = counts.join(F.broadcast(idf_weights), "token")
    else:
        hot_tokens = {} if is_small(doc_freqs) else hot_keys_from_counts(doc_freqs)
        weighted = salted_join(counts, idf_weights, "token", left_hot=hot_tokens)
    scored = weighted.select(
        "business_id", "token", "count", (F.col("count") * F.col("idf")).alias("score")
    )
    sort_keys = [F.round("score", _SCORE_DECIMALS).desc(), F.asc("token")]
    return top_k_per_group(scored, ["business_id"], sort_keys, k)
