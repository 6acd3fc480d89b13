"""Document quality scoring from text and source, using hierarchical empirical Bayes.

A classifier gives each text a likelihood ratio. The prior is the fraction of good documents on its
path, shrunk towards the host mean, which is in turn shrunk towards the corpus mean. Shrinkage
strengths are estimated from the variance between hosts and between paths within a host. Ambiguous
texts therefore fall back on their site's prior, and sites with few pages on the corpus prior.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import row_key, store, text_or_empty, drop_rows_by_key
from starsift.llm.text_classifier import fit_classifier, with_features
from starsift.operators.joins import lookup
from starsift.sources.sizing import ensure_parallelism

# Bounds on prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 10_000.0


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_examples: int = 200_000,
) -> DataFrame:
    """Estimate the probability that each document is good, along with intermediate scores.

    ``labels`` has ``(doc_id, quality)`` with 1 for good and 0 for bad. The classifier is fitted to
    at most ``max_examples`` labelled documents; the priors use all documents. Returns ``doc_id``,
    ``text_quality`` (classifier only), ``host_quality``, ``path_quality`` (leave-one-out prior),
    ``quality`` (posterior) and ``row_key``.

    A text without words has quality 0 and is excluded from the priors. A null host or path forms
    its own group. Label rows containing a null are ignored, and labels for the same id are
    averaged. With no labels, quality is 0.5. Duplicate rows are each counted and get the same score.
    """
    site = F.struct(host.alias("host"), path.alias("path"))
    texts = docs.select(
        "doc_id",
        row_key(),
        F.to_json(site).alias("site"),
        host.alias("host"),
        text_or_empty(),
    )
    featurized = store(with_features(ensure_parallelism(texts)))
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    examples = lookup(
        featurized, labels_by_doc.agg(F.avg("quality").alias("label")), "doc_id"
    )
    classifier = fit_classifier(
        store(examples.filter(F.isnotnull("features"))), max_examples
    )

    scored = featurized.withColumn("log_odds", classifier.log_odds())
    scored = scored.withColumn("own", _sigmoid(F.col("log_odds")))
    with_site_stats = lookup(
        scored, _site_posteriors(scored.filter(F.isnotnull("own"))), "site", "left"
    )

    # Exclude each document from its own prior to avoid double-counting its evidence.
    prior = (F.col("path_good") - F.col("own")) / (F.col("path_size") - 1)
    log_likelihood_ratio = F.col("log_odds") - math.log(
        classifier.base_rate / (1 - classifier.base_rate)
    )
    posterior = _sigmoid(log_likelihood_ratio + F.log(prior / (1 - prior)))
    return with_site_stats.select(
        "doc_id",
        F.coalesce("own", F.lit(0.0)).alias("text_quality"),
        "host_quality",
        prior.alias("path_quality"),
        F.coalesce(posterior, F.lit(0.0)).alias("quality"),
        "row_key",
    )


def meets_quality_threshold(threshold: float = 0.5) -> Column:
    """Return a predicate for :func:`score_quality` rows with quality at or above ``threshold``."""
    return F.col("quality") >= threshold


def drop_rejected(
    docs: DataFrame, scores: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return drop_rows_by_key(docs, scores.filter(~meets_quality_threshold(threshold)))


def _site_posteriors(scored: DataFrame) -> DataFrame:
    """Return each ``site``'s host mean and its Beta posterior as good and total pseudo-counts."""
    good, size = F.col("good"), F.col("size")
    path_stats = store(
        scored.groupBy("site", F.to_json(F.struct("host")).alias("host")).agg(
            F.count("*").alias("size"),
            F.sum("own").alias("good"),
            F.sum(F.col("own") ** 2).alias("squares"),
        )
    )
    host_stats = store(
        path_stats.groupBy("host").agg(
            *[F.sum(name).alias(name) for name in ("size", "good", "squares")],
            F.count("*").alias("paths"),
            F.sum(good**2 / size).alias("path_squares"),
            F.sum(size**2).alias("squared_sizes"),
        )
    )
    mean, host_strength, path_strength = _estimate_hyperparameters(host_stats)

    host_posteriors = host_stats.select(
        "host",
        (good + host_strength * mean).alias("host_good"),
        (size + host_strength).alias("host_size"),
    )
    host_mean_excluding_path = (F.col("host_good") - good) / (F.col("host_size") - size)
    return store(
        lookup(path_stats, host_posteriors, "host").select(
            "site",
            (F.col("host_good") / F.col("host_size")).alias("host_quality"),
            (good + path_strength * host_mean_excluding_path).alias("path_good"),
            (size + path_strength).alias("path_size"),
        )
    )


def _estimate_hyperparameters(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean quality and the host and path prior strengths.

    The between-host and between-path variances are method-of-moments estimates from an unbalanced
    nested ANOVA (Searle, Casella and McCulloch, 1992).
    """
    total = host_stats.selectExpr(
        "count(*) AS hosts",
        *[f"sum({name}) AS {name}" for name in host_stats.columns if name != "host"],
        "sum(good * good / size) AS host_squares",
        "sum(pow(size, 2)) AS squared_host_sizes",
        "sum(squared_sizes / size) AS typical_sizes",
    ).first()
    if not total.hosts:
        return 0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR

    def estimate_variance(sum_of_squares: float, weight: float) -> float:
        return max(sum_of_squares, 0.0) / weight if weight > 0.5 else 0.0

    mean = (total.good + 1) / (total.size + 2)
    residual_var = mean * (1 - mean)
    if total.size > total.paths:
        residual_var = estimate_variance(
            total.squares - total.path_squares, total.size - total.paths
        )
    path_var = estimate_variance(
        total.path_squares
        - total.host_squares
        - (total.paths - total.hosts) * residual_var,
        total.size - total.typical_sizes,
    )
    path_term = (total.typical_sizes - total.squared_sizes / total.size) * path_var
    host_var = estimate_variance(
        total.host_squares
        - total.good**2 / total.size
        - (total.hosts - 1) * residual_var
        - path_term,
        total.size - total.squared_host_sizes / total.size,
    )

    def to_prior_strength(variance: float) -> float:
        pseudo_count = mean * (1 - mean) / variance - 1 if variance else math.inf
        return min(max(pseudo_count, _WEAKEST_PRIOR), _STRONGEST_PRIOR)

    return mean, to_prior_strength(host_var), to_prior_strength(path_var)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
