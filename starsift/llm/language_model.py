"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

The probability of a token given the previous n-1 tokens interpolates its relative frequency with
the next lower-order probability, down to a uniform distribution::

    P[n] = weight * count / context_count + (1 - weight) * P[n - 1]        P[0] = 1 / (V + 1)

Frequent contexts give more reliable estimates, so there is one weight per order and context-count
bucket: 1, 2-3, 4-7 and so on. The weights are fitted by expectation-maximisation (EM) on the
deleted split, a subset of the training texts that is excluded from the counts during fitting.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import store, text_or_empty
from starsift.llm.ngram_counts import (
    DELETED,
    RETAINED,
    UNSEEN,
    CountedBlock,
    NgramCounts,
    count_ngrams,
)
from starsift.operators.arrays import register_pickle_by_value
from starsift.sources.scratch import release

# Counts are bucketed by bit length. Bucket 0 (unseen context) has weight 0.
_BUCKETS = 64

_SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 3, deleted_percent: int = 10
) -> DataFrame:
    """Train a model on the rows that are not ``held_out`` and score the full text of every row.

    Tokens are ASCII-lowercased words followed by an end token. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens``, ``score`` (the text's log10
    probability), ``perplexity`` and ``base_score`` (its log10 probability under a unigram baseline
    with add-0.5 smoothing).

    A null or empty text is just the end token. Rows where ``held_out`` is null are training rows.
    Duplicate rows are counted and scored separately. Ids, including nulls, are passed through.
    If there are no training rows, every score is 0.
    """
    counts = count_ngrams(assign_split_roles(docs, held_out, deleted_percent), order)
    score_fn = functools.partial(
        _score_block,
        weights=learn_weights(counts),
        distinct_tokens=counts.distinct_tokens,
    )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return counts.map_all(score_fn, _SCORES).withColumn("perplexity", perplexity)


def assign_split_roles(
    docs: DataFrame, held_out: Column, deleted_percent: int
) -> DataFrame:
    """Return ``(doc_id, role, text)``, splitting by text hash to avoid leakage from duplicates."""
    is_deleted = F.pmod(F.xxhash64(text_or_empty()), F.lit(100)) < deleted_percent
    role = F.when(held_out, UNSEEN).when(is_deleted, DELETED).otherwise(RETAINED)
    return docs.select(
        F.col("doc_id").cast("long"), role.alias("role"), text_or_empty()
    )


def learn_weights(
    counts: NgramCounts, tolerance: float = 1e-4, max_steps: int = 30
) -> np.ndarray:
    """Fit ``weights[n - 1, bucket]`` to maximise the likelihood of the deleted split.

    Each EM step runs one aggregation over that split's counts. Fitting stops when the log10
    likelihood per token improves by less than ``tolerance``. Each weight is smoothed with a
    pseudocount of 0.5 for both outcomes, so that no text has zero probability.
    """
    events = store(_aggregate_events(counts))
    weights = np.full((counts.order, _BUCKETS), 0.5)
    log_prob = -np.inf
    weights[:, 0] = 0
    deleted_tokens = counts.counted.tokens - counts.retained.tokens
    for _ in range(max_steps if deleted_tokens else 0):
        prev_log_prob = log_prob
        expected, cumulative, log_prob = _expectation_step(
            events, weights, counts.distinct_tokens
        )
        weights = _maximisation_step(expected, cumulative)
        if log_prob - prev_log_prob < tolerance * deleted_tokens:
            break
    release(events)
    return weights


def _aggregate_events(counts: NgramCounts) -> DataFrame:
    """Count deleted-split ``tokens`` per combination of counts and add the context buckets."""
    columns = _count_columns(counts.order)
    tokens = counts.map_deleted(
        _token_counts, ", ".join(f"{name} long" for name in columns)
    )
    events = tokens.groupBy(*columns).agg(F.count("*").alias("tokens"))
    for n in range(1, counts.order + 1):
        context_count = F.col(f"context{n}")
        bucket = F.when(context_count > 0, F.length(F.bin(context_count))).otherwise(0)
        events = events.withColumn(f"bucket{n}", bucket)
    return events


def _expectation_step(
    events: DataFrame, weights: np.ndarray, distinct_tokens: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return expected and cumulative token counts by order and bucket, and the log10 likelihood.

    Expected counts cover tokens attributed to an order; cumulative counts include lower orders.
    """
    orders = range(1, len(weights) + 1)
    probs = events.withColumn("p0", F.lit(1 / (distinct_tokens + 1)))
    for n in orders:
        context_count = F.col(f"context{n}")
        weight_literals = ", ".join(
            f"{weight!r}D" for weight in weights[n - 1].tolist()
        )
        weight = F.expr(f"array({weight_literals})[bucket{n}]")
        ngram_term = weight * F.col(f"count{n}") / F.greatest(context_count, F.lit(1))
        lower_order_term = (1 - weight) * F.col(f"p{n - 1}")
        probs = probs.withColumns(
            {f"own{n}": ngram_term, f"p{n}": ngram_term + lower_order_term}
        )

    cumulative, sums = F.col("tokens"), []
    for n in reversed(orders):
        expected = cumulative * F.col(f"own{n}") / F.col(f"p{n}")
        sums += [
            F.sum(expected).alias(f"chosen{n}"),
            F.sum(cumulative).alias(f"reached{n}"),
        ]
        cumulative = cumulative - expected
    log_prob = F.sum(F.col("tokens") * F.log10(f"p{orders[-1]}")).alias("likelihood")
    # Safe to collect: one row per combination of buckets, regardless of corpus size.
    rows = probs.groupBy(*[f"bucket{n}" for n in orders]).agg(log_prob, *sums).collect()

    def sum_by_bucket(prefix: str) -> np.ndarray:
        totals = np.zeros_like(weights)
        for row in rows:
            for n in orders:
                totals[n - 1, row[f"bucket{n}"]] += row[f"{prefix}{n}"]
        return totals

    return (
        sum_by_bucket("chosen"),
        sum_by_bucket("reached"),
        sum(row.likelihood for row in rows),
    )


def _maximisation_step(expected: np.ndarray, cumulative: np.ndarray) -> np.ndarray:
    """Re-estimate the weights, forward-filling buckets not observed in the deleted split."""
    last_observed = np.maximum.accumulate(
        np.where(cumulative > 0, np.arange(_BUCKETS), 0), axis=1
    )
    weights = np.take_along_axis(
        (expected + 0.5) / (cumulative + 1), last_observed, axis=1
    )
    weights[last_observed == 0] = 0.5
    weights[:, 0] = 0
    return weights


def _count_columns(order: int) -> list[str]:
    return [
        f"{prefix}{n}" for prefix in ("count", "context") for n in range(1, order + 1)
    ]


def _token_counts(block: CountedBlock) -> pa.Table:
    """Return the n-gram and context counts for each token.

    For an unseen n-gram only the context's bucket matters, so the context count is rounded down
    to the bucket's lower bound to reduce the number of distinct events.
    """
    lower_bounds = np.append(0, 1 << np.arange(_BUCKETS - 1))
    context_counts = [
        np.where(count > 0, context_count, lower_bounds[np.frexp(context_count)[1]])
        for count, context_count in zip(block.counts, block.contexts, strict=True)
    ]
    return pa.table(
        [*block.counts, *context_counts], names=_count_columns(len(block.counts))
    )


def _score_block(
    block: CountedBlock, weights: np.ndarray, distinct_tokens: int
) -> pa.Table:
    def sum_by_doc(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, block.lengths.cumsum() - block.lengths)

    probability = 1 / (distinct_tokens + 1)
    for bucket_weights, count, context_count in zip(
        weights, block.counts, block.contexts, strict=True
    ):
        weight = bucket_weights[np.frexp(context_count)[1]]
        probability = (
            weight * count / np.maximum(context_count, 1) + (1 - weight) * probability
        )

    unigrams = block.counts[0]
    train_tokens = block.contexts[0][0]
    num_docs = len(block.lengths)
    baseline = (unigrams + 0.5) / (train_tokens + 0.5 * (distinct_tokens + 1))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": np.full(num_docs, block.role == UNSEEN),
            "n_tokens": block.lengths,
            "n_known": sum_by_doc((unigrams > 0).astype(np.int64)),
            "train_tokens": np.full(num_docs, train_tokens),
            "base_score": sum_by_doc(np.log10(baseline)),
            "score": sum_by_doc(np.log10(probability)),
        }
    )


register_pickle_by_value(__name__)
