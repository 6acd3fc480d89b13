import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import language_model, ngram_counts, queries
from starsift.llm.ngram_counts import DELETED, RETAINED, UNSEEN, count_ngrams
from tests.llm.texts import split_words
from tests.support import assert_same_rows, measure_io_rows

START, END = object(), object()


def ngrams(text, order):
    """Return the 1- to ``order``-grams ending at each token."""
    tokens = [START] * (order - 1) + split_words(text) + [END]
    end_offsets = range(order, len(tokens) + 1)
    return [
        [tuple(tokens[end - n : end]) for n in range(1, order + 1)]
        for end in end_offsets
    ]


class ReferenceModel:
    def __init__(self, texts, order):
        all_grams = [
            gram for text in texts for grams in ngrams(text, order) for gram in grams
        ]
        self.counts = collections.Counter(all_grams)
        self.contexts = collections.Counter(gram[:-1] for gram in all_grams)
        self.distinct = sum(len(gram) == 1 for gram in self.counts)

    def steps(self, grams, weights, vocab_size):
        """Yield each order's context-count bucket, weighted term and interpolated probability."""
        probability = 1 / (vocab_size + 1)
        for gram, bucket_weights in zip(grams, weights, strict=True):
            context_count = self.contexts[gram[:-1]]
            weight = bucket_weights[context_count.bit_length()]
            term = weight * self.counts[gram] / max(context_count, 1)
            probability = term + (1 - weight) * probability
            yield context_count.bit_length(), term, probability


def phrases(seed):
    """Generate synthetic text from fixed phrases, so that context predicts the next token."""
    phrase_pool = ["a b c", "b a d", "c c a b", "d e", "e a c f", f"rare{seed % 40} b"]
    return " ".join(random.Random(seed).choices(phrase_pool, k=15))


def test_scores_match_reference_model_on_edge_cases(odd_docs, monkeypatch):
    weights = np.random.default_rng(0).uniform(0.1, 0.9, (3, 64)) * (np.arange(64) > 0)
    monkeypatch.setattr(language_model, "learn_weights", lambda counts: weights)
    rows = [(r.doc_id, r.doc_id in (2, 6, 11, 101), r.text) for r in odd_docs.collect()]
    model = ReferenceModel([text for _, held_out, text in rows if not held_out], 3)
    total_tokens, expected = model.contexts[()], []
    for doc_id, held_out, text in rows:
        tokens = ngrams(text, 3)
        counts = [model.counts[grams[0]] for grams in tokens]
        base_score = sum(
            math.log10((c + 0.5) / (total_tokens + 0.5 * (model.distinct + 1)))
            for c in counts
        )
        score = sum(
            math.log10([*model.steps(g, weights, model.distinct)][-1][2])
            for g in tokens
        )
        metrics = len(tokens), sum(map(bool, counts)), total_tokens, base_score, score
        expected.append((doc_id, held_out, *metrics, 10 ** (-score / len(tokens))))
    scored = language_model.score_documents(
        odd_docs, F.col("doc_id").isin(2, 6, 11, 101)
    )
    assert_same_rows(scored, expected)


def test_weights_match_reference_expectation_maximisation(documents):
    docs = documents(map(phrases, range(120)))
    texts = language_model.assign_split_roles(
        docs, F.col("doc_id") < 10, deleted_percent=25
    )
    by_role = collections.defaultdict(list)
    for row in texts.collect():
        by_role[row.role].append(row.text)
    assert len(by_role[UNSEEN]) == 10 and len(by_role[DELETED]) > 10
    model = ReferenceModel(by_role[RETAINED], 2)
    vocab_size = ReferenceModel(by_role[RETAINED] + by_role[DELETED], 1).distinct

    weights = np.full((2, 64), 0.5) * (np.arange(64) > 0)
    for _ in range(3):
        emissions, visits = np.zeros((2, 2, 64))
        for grams in (grams for text in by_role[DELETED] for grams in ngrams(text, 2)):
            remaining_mass = 1.0
            steps = list(enumerate(model.steps(grams, weights, vocab_size)))
            for n, (bucket, term, probability) in reversed(steps):
                visits[n, bucket] += remaining_mass
                emissions[n, bucket] += remaining_mass * term / probability
                remaining_mass *= 1 - term / probability
        weights = (emissions + 0.5) / (visits + 1) * (np.arange(64) > 0)

    learned = language_model.learn_weights(
        count_ngrams(texts, 2), tolerance=0, max_steps=3
    )
    assert learned[visits > 0] == pytest.approx(weights[visits > 0])
    assert ((learned[:, 1:] > 0) & (learned[:, 1:] < 1)).all()


def test_unseen_ngrams_in_same_context_bucket_aggregate_to_one_event(spark, frame):
    rows = [(1, RETAINED, "x a a b b b"), (2, DELETED, "a x"), (None, DELETED, "b x")]
    counts = count_ngrams(frame(rows, "doc_id long, role int, text string"), 2)
    _, stored_events = measure_io_rows(
        spark, lambda: language_model.learn_weights(counts)
    )
    assert stored_events == 4
    x_events = language_model._aggregate_events(counts).filter(
        "count2 = 0 AND context2 > 1"
    )
    assert_same_rows(x_events.select("count1", "bucket2", "tokens"), [(1, 2, 2)])


def test_event_likelihood_matches_token_likelihood_on_edge_cases(odd_docs):
    texts = language_model.assign_split_roles(
        odd_docs, F.col("doc_id") == 2, deleted_percent=50
    )
    rows = texts.collect()
    counts = count_ngrams(texts, 3)
    model = ReferenceModel([row.text for row in rows if row.role == RETAINED], 3)
    tokens = [
        grams for row in rows if row.role == DELETED for grams in ngrams(row.text, 3)
    ]
    weights = np.random.default_rng(0).uniform(0.1, 0.9, (3, 64)) * (np.arange(64) > 0)
    vocab_size = counts.distinct_tokens
    expected = sum(
        math.log10([*model.steps(g, weights, vocab_size)][-1][2]) for g in tokens
    )
    *_, log_likelihood = language_model._expectation_step(
        language_model._aggregate_events(counts), weights, vocab_size
    )
    assert tokens and log_likelihood == pytest.approx(expected, rel=1e-12)


def test_held_out_text_scores_higher_than_shuffled_text(documents):
    words = phrases(999).split()
    shuffled_text = " ".join(random.Random(0).sample(words, len(words)))
    docs = documents([phrases(999), shuffled_text, *map(phrases, range(120))])
    scored = language_model.score_documents(docs, F.col("doc_id") < 2)
    original_row, shuffled_row = sorted(scored.filter("held_out").collect())
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert original_row.score > original_row.base_score > shuffled_row.score > -math.inf


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir):
    held_out = (
        queries.language_model_scores(spark, sample_dir).filter("held_out").collect()
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_handles_empty_training_set(documents, no_docs):
    scored = language_model.score_documents(documents(["a b"]), F.lit(True), order=1)
    assert_same_rows(scored, [(0, True, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert language_model.score_documents(no_docs, F.lit(False)).isEmpty()


@pytest.mark.parametrize(
    "low, high", [(0, 2**64), (2**63, 2**63 + 2**50), (0, 50), (7, 8)]
)
def test_hash_ranking_is_exact_for_any_common_prefix_length(low, high):
    sample = np.random.default_rng(0).integers(low, high, 500, dtype=np.uint64)
    assert np.array_equal(
        sample[ngram_counts._partial_radix_argsort(sample)], np.sort(sample)
    )
    for hashes in (sample[:1], np.concatenate([sample, sample ^ 1, sample])):
        actual = ngram_counts._unique_with_inverse(hashes)
        expected = np.unique(hashes, return_inverse=True)
        assert all(map(np.array_equal, actual, expected))
