import collections
import dataclasses
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starsift.llm import mixing
from starsift.llm.queries import training_mixture
from tests.llm.texts import EDGE_CASE_DOCUMENTS, SCHEMA, make_document, split_words
from tests.support import assert_same_rows, get_physical_plan


def reference_targets(sizes):
    """Allocate a 150% budget by weights 5, 2, 1; cap sources at 2x and redistribute the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        shares = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def totals(pairs):
    sums_by_key = collections.Counter()
    for key, amount in pairs:
        sums_by_key[key] += amount
    return sums_by_key


@pytest.fixture(scope="module")
def numbered_words(frame):
    """Build documents with globally unique words; about half belong to a single source."""
    rng = random.Random(0)
    texts = [
        " ".join(f"{n}.{i}" for i in range(rng.randrange(200))) for n in range(300)
    ]
    rows = [
        make_document(n, text, source=rng.choice("aaaabcde"))
        for n, text in enumerate(texts)
    ]
    return frame(rows, SCHEMA)


def test_edge_case_rows_meet_targets_regardless_of_partitioning(odd_docs, configure):
    mix_plan = mixing.plan_mix(odd_docs, training_mixture())
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(mix_plan)
    )
    rows = mix_plan.collect()
    sizes = totals((row[3], len(split_words(row[1]))) for row in EDGE_CASE_DOCUMENTS)
    targets = reference_targets(sizes)
    assert_same_rows(
        [row[:5] for row in rows],
        [
            (i, s, len(split_words(t)), sizes[s], float(targets[s]))
            for i, t, _, s, *_ in EDGE_CASE_DOCUMENTS
        ],
    )
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    for source, sampled_words in totals(
        (row.source, row.taken) for row in rows
    ).items():
        assert sampled_words == pytest.approx(float(targets[source]), rel=0.01, abs=1)

    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        mixing.plan_mix(odd_docs.repartition(2), training_mixture()).collect(), rows
    )


def test_shards_match_block_quotas_from_sainte_lague_apportionment(numbered_words):
    mixture = dataclasses.replace(
        training_mixture(), block_words=16, shard_words=10_000
    )
    sizes = totals(
        (row.source, len(row.text.split())) for row in numbered_words.collect()
    )
    targets, block_counts = reference_targets(sizes), collections.Counter()
    for _ in range(round(sum(targets.values()) / 16)):
        block_counts[
            max(
                sorted(sizes),
                key=lambda source: targets[source] / (2 * block_counts[source] + 1),
            )
        ] += 1
    block_counts = {
        source: min(count, 2 * sizes[source] // 16)
        for source, count in block_counts.items()
    }

    quotas = mixing.shard_quotas(numbered_words, mixture).collect()
    assert (
        dict(totals((quota.source, quota.blocks) for quota in quotas)) == block_counts
    )
    assert all(
        abs(quota.blocks - block_counts[quota.source] / 5) < 1 for quota in quotas
    )

    mixed_df = mixing.mix(numbered_words, mixture)
    assert mixed_df.columns == [*numbered_words.columns, "shard"]
    rows = mixed_df.collect()
    actual_sizes = totals(
        ((row.shard, row.source), len(row.text.split())) for row in rows
    )
    assert dict(actual_sizes) == {
        (quota.shard, quota.source): 16 * quota.blocks for quota in quotas
    }
    for source, size in sizes.items():
        word_counts = collections.Counter(
            w for r in rows if r.source == source for w in r.text.split()
        )
        assert (
            len(word_counts) == min(size, 16 * block_counts[source])
            and max(word_counts.values()) <= 2
        )


def test_seed_changes_sample_and_unweighted_source_is_excluded(numbered_words):
    weight = F.when(F.col("source") != "b", 1)
    first, second = (
        mixing.plan_mix(numbered_words, mixing.Mixture(weight, budget=0.2, seed=seed))
        .filter("taken > 0")
        .collect()
        for seed in (1, 2)
    )
    assert {row.source for row in first} == set("acde")
    assert {row.doc_id for row in first} != {row.doc_id for row in second}
    assert sum(row.taken for row in first) == sum(row.taken for row in second)


def test_corpus_without_words_has_zero_targets(documents):
    mix_plan = mixing.plan_mix(documents([None, " "]), training_mixture())
    assert_same_rows(mix_plan, [(n, "web", 0, 0, 0.0, 0, []) for n in (0, 1)])


def test_rejects_too_many_sources(odd_docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="more than 3 sources"):
        mixing.shard_quotas(odd_docs, training_mixture())
