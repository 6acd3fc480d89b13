import collections
import hashlib
import re

import pytest

from starsift.llm import exact_dedup, queries, queries_sql
from tests.llm.texts import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows, get_physical_plan


def reference_duplicate_groups():
    """Group the edge-case rows by digest, with the row to keep first in each group."""
    groups = collections.defaultdict(list)
    for row in sorted(
        EDGE_CASE_DOCUMENTS, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0)
    ):
        normalized_text = re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")
        groups[hashlib.sha256(normalized_text.encode()).hexdigest()].append(row)
    return groups


@pytest.mark.parametrize("filter_words", [1, exact_dedup.FILTER_WORDS])
def test_mark_duplicates_is_independent_of_filter_size(
    odd_docs, at_scale, filter_words
):
    expected = [
        (row[0], group[0][0], len(group), rank == 0, digest)
        for digest, group in reference_duplicate_groups().items()
        for rank, row in enumerate(group)
    ]
    assert_same_rows(exact_dedup.mark_duplicates(odd_docs, filter_words), expected)


def test_keeps_one_full_row_per_text_and_shuffles_only_candidates(odd_docs):
    deduplicated_df = exact_dedup.drop_exact_duplicates(odd_docs)
    plan = get_physical_plan(deduplicated_df)
    assert plan.count("hashpartitioning") == 1 and not re.search("Python|Arrow", plan)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df, [group[0] for group in reference_duplicate_groups().values()]
    )


def test_candidate_filter_has_low_false_positive_rate(spark):
    digests = spark.range(20_000).selectExpr(
        "sha2(string(id % 19000), 256) AS text_sha256"
    )
    _, candidates = exact_dedup._split_duplicate_candidates(digests, filter_words=256)
    assert 2_000 <= candidates.count() < 2_400


def test_matches_reference_sql_on_sample(spark, sample_dir, sample_sql):
    assert_same_rows(
        queries.exact_duplicates(spark, sample_dir),
        sample_sql(queries_sql.EXACT_DUPLICATES),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert exact_dedup.mark_duplicates(no_docs).isEmpty()
