import itertools
import random

import pytest

from starsift.llm.paragraph_dedup import remove_duplicate_passages
from starsift.llm.passages import PassageDedupRule
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    reference_components,
    replace_words,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows


def jaccard(left, right):
    a, b = (
        {*zip(*(split_words(text)[n:] for n in range(5)))} for text in (left, right)
    )
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95])
def test_lsh_banding_meets_target_recall(similarity):
    rule = PassageDedupRule(similarity=similarity)
    bands, rows = rule.banding()
    assert (
        1 - (1 - similarity**rows) ** bands >= rule.recall
        and bands * rows <= rule.max_hashes
    )


@pytest.mark.parametrize("chunk_size", [3, 512])
def test_paragraph_dedup_matches_exact_jaccard_components(documents, chunk_size):
    rng, paragraphs = random.Random(0), []
    for seed in range(4):
        variants = [generate_text(seed, 100)]
        for n in range(20):
            positions = rng.sample(range(100), rng.randint(0, 4))
            variants.append(
                replace_words(rng.choice(variants), *positions, mark=f"v{n}-")
            )
        paragraphs += variants
    rng.shuffle(paragraphs)
    pairs = itertools.combinations(enumerate(paragraphs), 2)
    edges = [(a, b) for (a, left), (b, right) in pairs if jaccard(left, right) >= 0.8]
    components = reference_components(range(len(paragraphs)), edges)
    assert 10 < len(set(components.values())) < 70

    docs = documents(f"héad {n}\n{text}\nfoot" for n, text in enumerate(paragraphs))
    paragraph_only_rule = PassageDedupRule(sure_words=1_000)
    assert_same_rows(
        remove_duplicate_passages(docs, paragraph_only_rule, chunk_size).select(
            "doc_id", "text"
        ),
        [
            (n, f"héad {n}\n{text * (components[n] == n)}\nfoot")
            for n, text in enumerate(paragraphs)
        ],
    )


def test_removes_duplicate_passages_within_and_across_lines_but_keeps_short_ones(
    documents,
):
    passages = [generate_text(seed, 51) for seed in range(20)] + [generate_text(20, 35)]
    texts = [
        f"{generate_text(100 + 2 * n + copy, 150)} {passage.replace(' ', chr(10), 20 * copy)} end{copy}"
        for n, passage in enumerate(passages)
        for copy in (0, 1)
    ]
    for row in remove_duplicate_passages(documents(texts)).collect():
        original = texts[row.doc_id]
        is_long = row.doc_id < 40
        assert row.shares_passage == is_long
        if is_long and row.doc_id % 2:
            ((start, end),) = row.removed
            assert row.text == original[:start] + original[end:]
            assert 40 <= len(original[start:end].split()) <= 52
        else:
            assert (row.text, row.removed) == (original, [])


def test_deduplicates_passages_in_edge_case_rows(odd_docs):
    def get_expected_text(doc_id, text):
        if doc_id in (8, 11) or (doc_id is None and text == generate_text(2, 80)):
            return ""
        return text

    deduplicated_df = remove_duplicate_passages(odd_docs)
    assert deduplicated_df.columns == [*odd_docs.columns, "removed", "shares_passage"]
    rows = deduplicated_df.drop("removed", "shares_passage").collect()
    assert_same_rows(
        [row for row in rows if row.doc_id != 9],
        [
            (row[0], get_expected_text(*row[:2]), *row[2:])
            for row in EDGE_CASE_DOCUMENTS
            if row[0] != 9
        ],
    )
    assert len(next(row.text for row in rows if row.doc_id == 9).split()) <= 2 * 11


def test_empty_input_returns_no_rows(no_docs):
    assert remove_duplicate_passages(no_docs).isEmpty()
