import itertools
import random

import numpy as np
import pytest
import xxhash

from starsift.llm import simhash
from tests.llm.texts import EDGE_CASE_DOCUMENTS, reference_components, split_words
from tests.support import assert_same_rows


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text):
    words = split_words(text)
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles], "u8"
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def test_edge_case_rows_match_reference_implementation(odd_docs):
    rows = sorted(EDGE_CASE_DOCUMENTS, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    canonical_ids = {
        n: rows[root][0]
        for n, root in reference_components(range(len(rows)), edges).items()
    }
    expected = [
        (row[0], fingerprints[n], canonical_ids[n], row[0] == canonical_ids[n])
        for n, row in enumerate(rows)
    ]
    assert_same_rows(simhash.mark_near_duplicates(odd_docs).drop("row_key"), expected)
    deduplicated_rows = {
        row
        for row, (*_, is_canonical) in zip(rows, expected, strict=True)
        if is_canonical
    }
    assert_same_rows(simhash.drop_near_duplicates(odd_docs), deduplicated_rows)


@pytest.mark.parametrize(("max_distance", "chunk_size"), [(4, 1024), (4, 3), (3, 1024)])
def test_clusters_match_brute_force_with_skewed_buckets(
    frame, max_distance, chunk_size
):
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for n in range(400):
        base = fingerprints[1] if n % 3 == 0 else rng.choice(fingerprints)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        )
    fingerprints = [signed(bits) for bits in fingerprints]
    pairs = itertools.combinations(set(fingerprints), 2)
    edges = [pair for pair in pairs if hamming_distance(*pair) <= max_distance]
    expected = reference_components({node for edge in edges for node in edge}, edges)

    df = frame([(bits,) for bits in fingerprints * 2], "fingerprint long")
    actual = simhash.cluster_fingerprints(df, max_distance, chunk_size).collect()
    assert reference_components([row.node for row in actual], actual) == expected
