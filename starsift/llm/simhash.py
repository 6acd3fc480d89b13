"""Near-duplicate detection with SimHash (Charikar, 2002), indexed by deletion variants.

If two fingerprints are within Hamming distance d and are split into d // 2 + 1 segments, some
segment differs in at most one bit. Replacing that bit with a wildcard makes the segments equal.
Each fingerprint is therefore indexed under its 64 single-wildcard segment variants. Candidates are
joined on these variants and verified against the full fingerprints. For d = 4 the join key has 20
or 21 bits, compared with 12 or 13 for the five exact-match segments otherwise required.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.buckets import find_verified_components
from starsift.llm.corpus import (
    select_one_row_per_key,
    row_key,
    store,
    text_or_empty,
    drop_rows_by_key,
)
from starsift.llm.words import to_utf8_bytes
from starsift.operators.arrays import register_pickle_by_value
from starsift.operators.joins import lookup
from starsift.sources.sizing import shuffle_partitions, ensure_parallelism

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_PROBES_PER_CHUNK = 32


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    chunk_size: int = 1024,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, kept, row_key)`` for every row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and that row is marked ``kept``.
    Buckets with more than ``chunk_size`` fingerprints are split, which does not affect the result.

    A text without words has fingerprint 0 and is matched like any other. Null ids sort last, and
    ties on id are broken by a hash of the text. Rows with the same id and text get the same result.
    """
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    hashed = store(
        ensure_parallelism(docs.select("doc_id", "text")).select(
            "doc_id", row_key(), fingerprint_col
        )
    )
    components = cluster_fingerprints(hashed, max_distance, chunk_size).toDF(
        "fingerprint", "component"
    )
    clustered = lookup(hashed, components, "fingerprint", "left")
    clustered = store(
        clustered.withColumn("component", F.coalesce("component", "fingerprint"))
    )

    canonical_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias(
        "first"
    )
    return lookup(
        clustered, store(clustered.groupBy("component").agg(canonical_doc)), "component"
    ).select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("first.row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per component, with all its columns, even if ``docs`` has identical rows."""
    marked = mark_near_duplicates(docs, shingle_words, max_distance)
    duplicate_keys = store(
        marked.groupBy("row_key", "kept").count().filter("NOT kept OR count > 1")
    )
    rows_to_restore = select_one_row_per_key(
        docs, store(duplicate_keys.filter("kept"))
    ).select("row.*")
    return drop_rows_by_key(docs, duplicate_keys).union(rows_to_restore)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a non-null text as a long.

    A bit is set if it is set in the XXH64 of more than half of the shingles, counting duplicates.
    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A
    shorter text forms a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in to_utf8_bytes(texts)], pa.int64()
        )

    return simhash(text)


def cluster_fingerprints(
    df: DataFrame, max_distance: int = 4, chunk_size: int = 1024
) -> DataFrame:
    """Return ``(node, component)`` for each distinct ``fingerprint`` that has a near duplicate."""
    distinct = store(df.select("fingerprint").distinct())
    # Detect oversized buckets from a sample. This affects only partitioning, not the result.
    step = max(1, chunk_size // _PROBES_PER_CHUNK)
    sample = _bucket_fingerprints(
        distinct.filter(F.hash(F.lit(0), "fingerprint") % step == 0), max_distance
    )
    entries = _bucket_fingerprints(
        distinct.repartition(shuffle_partitions(df)), max_distance
    )

    def find_oversized(sampled_entries: DataFrame) -> DataFrame:
        num_chunks = F.ceil(F.count("*") * step / chunk_size).alias("chunks")
        return store(
            sampled_entries.groupBy("bucket").agg(num_chunks).filter("chunks > 1")
        )

    oversized = find_oversized(sample)
    entries, sample = (
        _split_oversized_buckets(frame, oversized, max_distance)
        for frame in (entries, sample)
    )
    verify = functools.partial(_find_spanning_edges, max_distance=max_distance)
    return find_verified_components(
        entries, find_oversized(sample), F.col("member"), verify, chunk_size
    )


def _bucket_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one ``(bucket, member)`` row per bit, keyed on its segment with that bit masked out."""
    segments = np.array_split(np.arange(64), max_distance // 2 + 1)
    masks = [
        _bitmask(segment[segment != wildcard])
        for segment in segments
        for wildcard in segment
    ]
    masked = fingerprints.select(
        "fingerprint", F.posexplode(F.lit(masks)).alias("bit", "mask")
    )
    bucket = F.xxhash64("bit", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return masked.select(bucket.alias("bucket"), F.col("fingerprint").alias("member"))


def _split_oversized_buckets(
    entries: DataFrame, oversized: DataFrame, max_distance: int
) -> DataFrame:
    """Split each oversized bucket into sub-buckets.

    Beyond a billion fingerprints every bucket is oversized, mostly with false positives. Near
    duplicates also match exactly on one of d + 1 interleaved bit masks, while unrelated
    fingerprints generally do not.
    """
    masks = [
        _bitmask(np.arange(offset, 64, max_distance + 1))
        for offset in range(max_distance + 1)
    ]
    sub_buckets = [
        F.xxhash64("bucket", F.lit(mask), F.col("member").bitwiseAND(mask))
        for mask in masks
    ]
    buckets = F.when(F.isnull("chunks"), F.array("bucket")).otherwise(
        F.array(*sub_buckets)
    )
    marked = lookup(entries, oversized, "bucket", "left")
    return marked.select(F.explode(buckets).alias("bucket"), "member")


def _bitmask(bits: np.ndarray) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return int(np.bitwise_or.reduce(np.int64(1) << bits))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root fingerprint to its component's root within the tile."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten().to_numpy()
        unsigned = members.view(np.uint64)
        tile_ends = np.repeat(sizes.cumsum(), sizes)
        roots = np.arange(len(members))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < tile_ends[left]]
            matches = left[
                np.bitwise_count(unsigned[left] ^ unsigned[left + offset])
                <= max_distance
            ]
            roots = _union_sets(roots, matches, matches + offset)
        non_roots = np.flatnonzero(roots != np.arange(len(members)))
        yield pa.record_batch(
            {"source": members[non_roots], "target": members[roots[non_roots]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``left``/``right`` pair using vectorized union-find.

    ``roots`` maps each element to the smallest index in its set.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


register_pickle_by_value(__name__)
