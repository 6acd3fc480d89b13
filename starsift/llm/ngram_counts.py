"""Corpus-wide n-gram counts, joined back to every occurrence of each n-gram.

Texts are tokenized once into blocks of up to a million tokens. Each block pre-aggregates its
n-grams and sends the local counts to shards partitioned by hash range, so frequent n-grams do not
cause skew. Each shard sums the counts and responds with the totals in request order, without keys.
Nothing is pruned or broadcast, and keys are shuffled only once.

N-grams are identified by 64-bit hashes: with 10^13 n-grams, fewer than one in a million collides.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import sum_or_zero
from starsift.llm.corpus import store, store_with_row_id
from starsift.llm.words import combine_hashes, slice_batches_by_size, split_words
from starsift.operators.arrays import register_pickle_by_value, to_lists
from starsift.sources.sizing import shuffle_partitions, ensure_parallelism

# Split roles. RETAINED and DELETED texts are counted; counts excluding DELETED are also available.
RETAINED, DELETED, UNSEEN = range(3)

_TEXT_BYTES_PER_BLOCK = 5 << 20
_TOKENS_PER_SHARD = 1_000_000

# Sentinel hash for the end token and for padding the context at the start of a text.
_BOUNDARY_HASH = np.uint64(1)


class CorpusTotals(NamedTuple):
    """Text and token counts for a corpus, including one end token per text."""

    texts: int = 0
    tokens: int = 0


class CountedBlock(NamedTuple):
    """A block of texts with per-token counts. Lists have one array per order, unigrams first."""

    role: int
    doc_ids: pa.Array
    lengths: np.ndarray
    counts: list[np.ndarray]  # Count of the n-gram ending at each token.
    contexts: list[np.ndarray]  # Count of its context, the preceding n-1 tokens.


@dataclass(frozen=True)
class NgramCounts:
    """Materialized token blocks and their n-gram counts."""

    order: int
    blocks: DataFrame
    answers: DataFrame
    retained: CorpusTotals
    counted: CorpusTotals
    distinct_tokens: int

    def map_all(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block, using counts from the retained and deleted splits."""
        return self._map(
            self.blocks, self.answers, "counts", self.counted, func, schema
        )

    def map_deleted(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the deleted split, using counts from the retained split only."""
        blocks = self.blocks.filter(F.col("role") == DELETED)
        responses = self.answers.filter(F.col("retained_counts").isNotNull())
        return self._map(
            blocks, responses, "retained_counts", self.retained, func, schema
        )

    def _map(self, blocks, responses, counts_col, totals, func, schema) -> DataFrame:
        order = self.order

        def apply(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            return func(_build_counted_block(block, block_responses, order, totals))

        responses = responses.select(
            "block", "n", "shard", F.col(counts_col).alias("counts")
        )
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(apply, schema)
        )


def count_ngrams(texts: DataFrame, order: int) -> NgramCounts:
    """Count the 1- to ``order``-grams in ``(doc_id, role, text)`` rows. Texts must be non-null."""
    schema = (
        "role int, doc_ids array<long>, tokens long, vocabulary binary, codes binary"
    )
    blocks = store_with_row_id(
        ensure_parallelism(texts).mapInArrow(_build_token_blocks, schema), "block"
    )
    by_role = (
        blocks.groupBy("role").agg(F.sum(F.size("doc_ids")), F.sum("tokens")).collect()
    )
    sizes = {role: CorpusTotals(*size) for role, *size in by_role}
    retained, deleted = (
        sizes.get(role, CorpusTotals()) for role in (RETAINED, DELETED)
    )

    num_tokens = sum(size.tokens for size in sizes.values())
    num_shards = max(
        shuffle_partitions(texts), math.ceil(num_tokens / _TOKENS_PER_SHARD)
    )
    # Process orders sequentially so that only one order's requests are on disk at a time.
    responses = [
        store(_exchange_counts(blocks, n, num_shards)) for n in range(1, order + 1)
    ]
    return NgramCounts(
        order,
        blocks,
        functools.reduce(DataFrame.union, responses),
        retained,
        CorpusTotals(retained.texts + deleted.texts, retained.tokens + deleted.tokens),
        responses[0].agg(sum_or_zero("distinct")).first()[0],
    )


def _build_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    single_role_batches = (
        batch.filter(pc.equal(batch["role"], role))
        for batch in batches
        for role in batch["role"].unique()
    )
    for batch in slice_batches_by_size(single_role_batches, _TEXT_BYTES_PER_BLOCK):
        words = split_words(batch["text"])
        codes = np.insert(words.codes + 1, words.per_text().cumsum(), 0)
        yield pa.record_batch(
            {
                "role": batch["role"][:1],
                "doc_ids": to_lists(batch["doc_id"], np.array([len(batch)])),
                "tokens": [len(codes)],
                "vocabulary": [np.append(_BOUNDARY_HASH, words.vocabulary).tobytes()],
                "codes": [_pack(codes)],
            }
        )


def _exchange_counts(blocks: DataFrame, n: int, num_shards: int) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _build_count_requests(batch.slice(i, 1), n, num_shards)

    requests = blocks.drop("doc_ids").mapInArrow(
        build_requests, "shard int, block long, role int, gaps binary, counts binary"
    )
    by_shard = requests.repartitionById(num_shards, "shard").groupBy("shard")
    response_schema = (
        "shard int, block long, counts binary, retained_counts binary, distinct long"
    )
    return by_shard.applyInArrow(_answer_count_requests, response_schema).withColumn(
        "n", F.lit(n)
    )


def _build_count_requests(
    block: pa.RecordBatch, n: int, num_shards: int
) -> pa.RecordBatch:
    """Split a block's sorted distinct n-grams into one delta-encoded request row per shard."""
    ngrams, counts = _local_counts(block, n)
    shard_ids = (ngrams >> 32) * num_shards >> 32
    starts = np.flatnonzero(_is_run_start(shard_ids))
    deltas = ngrams - _lag(ngrams, starts, 0)
    return pa.record_batch(
        {
            "shard": shard_ids[starts].astype(np.int32),
            "block": pa.repeat(block["block"][0], len(starts)),
            "role": pa.repeat(block["role"][0], len(starts)),
            "gaps": [_pack(run) for run in np.split(deltas, starts[1:])],
            "counts": [_pack(run) for run in np.split(counts, starts[1:])],
        }
    )


def _local_counts(block: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    if n == 1:
        vocabulary, codes = _unpack_token_dictionary(block)
        unigrams, inverse = _unique_with_inverse(vocabulary)
        return unigrams, np.bincount(inverse, np.bincount(codes))
    ngrams = next(
        itertools.islice(
            _iter_ngram_hashes(*_tokens(*_unpack_token_dictionary(block))), n - 1, None
        )
    )
    return np.unique(ngrams, return_counts=True)


def _answer_count_requests(requests: pa.Table) -> pa.Table:
    """Return total counts per request. The first row also has the shard's distinct n-gram count."""
    runs = [_unpack(deltas).cumsum() for deltas in requests["gaps"].to_pylist()]
    lengths = np.array([len(run) for run in runs])
    roles = requests["role"].to_numpy()
    ngram_ids = _unique_with_inverse(np.concatenate(runs))[1]
    local_counts = np.concatenate(
        [_unpack(counts) for counts in requests["counts"].to_pylist()]
    )
    total_counts = np.bincount(
        ngram_ids, local_counts * np.repeat(roles != UNSEEN, lengths)
    )
    retained_counts = np.bincount(
        ngram_ids, local_counts * np.repeat(roles == RETAINED, lengths)
    )

    ids_by_request = np.split(ngram_ids, lengths.cumsum()[:-1])
    packed_retained_counts = [
        _pack(retained_counts[run]) if role == DELETED else None
        for run, role in zip(ids_by_request, roles, strict=True)
    ]
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counts": [_pack(total_counts[run]) for run in ids_by_request],
            "retained_counts": pa.array(packed_retained_counts, pa.binary()),
            "distinct": [int(np.count_nonzero(total_counts))]
            + [0] * (len(ids_by_request) - 1),
        }
    )


def _build_counted_block(
    block: pa.Table, responses: pa.Table, order: int, totals: CorpusTotals
) -> CountedBlock:
    vocabulary, codes = _unpack_token_dictionary(block)
    tokens, starts = _tokens(vocabulary, codes)
    counts = [_look_up_counts(vocabulary, responses, 1)[codes]]
    for n, ngrams in enumerate(
        itertools.islice(_iter_ngram_hashes(tokens, starts), 1, order), start=2
    ):
        counts.append(_look_up_counts(ngrams, responses, n))
    context_counts = [np.full(len(tokens), totals.tokens)]
    # Every word is followed by a token, so its context count equals its occurrence count.
    context_counts += [
        _lag(lower_order, starts, totals.texts) for lower_order in counts[:-1]
    ]
    lengths = np.diff(starts, append=len(tokens))
    role = block["role"][0].as_py()
    doc_ids = block["doc_ids"][0].values
    return CountedBlock(role, doc_ids, lengths, counts, context_counts)


def _look_up_counts(ngrams: np.ndarray, responses: pa.Table, n: int) -> np.ndarray:
    """Look up the count of each n-gram in a block. Responses list counts by ascending hash."""
    inverse = _unique_with_inverse(ngrams)[1]
    packed = responses.filter(pc.equal(responses["n"], n)).sort_by("shard")["counts"]
    return np.concatenate([_unpack(run) for run in packed.to_pylist()]).view(np.int64)[
        inverse
    ]


def _unpack_token_dictionary(
    block: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's vocabulary hashes and each token's index into the vocabulary."""
    codes = _unpack(block["codes"][0].as_py()).view(np.int64)
    return np.frombuffer(block["vocabulary"][0].as_py(), np.uint64), codes


def _tokens(vocabulary: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's token hashes and the start offset of each text."""
    return vocabulary[codes], np.append(0, np.flatnonzero(codes == 0)[:-1] + 1)


def _iter_ngram_hashes(tokens: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n = 1, 2 and so on."""
    ngrams = tokens
    while True:
        yield ngrams
        ngrams = combine_hashes(_lag(ngrams, starts, _BOUNDARY_HASH), tokens)


def _unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the inverse indices that reconstruct the input."""
    order = _partial_radix_argsort(hashes)
    # A stable sort takes one pass over presorted data; ``np.unique`` would sort from scratch.
    order = order[np.argsort(hashes[order], kind="stable")]
    sorted_hashes = hashes[order]
    inverse = np.empty_like(order)
    is_first = _is_run_start(sorted_hashes)
    inverse[order] = is_first.cumsum() - 1
    return sorted_hashes[is_first], inverse


def _partial_radix_argsort(hashes: np.ndarray) -> np.ndarray:
    """Argsort by the two leading 16-bit digits that vary, which NumPy sorts in linear time."""
    high_bits = (hashes - hashes.min()) >> max(0, int(np.ptp(hashes)).bit_length() - 32)
    return np.lexsort(
        [high_bits.astype(np.uint16), (high_bits >> 16).astype(np.uint16)]
    )


def _is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_values[1:] != sorted_values[:-1])


def _lag(values: np.ndarray, starts: np.ndarray, fill_value: int) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[starts] = fill_value
    return shifted


def _pack(values: np.ndarray) -> bytes:
    """Compress integers with zstd, byte-shuffling first so that small values compress well."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(np.ascontiguousarray(planes).data, 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).view("<u8").ravel()


register_pickle_by_value(__name__)
