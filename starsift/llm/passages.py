"""Passage extraction and MinHash signatures for passage-level deduplication."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import text_or_empty
from starsift.llm.words import (
    Words,
    combine_hashes,
    slice_batches_by_size,
    rolling_hashes,
    split_words,
)
from starsift.operators.arrays import register_pickle_by_value, to_vectors
from starsift.sources.sizing import ensure_parallelism

_TEXT_BYTES_PER_SLICE = 1 << 20


@dataclass(frozen=True)
class PassageDedupRule:
    """Criteria for duplicate passages. Words are compared after ASCII lowercasing.

    A paragraph is a line of at least ``min_words`` words. Two paragraphs are duplicates if their
    shingle sets have a Jaccard similarity of at least ``similarity``. A pair exactly at the
    threshold shares an LSH bucket with probability at least ``recall``, and more similar pairs
    almost always do.

    Copied text is not always a whole paragraph, so runs of ``min_words`` words selected by
    winnowing are also matched exactly. Every passage of ``sure_words`` words contains such a run.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    min_words: int = 40
    sure_words: int = 51
    recall: float = 0.999
    max_hashes: int = 128

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words <= self.sure_words:
            raise ValueError("expected 1 <= shingle_words <= min_words <= sure_words")
        if not (0 < self.similarity < 1 and 0 < self.recall < 1):
            raise ValueError("similarity and recall must lie between 0 and 1")

    def banding(self) -> tuple[int, int]:
        """Return the LSH ``(bands, rows)`` that meet the target recall.

        Uses as many rows per band as possible to minimize false positives.
        """
        for rows in range(self.max_hashes, 0, -1):
            bands = math.ceil(
                math.log1p(-self.recall) / math.log1p(-(self.similarity**rows))
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot give a recall of {self.recall}"
        )


def extract_passages(docs: DataFrame, rule: PassageDedupRule) -> DataFrame:
    """Return ``(doc_id, text_hash, start, end, content, bands)`` per paragraph and winnowed run.

    Offsets are in code points. ``content`` is a 64-bit hash of the words. ``bands`` holds the
    MinHash bucket of each band for a paragraph, and is null for a run.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, _TEXT_BYTES_PER_SLICE):
            words = split_words(batch["text"])
            hashes = words.vocabulary[words.codes]
            if len(hashes) >= rule.min_words:
                yield _locate_passages(
                    batch, words, *_extract_paragraphs(words, hashes, rule)
                )
            if len(hashes) >= rule.sure_words:
                yield _locate_passages(batch, words, *_winnow_runs(words, hashes, rule))

    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    texts = ensure_parallelism(
        docs.select(F.col("doc_id").cast("long"), text_hash, text_or_empty())
    )
    return texts.mapInArrow(
        extract_batches,
        "doc_id long, text_hash long, start int, end int, content long, bands array<long>",
    )


def _extract_paragraphs(
    words: Words, hashes: np.ndarray, rule: PassageDedupRule
) -> tuple:
    """Return each paragraph's start and exclusive stop word index, content hash and LSH buckets."""
    stops = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    starts = np.append(0, stops[:-1])
    index_in_line = np.arange(len(hashes)) - np.repeat(starts, stops - starts)
    is_paragraph = stops - starts >= rule.min_words
    starts = starts[is_paragraph]
    stops = stops[is_paragraph]
    prefix_sums = np.append(
        np.uint64(0), combine_hashes(hashes, index_in_line.astype(np.uint64)).cumsum()
    )

    # Pad with one element so the end of the last paragraph is a valid ``reduceat`` index.
    shingles = np.append(
        rolling_hashes(hashes, rule.shingle_words).astype(np.uint32), np.uint32(0)
    )
    boundaries = np.column_stack([starts, stops - rule.shingle_words + 1]).ravel()
    bands, rows = rule.banding()
    seeds = np.arange(1, bands * rows + 1, dtype=np.uint64)
    multipliers = (combine_hashes(seeds, seeds).astype(np.uint32) | 1).reshape(
        bands, rows
    )
    buckets = np.tile(seeds[:bands], (len(starts), 1))
    for (band, _), multiplier in np.ndenumerate(multipliers):
        min_hashes = np.minimum.reduceat(shingles * multiplier, boundaries)[::2]
        buckets[:, band] = combine_hashes(buckets[:, band], min_hashes)
    return (
        starts,
        stops,
        prefix_sums[stops] - prefix_sums[starts],
        to_vectors(buckets.view(np.int64)),
    )


def _winnow_runs(words: Words, hashes: np.ndarray, rule: PassageDedupRule) -> tuple:
    """Select the run with the minimum hash in each window of ``sure_words`` words.

    This is winnowing (Schleimer, Wilkerson and Aiken, 2003): adjacent windows usually select the
    same run, and identical windows always do. Returns the same fields as
    :func:`_extract_paragraphs`.
    """
    run_hashes = rolling_hashes(hashes, rule.min_words)
    doc_indices = np.repeat(np.arange(len(words.text_starts) - 1), words.per_text())
    min_offsets = sliding_window_view(
        run_hashes, rule.sure_words - rule.min_words + 1
    ).argmin(axis=1)
    window_starts = np.flatnonzero(
        doc_indices[: len(min_offsets)] == doc_indices[rule.sure_words - 1 :]
    )
    starts = np.flatnonzero(np.bincount(window_starts + min_offsets[window_starts]))

    # Repetitive text yields the same run many times, so merge overlapping runs with equal hashes.
    content_hashes = run_hashes[starts]
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (content_hashes[1:] != content_hashes[:-1]) | (
        np.diff(starts) >= rule.min_words
    )
    stops = starts[np.roll(is_new_span, -1)] + rule.min_words
    return (
        starts[is_new_span],
        stops,
        content_hashes[is_new_span],
        pa.nulls(len(stops), pa.list_(pa.int64())),
    )


def _locate_passages(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    stops: np.ndarray,
    content_hashes: np.ndarray,
    bands: pa.Array,
) -> pa.RecordBatch:
    """Build passage rows, converting batch word indices to per-document code point offsets."""
    continuation_offsets = np.flatnonzero((words.data & 0xC0) == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    doc_indices = (
        np.searchsorted(words.text_starts, words.starts[starts], side="right") - 1
    )
    doc_offsets = to_char_offsets(words.text_starts)[doc_indices]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "text_hash": batch["text_hash"].take(doc_indices),
            "start": (to_char_offsets(words.starts[starts]) - doc_offsets).astype(
                np.int32
            ),
            "end": (to_char_offsets(words.ends[stops - 1]) - doc_offsets).astype(
                np.int32
            ),
            "content": content_hashes.view(np.int64),
            "bands": bands,
        }
    )


register_pickle_by_value(__name__)
