"""Words and their hashes, for a batch of texts inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starsift.operators.arrays import register_pickle_by_value

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The odd constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Words(NamedTuple):
    """The words of consecutive texts, with A-Z in lower case."""

    data: np.ndarray  # The texts' bytes, with a line feed after each text.
    text_starts: (
        np.ndarray
    )  # Where each text starts in ``data``, and then the length of ``data``.
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray  # Each word's index in ``vocabulary``.
    vocabulary: np.ndarray  # A 64-bit hash per distinct word.

    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.text_starts))


def split_words(texts: pa.Array) -> Words:
    """Split a non-empty column of non-null texts."""
    encoded = to_utf8_bytes(texts)
    data = np.frombuffer(b"\n".join([*encoded, b""]).lower(), np.uint8)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()

    offsets = np.append(0, np.cumsum(ends - starts))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[in_word])]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    vocabulary = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return Words(data, text_starts, starts, ends, words.indices.to_numpy(), vocabulary)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """A column of texts as bytes, whose ``split`` and ``lower`` know only ASCII."""
    return texts.cast(pa.large_binary()).to_pylist()


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hashes of ordered pairs of hashes."""
    mixed = first * _GOLDEN_GAMMA + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive items, by the position of its first."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches to about ``size`` bytes or items of ``column``, leaving each row whole."""
    for batch in batches:
        values = batch[column]
        length = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        reached = (
            np.cumsum(length(values).fill_null(0).to_numpy(), dtype=np.int64) // size
        )
        _, firsts, rows = np.unique(reached, return_index=True, return_counts=True)
        yield from map(batch.slice, firsts, rows)


register_pickle_by_value(__name__)
