"""Convert vectors between Arrow arrays and NumPy matrices on executors."""

import struct
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Header of a serialized array: dtype code and element count.
_HEADER = "<cq"


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a float64 matrix, one row per list."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array, one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )


def to_bytes(values: np.ndarray) -> bytes:
    """Serialize a numeric array losslessly, compressing each byte plane separately.

    This byte stream split separates the exponents of doubles and the high bytes of small integers
    from the high-entropy bytes. Shuffle compression would miss that redundancy in interleaved data.
    """
    planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    frames = [pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes]
    return b"".join(
        [struct.pack(_HEADER, values.dtype.char.encode(), values.size), *frames]
    )


def from_bytes(data: bytes | pa.Buffer) -> np.ndarray:
    """Deserialize the output of :func:`to_bytes` into a flat array."""
    type_code, count = struct.unpack_from(_HEADER, data)
    dtype = np.dtype(type_code.decode())
    frames = data[struct.calcsize(_HEADER) :]
    planes = np.frombuffer(
        pa.decompress(frames, count * dtype.itemsize, "zstd"), np.uint8
    )
    return np.stack(planes.reshape(dtype.itemsize, count), axis=1).ravel().view(dtype)


def slice_batches_by_rows(
    batches: Iterator[pa.RecordBatch], max_rows: int = 512
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_rows`` rows, bounding the size of derived matrices."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


register_pickle_by_value(__name__)
