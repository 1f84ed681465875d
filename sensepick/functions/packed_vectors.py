"""Encode TF-IDF vectors in three bytes per entry, for jobs that shuffle many copies of each.

A weight is the term count times the feature's IDF, so storing only the count is lossless. Each
entry uses 20 bits for the feature and 4 for the count. An entry with a count of 0 is an overflow
marker that adds 15 to the count of the next entry.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_BYTES = 3
_COUNT_BITS = 4
_MAX_COUNT = (1 << _COUNT_BITS) - 1


def pack(features: pa.Array, weights: pa.Array, idf: np.ndarray) -> pa.Array:
    """Encode each vector as one binary value. `idf` must be the IDF used to compute `weights`."""
    flat_features = pc.list_flatten(features).to_numpy()
    counts = np.rint(pc.list_flatten(weights).to_numpy() / idf[flat_features]).astype(
        np.int64
    )
    n_overflows, remainders = np.divmod(counts - 1, _MAX_COUNT)
    ends = _sizes_to_offsets(n_overflows + 1)
    words = np.zeros(ends[-1], "<u4")
    words[ends[1:] - 1] = flat_features << _COUNT_BITS | remainders + 1
    data = words.view(np.uint8).reshape(-1, 4)[:, :_ENTRY_BYTES].tobytes()
    offsets = (
        _ENTRY_BYTES
        * ends[
            _sizes_to_offsets(pc.list_value_length(features).fill_null(0).to_numpy())
        ]
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(features), buffers)


def unpack(packed: pa.Array, idf: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Decode the output of `pack` into feature and weight list arrays."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    low, middle, high = data.reshape(-1, _ENTRY_BYTES).T.astype(np.int32)
    words = high << 16 | middle << 8 | low
    ends = np.flatnonzero(words)
    flat_features = words[ends] >> _COUNT_BITS
    remainders = words[ends] & _MAX_COUNT
    counts = (np.diff(ends, prepend=-1) - 1) * _MAX_COUNT + remainders
    word_offsets = (
        _sizes_to_offsets(pc.binary_length(packed).to_numpy()) // _ENTRY_BYTES
    )
    offsets = np.searchsorted(ends, word_offsets).astype(np.int32)
    return tuple(
        pa.ListArray.from_arrays(offsets, x)
        for x in (flat_features, counts * idf[flat_features])
    )


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes)).astype(np.int32)
