"""Varint encoding for lists of small non-negative integers, to shrink repeatedly shuffled rows.

Each byte holds seven data bits, with the high bit as a continuation flag. These helpers run on
executors.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_numbers(lists: pa.Array) -> pa.Array:
    """Varint-encode each list of 64-bit integers into one binary value."""
    numbers = lists.flatten().to_numpy()
    shifts = np.arange(0, int(numbers.max(initial=1)).bit_length(), 7)
    shifted = numbers[:, None] >> shifts
    byte_mask = (shifted > 0) | (shifts == 0)
    encoded = (
        (shifted & 127 | (shifted > 127) * 128)[byte_mask].astype(np.uint8).tobytes()
    )
    list_offsets = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
    byte_offsets = np.r_[0, np.cumsum(byte_mask.sum(axis=1))][list_offsets].tolist()
    return pa.array(
        [encoded[span] for span in map(slice, byte_offsets, byte_offsets[1:])],
        pa.binary(),
    )


def unpack_numbers(packed: pa.Array) -> np.ndarray:
    """Decode varint-encoded binary values into one flat array of integers."""
    encoded = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    lengths = np.diff(np.flatnonzero(encoded < 128), prepend=-1)
    bits = (encoded & 127).astype(np.int64) << 7 * positions_within_runs(lengths)
    return np.add.reduceat(bits, np.cumsum(lengths) - lengths)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
