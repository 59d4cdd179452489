"""Encode numeric sequences as Arrow binary values, which are much faster to select and concatenate than lists."""

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def pack_numbers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with one element per slice of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.array(values.itemsize * offsets.astype(np.int64)).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def unpack_numbers(packed: pa.Array, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array into flat values and the offsets that delimit each sequence."""
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(packed) + 1, 4 * packed.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
