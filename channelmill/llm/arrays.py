"""NumPy and Arrow helpers for Spark tasks. Variable-length lists are stored as a flat array plus ``offsets``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this many bytes so that their arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# Multiplying by an odd constant spreads keys across the high bits without introducing collisions.
_HASH_MULTIPLIER = 0x61C8864680B583EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser. Zero maps to zero."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of numbers or matrix rows. Empty lists sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def argsort_by_high_bits(keys: np.ndarray) -> np.ndarray:
    """Argsort keys by their high bits. Packing the indices into the low bits allows a faster plain sort."""
    index_mask = (1 << len(keys).bit_length()) - 1
    return np.sort((keys & ~index_mask) | np.arange(len(keys))) & index_mask


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index for each distinct key, and per-key sums of ``values`` along the last axis."""
    keys = keys * _HASH_MULTIPLIER
    order = argsort_by_high_bits(keys)
    order = order[
        np.argsort(keys[order], kind="stable")
    ]  # Runs in linear time on nearly sorted keys.
    starts = find_run_offsets(keys[order])[:-1]
    return order[starts], np.add.reduceat(values.take(order, axis=-1), starts, axis=-1)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each edge's endpoints in place. ``labels`` maps each node to the lowest in its connected component."""
    while True:
        left, right = labels[left], labels[right]
        is_unmerged = left != right
        if not is_unmerged.any():
            return
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels[:] = grandparents


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size exceeds ``target_size`` by at most one item."""
    offsets = find_run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def slice_texts(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about ``target_bytes``. Each counts as at least 128 to cap the row count."""
    return slice_by_size(
        np.maximum(pc.binary_length(texts).to_numpy(), 128), target_bytes
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` in their ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], target_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by a numeric key so that no key spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = int(find_run_offsets(batch[key].to_numpy())[-2])
        if last_run_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null string or binary values, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode numeric lists as binary. Spark copies binary values in bulk but converts arrays element by element."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_lists(
    lists: pa.Array, dtype: type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_lists`` into flat values and offsets."""
    data, byte_offsets = get_bytes_and_offsets(lists)
    return data.view(dtype), byte_offsets // np.dtype(dtype).itemsize


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
