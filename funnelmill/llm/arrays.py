"""NumPy and Arrow helpers for code that runs on the executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def run_offsets(run_lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(run_lengths, dtype=np.int64)])


def run_indices(run_lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of contiguous runs."""
    return np.repeat(np.arange(len(run_lengths)), run_lengths)


def positions_in_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the lengths of contiguous runs."""
    offsets = run_offsets(run_lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], run_lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def flatten(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' bytes and the values' offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Invert `flatten`. `offsets` are in bytes, regardless of the dtype of `data`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ravel(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_by_bytes(texts: pa.BinaryArray, max_bytes: int) -> Iterator[pa.BinaryArray]:
    """Yield consecutive slices of at most `max_bytes`. An oversized text gets its own slice."""
    _, offsets = flatten(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:end]
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_values(values: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_words(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and byte length of every word, in order, and the word count of each text.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    split = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = split.flatten().view(pa.binary()).dictionary_encode()
    indices = words.indices.to_numpy()
    lengths = pc.binary_length(words.dictionary).to_numpy()[indices]
    is_word = lengths > 0
    counts = np.diff(run_offsets(is_word)[split.offsets.to_numpy()])
    return (
        hash_values(words.dictionary.to_pylist())[indices[is_word]],
        lengths[is_word],
        counts,
    )
