"""An in-task cache from words to token ids that avoids allocating a Python object per word."""

from array import array
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runsieve.llm.batches import from_binary

_KEY_BYTES = 8
_KEY_MASKS = np.array([256**size - 1 for size in range(_KEY_BYTES + 1)], np.uint64)

# Fibonacci hashing: this odd multiplier mixes all bits of a key into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words stored as ascending byte ranges in ``data``. Words are non-empty and have no spaces."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices``, which must be ascending, as a binary array."""
        offsets = np.zeros(2 * len(indices) + 1, np.int32)
        offsets[1::2], offsets[2::2] = self.starts.take(indices), self.ends.take(
            indices
        )
        return _to_binary_array(offsets, self.data).take(np.arange(1, len(offsets), 2))

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit key per word, and the indices of long words whose keys may collide."""
        # The XOR maps only spaces to zero, so short words can be zero-padded unambiguously.
        padded = np.append(self.data ^ ord(" "), np.zeros(_KEY_BYTES, "u1"))
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        keys = windows[self.starts] & _KEY_MASKS.take(sizes, mode="clip")
        long_indices = np.flatnonzero(sizes > _KEY_BYTES)
        suffix_keys = windows[self.ends.take(long_indices) - _KEY_BYTES] + sizes.take(
            long_indices
        ).view(np.uint64)
        # Clear the first byte to avoid colliding with short-word keys, where it is never zero.
        keys[long_indices] = (
            keys.take(long_indices) * _HASH_MULTIPLIER + suffix_keys
        ) * _HASH_MULTIPLIER & ~_KEY_MASKS[1]
        return keys, long_indices


class WordCache:
    """Caches the results of ``encode``, which maps words to bytes, up to ``max_bytes``.

    Each lookup probes a single slot and compares the full word, so a slot or key collision causes
    a cache miss and never returns another word's result.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.Array],
        max_bytes: int = 64 * 1024**2,
        slot_bits: int = 22,
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._shift = 64 - slot_bits
        self._entry_at = np.zeros(2**slot_bits, np.int32)
        # Unused slots point to entry 0, an empty sentinel that never matches a word.
        self._keys = array("Q", [0])
        self._words = _BinaryBuffer()
        self._results = _BinaryBuffer()

    @property
    def nbytes(self) -> int:
        """Cache size in bytes. Can exceed the limit by at most the last lookup's new entries."""
        return _KEY_BYTES * len(self._keys) + self._words.nbytes + self._results.nbytes

    def look_up(self, words: Words) -> pa.Array:
        """Return each word's result. Cache misses are deduplicated and encoded in one call."""
        while self.nbytes > self._max_bytes and len(self._keys) > 1:
            # Evict the newest half, since words first seen late tend to be the rarest.
            self._keep_first(len(self._keys) // 2)
        keys, long_indices = words.keys()
        slots = (keys * _HASH_MULTIPLIER >> self._shift).view(np.int64)
        entries = self._entry_at.take(slots)
        is_miss = np.frombuffer(self._keys, np.uint64).take(entries) != keys
        candidate_hits = long_indices[~is_miss.take(long_indices)]
        is_miss[candidate_hits] = pc.not_equal(
            self._words.take(entries.take(candidate_hits)), words.take(candidate_hits)
        )

        miss_indices = np.flatnonzero(is_miss)
        new_words = words.take(miss_indices).dictionary_encode()
        results = self._encode(new_words.dictionary.view(pa.string()))
        dict_indices = new_words.indices.to_numpy()
        new_keys = np.empty(len(results), np.uint64)
        new_keys[dict_indices] = keys[miss_indices]
        self._entry_at[slots[miss_indices]] = entries[miss_indices] = (
            len(self._keys) + dict_indices
        )
        self._keys.frombytes(new_keys.tobytes())
        self._words.extend(new_words.dictionary)
        self._results.extend(results)
        return self._results.take(entries)

    def _keep_first(self, count: int) -> None:
        self._entry_at *= self._entry_at < count
        del self._keys[count:]
        self._words.keep_first(count)
        self._results.keep_first(count)


class _BinaryBuffer:
    """A binary column that grows in place, initialized with one empty value."""

    def __init__(self):
        self._edges = array("i", [0, 0])
        self._data = bytearray()

    @property
    def nbytes(self) -> int:
        return self._edges.itemsize * len(self._edges) + len(self._data)

    def extend(self, values: pa.Array) -> None:
        data, sizes = from_binary(values, "u1")
        self._edges.fromlist((len(self._data) + np.cumsum(sizes)).tolist())
        self._data += data.data

    def keep_first(self, count: int) -> None:
        del self._data[self._edges[count] :], self._edges[count + 1 :]

    def take(self, indices: np.ndarray) -> pa.Array:
        return _to_binary_array(self._edges, self._data).take(indices)


def _to_binary_array(
    offsets: np.ndarray | array, data: np.ndarray | bytearray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
