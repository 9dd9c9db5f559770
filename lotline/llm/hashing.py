"""Vectorized 64-bit hashing of words, sliding windows and variable-length runs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotline.llm.batches import (
    flatten_to_bytes,
    sizes_to_offsets,
    expand_sizes_to_indices,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read eight bytes at every offset as a little-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash for each run of ``values``, given the runs' non-zero ``sizes``."""
    _, positions = expand_sizes_to_indices(sizes)
    return np.add.reduceat(
        mix64(values + (positions + 1).astype(np.uint64) * GOLDEN),
        sizes_to_offsets(sizes)[:-1],
    )


def hash_windows(values: np.ndarray, width: int, span: int = 1) -> np.ndarray:
    """Hash every sliding window of ``width`` positions, where each input value already covers ``span`` positions."""
    while span < width:
        step = min(span, width - span)
        values = mix64(values[:-step] * GOLDEN + values[step:])
        span += step
    return values


def find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``width`` hashes, leftmost on ties."""
    minima = (hashes & ~LOW_BYTE_MASKS[4]) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & LOW_BYTE_MASKS[4]).view(np.int64)


class WordBatch:
    """A batch of texts tokenized into words on ASCII whitespace (space and codes 9 to 13).

    ``data`` holds the concatenated bytes, with a newline after each text, and ``bounds`` the text offsets.
    ``starts``, ``ends``, ``hashes`` and ``text`` (the row index) have one entry per word. Text ``i`` has
    ``counts[i]`` words, starting at word index ``first[i]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = flatten_to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        is_whitespace = (self.data == 32) | (self.data - np.uint8(9) <= 4)
        word_boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self._hash_words()

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every n-gram of ``width`` words within a single text."""
        hashes = hash_windows(self.hashes, width)
        window_starts = np.flatnonzero(
            self.text[: len(hashes)] == self.text[width - 1 :]
        )
        return window_starts, hashes[window_starts]

    def per_text(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``byte_mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), self.bounds))

    def continuation_bytes(self) -> np.ndarray:
        """Return a mask of the UTF-8 continuation bytes."""
        return self.data & 0xC0 == 0x80

    def _hash_words(self) -> np.ndarray:
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        word_idx, chunk_idx = expand_sizes_to_indices(n_extra)
        pos = self.starts[long_words][word_idx] + 8 * (chunk_idx + 1)
        hashes[long_words] += hash_runs(
            chunks[pos]
            & LOW_BYTE_MASKS[np.minimum(self.ends[long_words][word_idx] - pos, 8)],
            n_extra,
        )
        return hashes + lengths.astype(np.uint64) * GOLDEN
