"""Word-shingle sets, and the sketches used to find and filter near-duplicate candidates."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lotline.llm.batches import Columns, find_run_boundaries
from lotline.llm.hashing import WordBatch, hash_runs

PARITY_BITS_PER_SHINGLE = 4
_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and MinHash LSH settings for candidate generation.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. Each text gets ``half_keys`` keys of ``hashes_per_half``
    minhashes, and every pair of those forms the key of one LSH table (Andoni and Indyk, 2006). The
    defaults build 190 tables of six minhashes from 60 minhashes rather than 1,140, with a false
    negative rate of 1 in 78,000 at exactly 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    half_keys: int = 20
    hashes_per_half: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.hashes_per_half, self.half_keys - 1) < 1
        ):
            raise ValueError(f"not a usable setting: {self}")

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than one shingle gets a single shingle of all its words, or none if it has no words.
        """
        words = WordBatch(pc.ascii_lower(texts))
        window_starts, hashes = words.windows(self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(np.searchsorted(window_starts, words.first)):
            sorted_hashes = np.sort(hashes[start:end])
            shingle_sets.append(sorted_hashes[find_run_boundaries(sorted_hashes)[:-1]])
        is_short = (words.counts > 0) & (words.counts < self.shingle_words)
        short_hashes = hash_runs(
            words.hashes[is_short[words.text]], words.counts[is_short]
        )
        for text_idx, text_hash in zip(
            np.flatnonzero(is_short), short_hashes.reshape(-1, 1), strict=True
        ):
            shingle_sets[text_idx] = text_hash
        return shingle_sets

    def sketches(self, texts: pa.Array) -> Columns:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its LSH half keys."""
        num_hashes = self.half_keys * self.hashes_per_half
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 64, size=(num_hashes, 1), dtype=np.uint64
            )
            | 1
        )
        shingle_sets = self.sets(texts)
        signatures = np.full((len(shingle_sets), num_hashes), np.iinfo(np.uint64).max)
        for minhashes, shingles in zip(signatures, shingle_sets, strict=True):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = multipliers * shingles[start : start + _SHINGLES_PER_BATCH]
                np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
        keys = hash_runs(
            signatures.ravel(),
            np.full(len(shingle_sets) * self.half_keys, self.hashes_per_half),
        )
        return (
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            pa.FixedSizeListArray.from_arrays(keys.view(np.int64), self.half_keys),
        )

    def parities(self, texts: pa.Array) -> Columns:
        """Return each text's shingle count and a parity bitmap in which each shingle toggles one bit.

        The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric
        difference (Sandes et al., 2020), so it prunes most false positives and never a true match.
        """
        shingle_sets, bitmaps = self.sets(texts), []
        for shingles in shingle_sets:
            num_bits = 64 * num_parity_words(len(shingles))
            flip_counts = np.bincount(
                (shingles % num_bits).view(np.int64), minlength=num_bits
            )
            bitmaps.append(np.packbits(flip_counts & 1).tobytes())
        return [len(shingles) for shingles in shingle_sets], bitmaps

    def allows(
        self, size: int, other_size: np.ndarray | int, diff_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold, given two set sizes and the size of their symmetric difference."""
        return 100 * (size + other_size - diff_size) >= self.percent * (
            size + other_size + diff_size
        )

    def confirm(self, texts: pa.Array, other_texts: pa.Array) -> Columns:
        """Check whether each pair of texts meets the Jaccard threshold, using the full shingle sets."""
        encoded = pa.concat_arrays([texts, other_texts]).dictionary_encode()
        shingle_sets = self.sets(encoded.dictionary)
        pairs = (
            (shingle_sets[i], shingle_sets[j])
            for i, j in encoded.indices.to_numpy().reshape(2, -1).T
        )
        return (
            [
                self.allows(len(a), len(b), len(np.setxor1d(a, b, assume_unique=True)))
                for a, b in pairs
            ],
        )


def num_parity_words(size: int) -> int:
    """Return a set's bitmap width in 64-bit words: a power of two, so wider bitmaps can be XOR-folded to it."""
    return 1 << (max(PARITY_BITS_PER_SHINGLE * size - 1, 0) // 64).bit_length()
