"""MinHash signatures of word shingles, and a sequential Bayesian test to prune candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallystar.llm.ragged import lengths_to_offsets, iter_bounded_slices
from tallystar.llm.texts import mix_hash, split_words, window_hashes

# Each band has four 16-bit values, so it packs into a single 64-bit integer.
BAND_VALUES = 4
_CACHED_SHINGLES = 1 << 16


def shingle_sets(texts: pa.StringArray, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct shingles of each ASCII-lowercased text as sorted 64-bit hashes.

    A text shorter than `shingle_size` words is a single shingle. A text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes, counts = window_hashes(words, shingle_size)
    sets = []
    for row, shingles in enumerate(
        np.split(hashes, lengths_to_offsets(counts)[1:])[:-1]
    ):
        codes = words.codes[words.offsets[row] : words.offsets[row + 1]]
        if len(shingles):
            shingles.sort()
            shingles = shingles[np.append(shingles[1:] != shingles[:-1], True)]
        elif len(codes):
            normalized_text = " ".join(words.vocabulary.take(codes).to_pylist())
            shingles = np.array(
                [xxhash.xxh64_intdigest(normalized_text.encode())], np.uint64
            )
        sets.append(shingles)
    return sets


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters that set the similarity threshold and false negative rate.

    With the defaults, a pair exactly at the threshold shares no band with probability 5e-6. At a
    similarity of 0.85, that probability is 6e-11.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    batch_values: int = 32
    miss_probability: float = 1e-7

    @property
    def width(self) -> int:
        return self.bands * BAND_VALUES

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set: a 16-bit hash of its minimum under each permutation."""
        padded_sets = [
            shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
        ]
        offsets = lengths_to_offsets([len(shingles) for shingles in padded_sets])
        multipliers = (
            mix_hash(np.arange(self.width, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minima = np.empty((len(sets), self.width), np.uint64)
        for start, end in iter_bounded_slices(offsets, _CACHED_SHINGLES):
            shingles = np.concatenate(padded_sets[start:end]).astype(np.uint32)
            set_starts = offsets[start:end] - offsets[start]
            for column, multiplier in enumerate(multipliers):
                minima[start:end, column] = np.minimum.reduceat(
                    shingles * multiplier, set_starts
                )
        return mix_hash(minima).astype(np.uint16)

    def posterior(self, matches: int, compared: int) -> float:
        """Return the probability that a pair meets the threshold, under a uniform prior.

        The upper tail of the beta posterior is computed as the equivalent binomial lower tail.
        """
        threshold = self.min_percent / 100
        trials = compared + 1
        return sum(
            math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
            for k in range(matches + 1)
        )

    def pruning_bounds(self) -> list[tuple[int, int]]:
        """Return (values compared so far, minimum matches to avoid pruning) for each batch."""
        return [
            (
                compared,
                sum(
                    self.posterior(m, compared) < self.miss_probability
                    for m in range(compared)
                ),
            )
            for compared in range(self.batch_values, self.width + 1, self.batch_values)
        ]


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    bounds: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures batch by batch, pruning each pair as soon as it falls below a bound."""
    matches = np.zeros(len(left), np.int64)
    compared = 0
    for end, min_matches in bounds:
        batch = signatures[:, compared:end]
        matches += np.count_nonzero(batch[left] == batch[right], axis=1)
        mask = matches >= min_matches
        left = left[mask]
        right = right[mask]
        matches = matches[mask]
        compared = end
    return left, right
