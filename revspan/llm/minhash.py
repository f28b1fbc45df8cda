"""MinHash signatures and candidate pair verification: Bayesian pruning followed by exact Jaccard similarity.

The pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search".
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revspan.llm.batches import Words, hash_strings, lengths_to_offsets

# Chunk size for hashing the shingles of a long text.
SHINGLES_PER_STEP = 512


def _generate_odd_multipliers(seed: str, count: int) -> np.ndarray:
    return hash_strings(pa.array([f"{seed} {index}" for index in range(count)])) | 1


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near-duplicate detection, with a configurable similarity threshold and false negative rate.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold_percent``. The false negative rate for pairs at the threshold is at most ``miss_probability``,
    split evenly between banding and pruning. It is much lower for more similar pairs.
    """

    threshold_percent: int = 75
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_hashes: int = 5
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold must lie between 0 and 100, and the miss probability between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that meets the false negative bound for a pair at the threshold."""
        collision_probability = (self.threshold_percent / 100) ** self.band_hashes
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-collision_probability)
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to pass pruning, keyed by the number of hashes compared after each batch.

        Under a uniform prior, m matches in n hashes give the similarity a Beta(m + 1, n - m + 1) posterior. Its
        mass above the threshold t equals P(Binomial(n + 1, t) <= m). This is at least 1 - t times the probability
        that a pair at the threshold has at most m matches, so the bound is scaled by 1 - t.
        """
        n_hashes = self.bands * self.band_hashes
        percent = self.threshold_percent
        batch_ends = [*range(self.batch_hashes, n_hashes, self.batch_hashes), n_hashes]
        bound = self.miss_probability / 2 / len(batch_ends) * (1 - percent / 100)

        def compute_posteriors(n: int) -> Iterator[float]:
            terms = (
                math.comb(n + 1, m) * percent**m * (100 - percent) ** (n + 1 - m)
                for m in range(n + 1)
            )
            return (total / 100 ** (n + 1) for total in accumulate(terms))

        return {
            n: sum(posterior < bound for posterior in compute_posteriors(n))
            for n in batch_ends
        }

    @cached_property
    def _permutations(self) -> np.ndarray:
        return _generate_odd_multipliers(
            "permutation", self.bands * self.band_hashes
        ).astype(np.uint32)[:, None]

    @cached_property
    def _band_factors(self) -> np.ndarray:
        return _generate_odd_multipliers("band", self.bands * self.band_hashes)

    @cached_property
    def _word_factors(self) -> np.ndarray:
        return _generate_odd_multipliers("word", self.shingle_words)

    def shingles(self, text: str) -> set[bytes]:
        """Return the ASCII-lower-cased shingle set. A text with fewer than ``shingle_words`` words is one shingle."""
        words = text.encode().lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def shingle_hashes(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes."""
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.vocabulary)[words.codes]
        shingle_sets = []
        for start, stop in pairwise(lengths_to_offsets(words.counts).tolist()):
            hashes = word_hashes[start:stop]
            if start < stop:
                hashes = np.sort(
                    np.correlate(hashes, self._word_factors[: stop - start])
                )
                hashes = np.concatenate(
                    [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]
                )
            shingle_sets.append(hashes)
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per shingle set, holding its minimum hash under each permutation."""
        signatures = np.full(
            (len(shingle_sets), len(self._permutations)), 2**32 - 1, np.uint32
        )
        for signature, hashes in zip(signatures, shingle_sets, strict=True):
            hashes32 = (hashes ^ hashes >> 32).astype(np.uint32) | 1
            for start in range(0, len(hashes32), SHINGLES_PER_STEP):
                permuted = (
                    self._permutations * hashes32[start : start + SHINGLES_PER_STEP]
                )
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature and band. Texts that share a key are candidate pairs."""
        return (
            (signatures * self._band_factors)
            .reshape(len(signatures), self.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune a row's candidates after each batch of hashes and return those that may still reach the threshold."""
        start = 0
        matches = np.zeros(len(candidates), np.int64)
        for stop, min_matches in self.least_matches.items():
            if not len(candidates):
                break
            matches += (
                signatures[candidates, start:stop] == signatures[row, start:stop]
            ).sum(axis=1)
            start = stop
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def is_link(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.threshold_percent * (
            len(left) + len(right) - intersection_size
        )
