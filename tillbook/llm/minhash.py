"""MinHash signatures and probabilistic tests of whether two texts meet a Jaccard threshold."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillbook.llm import ragged
from tillbook.llm.ragged import Ragged

N_HASHES = 192
# Each MinHash value is truncated to two bytes. A collision can only send an extra pair to the exact check.
VALUE_BYTES = 2
HASHES_PER_STEP = 32


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria: texts are linked if their shingle sets have a Jaccard index of at least `threshold`.

    A shingle is `shingle_words` consecutive words. A shorter text is a single shingle, so all texts without
    words match. `tolerance` is the allowed false negative probability of one signature test for a pair exactly
    at the threshold. That probability drops sharply above the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "Need 0 < threshold <= 1, 0 < tolerance < 1 and shingle_words >= 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def banding(self) -> tuple[int, int]:
        """Return the number and width of the widest LSH bands with a false negative rate within `tolerance`."""
        for width in range(N_HASHES, 0, -1):
            for n_bands in range(1, N_HASHES // width + 1):
                if (1 - self.threshold**width) ** n_bands <= self.tolerance:
                    return n_bands, width
        raise ValueError(
            f"{N_HASHES} hashes are too few for this threshold and tolerance"
        )

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return P(Jaccard index >= threshold) given `n_matches` in `n_compared` hashes, under a uniform prior."""
        trials, p = n_compared + 1, self.threshold
        return sum(
            math.comb(trials, i) * p**i * (1 - p) ** (trials - i)
            for i in range(n_matches + 1)
        )

    def least_matches(self) -> list[int]:
        """Return the minimum number of matches needed after each step for a posterior of at least `tolerance`."""
        return [
            next(
                (
                    m
                    for m in range(n_compared)
                    if self.posterior(m, n_compared) >= self.tolerance
                ),
                n_compared,
            )
            for n_compared in range(HASHES_PER_STEP, N_HASHES + 1, HASHES_PER_STEP)
        ]

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return the 64-bit shingle hashes of each text."""
        words = ragged.hash_words(texts)
        offsets = ragged.lengths_to_offsets(
            np.maximum(words.lengths, self.shingle_words)
        )
        padded = np.zeros(offsets[-1], dtype=np.uint64)
        padded[ragged.concat_ranges(offsets[:-1], words.lengths)] = words.values
        return ragged.hash_ngrams(Ragged(padded, offsets), self.shingle_words)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct `shingles` of each text as signed integers."""
        shingles = self.shingles(texts)
        sorted_shingles = map(
            np.sort, np.split(shingles.values.view(np.int64), shingles.offsets[1:-1])
        )
        return [hashes[ragged.flag_run_starts(hashes)] for hashes in sorted_shingles]

    def common_shingles(self, texts: pa.Array) -> bytes:
        """Return the shingles that occur in more than half of `texts`, packed into one binary value."""
        shingles, doc_freq = np.unique(
            np.concatenate(self.shingle_sets(texts)), return_counts=True
        )
        return shingles[2 * doc_freq > len(texts)].astype("<i8").tobytes()

    def are_within(
        self, texts: pa.Array, packed_sets: pa.Array, threshold: Fraction
    ) -> np.ndarray:
        """Check whether each text and its corresponding `common_shingles` set meet the Jaccard `threshold`."""

        def meets_threshold(shingles: np.ndarray, packed: bytes) -> bool:
            reference = np.frombuffer(packed, dtype="<i8")
            intersection = len(np.intersect1d(shingles, reference, assume_unique=True))
            return intersection >= threshold * (
                len(shingles) + len(reference) - intersection
            )

        return np.fromiter(
            map(meets_threshold, self.shingle_sets(texts), packed_sets.to_pylist()),
            dtype=bool,
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute each text's MinHash signature over `N_HASHES` permutations, packed into one binary value."""
        shingles = self.shingles(texts)
        values = (shingles.values >> np.uint64(32)).astype(np.uint32)
        multipliers = np.random.RandomState(0).randint(
            1 << 32, size=N_HASHES, dtype=np.uint32
        ) | np.uint32(1)
        min_hashes = np.stack(
            [
                np.minimum.reduceat(values * multiplier, shingles.offsets[:-1])
                for multiplier in multipliers
            ],
            axis=1,
        )
        # The low bits of a product depend on only a few bits of the shingle, so mix in the high bits.
        truncated = (min_hashes * multipliers[::-1] >> np.uint32(16)).astype("<u2")
        return pa.array([row.tobytes() for row in truncated], pa.binary())


def to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), dtype="<u2").reshape(
        -1, N_HASHES
    )


def find_central_signature(signatures: pa.Array) -> tuple[int, float]:
    """Return the index of the row closest to the majority, and its matches with other rows divided by the row count."""
    matrix = to_signature_matrix(signatures)
    # A value that occurs in more than half of the rows is also the median.
    majority = np.sort(matrix, axis=0)[len(matrix) // 2]
    row = int((matrix == majority).sum(axis=1).argmax())
    return row, float((matrix == matrix[row]).sum() - N_HASHES) / len(matrix)


def are_plausible(
    signatures: pa.Array, others: pa.Array, least_matches: list[int]
) -> np.ndarray:
    """Check whether each element-wise pair from `signatures` and `others` passes every pruning step."""
    matches = (to_signature_matrix(signatures) == to_signature_matrix(others)).cumsum(
        axis=1
    )
    return (matches[:, HASHES_PER_STEP - 1 :: HASHES_PER_STEP] >= least_matches).all(
        axis=1
    )


def filter_candidates(
    signatures: np.ndarray, row: int, others: np.ndarray, least_matches: list[int]
) -> np.ndarray:
    """Return the indices in `others` that remain candidates for `row`, pruning each at the first step it fails."""
    matches = np.zeros(len(others), dtype=np.int64)
    for step, min_matches in enumerate(least_matches):
        if not len(others):
            break
        hash_slice = slice(step * HASHES_PER_STEP, (step + 1) * HASHES_PER_STEP)
        matches += (signatures[others, hash_slice] == signatures[row, hash_slice]).sum(
            axis=1
        )
        is_candidate = matches >= min_matches
        others = others[is_candidate]
        matches = matches[is_candidate]
    return others
