"""Prefix filtering with token combinations: any two similar sets share at least one signature.

Follows Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are sorted by
ascending frequency. Rare tokens serve as single-token signatures. Frequent tokens would generate
too many candidates, so they are used only in combinations of two or more, and the prefix is extended
to compensate. Combinations are limited to small hash buckets, which keeps the number of signatures
linear in the set size.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np


@dataclass(frozen=True)
class PrefixScheme:
    """Generate prefix signatures for a Jaccard similarity of at least ``threshold``.

    A token whose document frequency exceeds ``k`` of the ascending ``class_limits`` is in class
    ``k`` and is combined with ``k`` other tokens of that class. The limits affect performance only,
    never the join result.
    """

    threshold: Fraction
    class_limits: tuple[int, ...]

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap between a set of ``size`` tokens and any similar set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def sign(
        self, tokens: np.ndarray, frequencies: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of a set of ``size`` tokens, and the reach of each signature.

        ``tokens`` contains only the tokens that also occur in other sets. A signature's reach is
        the maximum size of a similar set, assuming this is the first signature the two share.
        """
        order = np.lexsort((tokens, frequencies))
        tokens = tokens[order]
        token_classes = np.searchsorted(self.class_limits, frequencies[order])
        min_overlap = self.least_overlap(size)
        num_rare = np.count_nonzero(token_classes == 0)

        # Pair each signature with the maximum possible overlap if no earlier signature matched.
        entries = list(
            zip(tokens[:num_rare].tolist(), range(len(tokens), min_overlap - 1, -1))
        )
        if len(tokens) - num_rare >= min_overlap:
            frequent_tokens = list(
                zip(tokens[num_rare:].tolist(), token_classes[num_rare:].tolist())
            )
            # Both sets must bucket tokens identically, so a pair matches in the smaller set's band.
            for band in range(min_overlap.bit_length(), size.bit_length() + 1):
                entries += self._combined(frequent_tokens, band, min_overlap)
        signatures, max_overlaps = np.array(entries, np.int64).reshape(-1, 2).T
        numerator, denominator = self.threshold.as_integer_ratio()
        return signatures, max_overlaps * (numerator + denominator) // numerator - size

    def _combined(
        self, frequent_tokens: list[tuple[int, int]], band: int, min_overlap: int
    ) -> Iterator[tuple[int, int]]:
        # Use few enough buckets that a similar pair must share a full combination in one of them.
        max_unmatched_per_bucket = sum(range(len(self.class_limits) + 1))
        num_buckets = self.least_overlap(2 ** (band - 1)) // (
            max_unmatched_per_bucket + 1
        )
        buckets = defaultdict(list)
        max_overlap = len(frequent_tokens)
        for token, token_class in frequent_tokens:
            if max_overlap < min_overlap:
                return
            token_class = token_class if num_buckets else 0
            bucket_tokens = buckets[token_class, (token >> 16) % max(num_buckets, 1)]
            for other_tokens in combinations(bucket_tokens, token_class):
                yield reduce(xor, other_tokens, token) ^ band, max_overlap
            max_overlap -= len(bucket_tokens) >= token_class
            bucket_tokens.append(token)
