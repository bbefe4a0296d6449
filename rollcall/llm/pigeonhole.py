"""Plan bucket probes for Hamming distance search over 64-bit codes, using the generalised pigeonhole principle.

Based on Qin et al., "GPH: Similarity Search in Hamming Space" (2018). The bits are split into m partitions with
thresholds of at least -1 that sum to ``distance - m + 1``. Any two codes within ``distance`` then differ by no more
than the threshold in at least one partition. Thresholds can be chosen per code to minimise its query cost.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

BITS = 64
# Candidate counts are estimated from exact histograms, each covering at most this many bits of a partition.
HISTOGRAM_BITS = 16
# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 50


def to_bit_matrix(codes: np.ndarray) -> np.ndarray:
    """Unpack each code into a row of 64 bits, least significant bit first."""
    return np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def group_correlated_bits(
    cooccurrence: np.ndarray, n_codes: int, n_partitions: int
) -> list[list[int]]:
    """Group bits into evenly sized partitions, greedily adding the bit most correlated with the current group.

    ``cooccurrence[i, j]`` is how many of the ``n_codes`` codes have both bits set. Concentrating the skew in a few
    partitions keeps the others selective, so a code in a hot bucket can skip the skewed partition.
    """
    set_counts = np.diag(cooccurrence)
    mismatch_rate = (set_counts[:, None] + set_counts - 2 * cooccurrence) / max(
        n_codes, 1
    )
    correlation = np.abs(1 - 2 * mismatch_rate) - np.eye(BITS)
    unassigned, groups = list(range(BITS)), []
    for remaining_groups in range(n_partitions, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_groups):
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def histogram_fields(partitions: Sequence[list[int]]) -> list[tuple[int, list[int]]]:
    """Return the partition index and bit positions for each histogram."""
    return [
        (partition, bits[start : start + HISTOGRAM_BITS])
        for partition, bits in enumerate(partitions)
        for start in range(0, len(bits), HISTOGRAM_BITS)
    ]


def extract_field_values(codes: np.ndarray, bits: list[int]) -> np.ndarray:
    """Extract the given bits from each code and pack them into an integer."""
    return to_bit_matrix(codes)[:, bits] @ (1 << np.arange(len(bits)))


def find_optimal_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost valid ``thresholds[partition, code]``, given ``costs[partition, threshold + 1, code]``.

    Thresholds start at -1, and each increment uses one unit of a total budget of ``distance + 1``. ``min_costs[u]`` is
    the minimum cost of allocating ``u`` units to the partitions processed so far.
    """
    n_partitions, n_options, n_codes = costs.shape
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(n_options)[:, None], (n_options, n_codes))
    ]
    for cost in costs[1:]:
        candidate_costs = [
            cost[: units + 1] + min_costs[units::-1] for units in range(n_options)
        ]
        min_costs = np.array([candidates.min(axis=0) for candidates in candidate_costs])
        choices.append(
            np.array([candidates.argmin(axis=0) for candidates in candidate_costs])
        )
    allocated = np.empty((n_partitions, n_codes), np.int64)
    remaining = np.full(n_codes, n_options - 1)
    for partition in reversed(range(n_partitions)):
        allocated[partition] = choices[partition][remaining, np.arange(n_codes)]
        remaining -= allocated[partition]
    return allocated - 1


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the statistics used to choose which buckets to probe.

    For each histogram, ``shares`` holds the fraction of all ``count`` codes at each Hamming distance from each value.
    """

    distance: int
    partitions: list[list[int]]
    count: int
    shares: np.ndarray

    @classmethod
    def of(
        cls,
        distance: int,
        partitions: list[list[int]],
        count: int,
        histograms: np.ndarray,
    ) -> "ProbePlan":
        shares = np.zeros(
            (len(histograms), distance + 1, 1 << HISTOGRAM_BITS), np.float32
        )
        shares[:, 0] = histograms / max(count, 1)
        values = np.arange(1 << HISTOGRAM_BITS)
        for bit in range(HISTOGRAM_BITS):
            shares[:, 1:] += shares[:, :-1, values ^ (1 << bit)]
        return cls(distance, partitions, count, shares)

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Estimate the cost of each threshold in each partition, assuming its histograms are independent."""
        radii = range(self.distance + 1)
        candidate_counts = np.zeros((len(self.partitions), len(radii), len(codes)))
        candidate_counts[:, 0] = self.count
        for (partition, bits), shares in zip(
            histogram_fields(self.partitions), self.shares
        ):
            counts, field_shares = (
                candidate_counts[partition],
                shares[:, extract_field_values(codes, bits)],
            )
            candidate_counts[partition] = [
                (counts[: radius + 1] * field_shares[radius::-1]).sum(axis=0)
                for radius in radii
            ]
        probe_counts = np.array(
            [[comb(len(bits), radius) for radius in radii] for bits in self.partitions]
        )
        return np.pad(
            np.cumsum(candidate_counts + PROBE_COST * probe_counts[:, :, None], axis=1),
            ((0, 0), (1, 0), (0, 0)),
        )

    def visits(self, codes: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
        """Yield the buckets each code is indexed in (one per partition) and the buckets it probes.

        A bucket key consists of the partition's bits with all other bits set to 1. Key collisions between partitions
        only add extra candidates.
        """
        for bits, thresholds in zip(
            self.partitions, find_optimal_thresholds(self.costs(codes))
        ):
            index_keys = codes | ~_build_bitmask(bits)
            yield {
                "bucket": index_keys,
                "code": codes,
                "listed": np.ones(len(codes), bool),
                "probing": thresholds >= 0,
            }
            for radius in range(1, thresholds.max() + 1):
                should_probe = thresholds >= radius
                flip_masks = np.array(
                    [
                        _build_bitmask(flipped_bits)
                        for flipped_bits in combinations(bits, radius)
                    ]
                )
                probe_keys = (index_keys[should_probe, None] ^ flip_masks).ravel()
                query_codes = codes[should_probe].repeat(len(flip_masks))
                is_probe = np.ones(len(probe_keys), bool)
                yield {
                    "bucket": probe_keys,
                    "code": query_codes,
                    "listed": ~is_probe,
                    "probing": is_probe,
                }


def _build_bitmask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)
