"""Log-structured sparse suffix arrays over one shard's fragments (the logarithmic method of Bentley and Saxe, 1980).

Only suffixes that start at a seed are indexed, sorted by their seed-length prefix. That is about one suffix in 15, yet
no matches are missed: every window contains a seed at an offset determined only by the window's content.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from rollcall.llm.fragments import Fragments
from rollcall.llm.tasks import expand_ranges, slice_by_size

_WINDOWS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Level:
    """A suffix array covering ``batches`` batches starting at ``first_batch``, with suffix indices sorted by seed."""

    first_batch: int
    batches: int
    suffixes: np.ndarray
    seeds: np.ndarray

    @classmethod
    def sorted(
        cls, first_batch: int, batches: int, suffixes: np.ndarray, seeds: np.ndarray
    ) -> "Level":
        order = np.argsort(seeds, kind="stable")
        return cls(first_batch, batches, suffixes[order], seeds.take(order))

    def merged(self, newer: "Level") -> "Level":
        """Return this level merged with ``newer``. The stable sort detects both sorted runs and takes linear time."""
        suffixes = np.concatenate([self.suffixes, newer.suffixes])
        seeds = np.concatenate([self.seeds, newer.seeds])
        return Level.sorted(
            self.first_batch, self.batches + newer.batches, suffixes, seeds
        )

    def merge_scan(self, batch: "Level") -> np.ndarray:
        """Return the suffixes from either level whose seed also appears in the other.

        Scans both arrays in ascending order, using binary search to skip ahead in the longer one.
        """
        starts = self.seeds.searchsorted(batch.seeds)
        is_matched = self.seeds.take(starts, mode="clip") == batch.seeds
        starts = np.unique(starts[is_matched])
        _, match_indices = expand_ranges(
            starts, self.seeds.searchsorted(self.seeds[starts], "right") - starts
        )
        return np.concatenate(
            [batch.suffixes[is_matched], self.suffixes[match_indices]]
        )


def add_batch(
    levels: list[Level], suffixes: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Add a batch to ``levels`` in place and return the suffixes, existing or new, in the seed matches it creates.

    Equal-sized levels merge like carries in a binary counter, so n batches occupy at most log2(n) + 1 levels.
    """
    new_level = Level.sorted(sum(level.batches for level in levels), 1, suffixes, seeds)
    matches = [
        new_level.suffixes[_has_equal_neighbour(new_level.seeds)],
        *(level.merge_scan(new_level) for level in levels),
    ]
    while levels and levels[-1].batches == new_level.batches:
        new_level = levels.pop().merged(new_level)
    levels.append(new_level)
    return np.concatenate(matches)


def extend_matches(fragments: Fragments, seeds: np.ndarray) -> Iterator[Fragments]:
    """Given fragments with matching seeds, yield the runs of windows that also occur in a document with a smaller id.

    Most matches are exact duplicate fragments. Of the rest, only those still sharing a seed are compared per window.
    """
    is_duplicate = fragments.stand_earlier(fragments.content_numbers())
    yield fragments[is_duplicate]
    candidates = np.flatnonzero(~is_duplicate)
    candidates = candidates[np.argsort(seeds[candidates], kind="stable")]
    candidates = candidates[_has_equal_neighbour(seeds[candidates])]
    if not len(candidates):
        return
    group_bounds = np.flatnonzero(
        np.concatenate(
            [[True], seeds[candidates[1:]] != seeds[candidates[:-1]], [True]]
        )
    )
    for batch_slice in slice_by_size(
        np.add.reduceat(fragments.windows[candidates], group_bounds[:-1]),
        _WINDOWS_PER_BATCH,
    ):
        batch = fragments[
            candidates[group_bounds[batch_slice.start] : group_bounds[batch_slice.stop]]
        ]
        windows = batch.split(batch.width)
        is_duplicate_window = windows.stand_earlier(windows.content_numbers())
        is_run_start = np.append(
            True, is_duplicate_window[1:] != is_duplicate_window[:-1]
        )
        is_run_start[np.cumsum(batch.windows[:-1])] = True
        run_starts = np.flatnonzero(is_run_start)
        yield replace(
            windows[run_starts], windows=np.diff(run_starts, append=len(windows))
        )[is_duplicate_window[run_starts]]


def _has_equal_neighbour(sorted_values: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] == sorted_values[:-1]
    mask[:-1] |= mask[1:].copy()
    return mask
