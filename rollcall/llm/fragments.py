"""Split texts into fragments so that identical passages map to the same shard regardless of their position.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the 8-byte substring with the smallest hash
(a minimizer), so equal windows have the same anchor at the same offset. Adjacent windows usually share an anchor, and
a run of such windows is a *fragment*. Every window of a text belongs to exactly one fragment.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from rollcall.llm.tasks import (
    Batches,
    expand_ranges,
    rebatch_by_bytes,
    slice_by_size,
    start_offsets,
)

ANCHOR_BYTES = 8
# Number of fragments a task buffers before deduplicating them locally and emitting the rest.
FRAGMENTS_PER_BATCH = 200_000

_CHUNK_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS = ("at", "windows", "anchor", "sort_id", "twin", "start", "stride", "repeats")


@dataclass(frozen=True)
class Fragments:
    """A columnar batch of fragments with a window size of ``width`` bytes.

    Each fragment begins at offset ``at`` in ``text``, and ``anchor`` is relative to that offset. It occurs in document
    (``sort_id``, ``twin``) at byte ``start``. In periodic text it occurs ``repeats`` times, ``stride`` bytes apart.
    """

    width: int
    text: np.ndarray
    at: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    sort_id: np.ndarray
    twin: np.ndarray
    start: np.ndarray
    stride: np.ndarray
    repeats: np.ndarray

    def __len__(self) -> int:
        return len(self.at)

    def __getitem__(self, rows: np.ndarray | slice) -> "Fragments":
        return replace(self, **{name: getattr(self, name)[rows] for name in _COLUMNS})

    @property
    def lengths(self) -> np.ndarray:
        return self.windows + (self.width - 1)

    @property
    def core_sizes(self) -> tuple[int, int, int]:
        """The three core sizes in bytes: the anchor, a seed longer than half a window, and the full window."""
        return ANCHOR_BYTES, (self.width + ANCHOR_BYTES) // 2, self.width

    @classmethod
    def concat(cls, parts: Sequence["Fragments"]) -> "Fragments":
        columns = {
            name: np.concatenate([getattr(part, name) for part in parts])
            for name in _COLUMNS
        }
        columns["at"] += np.repeat(
            start_offsets(np.array([len(part.text) for part in parts])),
            list(map(len, parts)),
        )
        return cls(
            parts[0].width, np.concatenate([part.text for part in parts]), **columns
        )

    def split(self, core_bytes: int) -> "Fragments":
        """Split into fragments whose windows share a *core* substring of this size. Equal windows get equal cores."""
        step = self.width - core_bytes + 1
        min_anchor = self.anchor - self.windows + 1
        parent_idx, bands = expand_ranges(
            -(self.anchor // step), self.anchor // step - min_anchor // step + 1
        )
        parents = self[parent_idx]
        anchor = np.minimum(parents.anchor, step - 1 - bands * step)
        windows = anchor - np.maximum(min_anchor[parent_idx], -bands * step) + 1
        offsets = parents.anchor - anchor
        return replace(
            parents,
            at=parents.at + offsets,
            start=parents.start + offsets,
            anchor=anchor,
            windows=windows,
        )

    def cores(self, core_bytes: int) -> np.ndarray:
        """Return each fragment's core as a byte string that NumPy sorts lexicographically. Call after ``split``."""
        substrings = np.ndarray(
            len(self.text) - core_bytes + 1, f"S{core_bytes}", self.text, strides=(1,)
        )
        return substrings[self._core_starts(core_bytes)]

    def core_hashes(self, core_bytes: int) -> np.ndarray:
        """Hash each core for shard assignment only; matching always compares bytes. Call after ``split``."""
        starts = self._core_starts(core_bytes)
        hashes = np.full(len(self), core_bytes, np.uint64)
        for offset in [*range(0, core_bytes - 8, 8), core_bytes - 8]:
            hashes = (
                hashes ^ _sliding_uint64_view(self.text)[starts + offset]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 29
        return (hashes * _HASH_MULTIPLIER >> 16).view(np.int64)

    def contents(self) -> np.ndarray:
        """Return the concatenated bytes of all fragments."""
        max_length, lengths = 2 * self.width, self.lengths
        rows = sliding_window_view(np.pad(self.text, (0, max_length)), max_length)
        prefix_masks = np.tri(max_length, k=-1, dtype=bool)
        parts = (
            rows[self.at[part]][prefix_masks[lengths[part]]]
            for part in slice_by_size(lengths, 4 * _CHUNK_BYTES)
        )
        return np.concatenate([self.text[:0], *parts])

    def content_numbers(self) -> np.ndarray:
        """Dictionary-encode the fragments, so two share a content id if and only if their bytes are equal."""
        buffers = [
            None,
            pa.py_buffer(np.append(0, np.cumsum(self.lengths))),
            pa.py_buffer(self.contents()),
        ]
        return (
            pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def stand_earlier(self, content_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the fragments whose content id also occurs in a document with a smaller ``sort_id``."""
        min_sort_ids = np.full(content_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_sort_ids, content_ids, self.sort_id)
        return min_sort_ids[content_ids] < self.sort_id

    def spans(self) -> dict[str, np.ndarray]:
        """Return the document byte ranges covered by the fragments, each packed as ``start << 32 | end``."""
        is_contiguous = self.stride <= self.lengths
        fragment_idx, repeat_idx = expand_ranges(
            0, np.where(is_contiguous, 1, self.repeats)
        )
        starts = self.start[fragment_idx] + repeat_idx * self.stride[fragment_idx]
        ends = (
            starts
            + (self.lengths + is_contiguous * (self.repeats - 1) * self.stride)[
                fragment_idx
            ]
        )
        return {
            "sort_id": self.sort_id[fragment_idx],
            "twin": self.twin[fragment_idx],
            "span": starts << 32 | ends,
        }

    def packed(self, parts: Sequence[slice]) -> dict[str, list[bytes]]:
        """Serialize each slice as a compressed block. Integer columns are split into byte planes, mostly zeros."""
        contents = self.contents()
        offsets = np.append(0, np.cumsum(self.lengths))
        columns = np.array([getattr(self, name) for name in _COLUMNS[1:]], "<i8")
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = {"contents": [], "places": []}
        for part in parts:
            planes = columns[:, part, None].view(np.uint8).transpose(0, 2, 1)
            blocks["contents"].append(
                compress(contents[offsets[part.start] : offsets[part.stop]])
            )
            blocks["places"].append(compress(planes.tobytes()))
        return blocks

    @classmethod
    def unpacked(cls, width: int, contents: bytes, metadata: bytes) -> "Fragments":
        planes = np.frombuffer(zstandard.decompress(metadata), np.uint8).reshape(
            len(_COLUMNS) - 1, 8, -1
        )
        windows, *other_columns = planes.transpose(0, 2, 1).copy().view("<i8")[:, :, 0]
        text = np.frombuffer(zstandard.decompress(contents), np.uint8)
        return cls(
            width, text, start_offsets(windows + (width - 1)), windows, *other_columns
        )

    def _core_starts(self, core_bytes: int) -> np.ndarray:
        return self.at + self.anchor % (self.width - core_bytes + 1)


def generate_fragments(
    width: int, batches: Batches
) -> Iterator[tuple[Fragments, Fragments]]:
    """Yield size-bounded (remaining, duplicate) fragment batches from rows with ``sort_id``, ``twin`` and ``text``.

    Duplicates are fragments already known to occur in an earlier document. This local deduplication means that a
    passage is shuffled only once per pair of batches, however common it is.
    """
    for parts in _batch_by_size(
        (
            _fragment_chunks(width, group)
            for group in _iter_chunk_groups(width, batches)
        ),
        FRAGMENTS_PER_BATCH,
    ):
        fragments = Fragments.concat(parts)
        fragments, content_ids = _collapse_periodic_repeats(
            fragments, fragments.content_numbers()
        )
        is_duplicate = fragments.stand_earlier(content_ids)
        yield fragments[~is_duplicate], fragments[is_duplicate]


def _iter_chunk_groups(width: int, batches: Batches) -> Iterator[list[tuple]]:
    """Yield groups of (sort_id, twin, start, bytes) chunks that fit in CPU cache. Chunks of a long text overlap."""
    chunks = (
        (
            row["sort_id"],
            row["twin"],
            start,
            row["text"][start : start + _CHUNK_BYTES + width - 1],
        )
        for batch in rebatch_by_bytes(batches)
        for row in batch.to_pylist()
        for start in range(0, len(row["text"]) - width + 1, _CHUNK_BYTES)
    )
    return _batch_by_size(chunks, _CHUNK_BYTES, lambda chunk: len(chunk[3]))


def _batch_by_size(items: Iterable, target_size: int, size_fn=len) -> Iterator[list]:
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _fragment_chunks(width: int, chunks: list[tuple]) -> Fragments:
    sort_ids, tiebreakers, starts, texts = zip(*chunks)
    text = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array(list(map(len, texts)))
    anchors = _find_anchors(width, text)
    offsets = start_offsets(sizes)
    # Windows starting between a chunk's limit and the next chunk would cross the chunk boundary.
    limits = offsets + sizes - width + 1
    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    is_boundary[offsets] = is_boundary[limits] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk_idx = offsets.searchsorted(boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < limits[chunk_idx]
    at = boundaries[:-1][in_bounds]
    chunk_idx = chunk_idx[in_bounds]
    locations = (
        np.array(sort_ids)[chunk_idx],
        np.array(tiebreakers)[chunk_idx],
        at + (starts - offsets)[chunk_idx],
    )
    repeat_defaults = np.zeros_like(at), np.ones_like(at)
    return Fragments(
        width,
        text,
        at,
        np.diff(boundaries)[in_bounds],
        anchors[at] - at,
        *locations,
        *repeat_defaults,
    )


def _find_anchors(width: int, text: np.ndarray) -> np.ndarray:
    """Return the offset of each window's leftmost minimizer, using a sliding minimum whose span doubles each pass."""
    keys = (_sliding_uint64_view(text) ^ _HASH_MULTIPLIER) * _HASH_MULTIPLIER
    keys &= np.uint64(0xFFFFFFFF00000000)
    keys |= np.arange(len(keys), dtype=np.uint64)
    span, target_span = 1, width - ANCHOR_BYTES + 1
    while step := min(span, target_span - span):
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return keys.astype(np.uint32)


def _collapse_periodic_repeats(
    fragments: Fragments, content_ids: np.ndarray
) -> tuple[Fragments, np.ndarray]:
    """Run-length encode fragments that recur at a fixed stride, such as in a text of one repeated word."""
    order = np.argsort(content_ids, kind="stable")
    equals_prev = [
        col[1:] == col[:-1]
        for col in (content_ids[order], fragments.sort_id[order], fragments.twin[order])
    ]
    strides = np.append(
        0, np.diff(fragments.start[order]) * np.all(equals_prev, axis=0)
    )
    starts = np.flatnonzero((strides == 0) | (strides != np.roll(strides, 1)))
    collapsed = replace(
        fragments[order[starts]],
        stride=strides[starts],
        repeats=np.diff(starts, append=len(order)),
    )
    return collapsed, content_ids[order[starts]]


def _sliding_uint64_view(text: np.ndarray) -> np.ndarray:
    return np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
