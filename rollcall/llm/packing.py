"""Pack documents into training sequences in input order, choosing split points by dynamic programming.

Each task concatenates its documents' tokens and splits them into windows that minimise padding plus split penalties.
No shuffle is needed. The result is optimal within each batch of a few million tokens, and windows never span batches.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.subwords import TOKENIZED_BYTES, SubwordTokenizer
from rollcall.llm.tasks import (
    Batches,
    expand_ranges,
    select_ids_and_texts,
    map_batches,
    rebatch_by_bytes,
    start_offsets,
)

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "position bigint, ids binary"
)
# Terminators end a sentence only when followed by whitespace; hard breaks always do.
_SENTENCE_TERMINATORS = (".", "!", "?", "…")
_HARD_BREAKS = ("\n", "。", "！", "？")
_CLOSING_PUNCTUATION = "\"')]”’»"
_ID_BYTES = 4


@dataclass(frozen=True)
class SplitPenalties:
    """Split costs, measured in padding tokens. Splitting between documents has no penalty.

    Splitting inside a sentence is a last resort. It is considered every ``step`` tokens, and only in sentences so long
    that keeping them intact could cost more or is impossible.
    """

    between_sentences: int = 8
    inside_sentence: int = 96
    step: int = 16


def pack(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    window: int = 1024,
    end_id: int = 0,
    penalties: SplitPenalties = SplitPenalties(),
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per document piece.

    Each document is encoded as its token IDs followed by ``end_id``, for a total of ``doc_tokens``; null or empty text
    encodes to just ``end_id``. A piece holds ``length`` tokens from document position ``start``, stored in ``ids`` as
    little-endian 32-bit integers, and begins at ``offset`` within sequence ``sequence_id``. Sequence IDs increase in
    input row order, with gaps between partitions.

    Every row is packed, including duplicates and rows with a null ``doc_id``; ``position`` distinguishes them. Long
    texts span as many sequences as needed, and cost ties go to the later split. Other columns are ignored, and empty
    input returns no rows.

    The input should be materialised or sorted, because the row order of shuffle output can change on task retry.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token.")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, _build_sentence_boundary_flags(tokenizer))
    )

    def pack_partition(batches: Batches) -> Batches:
        worker_tokenizer, (is_terminator, is_break, starts_with_space) = (
            broadcast_state.value
        )
        next_sequence_id = next_row_id = TaskContext.get().partitionId() << 33
        for batch in rebatch_by_bytes(batches, limit=TOKENIZED_BYTES):
            ids, doc_lengths = _tokenize_batch(batch, worker_tokenizer, end_id)
            sentence_ends = (
                np.flatnonzero(
                    is_break[ids[:-1]]
                    | (is_terminator[ids[:-1]] & starts_with_space[ids[1:]])
                )
                + 1
            )
            splits = find_optimal_splits(
                *find_candidate_splits(
                    np.cumsum(doc_lengths), sentence_ends, window, penalties
                ),
                window
            )
            yield _build_pieces_batch(
                batch["doc_id"], ids, doc_lengths, splits, next_sequence_id, next_row_id
            )
            next_sequence_id = next_sequence_id + len(splits) - 1
            next_row_id = next_row_id + len(batch)

    return map_batches(select_ids_and_texts(docs), pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of ``pack`` into one row per ``sequence_id``.

    Each row has ``n_tokens``, ``piece_offsets`` (for attention masks) and ``ids``. The IDs are padded to ``window``
    tokens, unless the token count is a power of two and so already fits a batch of shorter sequences.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    n_tokens = F.col("n_tokens")
    padded_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window).cast("int")
        * _ID_BYTES
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    ids = F.rpad(
        concatenated_ids, padded_bytes, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        ids.alias("ids"),
    )


def find_candidate_splits(
    doc_ends: np.ndarray,
    sentence_ends: np.ndarray,
    window: int,
    penalties: SplitPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate split positions and their penalties. Positions start at 0 and are at most ``window`` apart."""
    penalty = np.full(doc_ends[-1] + 1, -1, np.int32)
    penalty[sentence_ends] = penalties.between_sentences
    penalty[doc_ends] = penalty[0] = 0
    boundaries = np.flatnonzero(penalty >= 0)
    sentence_lengths = np.diff(boundaries)
    step = min(penalties.step, window)
    too_long = sentence_lengths > min(penalties.inside_sentence, window)
    sentence_idx, steps = expand_ranges(1, (sentence_lengths[too_long] - 1) // step)
    penalty[boundaries[:-1][too_long][sentence_idx] + steps * step] = (
        penalties.inside_sentence
    )
    positions = np.flatnonzero(penalty >= 0)
    return positions, penalty[positions]


def find_optimal_splits(
    positions: np.ndarray, penalties: np.ndarray, window: int
) -> np.ndarray:
    """Return the split positions that minimise total padding and penalty, including both endpoints.

    cost[i] = penalties[i] + window - positions[i] + min(cost[j] + positions[j]), over all j at most one window back.
    A monotonic queue tracks the sliding window minimum of that sum, so each position takes amortised constant time.
    """
    queue, predecessors = deque([(0, 0)]), {}
    for position, penalty in zip(positions[1:].tolist(), penalties[1:].tolist()):
        while queue[0][1] < position - window:
            queue.popleft()
        total, predecessors[position] = queue[0]
        total += penalty + window
        while queue[-1][0] >= total:
            queue.pop()
        queue.append((total, position))
    splits = [int(positions[-1])]
    while splits[-1]:
        splits.append(predecessors[splits[-1]])
    return np.array(splits[::-1])


def _tokenize_batch(
    batch: pa.RecordBatch, tokenizer: SubwordTokenizer, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``SubwordTokenizer.encode`` over a batch in chunks, since it uses many times the text size in memory."""
    ids, doc_lengths = zip(
        *(
            tokenizer.encode(chunk["text"].to_pylist(), end_id)
            for chunk in rebatch_by_bytes([batch])
        )
    )
    # Workers are reused across tasks and would otherwise retain Arrow's freed memory through all later jobs.
    pa.default_memory_pool().release_unused()
    return np.concatenate(ids), np.concatenate(doc_lengths)


def _build_sentence_boundary_flags(tokenizer: SubwordTokenizer) -> np.ndarray:
    """Return three masks indexed by token ID: ends with terminator, ends with hard break, starts with whitespace."""
    pieces = [piece.decode(errors="replace") for piece in tokenizer.pieces]
    flags = [
        (
            p.rstrip(_CLOSING_PUNCTUATION).endswith(_SENTENCE_TERMINATORS),
            p.endswith(_HARD_BREAKS),
            p[:1].isspace(),
        )
        for p in pieces
    ]
    return np.array(flags).T.copy()


def _build_pieces_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_lengths: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
    first_row_id: int,
) -> pa.RecordBatch:
    doc_starts = start_offsets(doc_lengths)
    boundaries = np.union1d(splits, doc_starts)
    piece_starts = boundaries[:-1]
    doc_idx = doc_starts.searchsorted(piece_starts, "right") - 1
    sequence_idx = splits.searchsorted(piece_starts, "right") - 1
    buffers = [
        None,
        pa.py_buffer(boundaries * _ID_BYTES),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": np.diff(boundaries),
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": piece_starts - splits[sequence_idx],
            "position": first_row_id + doc_idx,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_starts), buffers
            ).cast(pa.binary()),
        }
    )
