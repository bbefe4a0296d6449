"""Train a causal self-attention model on a full corpus and use it to score every document.

The corpus is tokenized once. Training runs for one epoch, split into phases: each task runs gradient descent on its
partition from the shared weights, and Spark averages the results (local SGD). Only weights are collected.

The network predicts symbols (token classes). Each frequent subword has its own symbol; rarer subwords with similar
prefixes share one and split its probability by training frequency. This gives a proper distribution over all subwords.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.attention import Architecture, run_adam_steps
from rollcall.llm.rows import ROW_KEY
from rollcall.llm.subwords import TOKENIZED_BYTES, SubwordTokenizer
from rollcall.llm.tasks import (
    Batches,
    map_batches,
    rebatch_by_bytes,
    start_offsets,
    sum_arrays,
    text_bytes,
)
from rollcall.sources.scratch import materialize

# (share of the training documents in sixteenths, learning rate) for each phase.
TRAINING_PHASES = ((1, 0.03), (3, 0.02), (4, 0.01), (8, 0.004))
TOKENS_PER_STEP = 4_096
# A training step consists of runs of this many consecutive blocks, sampled from across a batch of documents.
_BLOCKS_PER_RUN = 32
_TRAINING_BYTES = 8 << 20


@dataclass(frozen=True)
class SubwordModel:
    """An architecture and its weights, plus each subword id's ``symbol`` and log probability given that symbol."""

    architecture: Architecture
    weights: np.ndarray
    symbol: np.ndarray
    log_share: np.ndarray

    def log10_probabilities(self, documents: list[bytes]) -> np.ndarray:
        """Return the log10 probability of each document's serialized token ids. Context never crosses documents."""
        token_ids = self._ids(documents)
        inputs, targets, is_token, starts = self._lay_out(token_ids)
        block_size = self.architecture.block
        log_probs = self.architecture.log_probabilities(
            self.weights, inputs, targets[block_size:]
        )
        symbol_scores = np.add.reduceat(
            log_probs * is_token[block_size:], starts - block_size, dtype=np.float64
        )
        return (
            symbol_scores + [self.log_share.take(ids).sum() for ids in token_ids]
        ) / np.log(10)

    def training_steps(
        self, documents: list[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (inputs, targets, loss mask) mini-batches in which each token is predicted exactly once."""
        block_size = self.architecture.block
        inputs, targets, is_token = (
            array.reshape(-1, block_size)
            for array in self._lay_out(self._ids(documents))[:3]
        )
        # Each run includes the preceding block as context. The last run is padded with block 0, which has no tokens.
        run_starts = np.random.default_rng(len(inputs)).permutation(
            np.arange(0, len(inputs) - 1, _BLOCKS_PER_RUN)
        )
        runs = run_starts[:, None] + np.arange(_BLOCKS_PER_RUN + 1)
        runs[runs >= len(inputs)] = 0
        for indices in np.array_split(
            runs,
            -(
                -len(runs)
                * _BLOCKS_PER_RUN
                // max(TOKENS_PER_STEP // block_size, _BLOCKS_PER_RUN)
            ),
        ):
            loss_mask = is_token.take(indices, axis=0).astype(np.float32)
            loss_mask[:, 0] = 0
            yield inputs.take(indices, 0).ravel(), targets.take(indices, 0).ravel()[
                block_size:
            ], loss_mask.ravel()[block_size:]

    def _ids(self, documents: list[bytes]) -> list[np.ndarray]:
        return [
            np.frombuffer(buffer, _get_id_dtype(len(self.symbol)))
            for buffer in documents
        ]

    def _lay_out(self, documents: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Pad documents to whole blocks, each after an empty block. Return inputs, targets, token mask and offsets."""
        block_size = self.architecture.block
        padded_sizes = np.array(
            [block_size + len(ids) + -len(ids) % block_size for ids in documents]
        )
        inputs = np.full(padded_sizes.sum(), self.architecture.symbols, np.int32)
        targets = np.zeros_like(inputs)
        is_token = np.zeros(len(inputs), bool)
        starts = start_offsets(padded_sizes) + block_size
        for start, ids in zip(starts.tolist(), documents):
            end = start + len(ids)
            targets[start:end], is_token[start:end] = self.symbol.take(ids), True
            inputs[start + 1 : end] = targets[start : end - 1]
        return inputs, targets, is_token, starts


def tokenize(rows: DataFrame, tokenizer: SubwordTokenizer, trains: Column) -> DataFrame:
    """Materialize the key and subword ``ids`` of each row from ``with_row_key``, appending an end-of-text token.

    Rows where ``trains`` is true are assigned a training ``phase``; the rest are only scored.
    """
    tokenizer_bc = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, limit=TOKENIZED_BYTES):
            token_ids, lengths = tokenizer_bc.value.encode(
                batch["text"].to_pylist(), tokenizer_bc.value.end_of_text
            )
            documents = np.split(
                token_ids.astype(_get_id_dtype(len(tokenizer_bc.value.pieces))),
                np.cumsum(lengths[:-1]),
            )
            yield batch.drop_columns("text").append_column(
                "ids", pa.array([ids.tobytes() for ids in documents])
            )

    phase_by_bucket = [
        index
        for index, (n_buckets, _) in enumerate(TRAINING_PHASES)
        for _ in range(n_buckets)
    ]
    phase = F.when(
        trains,
        F.lit(phase_by_bucket)[F.pmod(F.hash("sort_id"), F.lit(len(phase_by_bucket)))],
    )
    texts = rows.select(*ROW_KEY, phase.alias("phase"), text_bytes())
    return materialize(
        map_batches(
            texts, encode_batches, "sort_id bigint, twin bigint, phase int, ids binary"
        ),
        "phase",
    )


def train(
    tokenized: DataFrame,
    tokenizer: SubwordTokenizer,
    architecture: Architecture = Architecture(),
) -> SubwordModel:
    """Train on all rows with a non-null phase, including duplicates. Return an untrained model if there are none."""
    vocab_size = len(tokenizer.pieces)
    training_rows = tokenized.filter("phase IS NOT NULL")
    token_counts = (
        sum_arrays(
            training_rows.select("ids"), partial(_count_ids, vocab_size), (vocab_size,)
        )
        + 0.1
    )
    symbol_by_id = _assign_symbols(token_counts, tokenizer.pieces, architecture.symbols)
    symbol_counts = np.bincount(symbol_by_id, token_counts, architecture.symbols)
    weights = architecture.initial_weights(symbol_counts)
    model = SubwordModel(
        architecture,
        weights,
        symbol_by_id,
        np.log(token_counts / symbol_counts[symbol_by_id]),
    )
    for phase, (_, rate) in enumerate(TRAINING_PHASES):
        phase_rows = training_rows.filter(F.col("phase") == phase).select("ids")
        weighted_sums = sum_arrays(
            phase_rows, partial(_train_partition, model, rate), (len(weights) + 1,)
        )
        if weighted_sums[-1]:
            model = replace(
                model,
                weights=(weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32),
            )
    return model


def score(tokenized: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each row's key, ``n_subwords`` and ``score``, the log10 probability of its text and end-of-text token.

    Null or empty text is scored on the end-of-text token alone; long text uses as many windows as needed. Duplicate
    rows and rows with a null id are each scored. The score depends only on the text, and empty input returns no rows.
    """
    model_bc = tokenized.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "ids"):
            scores = model_bc.value.log10_probabilities(batch["ids"].to_pylist())
            yield batch.drop_columns("ids").append_column("score", pa.array(scores))

    n_subwords = (F.length("ids") / _get_id_dtype(len(model.symbol)).itemsize).cast(
        "bigint"
    )
    documents = tokenized.select(*ROW_KEY, n_subwords.alias("n_subwords"), "ids")
    return map_batches(
        documents,
        score_batches,
        "sort_id bigint, twin bigint, n_subwords bigint, score double",
    )


def _get_id_dtype(vocab_size: int) -> np.dtype:
    return np.min_scalar_type(vocab_size - 1).newbyteorder("<")


def _count_ids(size: int, batches: Batches) -> np.ndarray:
    id_batches = (
        np.frombuffer(b"".join(batch["ids"].to_pylist()), _get_id_dtype(size))
        for batch in rebatch_by_bytes(batches, "ids")
    )
    return sum((np.bincount(ids, minlength=size) for ids in id_batches), np.zeros(size))


def _assign_symbols(
    counts: np.ndarray, pieces: list[bytes], n_symbols: int
) -> np.ndarray:
    """Reserve half of the symbols for the most frequent subwords and bucket the rest in lexicographic order."""
    ranked_ids = np.argsort(-counts, kind="stable")
    n_frequent = n_symbols // 2
    rare_ids = np.array(sorted(ranked_ids[n_frequent:], key=pieces.__getitem__), int)
    symbol_by_id = np.empty(len(counts), np.int32)
    symbol_by_id[ranked_ids] = np.arange(len(ranked_ids))
    symbol_by_id[rare_ids] = n_frequent + (n_symbols - n_frequent) * (
        np.cumsum(counts[rare_ids]) - counts[rare_ids]
    ) // (counts[rare_ids].sum() + 1)
    return symbol_by_id


def _train_partition(model: SubwordModel, rate: float, batches: Batches) -> np.ndarray:
    """Train on one partition. Return the new weights scaled by its input size in bytes, followed by that size."""
    batch_sizes = []

    def iter_steps() -> Iterator[tuple]:
        for batch in rebatch_by_bytes(batches, "ids", _TRAINING_BYTES):
            documents = batch["ids"].to_pylist()
            batch_sizes.append(sum(map(len, documents)))
            yield from model.training_steps(documents)

    weights = run_adam_steps(model.architecture, model.weights, iter_steps(), rate)
    return np.append(weights.astype(np.float64), 1) * sum(batch_sizes)
