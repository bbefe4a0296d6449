"""A word unigram model with exact counts, used as the baseline for other language models.

Text is split on ASCII whitespace, with A-Z lowercased, and followed by an end-of-text token represented as the empty
word. The vocabulary is unbounded, so only frequent words are broadcast and the rest are looked up with a join.
"""

from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.rows import ROW_KEY
from rollcall.llm.tasks import Batches, map_batches, rebatch_by_bytes, text_bytes
from rollcall.sources.scratch import materialize

# A word is broadcast if it accounts for at least one in this many tokens, which also caps the broadcast vocabulary.
FREQUENT_ONE_IN = 1 << 23

_COUNT_BATCH_BYTES = 32 << 20
_SCORE_BATCH_BYTES = 8 << 20


def count_words(docs: DataFrame) -> DataFrame:
    """Count each distinct token across all rows, returning ``word`` (binary) and ``count``."""

    def count_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, limit=_COUNT_BATCH_BYTES):
            words, counts = (
                pc.list_flatten(_tokenize_batch(batch)).value_counts().flatten()
            )
            yield pa.record_batch({"word": words, "count": counts})

    partial_counts = map_batches(
        docs.select(text_bytes()), count_batches, "word binary, count bigint"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def compute_unigram_scores(
    df: DataFrame,
    counts: DataFrame,
    smoothing: float = 0.1,
    frequent_one_in: int = FREQUENT_ONE_IN,
) -> DataFrame:
    """Score rows keyed by ``with_row_key``, using additive smoothing.

    Returns the row key, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` and ``base_score``.
    The score sums log10((c + smoothing) / (N + smoothing * (V + 1))) over the tokens, where c is the token's count,
    N the total count and V the vocabulary size. A null or empty text has only the end-of-text token. If ``counts`` is
    empty, every score is 0.
    """
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    is_frequent = F.col("count") > total_tokens // frequent_one_in
    frequent_counts = df.sparkSession.sparkContext.broadcast(
        counts.filter(is_frequent).toArrow().combine_chunks()
    )

    def score_frequent_words(batches: Batches) -> Batches:
        gains = np.append(
            np.log10(frequent_counts.value["count"].to_numpy() / smoothing + 1), 0
        )
        for batch in rebatch_by_bytes(batches, limit=_SCORE_BATCH_BYTES):
            tokens = _tokenize_batch(batch).combine_chunks()
            words = tokens.flatten()
            offsets = tokens.offsets.to_numpy()
            vocab_indices = (
                pc.index_in(words, frequent_counts.value["word"])
                .fill_null(-1)
                .to_numpy()
            )
            rare_positions = np.flatnonzero(vocab_indices < 0)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ROW_KEY},
                    "n_tokens": np.diff(offsets).astype(np.int64),
                    "gain": np.add.reduceat(gains[vocab_indices], offsets[:-1]),
                    "rare": pa.ListArray.from_arrays(
                        rare_positions.searchsorted(offsets), words.take(rare_positions)
                    ),
                }
            )

    schema = (
        "sort_id bigint, twin bigint, n_tokens bigint, gain double, rare array<binary>"
    )
    partial_scores = materialize(
        map_batches(df.select(*ROW_KEY, text_bytes()), score_frequent_words, schema)
    )
    rare_scores = (
        partial_scores.select(*ROW_KEY, F.explode("rare").alias("word"))
        .join(counts.filter(~is_frequent), "word")
        .groupBy(*ROW_KEY)
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") / smoothing + 1)).alias("rare_gain"),
        )
    )
    oov_log_prob = log10(smoothing / (total_tokens + smoothing * (vocab_size + 1)))
    return (
        partial_scores.withColumn("rare", F.size("rare"))
        .join(rare_scores, ROW_KEY, "left")
        .fillna({"rare_known": 0, "rare_gain": 0.0})
        .select(
            *ROW_KEY,
            "n_tokens",
            (F.col("n_tokens") - F.col("rare") + F.col("rare_known")).alias("n_known"),
            F.lit(total_tokens).cast("bigint").alias("train_tokens"),
            (
                F.col("n_tokens") * oov_log_prob + F.col("gain") + F.col("rare_gain")
            ).alias("base_score"),
        )
    )


def _tokenize_batch(batch: pa.RecordBatch) -> pa.ChunkedArray:
    """Return the token list of each text. Splitting copies the text several times, so it runs in small chunks."""
    return pa.chunked_array(
        [_split_tokens(chunk["text"]) for chunk in rebatch_by_bytes([batch])]
    )


def _split_tokens(texts: pa.Array) -> pa.ListArray:
    normalized = pc.ascii_rtrim_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    tokens = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(normalized, "", " "))
    )
    return tokens.view(pa.list_(pa.binary()))
