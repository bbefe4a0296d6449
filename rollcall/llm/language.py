"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text to produce a log probability matrix whose size is independent of
corpus size. For inference, the matrix is broadcast and multiplied by the sparse n-gram counts of each batch of texts.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    start_offsets,
    sum_arrays,
    text_bytes,
    apply_batched_text_udf,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
# Caps the broadcast matrix at 128 MiB.
MAX_LANGUAGES = 256

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_CHARACTERS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model holding each language's log prior and its log probability for each n-gram bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return each text's most likely language, its posterior probability, and whether the text has a letter."""
        decoded = _decode_texts(texts)
        has_letter = np.array([any(map(str.isalpha, text)) for text in decoded])
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = np.tile(self.log_priors[:, None], len(texts))
            for rows, row_starts, buckets in _iter_sparse_ngram_counts(decoded):
                for total, log_probabilities in zip(log_joint, self.log_probabilities):
                    total[rows] += np.add.reduceat(
                        log_probabilities.take(buckets), row_starts, dtype=np.float64
                    )
            log_joint = log_joint[:, has_letter]
            predictions[has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[has_letter] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        return pa.StructArray.from_arrays(
            [predictions, scores, has_letter], ["lang_pred", "score", "has_letter"]
        )


def fit_language_model(train_docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows with a null ``lang``. Duplicate rows are counted each time."""
    examples = train_docs.select(F.col("lang").cast("string"), text_bytes()).filter(
        "lang IS NOT NULL"
    )
    doc_counts = dict(
        sorted(examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    languages = list(doc_counts)
    shape = (len(doc_counts), 1 << BUCKET_BITS)
    ngram_counts = sum_arrays(examples, partial(_count_ngrams, languages), shape)
    # Buckets unseen in training must not affect any language's score.
    seen = ngram_counts.any(axis=0)
    smoothed = ngram_counts[:, seen] + smoothing
    log_probabilities = np.zeros(shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(languages, np.log(priors / priors.sum()), log_probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text, returning ``doc_id``, ``lang_pred`` and the posterior ``score``.

    The result is ``und`` with score 0 if the text has no letters or the model has no languages. Ties are broken
    alphabetically. Every row is scored on its full text, including duplicate rows and rows with a null id.
    Other columns are ignored, and empty input returns no rows.
    """
    predictions = docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.lang_pred", "verdict.score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose text contains a letter, scores at least ``min_score`` and is in a ``wanted`` language, if given.

    ``min_score`` is ignored if the model has no languages, since it cannot produce scores.
    """
    scored = docs.select(
        F.struct("*").alias("row"),
        _predict_language(docs.sparkSession, model).alias("verdict"),
    )
    condition = F.col("verdict.has_letter") & (
        F.col("verdict.score") >= (min_score if model.languages else 0)
    )
    if wanted is not None:
        condition &= F.col("verdict.lang_pred").isin(list(wanted))
    return scored.filter(condition).select("row.*")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "struct<lang_pred: string, score: double, has_letter: boolean>"
    return apply_batched_text_udf(
        spark, lambda texts: broadcast_model.value.predict(texts), schema
    )


def _count_ngrams(languages: list[str], batches: Batches) -> np.ndarray:
    counts = np.zeros((len(languages), 1 << BUCKET_BITS), np.int64)
    for batch in rebatch_by_bytes(batches):
        for group in (
            pa.table(batch)
            .group_by("lang", use_threads=False)
            .aggregate([("text", "list")])
            .to_pylist()
        ):
            lang_counts = counts[languages.index(group["lang"])]
            for _, _, buckets in _iter_sparse_ngram_counts(
                _decode_texts(group["text_list"])
            ):
                lang_counts += np.bincount(buckets, minlength=len(lang_counts))
    # Discard bucket 0, which collects the n-grams made up entirely of non-letters.
    counts[:, 0] = 0
    return counts


def _iter_sparse_ngram_counts(
    texts: Sequence[str],
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield sparse matrices, as (row slice, row offsets, bucket indices), that sum to the texts' n-gram counts."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    code_points = np.frombuffer(
        f"{padding}{padding.join(texts)}{padding}".encode("utf-32-le"), np.uint32
    )
    starts = start_offsets(np.array([len(padding) + len(text) for text in texts]))
    for offset in range(0, len(code_points) - len(padding), _SLICE_CHARACTERS):
        letters = _build_letter_table().take(
            code_points[offset : offset + _SLICE_CHARACTERS + len(padding)]
        )
        size = len(letters) - len(padding)
        rows = slice(
            starts.searchsorted(offset, "right") - 1, starts.searchsorted(offset + size)
        )
        hashes = np.zeros(size, np.uint32)
        for char_idx in range(MAX_NGRAM_LENGTH):
            hashes = (hashes + letters[char_idx : char_idx + size]) * _HASH_MULTIPLIER
            yield rows, np.maximum(starts[rows] - offset, 0), (
                hashes >> (32 - BUCKET_BITS)
            ).astype(np.intp)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps Unicode letters and marks to lowercase and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ),
        np.uint32,
    )


def _decode_texts(texts: Sequence[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]
