"""Quality filtering that labels each line of a document as content or boilerplate.

A conditional random field (CRF) combines each line's features with the labels of adjacent lines, so a short line within
prose is content while a well-formed line within a menu is not. A document is kept if enough of it is content.
"""

import re
import string
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import compress, islice
from math import log1p

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.crf import ChainCrf
from rollcall.llm.tasks import apply_text_udf

# Prior weight of each line feature, in feature vector order. Positive weights favour the content label.
PRIOR_WEIGHTS = {
    "bias": -1.5,
    "log_words": 0.8,
    "symbols_per_word": -4.0,
    "bars_per_word": -6.0,
    "exclamations_per_word": -3.0,
    "links_per_word": -4.0,
    "capital_share": -3.0,
    "digit_share": -3.0,
    "repeated_word_share": -4.0,
    "ends_sentence": 1.5,
    "repeats_line": -3.0,
    "is_notice": -6.0,
}
PRIOR_CRF = ChainCrf(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.0, -1.0], [-1.0, 0.0]])
)

MIN_WORDS = 20
REPEAT_WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = b" \t\n\v\f\r"
_SENTENCE_TERMINATORS = tuple(mark.encode() for mark in '.?!"”…。')
# Phrases that identify a short line as a site notice.
_NOTICE_PATTERN = re.compile(
    rb"cookies|privacy policy|terms of (?:use|service)|all rights reserved|copyright|subscribe|sign (?:in|up)|log in"
    rb"|click here|read more|share (?:on|this)|follow us|javascript|advertisement|skip to"
)
_NOTICE_WORDS = 30
_CHAR_CLASS_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}{string.digits}".encode(), b"A" * 26 + b"0" * 10
)
_TRAINING_LINES = 32
_QUALITY_METRICS_SCHEMA = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
    "content_share: double, boilerplate_lines: array<int>>"
)


def fit_line_labeller(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 50_000,
) -> ChainCrf:
    """Fine-tune ``PRIOR_CRF`` on documents whose ``quality`` in ``labels`` is 1 (all content) or 0 (all boilerplate).

    Trains on a pseudo-random sample of at most ``max_documents`` labelled documents and ``max_lines`` lines. Documents
    are concatenated so that the CRF sees label transitions. Label rows containing a null are ignored, and conflicting
    labels resolve to the minimum.
    """
    doc_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality") > 0)
    )
    sampled_labels = (
        doc_labels.toDF("doc_id", "is_content")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    features = apply_text_udf(
        docs.sparkSession,
        lambda text: extract_line_features(text)[2].tolist(),
        "array<array<double>>",
    )
    lines = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("turn", F.xxhash64("doc_id", "text"))
        .select("is_content", "turn", F.posexplode(features).alias("line", "values"))
        .orderBy("turn", "line")
        .limit(max_lines)
        .toArrow()
    )
    n_sequences = len(lines) // _TRAINING_LINES
    lines = lines[: n_sequences * _TRAINING_LINES]
    shape = (n_sequences, _TRAINING_LINES)
    values = (
        pc.list_flatten(lines["values"]).to_numpy().reshape(*shape, len(PRIOR_WEIGHTS))
    )
    return PRIOR_CRF.refined(
        values.swapaxes(0, 1).copy(),
        lines["is_content"].to_numpy().reshape(shape).T.astype(int),
    )


def evaluate_quality(
    docs: DataFrame, labeller: ChainCrf = PRIOR_CRF, min_content_share: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``judge_text`` metrics, and the ``base_failed`` and ``kept`` flags for each row.

    ``base_failed`` is true if the text has fewer than 20 words (including null or empty text) or more than 30% of its
    words are in repeated passages. Any other text is ``kept`` if ``content_share`` is at least ``min_content_share``.

    Each row is evaluated independently on its full text, including duplicate rows and rows with a null id. Label ties
    resolve to content. Other columns are ignored, and empty input returns no rows.
    """
    return _with_quality_flags(docs, F.col("doc_id"), labeller, min_content_share)


def filter_by_quality(
    docs: DataFrame, labeller: ChainCrf = PRIOR_CRF, min_content_share: float = 0.5
) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` flags as ``kept``, unchanged."""
    flagged_docs = _with_quality_flags(
        docs, F.struct("*").alias("row"), labeller, min_content_share
    )
    return flagged_docs.filter("kept").select("row.*")


def judge_text(labeller: ChainCrf, text: bytes) -> dict:
    """Compute word, character, symbol and repetition counts for a text, and label its lines.

    ``content_share`` is the fraction of words in content lines; ``boilerplate_lines`` holds zero-based line numbers.
    """
    line_numbers, word_counts, features = extract_line_features(text)
    is_content = np.array(labeller.decode(features), bool)
    return {
        "n_words": word_counts.sum(),
        "word_chars": len(text.translate(None, _WHITESPACE).decode(errors="replace")),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": int(
            features[:, list(PRIOR_WEIGHTS).index("repeats_line")].sum()
        ),
        "n_repeat_words": _count_repeated_words(text.split()),
        "content_share": word_counts[is_content].sum() / max(word_counts.sum(), 1),
        "boilerplate_lines": line_numbers[~is_content].tolist(),
    }


def extract_line_features(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line numbers, word counts and features (in ``PRIOR_WEIGHTS`` order) of the non-blank lines."""
    rows, seen_lines = [], set()
    for line_number, line in enumerate(text.split(b"\n")):
        if words := line.split():
            n_words = len(words)
            char_classes = line.translate(_CHAR_CLASS_TABLE)
            features = (
                1,
                log1p(n_words),
                min((len(line) - len(line.translate(None, _SYMBOLS))) / n_words, 1),
                min(line.count(b"|") / n_words, 1),
                min(line.count(b"!") / n_words, 1),
                min(line.count(b"://") / n_words, 1),
                char_classes.count(b"A", 1) / len(line),
                char_classes.count(b"0") / len(line),
                1 - len(set(words)) / n_words,
                words[-1].endswith(_SENTENCE_TERMINATORS),
                line in seen_lines,
                n_words <= _NOTICE_WORDS
                and _NOTICE_PATTERN.search(line.lower()) is not None,
            )
            rows.append((line_number, n_words, *features))
            seen_lines.add(line)
    matrix = np.array(rows, float).reshape(-1, 2 + len(PRIOR_WEIGHTS))
    return matrix[:, 0].astype(int), matrix[:, 1].astype(int), matrix[:, 2:]


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a repeated n-gram. Only n-grams with matching hashes are stored for comparison."""

    def iter_ngrams() -> Iterator[tuple[bytes, ...]]:
        return zip(
            *(islice(words, offset, None) for offset in range(REPEAT_WINDOW_WORDS))
        )

    hashes = np.fromiter(map(hash, iter_ngrams()), np.int64)
    sorted_hashes = np.sort(hashes)
    if not len(
        duplicate_hashes := sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    ):
        return 0
    is_repeated = np.isin(hashes, duplicate_hashes)
    counts = Counter(compress(iter_ngrams(), is_repeated))
    is_repeated[np.flatnonzero(is_repeated)] = [
        counts[ngram] > 1 for ngram in compress(iter_ngrams(), is_repeated)
    ]
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW_WORDS)))


def _with_quality_flags(
    docs: DataFrame,
    passthrough_col: Column,
    labeller: ChainCrf,
    min_content_share: float,
) -> DataFrame:
    metrics = apply_text_udf(
        docs.sparkSession, partial(judge_text, labeller), _QUALITY_METRICS_SCHEMA
    )
    n_words = F.col("n_words")
    return (
        docs.select(passthrough_col, metrics.alias("judgement"))
        .select("*", "judgement.*")
        .drop("judgement")
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
        )
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("content_share") >= min_content_share),
        )
    )
