import random
import re
from collections import Counter
from dataclasses import replace
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import scoring
from rollcall.llm.attention import Architecture
from rollcall.llm.rows import ROW_KEY, with_row_key
from rollcall.llm.scoring import SubwordModel
from rollcall.llm.tasks import BATCH_BYTES
from rollcall.llm.unigram import count_words, compute_unigram_scores
from tests.llm.support import documents, edge_case_rows, sorted_rows

TINY_ARCHITECTURE = Architecture(radix=3, width=4, hidden=5, block=4)


def tiny_model(seed=0):
    """Build a randomly initialized model over 18 token IDs, with two IDs per symbol."""
    weights = np.random.default_rng(seed).normal(
        0, 0.7, len(TINY_ARCHITECTURE.initial_weights(np.ones(9)))
    )
    return SubwordModel(
        TINY_ARCHITECTURE, weights, np.arange(18) // 2, np.log([0.25, 0.75] * 9)
    )


def tokens(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        None,
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = tiny_model().weights
    inputs = rng.integers(0, 10, 24)
    targets = rng.integers(0, 9, 20)
    counts = rng.integers(0, 3, 20).astype(float)

    def loss(params):
        return -TINY_ARCHITECTURE.log_probabilities(params, inputs, targets) @ counts

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert TINY_ARCHITECTURE.gradient(
        weights, inputs, targets, counts
    ) == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize("length", [0, 3, 4, 9, scoring.TOKENS_PER_STEP + 1])
def test_next_token_probabilities_sum_to_one(length):
    """Fails if a token attends to future positions or is not scored exactly once."""
    model = tiny_model()
    prefix = bytes(random.Random(length).choices(range(18), k=length))
    log_probs = model.log10_probabilities(
        [prefix + bytes([next_id]) for next_id in range(18)]
    )
    prefix_log_prob = model.log10_probabilities([prefix])[0] if prefix else 0
    assert (10 ** (log_probs - prefix_log_prob)).sum() == pytest.approx(1)


def test_probabilities_stay_normalized_with_large_weights():
    model = replace(
        tiny_model(), weights=(12 * tiny_model().weights).astype(np.float32)
    )
    *log_probs, prefix_log_prob = model.log10_probabilities(
        [*(bytes([4, 9, next_id]) for next_id in range(18)), bytes([4, 9])]
    )
    assert (10 ** (log_probs - prefix_log_prob)).sum() == pytest.approx(1, abs=1e-3)


def test_attention_crosses_block_boundary():
    def score_last_token(ids):
        log_prob, prefix_log_prob = tiny_model().log10_probabilities(
            [bytes(ids), bytes(ids[:-1])]
        )
        return log_prob - prefix_log_prob

    assert score_last_token([0, 2, 4, 6, 8, 10]) != pytest.approx(
        score_last_token([16, 2, 4, 6, 8, 10])
    )


def test_training_predicts_each_token_once_with_same_context_as_scoring():
    model, rng = tiny_model(), random.Random(2)
    texts = [
        bytes(rng.choices(range(0, 18, 2), k=length))
        for length in (1, 4, 5, 700, 9_000, 2)
    ]
    steps = list(model.training_steps(texts))
    train_log_prob = sum(
        TINY_ARCHITECTURE.log_probabilities(model.weights, inputs, targets) @ counts
        for inputs, targets, counts in steps
    )
    assert sum(counts.sum() for *_, counts in steps) == (total := sum(map(len, texts)))
    assert train_log_prob / np.log(10) + total * log10(0.25) == pytest.approx(
        model.log10_probabilities(texts).sum()
    )


def test_model_learns_pattern_that_requires_attention(spark, subwords):
    def make_text(seed, matching):
        """Generate phrases whose last word repeats the first (two tokens back) only if `matching` is true."""
        rng = random.Random(seed)
        colors = ["red", "green", "blue", "black"]
        color_indices = rng.choices(range(4), k=1_500)
        return "".join(
            f" {colors[i]} and {colors[i if matching else i - 1]}."
            for i in color_indices
        )

    keyed_df = with_row_key(
        documents(
            spark,
            [(doc_id, make_text(doc_id, doc_id != 201)) for doc_id in range(202)],
            partitions=2,
        )
    )
    tokenized = scoring.tokenize(keyed_df, subwords, trains=F.col("doc_id") < 200)
    scores = (
        scoring.score(tokenized, scoring.train(tokenized, subwords))
        .filter("sort_id >= 200")
        .orderBy("sort_id")
    )
    match_score, mismatch_score = (row.score / 1_500 for row in scores.collect())
    assert log10(1 / 4) > match_score > log10(1 / 6) and mismatch_score < log10(1 / 50)


@pytest.mark.parametrize("frequent_one_in", [1, 500, 1 << 23])
def test_unigram_scores_match_brute_force_for_any_broadcast_threshold(
    odd_docs, frequent_one_in
):
    keyed_df = with_row_key(odd_docs)
    counts = Counter(
        token
        for doc_id, text, *_ in edge_case_rows()
        if doc_id and doc_id % 2
        for token in tokens(text)
    )
    expected = [
        (
            doc_id,
            len(doc_tokens := tokens(text)),
            sum(token in counts for token in doc_tokens),
            total := counts.total(),
            round(
                sum(
                    log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                    for token in doc_tokens
                ),
                3,
            ),
        )
        for doc_id, text, *_ in edge_case_rows()
    ]
    scores = compute_unigram_scores(
        keyed_df,
        count_words(keyed_df.filter("pmod(doc_id, 2) = 1")),
        frequent_one_in=frequent_one_in,
    )
    actual = scores.join(keyed_df, ROW_KEY).select(
        "doc_id", "n_tokens", "n_known", "train_tokens", F.round("base_score", 3)
    )
    assert sorted_rows(actual) == sorted_rows(expected)


def test_counts_and_scores_words_across_chunks_of_large_batch(spark):
    repeats = BATCH_BYTES // 5
    texts = [
        (1, "One two " * repeats),
        (2, None),
        (3, "two 3 " * repeats),
        (4, "one ?"),
    ]
    keyed_df = with_row_key(documents(spark, texts, partitions=1))
    counts = count_words(keyed_df.filter("doc_id < 4"))
    assert dict(counts.collect()) == {
        b"one": repeats,
        b"two": 2 * repeats,
        b"3": repeats,
        b"": 3,
    }
    scores = compute_unigram_scores(keyed_df, counts).select(
        "sort_id", "n_tokens", "n_known"
    )
    num_tokens = 2 * repeats + 1
    assert sorted_rows(scores) == [
        (1, num_tokens, num_tokens),
        (2, 1, 1),
        (3, num_tokens, num_tokens),
        (4, 3, 2),
    ]


def test_scores_all_tokens_of_every_edge_case_row(odd_docs, subwords, plain_ids):
    keyed_df = with_row_key(odd_docs)
    tokenized = scoring.tokenize(keyed_df, subwords, trains=F.col("doc_id") < 25)
    scores = (
        scoring.score(tokenized, scoring.train(tokenized, subwords))
        .join(keyed_df, ROW_KEY)
        .collect()
    )
    expected = sorted_rows(
        (doc_id, len(plain_ids(text)) + 1) for doc_id, text, *_ in edge_case_rows()
    )
    assert sorted_rows((row.doc_id, row.n_subwords) for row in scores) == expected
    assert all(-np.inf < row.score < 0 for row in scores)
