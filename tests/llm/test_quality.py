import re
from itertools import pairwise, product

import numpy as np
import pytest

from rollcall.llm.crf import ChainCrf
from rollcall.llm.quality import (
    PRIOR_CRF,
    fit_line_labeller,
    evaluate_quality,
    judge_text,
    filter_by_quality,
)
from tests.llm.support import documents, edge_case_rows, sorted_rows, prose

SENTENCE = "The river rose overnight and by morning had covered most of the lower meadow number {}."


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngram_starts = {}
    for start in range(len(words) - 7):
        ngram_starts.setdefault(" ".join(words[start : start + 8]), []).append(start)
    repeated = {
        start + i
        for starts in ngram_starts.values()
        if len(starts) > 1
        for start in starts
        for i in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def score_all_label_sequences(crf, features):
    emission_scores = features @ crf.weights
    for labels in product([0, 1], repeat=len(features)):
        yield emission_scores @ labels + sum(
            crf.transitions[transition] for transition in pairwise(labels)
        ), labels


@pytest.mark.parametrize("length", [1, 2, 7])
def test_viterbi_and_forward_backward_match_brute_force(length):
    rng = np.random.default_rng(length)
    for _ in range(20):
        crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(length, 3))
        scores, sequences = zip(*score_all_label_sequences(crf, features))
        assert crf.decode(features) == list(sequences[np.argmax(scores)])
        probs = np.exp(scores) / np.exp(scores).sum()
        marginals, transition_counts = crf.expectations(features[:, None])
        assert marginals[:, 0] == pytest.approx(probs @ np.array(sequences))
        assert transition_counts[0, 1] == pytest.approx(
            probs @ [list(pairwise(labels)).count((0, 1)) for labels in sequences]
        )


def test_ambiguous_line_takes_label_of_adjacent_lines():
    prose_context = "\n".join([SENTENCE.format(1), "and so on", SENTENCE.format(2)])
    menu_context = "\n".join(["Home | News | Shop", "", "and so on", "Log in | Help"])
    assert judge_text(PRIOR_CRF, prose_context.encode())["boilerplate_lines"] == []
    assert judge_text(PRIOR_CRF, menu_context.encode())["boilerplate_lines"] == [
        0,
        2,
        3,
    ]


def test_base_metrics_match_brute_force_on_edge_cases(odd_docs):
    quality_df = evaluate_quality(odd_docs)
    metrics_df = quality_df.drop("content_share", "boilerplate_lines", "kept")
    assert sorted_rows(metrics_df) == sorted_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text, *_ in edge_case_rows()
    )
    filtered_df = filter_by_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert sorted_rows(filtered_df.select("doc_id")) == sorted_rows(
        quality_df.filter("NOT base_failed").select("doc_id")
    )


def test_quality_thresholds_at_boundary_values(spark):
    def make_words(start, count):
        return " ".join(
            f"w{chr(97 + i // 26)}{chr(97 + i % 26)}"
            for i in range(start, start + count)
        )

    def make_menu(count):
        return " | ".join(make_words(200, count).split()) + " |"

    texts = {
        (make_words(0, 19) + ".", False),
        (make_words(0, 20) + ".", True),
        (f"{make_words(0, 9)} {make_words(0, 9)} {make_words(9, 42)}.", True),
        (f"{make_words(0, 9)} {make_words(0, 9)} {make_words(9, 41)}.", False),
        (f"{make_words(0, 30)}.\n{make_menu(15)}", True),
        (f"{make_words(0, 29)}.\n{make_menu(15)}", False),
    }
    texts, expected = zip(*texts)
    results = (
        evaluate_quality(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert tuple(row.kept for row in results) == expected


def test_trained_labeller_rejects_lines_accepted_by_prior(spark):
    def make_text(doc_id):
        lines = [prose(doc_id * 10 + i, 40).replace("\n", " ") for i in range(6)]
        return "\n".join(lines if doc_id % 2 else [line.rstrip(".") for line in lines])

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(120)])
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(80)] + [
        (None, 1),
        (81, None),
        (0, 1),
        (999, 0),
    ]
    labeller = fit_line_labeller(
        docs, spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    )
    held_out_df = docs.filter("doc_id >= 80")
    assert all(row.kept for row in evaluate_quality(held_out_df).collect())
    assert all(
        row.kept == row.doc_id % 2
        for row in evaluate_quality(held_out_df, labeller).collect()
    )


def test_training_without_labels_returns_prior(spark, odd_docs):
    labeller = fit_line_labeller(
        odd_docs, spark.createDataFrame([], "doc_id bigint, quality int")
    )
    assert (labeller.weights == PRIOR_CRF.weights).all() and (
        labeller.transitions == PRIOR_CRF.transitions
    ).all()
