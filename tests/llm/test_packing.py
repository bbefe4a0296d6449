from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.llm.packing import (
    SplitPenalties,
    assemble_sequences,
    find_optimal_splits,
    pack,
    find_candidate_splits,
)
from rollcall.llm.subwords import SubwordTokenizer
from rollcall.llm.tasks import BATCH_BYTES
from tests.llm.support import documents, edge_case_rows, sorted_rows, plan_of, prose

EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\u0085",
    " ",
    "\x1c",
    "'s",
    "'",
    "é",
    "a",
    "7",
    ".",
    "<|endoftext|>",
]


class SizeLimitedTokenizer(SubwordTokenizer):
    """Tokenizer that asserts each batch, excluding its last text, fits within BATCH_BYTES."""

    def encode(self, texts, end_id):
        assert sum(map(len, texts[:-1])) <= BATCH_BYTES
        return super().encode(texts, end_id)


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_tokenizers_library(subwords, plain_ids, texts):
    ids, sizes = subwords.encode([text.encode() for text in texts], end_id=0)
    assert [chunk.tolist() for chunk in np.split(ids, np.cumsum(sizes[:-1]))] == [
        [*plain_ids(text), 0] for text in texts
    ]


@pytest.mark.parametrize("part_bytes", [1, 40, 1_000])
def test_token_ids_are_independent_of_chunk_size(
    subwords, plain_ids, monkeypatch, part_bytes
):
    monkeypatch.setattr("rollcall.llm.subwords.TOKENIZED_BYTES", part_bytes)
    monkeypatch.setattr("rollcall.llm.subwords._WORDS_AT_ONCE", 7)
    texts = [
        prose(1, lang="de"),
        "",
        " ".join(EDGE_CASE_STRINGS * 2),
        "x" * 300,
        prose(2, lang="fr"),
    ]
    ids, _ = subwords.encode([text.encode() for text in texts], end_id=0)
    assert ids.tolist() == [
        token_id for text in texts for token_id in [*plain_ids(text), 0]
    ]


@pytest.mark.parametrize("length", [99_000, 1_200_000])
def test_long_character_runs_match_reference_tokenization(subwords, plain_ids, length):
    text = f"a{' ' * length}b {'c' * length} d"
    assert subwords.encode([text.encode()], end_id=0)[0].tolist() == [
        *plain_ids(text),
        0,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=40)
)
def test_optimal_split_cost_matches_quadratic_dynamic_programming(steps):
    offsets = np.cumsum([0, *(gap for gap, _ in steps)])
    penalties = np.array([0, *(cost for _, cost in steps)])
    min_costs = [0]
    for end, penalty in zip(offsets[1:], penalties[1:]):
        min_costs.append(
            penalty
            + min(
                cost + 10 - (end - start)
                for start, cost in zip(offsets, min_costs)
                if end - start <= 10
            )
        )
    splits = find_optimal_splits(offsets, penalties, 10)
    assert splits[0] == 0 and splits[-1] == offsets[-1] and np.diff(splits).max() <= 10
    assert (10 - np.diff(splits)).sum() + penalties[
        offsets.searchsorted(splits)
    ].sum() == min_costs[-1]


def test_prefers_small_padding_over_splitting_document():
    def compute_splits(document_ends, sentence_ends):
        return find_optimal_splits(
            *find_candidate_splits(
                np.array(document_ends), sentence_ends, 100, SplitPenalties()
            ),
            100,
        ).tolist()

    assert compute_splits([95, 190], [40, 100, 150]) == [0, 95, 190]
    assert compute_splits([60, 130, 200], [100]) == [0, 100, 200]
    assert compute_splits([250], []) == [0, 96, 192, 250]


@pytest.mark.parametrize("window", [7, 1024])
def test_packed_pieces_reconstruct_edge_case_documents_in_order(
    odd_docs, subwords, plain_ids, window
):
    packed_df = pack(odd_docs, subwords, window)
    assert "Exchange" not in plan_of(packed_df)
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    reconstructed = []
    for _, group in groupby(pieces, lambda piece: piece.position):
        ids = []
        for piece in group:
            assert (piece.start, piece.length) == (
                len(ids),
                len(unpack_token_ids(piece)),
            )
            ids += unpack_token_ids(piece)
        reconstructed.append((piece.doc_id, piece.doc_tokens, ids))
    expected = [
        (doc_id, len(ids := [*plain_ids(text), 0]), ids)
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert sorted_rows(reconstructed) == sorted_rows(expected)
    assert [doc_id for doc_id, *_ in reconstructed] == [
        row.doc_id for row in odd_docs.collect()
    ]
    for _, group in groupby(pieces, lambda piece: piece.sequence_id):
        spans = [
            (0, 0),
            *((piece.offset, piece.offset + piece.length) for piece in group),
        ]
        assert (
            all(previous[1] == current[0] for previous, current in pairwise(spans))
            and spans[-1][1] <= window
        )


def test_large_batch_is_tokenized_in_chunks_but_packed_together(spark, plain_ids):
    text, num_docs = prose(0, 2_000), 400
    assert len(text) * num_docs > 2 * BATCH_BYTES
    docs = spark.range(num_docs, numPartitions=1).select(
        F.col("id").alias("doc_id"), F.lit(text).alias("text")
    )
    ids = [*plain_ids(text), 0]
    pieces = pack(docs, SizeLimitedTokenizer(), window=num_docs * len(ids)).collect()
    assert [(piece.sequence_id, piece.offset) for piece in pieces] == [
        (0, i * len(ids)) for i in range(num_docs)
    ]
    assert all(unpack_token_ids(piece) == ids for piece in pieces)


def test_splits_prose_at_sentence_boundaries_with_little_padding(spark, subwords):
    docs = documents(
        spark,
        [(doc_id, prose(doc_id, 50 + 7 * doc_id)) for doc_id in range(150)],
        partitions=1,
    )
    pieces = pack(docs, subwords).collect()
    boundary_tokens = [
        subwords.pieces[unpack_token_ids(piece)[-1]]
        for piece in pieces
        if piece.start + piece.length < piece.doc_tokens
    ]
    assert np.mean([token in (b".", b"\n") for token in boundary_tokens]) > 0.97
    assert sum(piece.length for piece in pieces) > 0.96 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, subwords, plain_ids
):
    texts = ["a b c d e", "f g h", "i j k l m", "n"]
    packed_df = pack(
        documents(spark, enumerate(texts), partitions=1), subwords, window=9
    )
    sequences = (
        assemble_sequences(packed_df, window=9, pad_id=70_000)
        .orderBy("sequence_id")
        .collect()
    )
    first, second, third, fourth = ([*plain_ids(text), 0] for text in texts)
    assert [
        (row.n_tokens, row.piece_offsets, unpack_token_ids(row)) for row in sequences
    ] == [
        (6, [0], first + [70_000] * 3),
        (4, [0], second),
        (8, [0, 6], third + fourth),
    ]
