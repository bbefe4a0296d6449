import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.llm import golomb
from rollcall.llm.exact import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    split_duplicate_candidates,
)
from rollcall.llm.rows import ROW_KEY, with_row_key, split_by_bloom_filter
from rollcall.sources.scratch import materialize
from tests.llm.support import documents, edge_case_rows, sorted_rows, plan_of


def ids_by_text(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    return groups


def max_id(ids):
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 2**62), min_size=1))
def test_golomb_encoding_round_trips(values):
    assert golomb.decode(golomb.encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_fingerprints_with_ten_spare_bits_encode_in_under_twelve_bits_each():
    values = np.unique(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb.encode(values)) < 12 * len(values)


@pytest.mark.parametrize("spare_bits", [0, 10])
def test_groups_by_exact_text_despite_fingerprint_collisions(odd_docs, spare_bits):
    expected = [
        (
            doc_id,
            max_id(ids),
            len(ids),
            doc_id == max_id(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text(edge_case_rows()).items()
        for doc_id in ids
    ]
    assert sorted_rows(
        find_exact_duplicate_groups(odd_docs, spare_bits)
    ) == sorted_rows(expected)


def test_deduplication_keeps_one_complete_row_per_text(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns and set(
        deduplicated_df.collect()
    ) <= set(odd_docs.collect())
    expected = [
        (max_id(ids), text) for text, ids in ids_by_text(edge_case_rows()).items()
    ]
    assert sorted_rows(
        (row.doc_id, row.text or "") for row in deduplicated_df.collect()
    ) == sorted_rows(expected)


def test_visually_similar_texts_are_not_duplicates(spark):
    texts = ["café", "café", "Café", "café ", "café\0"]
    assert drop_exact_duplicates(
        documents(spark, enumerate(texts)), spare_bits=0
    ).count() == len(texts)


def test_candidate_split_has_few_false_positives_and_does_not_shuffle_unique_rows(
    spark,
):
    docs = spark.range(30_000, numPartitions=6).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    candidates_df, unique_df = split_duplicate_candidates(docs)
    assert (
        candidates_df.filter("text = '0'").count() == 10_000
        and candidates_df.count() < 10_060
    )
    assert "hashpartitioning" not in plan_of(unique_df)


def test_each_task_uses_at_most_one_python_worker(odd_docs, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(plan_of(df))
        return materialize(df)

    for module in ("llm.exact", "operators.bloom"):
        monkeypatch.setattr(
            f"rollcall.{module}.materialize", record_plan_and_materialize
        )
    plans += map(plan_of, split_duplicate_candidates(odd_docs))
    assert max(plan.count("InArrow") for plan in plans) == 1


def test_undersized_bloom_filter_splits_rows_without_false_negatives(spark):
    candidates, unmatched = split_by_bloom_filter(
        spark.range(1_000), F.col("id"), spark.range(0, 1_000, 20), words=2
    )
    candidates, unmatched = (
        {row.id for row in df.collect()} for df in (candidates, unmatched)
    )
    assert (
        candidates > set(range(0, 1_000, 20))
        and unmatched
        and sorted([*candidates, *unmatched]) == list(range(1_000))
    )


def test_row_keys_are_unique_and_stable_across_reads(odd_docs):
    keyed_df = with_row_key(odd_docs.repartition(4)).select(*ROW_KEY, "text")
    assert keyed_df.select(*ROW_KEY).distinct().count() == len(edge_case_rows())
    assert sorted_rows(keyed_df) == sorted_rows(keyed_df.coalesce(1))
