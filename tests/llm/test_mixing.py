import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollcall.llm import mixing
from rollcall.llm.mixing import mix_sources, replicate, compute_sampling_rates
from tests.llm.support import documents, sorted_rows, plan_of


@pytest.fixture(scope="module")
def docs(spark):
    """Equal-length documents with skewed sources: 18,000 from 'hot', 1,999 with a null source and one from 'tiny'."""
    source_expr = (
        "CASE WHEN id = 0 THEN 'tiny' WHEN id % 10 != 0 THEN 'hot' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "lpad(string(id), 10, 'x') AS text", source_expr
    )


def test_sampling_rates_match_manual_calculation(spark):
    docs = documents(
        spark, [(1, "x" * 15, None, "a"), (2, None, None, "a"), (3, "äöüß", None, None)]
    )
    assert sorted_rows(compute_sampling_rates(docs)) == [
        ("a", 16, pytest.approx(2 / 3), pytest.approx(20 * 2 / 3 / 16)),
        (None, 4, pytest.approx(1 / 3), pytest.approx(20 / 3 / 4)),
    ]
    assert sorted_rows(
        compute_sampling_rates(docs, {None: 5, "absent": 5}, epochs=2)
    ) == [("a", 16, 0, 0), (None, 4, 1, 10)]
    assert mix_sources(docs, compute_sampling_rates(docs, {})).isEmpty()


def test_mix_matches_source_weights_and_copy_counts_follow_poisson(docs):
    sampled_rows = mix_sources(
        docs, compute_sampling_rates(docs, {"hot": 45, None: 30, "tiny": 25})
    ).collect()
    source_counts = Counter(row.source for row in sampled_rows)
    for source, expected in {"hot": 9_000, None: 6_000, "tiny": 5_000}.items():
        assert abs(source_counts[source] - expected) < 4 * math.sqrt(expected)
    for source, num_docs, rate in (("hot", 18_000, 0.5), (None, 1_999, 6_000 / 1_999)):
        histogram = Counter(
            Counter(row.doc_id for row in sampled_rows if row.source == source).values()
        )
        for count in range(1, 7):
            expected = num_docs * math.exp(-rate) * rate**count / math.factorial(count)
            assert abs(histogram[count] - expected) < 4 * math.sqrt(expected) + 1


def test_global_order_depends_on_seed_but_not_partitioning(docs):
    rates = compute_sampling_rates(docs)
    sampled_rows = replicate(docs, rates).collect()
    assert [row.shuffle_key for row in sampled_rows] == sorted(
        row.shuffle_key for row in sampled_rows
    )
    assert (
        replicate(docs.repartition(3), rates).collect()
        == sampled_rows
        != replicate(docs, rates, seed=1).collect()
    )
    assert not re.search("Python|Pandas|Arrow", plan_of(replicate(docs, rates)))


def test_repartitioning_heavily_upsampled_source_changes_plan_but_not_output(
    docs, monkeypatch
):
    rates = compute_sampling_rates(docs, {"hot": 1, None: 1, "tiny": 1})
    rebalanced_df = replicate(docs, rates)
    monkeypatch.setattr(mixing, "SPREAD_RATE", math.inf)
    baseline_df = replicate(docs, rates)
    assert "hashpartitioning(draw" in plan_of(
        rebalanced_df
    ) and "hashpartitioning(draw" not in plan_of(baseline_df)
    assert (
        rebalanced_df.schema.simpleString() == baseline_df.schema.simpleString()
        and rebalanced_df.collect() == baseline_df.collect()
    )


def test_large_mix_is_sorted_into_balanced_range_partitions(docs, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_CHARACTERS", 21_000)
    rows = (
        replicate(docs, compute_sampling_rates(docs, epochs=2))
        .select("shuffle_key", F.spark_partition_id())
        .collect()
    )
    partition_sizes = Counter(partition for _, partition in rows)
    assert len(partition_sizes) == 20 and max(partition_sizes.values()) < 2_200
    assert rows == sorted(rows)


def test_mixing_preserves_edge_case_rows(odd_docs):
    mixed_df = mix_sources(
        odd_docs, compute_sampling_rates(odd_docs, exponent=1, epochs=25)
    )
    assert mixed_df.columns == odd_docs.columns and sorted_rows(
        mixed_df.distinct()
    ) == sorted_rows(odd_docs.distinct())
