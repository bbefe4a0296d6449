import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rollcall.llm.hamming import find_hamming_components, plan_probes
from rollcall.llm.pigeonhole import (
    to_bit_matrix,
    find_optimal_thresholds,
    group_correlated_bits,
)
from rollcall.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    edge_case_rows,
    sorted_rows,
    prose,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(codes, distance):
    """Label each code with the lowest index in its connected component."""
    codes = np.array(codes, np.uint64)
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= distance
    labels = np.arange(len(codes))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(codes)).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def skewed_codes(count, distance):
    """Generate random codes, a dense cluster varying in only 20 bits, and chains with 1 to ``distance + 1`` bit flips per step."""
    rng = np.random.default_rng(distance)
    codes = rng.integers(0, 2**64, count, np.uint64).tolist()
    codes += [codes[0] ^ int(low_bits) for low_bits in rng.integers(0, 2**20, count)]
    for _ in range(count):
        flipped_bits = rng.choice(
            64, rng.integers(1, distance + 2), replace=False
        ).tolist()
        codes.append(
            codes[rng.choice([-1, rng.integers(len(codes))])]
            ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(codes, np.uint64).view(np.int64))


def rows_with_near_copies():
    text = prose(99, 2_000)
    edited_rows = [
        (50 + i, f"{text[: 900 * i]} edit {text[900 * i :]}") for i in range(8)
    ]
    return (
        [row[:2] for row in edge_case_rows()]
        + edited_rows
        + [(60, text.upper().replace(" ", "\t "))]
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        fingerprint("Ab  Ç\nd".encode())
        == spark.sql("SELECT xxhash64('ab Ç d')").first()[0]
    )


@pytest.mark.parametrize(
    ("distance", "tile_codes"), [(0, 4_096), (2, 4_096), (2, 8), (5, 64)]
)
def test_hamming_components_match_brute_force(spark, distance, tile_codes):
    codes = skewed_codes(700, distance)
    roots_df = find_hamming_components(
        spark.createDataFrame(pa.table({"code": codes})), distance, tile_codes
    )
    expected = zip(
        codes.tolist(),
        codes[brute_force_groups(codes.view(np.uint64), distance)].tolist(),
    )
    assert dict(roots_df.collect()) == {
        code: root for code, root in expected if code != root
    }


def test_optimal_thresholds_are_valid_and_minimize_cost():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    valid_thresholds = [
        candidate
        for candidate in product(range(-1, 4), repeat=3)
        if sum(candidate) == 3 - 3 + 1
    ]
    for code_index, thresholds in enumerate(find_optimal_thresholds(costs).T):
        assert tuple(thresholds) == min(
            valid_thresholds,
            key=lambda candidate: costs[
                range(3), np.add(candidate, 1), code_index
            ].sum(),
        )


def test_correlated_bits_are_grouped_into_one_partition():
    bits = to_bit_matrix(
        np.random.default_rng(0).integers(0, 2**64, 5_000, np.uint64)
    ).astype(float)
    bits[:, 3::4] = bits[:, [3]]
    partitions = group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(partitions[0]) == list(range(3, 64, 4)) and sorted(
        sum(partitions, [])
    ) == list(range(64))


def test_clustered_and_isolated_codes_get_different_thresholds(spark):
    rng = np.random.default_rng(0)
    clustered_codes = np.unique(rng.integers(0, 2**42, 20_000))
    isolated_codes = rng.integers(-(2**63), 2**63, 2_000)
    plan = plan_probes(
        spark.createDataFrame(
            pa.table({"code": np.append(clustered_codes, isolated_codes)})
        ),
        2,
    )
    assert (find_optimal_thresholds(plan.costs(clustered_codes))[0] == -1).all()
    assert (find_optimal_thresholds(plan.costs(isolated_codes)) == 0).mean() > 0.99


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    rows = rows_with_near_copies()
    docs_df = with_conflicting_columns(documents(spark, rows))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = brute_force_groups(fingerprints, 2)
    members = [
        (doc_id, group)
        for (doc_id, _), group in zip(rows, groups)
        if doc_id is not None
    ]
    min_id_by_group = {
        group: min(
            (doc_id for doc_id, doc_group in members if doc_group == group),
            default=None,
        )
        for group in groups
    }
    assert len(min_id_by_group) < len(set(fingerprints))

    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicate_groups(docs_df).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        zip(
            [doc_id for doc_id, _ in rows],
            fingerprints,
            map(min_id_by_group.get, groups),
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id")) == sorted_rows(
        [doc_id] for doc_id in min_id_by_group.values()
    )
