"""Cluster 64-bit codes into connected components by Hamming distance, without an all-pairs comparison."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.pigeonhole import (
    BITS,
    HISTOGRAM_BITS,
    ProbePlan,
    to_bit_matrix,
    extract_field_values,
    group_correlated_bits,
    histogram_fields,
)
from rollcall.llm.tasks import (
    Batches,
    expand_ranges,
    compute_group_count,
    map_batches,
    map_groups_round_robin,
    slice_by_size,
    sum_arrays,
)
from rollcall.operators.components import find_connected_components
from rollcall.sources.scratch import materialize

# Buckets with more entries than this are split into tiles, each with about this many indexed codes and as many probes.
TILE_CODES = 4_096
VISITS_PER_TASK = 1_000_000
_CANDIDATES_PER_BATCH = 1 << 20


def find_hamming_components(
    codes: DataFrame, distance: int, tile_size: int = TILE_CODES
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest code in its connected component.

    ``codes`` must be a materialized column of distinct codes. Two codes share an edge if they differ in at most
    ``distance`` bits. All edges are found, but each task emits only a spanning forest of its matches.
    """
    spark = codes.sparkSession
    plan = spark.sparkContext.broadcast(plan_probes(codes, distance))

    def assign_buckets(batches: Batches) -> Batches:
        for batch in batches:
            yield from map(pa.record_batch, plan.value.visits(batch[0].to_numpy()))

    visits = materialize(
        map_batches(
            codes,
            assign_buckets,
            "bucket bigint, code bigint, listed boolean, probing boolean",
        )
    )
    num_tasks = compute_group_count(spark, visits.count(), VISITS_PER_TASK)
    assigned = _tile_skewed_buckets(visits, tile_size).withColumn(
        "task", F.pmod(F.xxhash64("bucket"), F.lit(num_tasks))
    )
    return find_connected_components(
        map_groups_round_robin(
            assigned, "task", partial(_verify, distance), "code bigint, linked bigint"
        )
    )


def plan_probes(codes: DataFrame, distance: int) -> ProbePlan:
    """Build a probe plan from bit partitions and their histograms, both computed over all codes.

    A partition should have about as many values as there are codes, so larger corpora get fewer, wider partitions.
    """
    num_codes = codes.count()
    num_partitions = min(
        distance + 1, math.ceil(BITS / math.log2(num_codes + 2) - 0.25)
    )
    partitions = group_correlated_bits(
        sum_arrays(codes, _count_bit_pairs, (BITS, BITS)), num_codes, num_partitions
    )
    fields = [bits for _, bits in histogram_fields(partitions)]
    histograms = sum_arrays(
        codes, partial(_count_values, fields), (len(fields), 1 << HISTOGRAM_BITS)
    )
    return ProbePlan.of(distance, partitions, num_codes, histograms)


def _count_bit_pairs(batches: Batches) -> np.ndarray:
    matrices = (
        to_bit_matrix(batch[0].to_numpy()).astype(np.float64) for batch in batches
    )
    return sum((bits.T @ bits for bits in matrices), np.zeros((BITS, BITS)))


def _count_values(fields: list[list[int]], batches: Batches) -> np.ndarray:
    counts = np.zeros((len(fields), 1 << HISTOGRAM_BITS), np.int64)
    for batch in batches:
        for histogram, bits in zip(counts, fields):
            histogram += np.bincount(
                extract_field_values(batch[0].to_numpy(), bits),
                minlength=len(histogram),
            )
    return counts


def _tile_skewed_buckets(visits: DataFrame, tile_size: int) -> DataFrame:
    """Salt skewed buckets into a grid of tiles, replicating indexed codes along a row and probes along a column."""
    grid_sizes = (
        visits.groupBy("bucket")
        .agg(F.ceil(F.count("*") / tile_size).alias("side"))
        .filter("side > 1")
    )
    salt = F.pmod(F.xxhash64("code"), F.col("side"))
    replica = F.col("other")

    def build_tile(
        row: Column, column: Column, is_indexed: Column, is_probe: Column
    ) -> Column:
        bucket = F.xxhash64("bucket", row, column)
        return F.struct(
            bucket.alias("bucket"),
            is_indexed.alias("listed"),
            is_probe.alias("probing"),
        )

    is_indexed = F.col("listed")
    is_probe = F.col("probing")
    false_lit = F.lit(False)
    tiles = F.when(
        salt == replica, F.array(build_tile(salt, salt, is_indexed, is_probe))
    ).otherwise(
        F.array(
            build_tile(salt, replica, is_indexed, false_lit),
            build_tile(replica, salt, false_lit, is_probe),
        )
    )
    return (
        visits.join(materialize(grid_sizes), "bucket", "left")
        .fillna({"side": 1})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("side") - 1)))
        .select("code", F.inline(tiles))
        .filter("listed OR probing")
    )


def _verify(distance: int, visits: pa.Table) -> pa.Table:
    """Compare each probe with its bucket's indexed codes and link matches to the smallest code in their component."""
    visits = visits.sort_by("bucket")
    buckets, is_indexed, is_probe = (
        visits[name].to_numpy() for name in ("bucket", "listed", "probing")
    )
    codes, nodes = np.unique(visits["code"].to_numpy(), return_inverse=True)
    entries = nodes[is_indexed]
    probes = nodes[is_probe]
    starts = buckets[is_indexed].searchsorted(buckets[is_probe])
    counts = buckets[is_indexed].searchsorted(buckets[is_probe], "right") - starts
    roots = np.arange(len(codes))
    for part in slice_by_size(counts, _CANDIDATES_PER_BATCH):
        probe_idx, entry_idx = expand_ranges(starts[part], counts[part])
        left = probes[part][probe_idx]
        right = entries[entry_idx]
        is_match = (
            np.bitwise_count((codes[left] ^ codes[right]).view(np.uint64)) <= distance
        )
        _union_sets(roots, left[is_match], right[is_match])
    root_codes = codes[roots]
    return pa.table({"code": codes, "linked": root_codes}).filter(codes != root_codes)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every node points to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
