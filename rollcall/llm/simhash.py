"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rollcall.llm.hamming import find_hamming_components
from rollcall.llm.pigeonhole import BITS, to_bit_matrix
from rollcall.llm.rows import ROW_KEY, with_row_key
from rollcall.llm.tasks import apply_batched_text_udf
from rollcall.operators.bloom import split_by_bloom_filter
from rollcall.operators.joins import null_safe_join
from rollcall.sources.scratch import materialize

SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle is counted. Text with
    fewer than ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += to_bit_matrix(hashes[offset : offset + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest id in its group.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``. Texts with no words and
    rows with a null ``doc_id`` are linked like any others; ``component_id`` is null if every id in the group is null.
    Null text is treated as empty, long text uses all its shingles, and tied bits resolve to 0. Duplicate rows are each
    reported, other columns are ignored, and empty input returns no rows.
    """
    members = _with_component_roots(docs, ["doc_id"], shingle_words, max_distance)
    groups = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return null_safe_join(members, groups, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` (nulls last) in each group from ``find_near_duplicate_groups``.

    If several rows in a group share that id, the first one read is kept.
    """
    rows = with_row_key(docs)
    members = _with_component_roots(rows, ROW_KEY, shingle_words, max_distance)
    canonical_keys = members.groupBy("root").agg(
        F.min(F.struct(*ROW_KEY)).alias("keeper")
    )
    duplicates = null_safe_join(members, canonical_keys, ["root"]).filter(
        F.struct(*ROW_KEY) != F.col("keeper")
    )
    duplicates = materialize(duplicates.select(*ROW_KEY))
    candidate_rows, unmatched_rows = split_by_bloom_filter(
        rows, F.col("sort_id"), duplicates.select("sort_id")
    )
    return unmatched_rows.unionByName(
        candidate_rows.join(duplicates, ROW_KEY, "left_anti")
    ).select("row.*")


def _with_component_roots(
    docs: DataFrame, key_cols: list[str], shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key_cols``, ``fingerprint`` and ``root``, the smallest fingerprint in its component.

    Fingerprints are deduplicated first, so a group of exact duplicates costs no more to search than one document.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"A shingle needs a word, and the distance must be from 0 to {BITS - 1}."
        )
    fingerprints = apply_batched_text_udf(
        docs.sparkSession,
        lambda texts: pa.array([fingerprint(text, shingle_words) for text in texts]),
        "bigint",
    )
    members = materialize(docs.select(*key_cols, fingerprints.alias("fingerprint")))
    roots = find_hamming_components(
        materialize(members.select("fingerprint").distinct()), max_distance
    )
    members_with_roots = members.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return members_with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
