"""Exact deduplication using a distributed exchange of Golomb-coded fingerprints.

Based on Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data Problems" (2013):

1. Each partition sorts its short text fingerprints and sends each range, Golomb-coded, to the task that owns it.
2. The owner replies to each message with a bitmap of the fingerprints it also received from another sender.
3. Only texts with a repeated fingerprint (duplicate candidates) are shuffled and compared byte for byte.

A partition sends each distinct fingerprint only once, so large duplicate groups do not skew the owner tasks.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm import golomb
from rollcall.llm.tasks import (
    Batches,
    compute_group_count,
    select_ids_and_texts,
    map_batches,
    map_groups_round_robin,
    text_bytes,
)
from rollcall.operators.bloom import split_by_bloom_filter
from rollcall.operators.joins import null_safe_join
from rollcall.operators.latest import top_n_per_key
from rollcall.sources.scratch import materialize

# Approximate number of fingerprints sorted by each sender and compared by each owner.
FINGERPRINTS_PER_TASK = 4_000_000


def find_exact_duplicate_groups(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are grouped by byte equality, with null treated as empty. ``keep_id`` is the largest ``doc_id`` in the group,
    and is null only if all ids are. ``kept`` is true for every row whose ``doc_id`` matches it, even duplicate rows.
    Texts are compared in full regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    candidates, unique = split_duplicate_candidates(
        select_ids_and_texts(docs), spare_bits
    )
    candidates = materialize(candidates)
    groups = candidates.groupBy("text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    return singletons.unionByName(null_safe_join(candidates, groups, ["text"])).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` (nulls last) and only one row on ties."""
    candidates, unique = split_duplicate_candidates(docs, spare_bits)
    rows = candidates.select(F.struct("*").alias("row"), "doc_id", text_bytes())
    order_by = [F.desc_nulls_last("doc_id"), F.xxhash64(F.col("row").cast("string"))]
    return unique.union(
        top_n_per_key(rows, ["text"], order_by, 1, "rank").select("row.*")
    )


def split_duplicate_candidates(
    docs: DataFrame, spare_bits: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Split the input into duplicate candidates and rows whose text is guaranteed to be unique.

    The fingerprint space has ``2 ** spare_bits`` values per row, for a false positive rate of about one in that many.
    """
    num_docs = docs.count()
    num_owners = compute_group_count(docs.sparkSession, num_docs, FINGERPRINTS_PER_TASK)
    span = (num_docs << spare_bits) // num_owners + 1
    fingerprint = F.pmod(F.xxhash64(text_bytes()), F.lit(span * num_owners))
    messages = materialize(
        map_batches(
            docs.select(fingerprint.alias("fingerprint")).coalesce(num_owners),
            partial(_build_fingerprint_messages, span),
            "sender bigint, owner bigint, code binary, repeated_here binary",
        )
    )
    replies = map_groups_round_robin(
        messages.drop("repeated_here"),
        "owner",
        _build_duplicate_replies,
        "sender bigint, owner bigint, bitmap binary",
    )
    # Materialize, or a broadcast join would build and decode replies in one task, with a Python process per step.
    joined = messages.join(materialize(replies), ["sender", "owner"])
    return split_by_bloom_filter(
        docs,
        fingerprint,
        map_batches(
            joined, partial(_decode_duplicate_replies, span), "fingerprint bigint"
        ),
    )


def _build_fingerprint_messages(span: int, batches: Batches) -> Batches:
    """Build one message per owner, plus a bitmap of within-partition duplicates that is not sent to the owner."""
    fingerprints = pa.chunked_array(
        (batch[0] for batch in batches), pa.int64()
    ).to_numpy()
    values, counts = np.unique(fingerprints, return_counts=True)
    owners, starts = np.unique(values // span, return_index=True)
    owner_slices = [slice(*bounds) for bounds in pairwise([*starts, len(values)])]
    if owner_slices:
        yield pa.record_batch(
            {
                "sender": np.full(len(owners), TaskContext.get().partitionId()),
                "owner": owners,
                "code": [golomb.encode(values[part] % span) for part in owner_slices],
                "repeated_here": [
                    np.packbits(counts[part] > 1).tobytes() for part in owner_slices
                ],
            }
        )


def _build_duplicate_replies(messages: pa.Table) -> pa.Table:
    """For each of an owner's messages, build a bitmap of the fingerprints that also appear in another message."""
    decoded = [golomb.decode(code) for code in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1,
        np.cumsum([len(values) for values in decoded[:-1]], dtype=np.int64),
    )
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in duplicate_masks])
    return messages.select(["sender", "owner"]).append_column("bitmap", bitmaps)


def _decode_duplicate_replies(span: int, batches: Batches) -> Batches:
    """Yield the fingerprints flagged as duplicates by either the sender or the owner."""
    for batch in batches:
        candidates = []
        for message in batch.to_pylist():
            fingerprints = golomb.decode(message["code"]) + message["owner"] * span
            bitmap = np.frombuffer(message["bitmap"], np.uint8) | np.frombuffer(
                message["repeated_here"], np.uint8
            )
            candidates.append(
                fingerprints[np.unpackbits(bitmap, count=len(fingerprints)).view(bool)]
            )
        yield pa.record_batch({"fingerprint": np.concatenate(candidates)})
