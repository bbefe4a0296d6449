"""Exact substring deduplication against earlier documents, using suffix arrays (Lee et al., 2022).

Texts are split into fragments and shuffled so that all fragments that could share a window land on the same shard. Each
shard indexes them in batches into log-structured suffix arrays. Matched byte ranges are joined back to their documents.
"""

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.fragments import ANCHOR_BYTES, Fragments, generate_fragments
from rollcall.llm.rows import ROW_KEY, with_row_key
from rollcall.llm.suffix_levels import Level, add_batch, extend_matches
from rollcall.llm.tasks import (
    Batches,
    ddl_to_arrow_schema,
    compute_group_count,
    map_batches,
    map_groups_round_robin,
    rebatch_by_bytes,
    text_bytes,
)
from rollcall.sources.files import HadoopPath
from rollcall.sources.scratch import get_checkpoint_dir

# Target bytes of input text per shard. A task needs about 30 times this much memory.
SHARD_BYTES = 4 << 20
SUFFIXES_PER_BATCH = 1 << 14
# Maximum number of blocks a task emits at a time. Higher shard counts use a multi-stage shuffle to keep blocks large.
FAN_OUT = 1 << 14
# Maximum number of hot keys to broadcast, and the document sampling rate (1 in N) used to detect them.
MAX_HOT_KEYS = 1 << 22
_SCOUTED_ONE_IN = 64

# A message is a block of new fragments, a level (a block with its suffix array), or a span to remove.
_LEVEL_SCHEMA = "shard bigint, contents binary, places binary, first_batch bigint, batches bigint, suffixes binary"
_MESSAGE_SCHEMA = f"{_LEVEL_SCHEMA}, sort_id bigint, twin bigint, span bigint"
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
# Sentinel ``twin`` value for stored fragments, so they never join to a new row, even one with the same id.
_STORED_MARKER = -1


@dataclass(frozen=True)
class Sharding:
    """Assigns each window of ``width`` bytes to a shard. This affects only load balancing, never the result.

    Windows are partitioned by anchor. If the anchor is a hot key (listed in ``crowded``), as in a line shared by many
    documents, the seed is used instead. If the seed is also hot, the full window is the partition key.
    """

    width: int
    shards: int
    crowded: np.ndarray

    def spreads(self) -> list[int]:
        """Return the size of the shard range a fragment is routed to at each shuffle stage. The last is 1."""
        n_stages = max(1, math.ceil(math.log(self.shards, FAN_OUT)))
        return [
            math.ceil(self.shards ** (1 / n_stages)) ** remaining
            for remaining in reversed(range(n_stages))
        ]

    def deal(
        self, fragments: Fragments, range_size: int = 1
    ) -> tuple[dict, list[Fragments]]:
        """Partition fragments into one block per ``range_size`` shards. Also return duplicates found when splitting."""
        assigned, hashes, duplicates = [], [], []
        for core_bytes in fragments.core_sizes:
            if assigned:
                parts = fragments.split(core_bytes)
                is_duplicate = parts.stand_earlier(parts.content_numbers())
                fragments = parts[~is_duplicate]
                duplicates.append(parts[is_duplicate])
            core_hashes = fragments.core_hashes(core_bytes)
            needs_split = self._is_crowded(core_hashes) & (core_bytes < self.width)
            assigned.append(fragments[~needs_split])
            hashes.append(core_hashes[~needs_split])
            fragments = fragments[needs_split]
        shard_ids = np.concatenate(hashes) % self.shards
        shard_ids += shard_ids.sum() % range_size - shard_ids % range_size
        order = np.argsort(shard_ids, kind="stable")
        starts = np.flatnonzero(np.diff(shard_ids[order], prepend=-1))
        parts = [slice(*bounds) for bounds in pairwise([*starts, len(order)])]
        return {
            "shard": shard_ids[order[starts]],
            **Fragments.concat(assigned)[order].packed(parts),
        }, duplicates

    def _is_crowded(self, core_hashes: np.ndarray) -> np.ndarray:
        return (
            np.append(self.crowded, -1)[self.crowded.searchsorted(core_hashes)]
            == core_hashes
        )


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shards: int | None = None,
    batch_suffixes: int = SUFFIXES_PER_BATCH,
) -> DataFrame:
    """Return each row's ``doc_id``, text size ``n_bytes``, maximal ``removed`` byte ranges and ``kept`` bytes.

    A byte is removed if it is in a substring of ``min_bytes`` bytes that also occurs in the original text of a document
    with a smaller ``doc_id``. Repeats within a text, or between rows with equal ids, are therefore kept. Null ids sort
    last. Ranges may split a multi-byte character, which is why ``kept`` is binary.

    Null text is treated as empty and long text is searched in full. Other columns are ignored; empty input returns no rows.
    """
    rows = _rows(docs)
    messages = _find_duplicate_spans(
        rows, _plan_shards(rows, min_bytes, shards), batch_suffixes
    )
    return _remove_spans(
        rows, _checkpoint_and_release_shuffle(_group_spans_by_row(messages))
    )


class PassageIndex:
    """A persistent suffix array index for incrementally deduplicating new crawls against earlier ones.

    Each crawl writes only the levels it created or merged. The first fixes ``min_bytes`` and ``shards``; allow one shard
    per ``SHARD_BYTES`` of text that the index will ever hold. The index directory must have a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shards: int,
        min_bytes: int = 50,
        batch_suffixes: int = SUFFIXES_PER_BATCH,
    ):
        self.spark, self.path = spark, str(path)
        self.shards = shards
        self.min_bytes = min_bytes
        self.batch_suffixes = batch_suffixes

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a crawl and return its rows as if ``remove_duplicate_substrings`` had run on all crawls so far."""
        rows = _rows(docs)
        messages = _checkpoint_and_release_shuffle(
            _find_duplicate_spans(
                rows, self._sharding(rows), self.batch_suffixes, self.levels()
            )
        )
        new_levels = messages.filter("suffixes IS NOT NULL").drop(*ROW_KEY, "span")
        new_levels.write.parquet(
            f"{self.path}/levels-{len(HadoopPath(self.spark, self.path).find('levels-*'))}"
        )
        return _remove_spans(rows, _group_spans_by_row(messages))

    def levels(self) -> DataFrame:
        """Return the levels not superseded by a merge, which correspond to the set bits of each shard's batch count."""
        stored_levels = self.spark.read.schema(_LEVEL_SCHEMA).parquet(
            *self._finished("levels-*")
        )
        batch_counts = stored_levels.groupBy("shard").agg(
            F.max(F.col("first_batch") + F.col("batches")).alias("total")
        )
        is_live = (
            "(total & batches) != 0 AND first_batch = total - total % (2 * batches)"
        )
        return stored_levels.join(batch_counts, "shard").filter(is_live).drop("total")

    def _sharding(self, rows: DataFrame) -> Sharding:
        if not self._finished("sharding"):
            plan = _plan_shards(rows, self.min_bytes, self.shards)
            table = pa.table(
                {
                    "width": [plan.width],
                    "shards": [plan.shards],
                    "crowded": [plan.crowded],
                }
            )
            self.spark.createDataFrame(table).write.mode("append").parquet(
                f"{self.path}/sharding"
            )
        width, shards, hot_keys = self.spark.read.parquet(
            f"{self.path}/sharding"
        ).first()
        return Sharding(width, shards, np.array(hot_keys, np.int64))

    def _finished(self, pattern: str) -> list[str]:
        success_markers = HadoopPath(self.spark, self.path).find(f"{pattern}/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in success_markers]


def _rows(docs: DataFrame) -> DataFrame:
    return with_row_key(docs.select(F.col("doc_id").cast("bigint"), text_bytes())).drop(
        "row"
    )


def _plan_shards(rows: DataFrame, width: int, shards: int | None) -> Sharding:
    """Choose the shard count and sample for hot keys: core hashes estimated to fill half a shard on their own."""
    if width < ANCHOR_BYTES:
        raise ValueError(f"A repeat must have at least {ANCHOR_BYTES} bytes.")
    total_bytes = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = shards or compute_group_count(rows.sparkSession, total_bytes, SHARD_BYTES)
    fragments_per_shard = 2 * total_bytes / (width - ANCHOR_BYTES + 2) / shards
    sampled_rows = rows.filter(F.xxhash64(*ROW_KEY) % _SCOUTED_ONE_IN == 0)
    hot_keys = (
        map_batches(
            sampled_rows, partial(_count_cores, width), "core bigint, count bigint"
        )
        .groupBy("core")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > 16 + fragments_per_shard / 2 / _SCOUTED_ONE_IN)
        .orderBy(F.desc("count"), "core")
        .limit(MAX_HOT_KEYS)
    )
    return Sharding(width, shards, np.sort(hot_keys.toArrow()["core"].to_numpy()))


def _count_cores(width: int, batches: Batches) -> Batches:
    for fragments, _ in generate_fragments(width, batches):
        for core_bytes in fragments.core_sizes[:-1]:
            core_hashes, counts = np.unique(
                fragments.split(core_bytes).core_hashes(core_bytes), return_counts=True
            )
            yield pa.record_batch({"core": core_hashes, "count": counts})


def _find_duplicate_spans(
    rows: DataFrame,
    sharding: Sharding,
    batch_suffixes: int,
    stored_levels: DataFrame | None = None,
) -> DataFrame:
    """Return all spans to remove from the rows and, if ``stored_levels`` is given, the new or merged levels."""
    schema = ddl_to_arrow_schema(_MESSAGE_SCHEMA)
    sharding_bc = rows.sparkSession.sparkContext.broadcast(sharding)
    first_range_size, *later_range_sizes = sharding.spreads()

    def emit_messages(batches: Batches) -> Batches:
        for candidates, duplicates in generate_fragments(
            sharding_bc.value.width, batches
        ):
            yield from _build_shard_messages(
                schema, sharding_bc.value, first_range_size, candidates, duplicates
            )

    def reshard_messages(range_size: int, messages: pa.Table) -> pa.Table:
        output_batches, _, fragments = _unpack_messages(
            schema, sharding_bc.value.width, messages
        )
        if fragments:
            is_duplicate = fragments.stand_earlier(fragments.content_numbers())
            output_batches += _build_shard_messages(
                schema,
                sharding_bc.value,
                range_size,
                fragments[~is_duplicate],
                fragments[is_duplicate],
            )
        return pa.Table.from_batches(output_batches, schema)

    # A task's output depends on row order, so sort within partitions to keep retries deterministic.
    routed = map_batches(
        rows.drop("doc_id").sortWithinPartitions(*ROW_KEY),
        emit_messages,
        _MESSAGE_SCHEMA,
    )
    for range_size in later_range_sizes:
        routed = map_groups_round_robin(
            routed, "shard", partial(reshard_messages, range_size), _MESSAGE_SCHEMA
        )
    if stored_levels is not None:
        routed = routed.unionByName(stored_levels, allowMissingColumns=True)
    scan = partial(
        _scan_shard, schema, sharding.width, batch_suffixes, stored_levels is not None
    )
    return map_groups_round_robin(routed, "shard", scan, _MESSAGE_SCHEMA)


def _build_shard_messages(
    schema: pa.Schema,
    sharding: Sharding,
    range_size: int,
    candidates: Fragments,
    duplicates: Fragments,
) -> Batches:
    """Yield blocks of candidate fragments and spans of known duplicates. Spans pass through to avoid a second scan."""
    blocks, new_duplicates = sharding.deal(candidates, range_size)
    yield _build_message_batch(schema, blocks)
    for spans in map(Fragments.spans, [duplicates, *new_duplicates]):
        yield _build_message_batch(
            schema,
            spans
            | {
                "shard": (spans["sort_id"] ^ spans["twin"] ^ spans["span"])
                % sharding.shards
            },
        )


def _unpack_messages(
    schema: pa.Schema, width: int, messages: pa.Table
) -> tuple[list, list[dict], Fragments | None]:
    """Split messages into span batches, blocks (stored levels first) and the blocks' fragments, if any."""
    spans = messages.filter(messages["span"].is_valid()).cast(schema).to_batches()
    blocks = (
        messages.filter(messages["contents"].is_valid())
        .sort_by("first_batch")
        .to_pylist()
    )
    parts = [
        Fragments.unpacked(width, block["contents"], block["places"])
        for block in blocks
    ]
    return spans, blocks, Fragments.concat(parts) if parts else None


def _scan_shard(
    schema: pa.Schema,
    width: int,
    batch_suffixes: int,
    keep_levels: bool,
    messages: pa.Table,
) -> pa.Table:
    """Index a shard's new fragments and return the duplicate spans, plus the new levels if ``keep_levels`` is set."""
    output_batches, blocks, fragments = _unpack_messages(schema, width, messages)
    if not fragments:
        return pa.Table.from_batches(output_batches, schema)
    _, seed_bytes, _ = fragments.core_sizes
    fragments = fragments.split(seed_bytes)
    seeds = fragments.cores(seed_bytes)

    levels, n_indexed = [], 0
    for block in filter(lambda block: block["suffixes"], blocks):
        suffixes = np.frombuffer(block["suffixes"], "<u4").astype(np.int64) + n_indexed
        levels.append(
            Level(block["first_batch"], block["batches"], suffixes, seeds[suffixes])
        )
        n_indexed += len(suffixes)
    is_matched = np.zeros(len(fragments), bool)
    for start in range(n_indexed, len(fragments), batch_suffixes):
        batch = seeds[start : start + batch_suffixes]
        is_matched[add_batch(levels, start + np.arange(len(batch)), batch)] = True

    output_batches += [
        _build_message_batch(schema, runs.spans())
        for runs in extend_matches(fragments[is_matched], seeds[is_matched])
    ]
    if keep_levels:
        new_levels = (level for level in levels if level.suffixes.max() >= n_indexed)
        output_batches += [
            _build_message_batch(
                schema, _serialize_level(blocks[0]["shard"], level, fragments)
            )
            for level in new_levels
        ]
    return pa.Table.from_batches(output_batches, schema)


def _serialize_level(shard: int, level: Level, fragments: Fragments) -> dict:
    start = level.suffixes.min()
    count = len(level.suffixes)
    block = replace(
        fragments[start : start + count], twin=np.full(count, _STORED_MARKER)
    ).packed([slice(0, count)])
    block["suffixes"] = [(level.suffixes - start).astype("<u4").tobytes()]
    return block | {
        "shard": [shard],
        "first_batch": [level.first_batch],
        "batches": [level.batches],
    }


def _build_message_batch(schema: pa.Schema, columns: dict) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema=schema,
    )


def _group_spans_by_row(messages: DataFrame) -> DataFrame:
    """Collect the spans for each row. The list size is bounded by the row's length in bytes."""
    return (
        messages.filter(F.col("twin") != _STORED_MARKER)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("span").alias("spans"))
    )


def _checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Write a reliable checkpoint, then release the large upstream shuffle before the next one starts."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    checkpointed = df.checkpoint()
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def _remove_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    schema = ddl_to_arrow_schema(_CLEANED_SCHEMA)

    def clean_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            yield pa.RecordBatch.from_pylist(
                [_clean_document(**row) for row in batch.to_pylist()], schema
            )

    return map_batches(
        rows.join(spans, ROW_KEY, "left").drop(*ROW_KEY), clean_batches, _CLEANED_SCHEMA
    )


def _clean_document(doc_id: int | None, text: bytes, spans: list[int] | None) -> dict:
    bounds = []
    for span in sorted(spans or []):
        start, end = divmod(span, 1 << 32)
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += [start, end]
    cleaned_text = b"".join(
        text[start:end]
        for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
    )
    return {
        "doc_id": doc_id,
        "n_bytes": len(text),
        "removed": list(zip(bounds[::2], bounds[1::2])),
        "kept": cleaned_text,
    }
