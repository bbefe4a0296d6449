"""Similarity join that finds all name pairs within edit distance 2 without comparing every pair.

Each name is split into chunks. Two edits affect at most two chunks, so the rest appear in the edited name, shifted by
at most one position. Each choice of two chunks to omit gives a signature, and only names that share a signature are
compared. Names with a skewed signature are reprocessed with chunks half as long, so no matches are lost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.joins import union_all
from rollcall.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
# The number of signatures per name grows quadratically with the chunk count. A signature is therefore refined only
# when more than SKEW_FACTOR * num_chunks**2 names share it; otherwise its names are compared directly.
SKEW_FACTOR = 32

# (extra, shift) pairs: how much longer a name can be than its match, and the shift of the text between the two edits.
_ALIGNMENTS = ((0, 0), (0, -1), (0, 1), (1, 0), (1, 1), (2, 1))


def find_similar_names(names: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Return each pair of similar but non-identical ``name`` values within a block exactly once.

    The output has the blocking keys, ``name_a``, ``name_b`` and ``name_distance``.
    """
    names = names.select(*block_keys, "name").distinct()
    num_chunks = MAX_EDIT_DISTANCE + 1
    matches = []
    while True:
        index = _signatures(names, block_keys, num_chunks, _ALIGNMENTS[:1])
        probes = _signatures(names, block_keys, num_chunks, _ALIGNMENTS)
        # With single-character chunks, names that share a signature are true matches, so they do not count as skew.
        signature_counts = (
            index.filter(F.length("name") > num_chunks).groupBy("signature").count()
        )
        skewed = materialize(
            signature_counts.filter(
                F.col("count") > SKEW_FACTOR * num_chunks**2
            ).select("signature")
        )
        if skewed.isEmpty():
            return union_all(
                [*matches, _compare_candidates(index, probes, block_keys)]
            ).distinct()
        matches.append(
            _compare_candidates(
                *(df.join(skewed, "signature", "left_anti") for df in (index, probes)),
                block_keys,
            )
        )
        names = materialize(
            probes.join(skewed, "signature", "left_semi")
            .select(*block_keys, "name")
            .distinct()
        )
        num_chunks *= 2


def _signatures(
    names: DataFrame,
    block_keys: Sequence[str],
    num_chunks: int,
    alignments: Sequence[tuple[int, int]],
) -> DataFrame:
    """Generate, for each name, the signatures that a matching name would have under each alignment."""
    name = F.col("name")
    first = F.col("first")
    second = F.col("second")
    match_len = F.col("length") - F.col("extra")

    def chunk_start(chunk: Column) -> Column:
        return F.floor(chunk * match_len / num_chunks).cast("int")

    head = F.left(name, chunk_start(first))
    middle = name.substr(
        chunk_start(first + 1) + F.col("shift") + 1,
        chunk_start(second) - chunk_start(first + 1),
    )
    tail = F.right(name, match_len - chunk_start(second + 1))
    offsets = (
        F.struct(F.lit(extra).alias("extra"), F.lit(shift).alias("shift"))
        for extra, shift in alignments
    )
    return (
        names.withColumn("length", F.length(name))
        .withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 2))))
        .withColumn("second", F.explode(F.sequence(first + 1, F.lit(num_chunks - 1))))
        .select("*", F.inline(F.array(*offsets)))
        # Adjacent chunks have no text between them, so they need only one shift per length.
        .filter((second > first + 1) | (F.col("shift") == F.floor(F.col("extra") / 2)))
        .select(
            *block_keys,
            name,
            F.xxhash64(*block_keys, match_len, first, second, head, middle, tail).alias(
                "signature"
            ),
        )
    )


def _compare_candidates(
    index: DataFrame, probes: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    # Force a sort-merge join: Spark underestimates the size of the exploded signatures and might broadcast them.
    return (
        index.hint("merge")
        .join(probes.withColumnRenamed("name", "other"), ["signature", *block_keys])
        .filter(
            (F.col("name") < F.col("other")) | (F.length("name") < F.length("other"))
        )
        .select(
            *block_keys,
            F.least("name", "other").alias("name_a"),
            F.greatest("name", "other").alias("name_b"),
            F.levenshtein("name", "other", MAX_EDIT_DISTANCE).alias("name_distance"),
        )
        .filter("name_distance >= 0")
    )
