"""Mix sources to target weights by Poisson resampling, using only built-in DataFrame functions.

Each source must be repeated ``rate`` times to reach its target weight. A document's copy count is drawn from a Poisson
distribution with that mean, by inverse transform sampling on a hash of the document. The mix is therefore deterministic
across clusters and retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.joins import null_safe_join
from rollcall.session import shuffle_partitions
from rollcall.sources.scratch import materialize

# Approximate number of output characters sorted per task.
RANGE_CHARACTERS = 256 << 20
# Sources above this rate are repartitioned so that all tasks generate their copies, not just the tasks that read them.
SPREAD_RATE = 16


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size`` in characters, ``target_weight`` and required sampling ``rate`` for each ``source``.

    ``weights`` need not sum to 1, and omitted sources get zero weight. By default, a source's weight is its size raised
    to ``exponent``, which upsamples small sources. The mix is ``epochs`` times the size of the input. A null source is
    treated as its own source, and null or empty text counts as one character.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("Weights and epochs must not be negative.")
    size = F.sum(F.greatest(F.length("text"), F.lit(1))).alias("size")
    weight = (
        F.pow("size", exponent) if weights is None else _lookup_source_weight(weights)
    )
    sources = materialize(
        docs.groupBy(F.col("source").cast("string"))
        .agg(size)
        .withColumn("weight", weight)
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    target_weight = F.col("weight") / (total_weight or 1.0)
    rate = target_weight * (epochs * (total_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at the given rates, returning one row per copy.

    The output contains the input ``row``, a zero-based ``copy`` index, ``target_weight``, ``rate`` and a pseudo-random
    ``shuffle_key``, by which it is globally sorted. ``rates`` comes from ``compute_sampling_rates``; sources without a
    rate are dropped.

    Sampling depends on ``doc_id``, source and text, any of which may be null, so duplicate rows get the same copy count
    and tie in the sort order. Rows are copied in full, whatever the text length or the names of any extra columns.
    Empty input returns no rows.
    """
    source = F.col("source").cast("string")
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", source, "text")
    hashed_docs = docs.select(
        F.struct("*").alias("row"), source, doc_hash.alias("draw")
    )
    uniform = _hash_to_unit_interval(F.col("draw"))
    n_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda cdf_value: cdf_value <= uniform)
    )
    copy_ranges = null_safe_join(
        hashed_docs, materialize(_with_poisson_cdf(rates)), ["source"]
    ).select(
        "row",
        "draw",
        "target_weight",
        "rate",
        F.lit(0).alias("first"),
        n_copies.alias("end"),
    )

    total_chars, max_rate = rates.agg(
        F.sum(F.col("size") * F.col("rate")), F.max("rate")
    ).first()
    n_partitions = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil((total_chars or 0) / RANGE_CHARACTERS),
    )
    if (max_rate or 0) > SPREAD_RATE:
        is_hot = F.col("rate") > SPREAD_RATE
        copy_ranges = copy_ranges.filter(~is_hot).unionByName(
            _split_copy_ranges(copy_ranges.filter(is_hot)).repartition(
                n_partitions, "draw", "first"
            )
        )

    copies = copy_ranges.withColumn("copy", _explode_copy_range(F.lit(1))).select(
        "row",
        "copy",
        "target_weight",
        "rate",
        _hash_to_unit_interval(F.xxhash64("draw", "copy")).alias("shuffle_key"),
    )
    # The keys are uniform, so equal-width ranges give balanced partitions and the sort needs no extra sampling pass.
    partitioned = copies.repartitionById(
        n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return the shuffled output of ``replicate`` with the input columns. Copies of a document share its ``doc_id``."""
    return replicate(docs, rates, seed).select("row.*")


def _explode_copy_range(step: Column) -> Column:
    """Explode a copy range into one row per ``step`` copies, from ``first`` (inclusive) to ``end`` (exclusive)."""
    return F.explode(
        F.when(
            F.col("first") < F.col("end"), F.sequence("first", F.col("end") - 1, step)
        )
    )


def _split_copy_ranges(copy_ranges: DataFrame) -> DataFrame:
    """Split each document's range of n copies into subranges of about sqrt(n) copies."""
    length = F.ceil(F.sqrt("end"))
    return copy_ranges.withColumn("first", _explode_copy_range(length)).withColumn(
        "end", F.least(F.col("first") + length, "end")
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    names = [name for name in weights if name is not None]
    weight_map = F.map_from_arrays(
        F.lit(names).cast("array<string>"),
        F.lit([float(weights[name]) for name in names]).cast("array<double>"),
    )
    null_source_weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
    return F.coalesce(
        null_source_weight, F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
    )


def _with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add a Poisson CDF lookup table, where ``cumulative[i]`` is the probability of at most ``fewest + i`` copies.

    The table spans more than nine standard deviations on each side of the mean, which covers every 53-bit draw. It is
    built from the ratios of consecutive terms to avoid overflow and underflow at any rate.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = 9 * F.sqrt(rate) + 20
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    return (
        rates.filter(rate > 0)
        .withColumn("fewest", F.greatest(F.floor(rate - half_width), F.lit(0)))
        .withColumn("count", F.explode(F.sequence("fewest", F.ceil(rate + half_width))))
        .withColumn(
            "log_ratio",
            F.when(count > F.col("fewest"), F.log(rate / count)).otherwise(0),
        )
        .withColumn("mass", F.exp(F.sum("log_ratio").over(cumulative_window)))
        .withColumn(
            "below",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source", "target_weight", "rate", "fewest")
        .agg(F.array_sort(F.collect_list("below")).alias("cumulative"))
    )


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return F.shiftrightunsigned(hash_col, 11) / float(2**53)
