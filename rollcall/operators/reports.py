"""Summary reports on current customers. Inputs have one row per customer unless stated otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.profile import QUALITY_BANDS, rule_violation_flags, is_blank
from rollcall.operators.changes import count_by
from rollcall.operators.joins import null_safe_join, union_all
from rollcall.operators.latest import top_n_per_key


def cube_counts(customers: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count customers for every subset of the dimensions.

    ``rolled_up`` is the grouping ID: one bit per aggregated dimension, with the first dimension most significant.
    """
    return (
        count_by(customers, dimensions)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("customer_count").alias("customer_count"),
        )
        .select("rolled_up", *dimensions, "customer_count")
    )


def rollup_counts(
    customers: DataFrame, levels: Sequence[str], level_col: str
) -> DataFrame:
    """Count customers at each hierarchy level and overall, with each group's share of its parent.

    ``levels`` is ordered from coarsest to finest.
    """
    depth = F.col("depth")
    counts = count_by(customers, levels)
    # A zero-count row guarantees a grand total even for empty input.
    zero_row = customers.sparkSession.range(1).toDF("customer_count")
    groups = (
        union_all([counts, zero_row])
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("customer_count").alias("customer_count"),
        )
        .filter("customer_count > 0 OR depth = 0")
    )
    path = F.array(*levels)
    parents = groups.filter(depth < len(levels)).select(
        F.slice(path, 1, depth).alias("parent"),
        F.col("customer_count").alias("parent_count"),
    )
    children = groups.withColumn(
        "parent", F.when(depth > 0, F.slice(path, 1, depth - 1))
    )
    return null_safe_join(children, parents, ["parent"]).select(
        F.get(F.lit(["total", *levels]), depth).alias(level_col),
        *levels,
        "customer_count",
        (F.col("customer_count") / F.col("parent_count")).alias("parent_share"),
    )


def largest_groups(
    customers: DataFrame,
    parent_col: str,
    keys: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` groups of ``keys`` by customer count per ``parent_col`` value, with their shares."""
    counts = count_by(customers, [parent_col, *keys])
    totals = counts.groupBy(parent_col).agg(F.sum("customer_count").alias("total"))
    top_groups = top_n_per_key(
        counts, [parent_col], [F.desc("customer_count"), *keys], limit, rank_col
    )
    share = F.col("customer_count") / F.col("total")
    return null_safe_join(top_groups, totals, [parent_col]).select(
        parent_col,
        rank_col,
        *keys,
        "customer_count",
        share.alias(f"{parent_col}_share"),
    )


def quality_breakdown(customers: DataFrame, group_col: str) -> DataFrame:
    """Return the customer count, count per quality label and mean score for each group of scored customers."""
    label_counts = (
        F.count_if(F.col("profile_quality") == label).alias(
            f"{label.lower().replace(' ', '_')}_count"
        )
        for label in reversed(QUALITY_BANDS)
    )
    mean_score = F.avg("profile_completeness_score").alias("mean_score")
    return customers.groupBy(group_col).agg(
        F.count("*").alias("customer_count"), *label_counts, mean_score
    )


def field_profile(customers: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute each field's null count, blank count, exact distinct count and fill rate in a single pass."""
    dtypes = dict(customers.dtypes)
    # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
    string_casts = {
        name: (F.col(name) + 0).cast("string")
        for name in fields
        if dtypes[name] != "string"
    }
    value_counts = (
        customers.withColumns(string_casts)
        .unpivot([], list(fields), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    # Zero-count rows guarantee one output row per field even for empty input.
    zero_rows = (
        customers.sparkSession.range(1)
        .select(F.explode(F.lit(list(fields))), "id")
        .toDF("field_name", "count")
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        union_all([value_counts, zero_rows])
        .groupBy("field_name")
        .agg(
            count_where(F.col("value").isNull()).alias("null_count"),
            count_where(is_blank("value")).alias("blank_count"),
            F.count("value").alias("distinct_count"),
            F.try_divide(count_where(F.col("value").isNotNull()), F.sum("count")).alias(
                "fill_rate"
            ),
        )
    )


def implausible_profiles(customers: DataFrame) -> DataFrame:
    """Return customers that violate any plausibility rule, with a flag for each rule."""
    flags = rule_violation_flags()
    return (
        customers.withColumns(flags)
        .select("user_id", *flags)
        .filter(F.greatest(*flags))
    )


def stratified_sample(
    customers: DataFrame, strata: Sequence[str], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` customers per stratum, with sampling weights that sum to the stratum size.

    Selection is by ID hash, so a customer leaves the sample only by changing stratum or being displaced by another.
    """
    population = customers.select("user_id", *strata)
    sampled = top_n_per_key(
        population, strata, [F.sha2("user_id", 256)], sample_size, "_rank"
    )
    sizes = population.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return null_safe_join(sampled, sizes, strata).select(
        "user_id", *strata, "stratum_size", weight.alias("weight")
    )


def age_statistics(counters: DataFrame) -> DataFrame:
    """Compute age statistics per country from customer counts by country and age."""
    known_age_count = F.sum(
        F.when(F.col("age").isNotNull(), F.col("customer_count")).otherwise(0)
    )
    return (
        counters.filter("customer_count > 0")
        .groupBy("country")
        .agg(
            F.sum("customer_count").alias("customer_count"),
            known_age_count.alias("aged_count"),
            F.try_divide(
                F.sum(F.col("age").cast("double") * F.col("customer_count")),
                known_age_count,
            ).alias("mean_age"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
        )
    )
