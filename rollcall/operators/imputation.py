"""Impute a missing field from the customers for whom it is populated.

Both estimators compute target statistics per feature value, such as a first name or a grid cell, and then combine them
across a customer's features. Training is a single aggregation, and null or unseen feature values are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.profile import (
    MAX_AGE,
    MIN_AGE,
    is_blank,
    is_plausible_age,
    has_plausible_coordinates,
)
from rollcall.operators.joins import null_safe_join
from rollcall.sources.scratch import materialize

# Customers whose id's SHA-256 starts with one of these digits are held out of training to evaluate the model.
_HOLDOUT_DIGITS = ("0", "1", "2")
_AGE_FEATURES = (
    ["first_name"],
    ["title", "gender"],
    ["registered_age"],
    ["nationality"],
    ["country"],
)
_COUNTRY_FEATURES = (
    ["state"],
    ["nationality", "timezone_offset"],
    ["nationality"],
    ["timezone_offset"],
)
_GRID_CELL_DEGREES = (2, 10)


def data_split(has_value: Column) -> Column:
    """Return 'missing' if there is no usable value, otherwise 'test' or 'train' based only on the customer id."""
    is_holdout = F.substring(F.sha2("user_id", 256), 1, 1).isin(*_HOLDOUT_DIGITS)
    return F.when(has_value, F.when(is_holdout, "test").otherwise("train")).otherwise(
        "missing"
    )


def estimate_ages(customers: DataFrame) -> DataFrame:
    """Compute each customer's ``predicted_age`` from per-feature mean ages, weighting low-variance features higher."""
    labelled = _build_labelled_features(
        customers, "age", is_plausible_age(), _AGE_FEATURES
    )
    train = labelled.filter("data_split = 'train'")
    overall_mean, overall_variance = train.agg(
        F.coalesce(F.avg("age"), F.lit((MIN_AGE + MAX_AGE) / 2)),
        F.greatest(F.var_pop("age"), F.lit(1.0)),
    ).first()
    # Smooth with one pseudo-observation at the overall variance to avoid overweighting rare feature values.
    variance = F.var_pop("age") + overall_variance / F.count("*")
    model = (
        _explode_features(train)
        .groupBy("clue")
        .agg(
            F.avg("age").alias("mean"),
            F.greatest(overall_variance / variance - 1, F.lit(0.0)).alias("weight"),
        )
    )
    weight = F.coalesce("weight", F.lit(0.0))
    mean = F.coalesce("mean", F.lit(0.0))
    estimate = (overall_mean + F.sum(weight * mean)) / (1 + F.sum(weight))
    return (
        _join_model(labelled, model)
        .groupBy("user_id", "age", "data_split")
        .agg(F.bround(estimate, 2).alias("predicted_age"))
    )


def estimate_countries(customers: DataFrame) -> DataFrame:
    """Compute each customer's ``predicted_country`` as the most frequent country for their most predictive feature."""
    grid_cells = [
        [
            F.when(has_plausible_coordinates(), F.floor(F.col(name) / degrees))
            for name in ("latitude", "longitude")
        ]
        for degrees in _GRID_CELL_DEGREES
    ]
    labelled = _build_labelled_features(
        customers, "country", ~is_blank("country"), [*_COUNTRY_FEATURES, *grid_cells]
    )
    train = labelled.filter("data_split = 'train'")
    mode_count = F.max("count")
    model = (
        _explode_features(train)
        .groupBy("clue", "country")
        .count()
        .groupBy("clue")
        .agg(
            _most_frequent_value("country").alias("vote"),
            (mode_count / (F.sum("count") - mode_count + 1)).alias("odds"),
        )
    )
    (fallback,) = (
        train.groupBy("country").count().agg(_most_frequent_value("country")).first()
    )
    return (
        _join_model(labelled, model)
        .groupBy("user_id", "country", "data_split")
        .agg(
            F.coalesce(F.max(F.struct("odds", "vote"))["vote"], F.lit(fallback)).alias(
                "predicted_country"
            )
        )
    )


def _build_labelled_features(
    customers: DataFrame,
    label_col: str,
    has_value: Column,
    features: Sequence[Sequence[Column | str]],
) -> DataFrame:
    """Return each customer's label, data split and ``clues``: one hash per feature whose inputs are all non-null."""
    hashes = (
        F.when(
            F.least(F.lit(True), *map(F.isnotnull, input_cols)),
            F.xxhash64(F.lit(index), *input_cols),
        )
        for index, input_cols in enumerate(features)
    )
    feature_array = F.array_compact(F.array(*hashes)).alias("clues")
    return materialize(
        customers.select(
            "user_id",
            label_col,
            data_split(has_value).alias("data_split"),
            feature_array,
        )
    )


def _explode_features(labelled: DataFrame) -> DataFrame:
    """Return one row per customer and feature. Customers with no features get null, treated as its own feature."""
    return labelled.withColumn("clue", F.explode_outer("clues"))


def _join_model(labelled: DataFrame, model: DataFrame) -> DataFrame:
    """Join each customer's features to their model statistics.

    The model is materialized first so that Spark knows its size and can broadcast it if it is small.
    """
    return null_safe_join(_explode_features(labelled), materialize(model), ["clue"])


def _most_frequent_value(column: str) -> Column:
    """Return the value with the highest ``count``, breaking ties by the smallest value."""
    return F.min_by(column, F.struct(-F.col("count"), column))
