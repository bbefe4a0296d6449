"""Segmentation, imputation and scoring models trained on customer data."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.behaviour import (
    compute_anomaly_scores,
    predict_update_probabilities,
)
from rollcall.operators.imputation import estimate_ages, estimate_countries
from rollcall.operators.segments import assign_segments
from rollcall.plans.common import current_events, events


def location_segments(spark: SparkSession, data_dir: str, count: int = 12) -> DataFrame:
    """Cluster current customers into ``count`` regions by coordinates, so misspelt place names have no effect.

    Returns one row per customer with plausible coordinates: the segment and its centroid as a point in the unit ball.
    """
    return assign_segments(current_events(spark, data_dir), count)


def impute_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's age, so that missing or invalid values need not lead to the wrong age group.

    Birth date is not used as a feature because it tends to be missing too. ``data_split`` is 'train', 'test' or
    'missing'; the 'test' rows are held out to measure model error.
    """
    return estimate_ages(current_events(spark, data_dir))


def impute_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's country, so that missing values can be imputed.

    The features are coordinates, state, time zone and nationality. See ``impute_age`` for ``data_split``.
    """
    return estimate_countries(current_events(spark, data_dir))


def update_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of an update within two weeks, to separate active and stale profiles.

    Predictions are made as of two weeks before the latest event, so ``updated`` holds the observed outcome.
    """
    return predict_update_probabilities(events(spark, data_dir))


def anomalous_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each customer, to detect test accounts and faulty producers.

    The score increases as the customer's rates of updates, moves and personal field changes exceed typical values.
    ``main_reason`` names the most anomalous rate.
    """
    return compute_anomaly_scores(events(spark, data_dir))
