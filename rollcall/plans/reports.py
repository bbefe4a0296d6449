"""Dashboard reports built from the latest customer profiles."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.model import DEMOGRAPHICS, GEOGRAPHY, PROFILE_COLUMNS, USER_KEY
from rollcall.operators import reports
from rollcall.operators.latest import latest_per_key
from rollcall.operators.views import with_age_group, with_quality
from rollcall.plans.common import current_events, events


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of customer counts by gender, age group and nationality.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null values. The three columns contribute
    4, 2 and 1 respectively when rolled up.
    """
    return reports.cube_counts(
        with_age_group(current_events(spark, data_dir)), DEMOGRAPHICS
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rollup of customer counts by country, state and city, including the grand total.

    ``geo_level`` distinguishes subtotals from null values, and ``parent_share`` is a row's share of its parent level.
    """
    return reports.rollup_counts(
        current_events(spark, data_dir), GEOGRAPHY, "geo_level"
    )


def top_cities(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return each country's top ``limit`` cities by customer count, with their share of the country total.

    Customers with a null country or city are excluded. Ties are broken by state, then city.
    """
    located_df = current_events(spark, data_dir).dropna(subset=["country", "city"])
    return reports.largest_groups(
        located_df, "country", ("state", "city"), limit, "city_rank"
    )


def quality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize profile completeness by country to identify gaps in data collection.

    Returns one row per country with the customer count for each quality label and the mean score.
    """
    return reports.quality_breakdown(_scored_customers(spark, data_dir), "country")


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, blank count, distinct count and fill rate of each profile field.

    As in the completeness score, blank strings count as populated.
    """
    fields = [name for name in PROFILE_COLUMNS if name not in USER_KEY]
    return reports.field_profile(current_events(spark, data_dir), fields)


def review_sample(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return a stratified sample for manual review, with up to ``size`` profiles per country and quality label.

    Sampling depends only on the customer ID, so the sample is largely stable across refreshes. ``weight`` is the
    number of customers each row represents.
    """
    return reports.stratified_sample(
        _scored_customers(spark, data_dir), ("country", "profile_quality"), size
    )


def _scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each customer, with its quality score.

    Scoring precedes deduplication so that Spark shuffles the score instead of its seven input columns.
    """
    return latest_per_key(with_quality(events(spark, data_dir)))
