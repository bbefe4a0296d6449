"""Identity resolution for customers with more than one ID."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.identity import find_fuzzy_duplicates, resolve_identities
from rollcall.plans.common import current_events, events


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers by fuzzy name matching.

    Two customers match if they share a birth date and nationality and their full names have a Levenshtein distance of
    at most 2. Every matching pair is returned exactly once.
    """
    return find_fuzzy_duplicates(current_events(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs into connected components linked by shared emails or identity documents.

    Returns one row per non-empty ID, with its cluster's minimum ID and size. An email or document shared by more
    than 50 IDs is treated as a placeholder and ignored.
    """
    return resolve_identities(events(spark, data_dir))
