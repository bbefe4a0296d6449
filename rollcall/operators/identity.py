"""Identity resolution: find customer ids that belong to the same person."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.clock import parse_date_prefix
from rollcall.functions.profile import full_name
from rollcall.operators.components import find_connected_components
from rollcall.operators.joins import null_safe_join
from rollcall.operators.latest import top_n_per_key
from rollcall.operators.similarity import find_similar_names
from rollcall.sources.scratch import materialize

_BLOCKING_KEY = ("birth_day", "nationality")
_IDENTIFIER_KEY = ("value", "kind")


def find_fuzzy_duplicates(customers: DataFrame) -> DataFrame:
    """Return customer pairs with the same birth date and nationality whose names are within edit distance 2."""
    candidates = materialize(
        customers.filter("first_name != '' AND last_name != '' AND nationality != ''")
        .select(
            "user_id",
            parse_date_prefix("birth_date").alias("birth_day"),
            "nationality",
            full_name().alias("name"),
        )
        .filter(F.col("birth_day").isNotNull())
    )
    shared_names = (
        candidates.groupBy(*_BLOCKING_KEY, "name").count().filter("count > 1")
    )
    name_pairs = find_similar_names(candidates, _BLOCKING_KEY).union(
        shared_names.select(*_BLOCKING_KEY, "name", "name", F.lit(0))
    )

    def alias_candidates(side: str) -> DataFrame:
        return candidates.withColumnsRenamed({"name": f"name_{side}", "user_id": side})

    with_side_a = null_safe_join(
        alias_candidates("a"), name_pairs, [*_BLOCKING_KEY, "name_a"], "inner"
    )
    return (
        null_safe_join(
            with_side_a, alias_candidates("b"), [*_BLOCKING_KEY, "name_b"], "inner"
        )
        .filter("name_distance > 0 OR a < b")
        .select(
            F.least("a", "b").alias("user_id_a"),
            F.greatest("a", "b").alias("user_id_b"),
            *_BLOCKING_KEY,
            "name_distance",
        )
    )


def extract_identifiers(events: DataFrame) -> DataFrame:
    """Return the distinct emails and identity documents in each customer's history.

    ``kind`` is the document name, or empty for an email. Emails are trimmed and lowercased (ASCII only).
    """
    email = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    identifiers = F.array(
        F.when(
            F.col("email") != "",
            F.struct(F.lit("").alias("kind"), F.col("email").alias("value")),
        ),
        F.when(
            (F.col("id_name") != "") & (F.col("id_value") != ""),
            F.struct(F.col("id_name").alias("kind"), F.col("id_value").alias("value")),
        ),
    )
    return (
        events.withColumn("email", email)
        .select("user_id", F.inline(identifiers))
        .filter(F.col("value").isNotNull())
        .distinct()
    )


def resolve_identities(events: DataFrame, max_customers: int = 50) -> DataFrame:
    """Cluster non-empty customer ids linked transitively by identifiers, adding each cluster's minimum id and size.

    An identifier shared by more than ``max_customers`` customers is treated as a placeholder and creates no links. One
    row over the limit is enough to detect this, so its remaining rows are never shuffled into a single task.
    """
    events = events.filter("user_id != ''")
    window = Window.partitionBy(*_IDENTIFIER_KEY)
    edges = (
        top_n_per_key(
            extract_identifiers(events),
            _IDENTIFIER_KEY,
            ["user_id"],
            max_customers + 1,
            "_rank",
        )
        .withColumns(
            {
                "least_holder": F.min("user_id").over(window),
                "holder_count": F.count("*").over(window),
            }
        )
        .filter(F.col("holder_count") <= max_customers)
        .select("user_id", "least_holder")
    )
    roots = find_connected_components(edges).toDF("user_id", "cluster_id")
    sizes = roots.groupBy("cluster_id").agg((F.count("*") + 1).alias("cluster_size"))
    linked = null_safe_join(roots, sizes, ["cluster_id"]).unionByName(
        sizes.withColumn("user_id", F.col("cluster_id"))
    )
    return (
        events.select("user_id")
        .distinct()
        .join(linked, "user_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "user_id"))
        .fillna(1, "cluster_size")
    )
