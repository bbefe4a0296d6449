"""Derived columns for a flat profile: full name, age group, completeness and data quality flags."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.clock import parse_date_prefix, utc_date
from rollcall.model import SCORED_FIELDS

# Maps each label to its inclusive upper bound. The last band is open-ended.
AGE_BANDS = {"Under 18": 17, "18-25": 25, "26-35": 35, "36-50": 50, "51+": None}
QUALITY_BANDS = {
    "Poor": 2,
    "Partially Complete": 4,
    "Mostly Complete": 6,
    "Complete": None,
}

MIN_AGE, MAX_AGE = 0, 120


def bucketize(
    value: Column, bands: Mapping[str, int | None], null_label: str | None = None
) -> Column:
    """Return the first label whose upper bound is >= the value. Nulls get ``null_label`` (default: the last label)."""
    *bounded_labels, last_label = bands
    label = F.when(value.isNull(), last_label if null_label is None else null_label)
    for name in bounded_labels:
        label = label.when(value <= bands[name], name)
    return label.otherwise(last_label)


def age_group(age_col: str = "age", null_label: str | None = None) -> Column:
    """Return the age group. Unless ``null_label`` is set, null ages map to '51+', matching the stored counters."""
    return bucketize(F.col(age_col), AGE_BANDS, null_label)


def completeness_score(fields: Sequence[str] = SCORED_FIELDS) -> Column:
    """Count how many of these fields are non-null. Empty strings count as populated."""
    return reduce(
        operator.add, (F.col(name).isNotNull().cast("int") for name in fields)
    )


def quality_label(score: Column) -> Column:
    """Map a completeness score to a label from 'Poor' to 'Complete'."""
    return bucketize(score, QUALITY_BANDS)


def full_name() -> Column:
    """Concatenate first and last name with a space. Nulls are skipped, so two nulls give an empty string."""
    return F.concat_ws(" ", "first_name", "last_name")


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or contains only spaces. Return null for null input."""
    return F.trim(text) == ""


def is_plausible_age() -> Column:
    """Check whether the age is within the valid range. Return null if the age is null."""
    return F.col("age").between(MIN_AGE, MAX_AGE)


def has_plausible_coordinates() -> Column:
    """Return false if either coordinate is out of range, otherwise null if either is null, otherwise true."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def rule_violation_flags() -> dict[str, Column]:
    """Return a boolean violation flag for each data quality rule. Nulls do not count as violations."""
    birth_date = parse_date_prefix("birth_date")
    years_since_birth = F.year(utc_date("injection_timestamp")) - F.year(birth_date)
    rules = {
        "bad_age": ~is_plausible_age(),
        "bad_birth_date": F.col("birth_date").isNotNull() & birth_date.isNull(),
        "age_mismatch": F.abs(F.col("age").cast("bigint") - years_since_birth) > 1,
        "bad_coordinates": ~has_plausible_coordinates(),
        "bad_email": ~F.col("email").rlike(r"\A[^@ ]+@[^@ ]+\z"),
    }
    return {
        name: F.coalesce(is_violated, F.lit(False))
        for name, is_violated in rules.items()
    }
