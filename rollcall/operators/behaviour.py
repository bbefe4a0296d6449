"""Models of customer update behaviour: update propensity and anomaly detection."""

import math
from collections.abc import Sequence
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.clock import MICROS_PER_DAY, SECONDS_PER_DAY, seconds_between
from rollcall.model import EVENT_ID, GEOGRAPHY, USER_KEY
from rollcall.operators.history import get_latest_processing_micros, with_previous_event
from rollcall.sources.scratch import materialize

# Exponential decay time constant: an event this many days old has 1/e the weight of a new one.
_DECAY_DAYS = 7
# Prior means for the intercept and the weights of event count, recent activity and days inactive.
_PRIOR_WEIGHTS = np.array([-1.0, 1.0, 0.0, 0.0])
# Lower bound on the baseline model's slope, so more events never reduce the predicted probability.
_MIN_SLOPE = 0.05
# Two uninformative features raise the log likelihood by more than this in about 1 in 3,000 fits.
_CHANCE_LEAD = 8.0
# Fields that rarely change for a real person.
_PERSONAL_FIELDS = (
    "first_name",
    "last_name",
    "gender",
    "birth_date",
    "nationality",
    "email",
    "phone_number",
)


def predict_update_probabilities(
    events: DataFrame, horizon_days: int = 14
) -> DataFrame:
    """Backtest each customer's probability of sending an update in the ``horizon_days`` ending at the latest event.

    Two logistic models are trained at an earlier cutoff, one more horizon back or halfway through a shorter history,
    so no data leaks from the prediction window. The baseline uses only the event count; the full model adds recency
    features and is weighted only to the extent that its training likelihood gain exceeds what chance could explain.
    """
    days_ago = (
        get_latest_processing_micros(events) - F.unix_micros("processing_timestamp")
    ) / MICROS_PER_DAY
    history_days = (events.agg(F.max(days_ago)).first()[0] or 0) - horizon_days
    label_days = min(horizon_days, max(history_days / 2, 1))
    event_age = F.col("days_ago")
    customers = materialize(
        events.select(*USER_KEY, *EVENT_ID)
        .distinct()
        .withColumn("days_ago", days_ago)
        .groupBy(*USER_KEY)
        .agg(
            F.count_if(event_age >= horizon_days).alias("past_events"),
            F.bool_or(event_age < horizon_days).alias("updated"),
            _aggregate_activity(event_age - horizon_days).alias("now"),
            _aggregate_activity(event_age - horizon_days - label_days).alias("earlier"),
        )
        .filter("past_events > 0")
    )
    # Rounded log features have low cardinality, so any number of examples aggregates to a small table of counts.
    binned_counts = (
        customers.filter("earlier.events > 0")
        .groupBy(*(F.round(feature, 1) for feature in _build_features("earlier")))
        .agg(F.count("*"), F.count_if(F.col("now.events") > F.col("earlier.events")))
    )
    intercept, *weights = _fit_with_shrinkage(
        np.array(sorted(binned_counts.collect())).reshape(-1, 5)
    ).tolist()
    # The odds of at least one event scale linearly with time, assuming exponentially distributed customer rates.
    log_odds = (
        intercept
        + math.log(horizon_days / label_days)
        + sum(map(mul, _build_features("now"), weights))
    )
    return customers.select(
        *USER_KEY,
        "past_events",
        "updated",
        (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def _fit_with_shrinkage(binned_counts: np.ndarray) -> np.ndarray:
    """Fit the full model with positive-part James-Stein shrinkage towards the baseline that uses only event count."""
    features = np.insert(binned_counts[:, :-2], 0, 1, axis=1)
    trials = binned_counts[:, -2]
    successes = binned_counts[:, -1]
    full_weights, full_log_likelihood = _fit_logistic(features, trials, successes)
    baseline_weights, baseline_log_likelihood = _fit_logistic(
        features * [1, 1, 0, 0], trials, successes
    )
    baseline_weights[1] = max(baseline_weights[1], _MIN_SLOPE)
    blend_factor = 1 - _CHANCE_LEAD / max(
        full_log_likelihood - baseline_log_likelihood, _CHANCE_LEAD
    )
    return baseline_weights + blend_factor * (full_weights - baseline_weights)


def _fit_logistic(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the MAP weights under a unit Gaussian prior and their log likelihood. Steps use a bound on the Hessian."""
    weights = _PRIOR_WEIGHTS.copy()
    inv_hessian_bound = np.linalg.inv(
        features.T * trials @ features / 4 + np.eye(len(weights))
    )
    for _ in range(200):
        expected = trials * (1 + np.tanh(features @ weights / 2)) / 2
        weights += inv_hessian_bound @ (
            features.T @ (successes - expected) - (weights - _PRIOR_WEIGHTS)
        )
    return weights, successes @ features @ weights - trials @ np.logaddexp(
        0, features @ weights
    )


def _aggregate_activity(days_before_cutoff: Column) -> Column:
    """Aggregate the events at or before a cutoff into their count, time-decayed count and days since the last one."""
    event_age = F.when(days_before_cutoff >= 0, days_before_cutoff)
    return F.struct(
        F.count(event_age).alias("events"),
        F.sum(F.exp(-event_age / _DECAY_DAYS)).alias("recent"),
        F.min(event_age).alias("days_silent"),
    )


def _build_features(activity_column: str) -> list[Column]:
    return [
        F.log1p(F.col(activity_column)[name])
        for name in ("events", "recent", "days_silent")
    ]


def compute_anomaly_scores(events: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score how far each customer's rates of updates, location changes and personal field changes exceed the mean.

    Each rate is log-transformed and converted to a z-score, floored at zero. ``anomaly_score`` is the L2 norm of the
    three z-scores and ``main_reason`` names the largest. A field that only becomes null does not count as changed.
    """
    active_days = (
        seconds_between(F.min("processing_timestamp"), F.max("processing_timestamp"))
        / SECONDS_PER_DAY
    )
    # Change detection only needs equality, so shuffle each field's hash instead of its text.
    hashes = {
        name: F.when(F.col(name).isNotNull(), F.xxhash64(name))
        for name in (*GEOGRAPHY, *_PERSONAL_FIELDS)
    }
    customers = materialize(
        with_previous_event(events.withColumns(hashes), list(hashes))
        .groupBy(*USER_KEY)
        .agg(
            F.count("before").alias("update_count"),
            (F.count("before") / (active_days + 1)).alias("updates_per_day"),
            F.count_if(_count_changed_fields(GEOGRAPHY) > 0).alias("move_count"),
            F.sum(_count_changed_fields(_PERSONAL_FIELDS)).alias("field_changes"),
        )
    )
    # Smooth with a pseudocount of no-change updates, so one move in a single update does not give an extreme rate.
    smoothed_updates = F.col("update_count") + 5
    rates = {
        "update_rate": F.log1p("updates_per_day"),
        "moves": F.log1p(F.col("move_count") / smoothed_updates),
        "field_changes": F.log1p(F.col("field_changes") / smoothed_updates),
    }
    rate_stats = customers.agg(
        *(F.array(F.avg(rate), F.stddev_pop(rate)) for rate in rates.values())
    ).first()
    z_scores = {
        name: F.greatest((rate - mean) / stddev, F.lit(0.0)) if stddev else F.lit(0.0)
        for (name, rate), (mean, stddev) in zip(rates.items(), rate_stats)
    }
    score = F.sqrt(sum(value * value for value in z_scores.values()))
    components = (
        F.struct(value.alias("excess"), F.lit(name).alias("name"))
        for name, value in z_scores.items()
    )
    reason = F.when(score > 0, F.greatest(*components)["name"])
    return customers.withColumns(
        {
            "anomaly_score": score,
            "main_reason": reason,
            "is_anomalous": score >= threshold,
        }
    )


def _count_changed_fields(fields: Sequence[str]) -> Column:
    return sum(
        F.when(F.col(name) != F.col("before")[name], 1).otherwise(0) for name in fields
    )
