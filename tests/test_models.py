"""Evaluate model predictions on held-out customers and on synthetic tables with known ground truth."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.operators.behaviour import (
    compute_anomaly_scores,
    predict_update_probabilities,
)
from rollcall.operators.imputation import estimate_ages, estimate_countries
from rollcall.operators.segments import assign_segments
from rollcall.plans import models
from rollcall.plans.common import current_events, events
from rollcall.plans.common_sql import OLDEST_FIRST
from tests.support import event, create_events_df, run_sql

DAY = 86_400
CENTRE_COLUMNS = ["centre_x", "centre_y", "centre_z"]


def is_held_out(user_id):
    return hashlib.sha256(user_id.encode()).hexdigest()[0] in "012"


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def to_unit_vectors(locations):
    latitude = np.radians(locations.latitude)
    longitude = np.radians(locations.longitude)
    return np.stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ],
        1,
    )


def check_segments(result):
    points = to_unit_vectors(result)
    assigned_distances = np.linalg.norm(
        points - result[CENTRE_COLUMNS].to_numpy(), axis=1
    )
    assert result.segment.between(0, 11).all()
    for segment, members in result.groupby("segment"):
        (centroid,) = members[CENTRE_COLUMNS].drop_duplicates().to_numpy()
        assert (
            assigned_distances <= np.linalg.norm(points - centroid, axis=1) + 1e-9
        ).all()
        assert (
            np.linalg.norm(points[result.segment == segment].mean(axis=0) - centroid)
            <= 0.02
        )
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 4 + 1e-20


def test_segments_are_compact_with_converged_centroids(spark, sample_dir):
    result = models.location_segments(spark, sample_dir).toPandas()
    valid_locations_df = current_events(spark, sample_dir).where(
        "abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    assert result.user_id.is_unique and len(result) == valid_locations_df.count()
    check_segments(result)


@pytest.mark.parametrize(
    "places",
    [
        pytest.param([(10.0, 20.0)] * 3, id="one place"),
        pytest.param(
            [(0.0, 180.0), (0.0, -180.0), (90.0, 5.0)], id="fewer places than segments"
        ),
        pytest.param(
            [(50 + n % 20 * 1e-4, 8 + n // 20 * 1e-4) for n in range(400)],
            id="one small town",
        ),
    ],
)
def test_segmentation_handles_edge_case_coordinates(spark, places):
    invalid_coords = [(None, 0.0), (91.0, 0.0), (0.0, float("nan"))]
    rows = [
        {"user_id": str(n), "latitude": lat, "longitude": lon}
        for n, (lat, lon) in enumerate(places + invalid_coords)
    ]
    result = assign_segments(create_events_df(spark, rows), 12).toPandas()
    assert len(result) == len(places)
    check_segments(result)


def test_age_imputation_beats_median_baseline_on_holdout(spark, sample_dir):
    result = models.impute_age(spark, sample_dir).toPandas()
    train, test = (result[result.data_split == split] for split in ("train", "test"))
    assert (result.age.between(0, 120) == (result.data_split != "missing")).all()
    assert (
        test.user_id.map(is_held_out).all() and not train.user_id.map(is_held_out).any()
    )
    assert (test.predicted_age - test.age).abs().mean() <= 0.4 * (
        train.age.median() - test.age
    ).abs().mean()


def test_country_imputation_beats_nationality_baseline_on_holdout(spark, sample_dir):
    nationalities_df = (
        current_events(spark, sample_dir)
        .select("user_id", "nationality")
        .fillna("unknown")
    )
    result = (
        models.impute_country(spark, sample_dir)
        .join(nationalities_df, "user_id")
        .toPandas()
    )
    train, test = (result[result.data_split == split] for split in ("train", "test"))
    country_by_nationality = train.groupby("nationality").country.agg(
        lambda countries: countries.mode().min()
    )
    assert result.predicted_country.isin(train.country).all()
    baseline_accuracy = (
        test.nationality.map(country_by_nationality) == test.country
    ).mean()
    assert (test.predicted_country == test.country).mean() >= baseline_accuracy + 0.1


def test_training_excludes_holdout_and_invalid_values(spark):
    users = [f"u{n}" for n in range(60)]
    rows = [
        {"user_id": user, "first_name": "Mira", "state": "North"}
        | (
            {"age": 90, "country": "Held"}
            if is_held_out(user)
            else {"age": 20, "country": "Learnt"}
        )
        for user in users
    ]
    rows += [
        {"user_id": "wrong", "first_name": "Mira", "age": 999, "country": " "},
        {"user_id": "", "state": "Unseen"},
    ]
    customers_df = create_events_df(spark, rows)
    assert [row.predicted_age for row in estimate_ages(customers_df).collect()] == [
        20.0
    ] * len(rows)
    assert [
        row.predicted_country for row in estimate_countries(customers_df).collect()
    ] == ["Learnt"] * len(rows)


def test_update_propensity_beats_event_count_baseline_without_leakage(
    spark, sample_dir
):
    result = (
        models.update_propensity(spark, sample_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert area_under_curve(result.probability, result.updated) > area_under_curve(
        result.past_events, result.updated
    )

    events_df = events(spark, sample_dir).withColumn(
        "micros", F.unix_micros("processing_timestamp")
    )
    max_micros = events_df.agg(F.max("micros")).first()[0]
    is_past = F.col("micros") <= max_micros - 14 * DAY * 10**6
    assert result.past_events.to_dict() == dict(
        events_df.where(is_past).distinct().groupBy("user_id").count().collect()
    )
    active_after_cutoff = {row.user_id for row in events_df.where(~is_past).collect()}
    assert set(result.index[result.updated]) == active_after_cutoff & set(result.index)
    masked_result = (
        predict_update_probabilities(
            events_df.where(is_past | (F.col("micros") == max_micros))
        )
        .toPandas()
        .set_index("user_id")
    )
    assert np.allclose(masked_result.sort_index().probability, result.probability)


@pytest.mark.parametrize("days", [16, 21, 28.5, 31, 365])
def test_update_propensity_is_no_worse_than_event_count_baseline_across_history_lengths(
    spark, sample_dir, days
):
    events_df = events(spark, Path(sample_dir).with_name("sf0.1"))
    epoch_seconds = F.unix_seconds("processing_timestamp")
    result = predict_update_probabilities(
        events_df.where(
            epoch_seconds >= events_df.agg(F.max(epoch_seconds)).first()[0] - days * DAY
        )
    ).toPandas()
    assert area_under_curve(result.probability, result.updated) >= area_under_curve(
        result.past_events, result.updated
    )
    assert result.probability.mean() == pytest.approx(result.updated.mean(), abs=0.15)


def test_injected_anomalies_are_flagged_with_reasons(spark):
    rng = random.Random(3)
    rows = [
        event(
            f"u{user}",
            time,
            user * 10 + n,
            time,
            first_name=rng.choice(["Mira", None]),
            city="Ayr",
        )
        for user in range(200)
        for n, time in enumerate(rng.sample(range(30 * DAY), rng.randint(1, 4)))
    ]
    for n in range(20):
        rows.append(event("flood", n, 10_000 + n, n, first_name="Mira", city="Ayr"))
        rows.append(
            event(
                "nomad",
                n * 3 * DAY,
                20_000 + n,
                n * 3 * DAY,
                first_name="Mira",
                city=f"Town {n}",
            )
        )
        rows.append(
            event(
                "shapeshifter",
                n * 3 * DAY,
                30_000 + n,
                n * 3 * DAY,
                first_name=f"Name {n}",
                city="Ayr",
            )
        )
    anomalies_df = compute_anomaly_scores(
        create_events_df(spark, rows + rows[:1] * 500)
    ).where("is_anomalous")
    assert dict(anomalies_df.select("user_id", "main_reason").collect()) == {
        "flood": "update_rate",
        "nomad": "moves",
        "shapeshifter": "field_changes",
    }


def test_anomaly_scores_match_pandas_reference(spark, odd_dir):
    rows = run_sql(
        f"SELECT DISTINCT * FROM profile_events ORDER BY {OLDEST_FIRST}", odd_dir
    ).to_pandas()
    by_user = rows.groupby("user_id")

    def count_changes(*fields):
        current = rows[list(fields)]
        previous = by_user[list(fields)].shift()
        return (current.notna() & previous.notna() & (current != previous)).sum(axis=1)

    updates = by_user.size() - 1
    days = (
        by_user.processing_timestamp.max() - by_user.processing_timestamp.min()
    ).dt.total_seconds() / DAY
    moves = (count_changes("country", "state", "city") > 0).groupby(rows.user_id).sum()
    field_changes = count_changes(
        "first_name",
        "last_name",
        "gender",
        "birth_date",
        "nationality",
        "email",
        "phone_number",
    )
    rates = [
        updates / (days + 1),
        moves / (updates + 5),
        field_changes.groupby(rows.user_id).sum() / (updates + 5),
    ]
    clipped_z_scores = [
        ((rate - rate.mean()) / rate.std(ddof=0)).clip(lower=0)
        for rate in map(np.log1p, rates)
    ]

    scores_df = models.anomalous_customers(spark, odd_dir).select(
        "user_id", "anomaly_score"
    )
    assert dict(scores_df.collect()) == pytest.approx(
        np.sqrt(sum(z**2 for z in clipped_z_scores)).to_dict()
    )


@pytest.mark.parametrize(
    "job, is_sound",
    [
        (models.location_segments, "segment BETWEEN 0 AND 11"),
        (models.impute_age, "predicted_age BETWEEN 0 AND 120"),
        (models.impute_country, "trim(predicted_country) != ''"),
        (models.update_propensity, "probability BETWEEN 0 AND 1"),
        (models.anomalous_customers, "anomaly_score BETWEEN 0 AND 100"),
    ],
)
def test_models_return_one_valid_prediction_per_customer_on_dirty_tables(
    spark, odd_dir, empty_dir, job, is_sound
):
    rows = job(spark, odd_dir).selectExpr("user_id", is_sound).collect()
    assert (
        rows and len(dict(rows)) == len(rows) and all(is_valid for _, is_valid in rows)
    )
    assert job(spark, empty_dir).isEmpty()
