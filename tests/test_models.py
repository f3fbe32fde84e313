"""Test the models for held-out accuracy, target leakage and handling of degenerate input."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.samples import deliveries, create_facts_df, create_df, rows, trip
from tripmart.models import classifiers, demand, duration, queries
from tripmart.models.queries import HELD_OUT_FROM
from tripmart.plans import inputs
from tripmart.scratch import materialize


@pytest.fixture(scope="module")
def trips(spark, medium_data):
    return materialize(inputs.trips(spark, medium_data))


def test_duration_model_beats_median_baseline_on_held_out_months(
    spark, medium_data, trips
):
    baseline = (
        trips.where(F.col("trip_date") < HELD_OUT_FROM)
        .agg(F.median("trip_duration_minutes"))
        .first()[0]
    )
    predictions = queries.duration_prediction(spark, medium_data)
    actual, predicted = np.array(
        rows(predictions, "double(trip_duration_minutes)", "predicted_minutes")
    ).T
    assert len(actual) == trips.where(F.col("trip_date") >= HELD_OUT_FROM).count()
    assert np.isfinite(predicted).all() and (predicted > 0).all()
    assert np.median(abs(actual - predicted)) <= 0.5 * np.median(abs(actual - baseline))


def test_duration_model_has_no_target_leakage_on_unseen_routes(spark):
    held_out = [
        trip("2025-12-01 03:00", minutes, pu_location_id=9, trip_distance=0.0)
        for minutes in (1, 900)
    ]
    predicted = duration.predict_held_out_durations(
        create_facts_df(spark, [trip(), *held_out]), HELD_OUT_FROM
    )
    assert rows(predicted, "predicted_minutes") == [(pytest.approx(12.5),)] * 2


def test_card_probabilities_beat_base_rate(spark, medium_data, trips):
    training = trips.where(
        (F.col("trip_date") < HELD_OUT_FROM) & F.col("payment_type_id").isin(1, 2)
    )
    base_rate = training.selectExpr("avg(int(payment_type_id = 1))").first()[0]
    scored = queries.payment_type_inference(spark, medium_data)
    payment_types, probabilities = np.array(
        rows(scored, "payment_type_id", "card_probability")
    ).T
    held_out = payment_types != 5
    assert (~held_out).sum() == trips.where("payment_type_id = 5").count()
    assert (
        held_out.sum()
        == trips.where("payment_type_id IN (1, 2)").count() - training.count()
    )
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    labels = payment_types[held_out] == 1
    assert np.mean((probabilities[held_out] - labels) ** 2) <= 0.5 * np.mean(
        (base_rate - labels) ** 2
    )


def test_models_return_no_rows_without_enough_training_data(spark):
    held_out = create_facts_df(
        spark, [trip("2025-12-01 00:00"), trip("2025-12-02 00:00", payment_type=0)]
    )
    assert duration.predict_held_out_durations(held_out, HELD_OUT_FROM).isEmpty()
    assert classifiers.infer_payment_type(held_out, HELD_OUT_FROM).isEmpty()
    assert demand.forecast_demand(
        held_out, date(2025, 12, 1), date(2026, 1, 1)
    ).isEmpty()
    assert demand.cluster_locations(held_out).isEmpty()


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, medium_data, trips
):
    forecast = rows(queries.demand_forecast(spark, medium_data))
    actual, baseline, predicted = np.array([row[2:] for row in forecast]).T
    history = trips.where("trip_date < '2025-12-01'")
    assert len(forecast) == 31 * history.select("pickup_location_id").distinct().count()
    assert (predicted >= 0).all()
    assert ((predicted - actual) ** 2).sum() <= 0.8 * ((baseline - actual) ** 2).sum()

    counts = {
        tuple(key): count
        for *key, count in trips.groupBy("pickup_location_id", "trip_date")
        .count()
        .collect()
    }
    for location, day, actual_count, baseline_count, _ in forecast:
        assert actual_count == counts.get((location, day), 0)
        assert baseline_count == counts.get(
            (location, date(2025, 11, 24) + timedelta(day.weekday())), 0
        )
    history_only_forecast = rows(
        demand.forecast_demand(history, date(2025, 12, 1), date(2026, 1, 1))
    )
    assert [row[4] for row in history_only_forecast] == pytest.approx(predicted)


def test_locations_are_assigned_to_nearest_centroid(spark, medium_data, trips):
    locations, counts, clusters, distances = map(
        np.array, zip(*rows(queries.location_clusters(spark, medium_data)))
    )
    hourly = (
        trips.groupBy("pickup_location_id", F.hour("pickup_datetime")).count().collect()
    )
    hourly_counts = {(location, hour): count for location, hour, count in hourly}
    pickups = np.array(
        [
            [hourly_counts.get((location, hour), 0) for hour in range(24)]
            for location in locations
        ]
    )
    profiles = pickups / counts[:, None]
    labels = np.unique(clusters)
    centroid_distances = np.array(
        [
            ((profiles - profiles[clusters == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in labels
        ]
    )

    assert profiles.sum(axis=1) == pytest.approx(1) and counts.min() >= 20
    assert [locations[clusters == label].min() for label in labels] == list(
        labels
    ) and len(labels) == 4
    assert distances == pytest.approx(centroid_distances.min(axis=0))
    assert (labels[centroid_distances.argmin(axis=0)] == clusters).all()
    assert distances.sum() <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    records = [
        trip(datetime(2025, 1, 1, hour), pu_location_id=location)
        for location, hour in [(1, 8), (2, 20), (3, 8)]
    ]
    assert rows(
        demand.cluster_locations(create_facts_df(spark, records), min_trips=1)
    ) == [(1, 1, 1, 0), (2, 1, 2, 0), (3, 1, 1, 0)]


def test_survival_matches_newtons_method(spark, medium_data):
    passengers = inputs.read_passengers(spark, medium_data)
    table = np.array(
        rows(passengers, "line_no", "survived", *classifiers.SURVIVAL_FEATURES), float
    )
    for column in table.T:
        non_null = np.sort(column[~np.isnan(column)])
        column[np.isnan(column)] = non_null[len(non_null) // 2]
    labels = table[:, 1] == 1
    features = np.column_stack([np.ones(len(table)), table[:, 2:]])
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            features.T * probs * (1 - probs) @ features, features.T @ (labels - probs)
        )
    scored = np.array(rows(queries.survival_classifier(spark, medium_data)))
    assert scored == pytest.approx(
        np.column_stack([table[:, 0], labels, probs]), abs=1e-7
    )


@pytest.mark.parametrize("outcomes", [(0, 0, 0), (0, 1, 1)])
def test_survival_returns_probabilities_for_single_class_or_separable_data(
    spark, outcomes
):
    schema = "line_no long, survived int, age double, fare double, parch int, pclass int, sib_sp int"
    passengers = create_df(
        spark,
        schema,
        [(n, outcome, 10.0 * n, None, 0, 3, n) for n, outcome in enumerate(outcomes)],
    )
    assert [
        row[2] for row in rows(classifiers.score_survival(passengers))
    ] == pytest.approx(outcomes, abs=0.01)
