"""Test that sketches and samples match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.samples import rows
from tripmart.analytics.queries import stratified_trip_sample
from tripmart.plans import inputs
from tripmart.quality import queries
from tripmart.quality.sketches import PERCENTILES
from tripmart.schemas import MEASURES, SOURCE_COLUMNS


def identity(row) -> tuple:
    return tuple(None if row[name] == "" else row[name] for name in SOURCE_COLUMNS)


@pytest.fixture(scope="module")
def raw(spark, medium_data):
    return inputs.deliveries(spark, medium_data).toArrow().to_pylist()


@pytest.fixture(scope="module")
def trips(spark, medium_data):
    return inputs.trips(spark, medium_data).toArrow().to_pylist()


def test_distinct_estimates(spark, medium_data, raw):
    values = defaultdict(list)
    for row in raw:
        for scope in (row["file_name"], "all"):
            values[scope, "whole_row"].append(identity(row))
            for name in SOURCE_COLUMNS:
                values[scope, name] += [] if row[name] is None else [row[name]]
    profile = rows(queries.approx_distinct_profile(spark, medium_data))
    assert [row[:2] for row in profile] == sorted(values)
    for scope, name, count, estimate in profile:
        assert count == len(values[scope, name])
        assert estimate == pytest.approx(len(set(values[scope, name])), rel=0.05, abs=2)


def test_quantile_estimates(spark, medium_data, trips):
    values = {
        (month, name): sorted(
            trip[name] for trip in trips if trip["trip_date"].month == month
        )
        for month in range(1, 13)
        for name in MEASURES
    }
    estimates = rows(queries.approx_measure_quantiles(spark, medium_data))
    assert [row[:3] for row in estimates] == sorted(
        (*key, pct) for key in values for pct in PERCENTILES
    )
    for month, name, pct, count, estimate in estimates:
        sorted_values = values[month, name]
        assert count == len(sorted_values) and estimate in sorted_values
        assert bisect_left(sorted_values, estimate) <= (pct / 100 + 0.001) * count + 1
        assert bisect_right(sorted_values, estimate) >= (pct / 100 - 0.001) * count - 1


def test_heavy_hitter_routes(spark, medium_data, raw):
    routes = ((row["pu_location_id"] or 0, row["do_location_id"] or 0) for row in raw)
    counts = Counter(route for route in routes if min(route) > 0)
    estimates = {
        (a, b): estimate
        for a, b, estimate in queries.approx_heavy_routes(spark, medium_data).collect()
    }
    assert (
        {route for route, count in counts.items() if count >= 0.002 * counts.total()}
        <= set(estimates)
        != set()
    )
    for route, estimate in estimates.items():
        assert counts[route] >= 0.001 * counts.total()
        assert abs(estimate - counts[route]) <= math.ceil(0.0005 * counts.total())


def test_known_trips_are_never_reported_as_new(spark, medium_data, raw):
    known = set(map(identity, raw))
    republished = defaultdict(set)
    for row in (
        inputs.deliveries(spark, medium_data, inputs.REVISIONS).toArrow().to_pylist()
    ):
        republished[row["file_name"], row["revision"]].add(identity(row))
    estimates = rows(queries.approx_known_trips(spark, medium_data))
    assert [row[:2] for row in estimates] == sorted(republished)
    for name, revision, count, estimated_new in estimates:
        exact_new = len(republished[name, revision] - known)
        assert count == len(republished[name, revision])
        assert 0.98 * exact_new - 3 <= estimated_new <= exact_new


def test_sample_covers_every_stratum_uniformly(spark, medium_data, trips):
    strata = defaultdict(list)
    sampled_times = defaultdict(list)
    for trip in trips:
        strata[trip["trip_date"].month, trip["vendor_id"]].append(
            trip["pickup_datetime"]
        )
    sample = stratified_trip_sample(spark, medium_data).collect()
    for row in sample:
        sampled_times[row.trip_month, row.vendor_id].append(row.pickup_datetime)
    assert sum(row.weight for row in sample) == pytest.approx(len(trips))
    for stratum, times in strata.items():
        size = math.ceil(len(times) / 100)
        assert len(sampled_times[stratum]) == size and Counter(
            sampled_times[stratum]
        ) <= Counter(times)
        for rank, time in enumerate(sorted(sampled_times[stratum])):
            assert abs(
                rank / size - bisect_left(sorted(times), time) / len(times)
            ) <= 2.5 / math.sqrt(size)
