"""Tests that check reports against hand-calculated results on small synthetic datasets and on empty input."""

import pytest

from tests.samples import deliveries, create_facts_df, create_df, rows, trip
from tripmart.analytics import routes, summaries, trends
from tripmart.operators import graphs, profile, quantiles
from tripmart.plans.migration import MigratedStarSchema
from tripmart.plans.star import DIMENSIONS
from tripmart.plans.trips import stage_trips
from tripmart.quality import distributions, grain, profiles, repeats, sketches
from tripmart.schemas import FACT, SOURCE_MEASURES, SOURCE_COLUMNS
from tripmart.session import create_small_df


def test_net_revenue_subtracts_reversals_and_duplicate_versions(spark):
    versions = [trip(total_amount=total) for total in (20.0, -20.0, 15.0, 15.0, 12.0)]
    trips = [*versions, trip(vendor_id=2), trip(vendor_id=2, total_amount=-9.0)]
    assert rows(repeats.compute_net_revenue(deliveries(spark, trips), 2025)) == [
        (1, 1, 47, 20, 12, 15),
        (1, 2, 15, 0, 0, 15),
    ]


def test_drift_is_max_cdf_difference_between_consecutive_months(spark):
    fares = {1: (1, 2, 3, 4), 2: (3, 9), 4: (5,)}
    trips = [
        trip(f"2025-{month:02d}-01", fare_amount=float(fare))
        for month in fares
        for fare in fares[month]
    ]
    assert rows(distributions.compute_monthly_drift(create_facts_df(spark, trips))) == [
        (2, "fare_amount", 2, 4, 0.5),
        (2, "trip_distance", 2, 4, 0),
        (2, "trip_duration_minutes", 2, 4, 0),
    ]


def test_fare_outliers_exceed_six_deviations_on_routes_with_enough_trips(spark):
    trips = [trip(fare_amount=float(fare)) for fare in (8, 18, 19, 20, 21, 22, 33)]
    trips += [
        trip(do_location_id=5, fare_amount=float(fare)) for fare in (1, 2, 3, 900)
    ]
    outliers_df = distributions.find_route_fare_outliers(create_facts_df(spark, trips))
    assert rows(outliers_df, "fare_amount", "median_fare", "median_deviation") == [
        (33, 20, 2)
    ]


def test_trips_missing_one_location_are_allocated_proportionally(spark):
    endpoints = [(1, 2)] * 3 + [(1, 3)] + [(1, None)] * 4 + [(None, None), (9, None)]
    trips = [
        trip(pu_location_id=start, do_location_id=end, extra=float(n))
        for n, (start, end) in enumerate(endpoints)
    ]
    assert rows(
        routes.route_matrix_completion(deliveries(spark, trips), iterations=2)
    ) == [(1, 2, 3, 6), (1, 3, 1, 2)]


def test_year_over_year_compares_same_month_of_previous_year(spark):
    trips = [
        trip("2024-01-05", fare_amount=8.0),
        trip(fare_amount=5.0, payment_type=2),
        trip(),
        trip("2009-01-01"),
    ]
    result_df = trends.year_over_year(
        stage_trips(deliveries(spark, trips)), [2024, 2025]
    )
    assert rows(result_df) == [(2024, 1, 1, 8, 1, None), (2025, 1, 2, 10, 0.5, 1.25)]


def test_duplicates_are_traced_to_first_source_file(spark):
    trips = [trip(month=month) for month in (1, 1, 2, 2, 2)] + [
        trip(month=month, vendor_id=2) for month in (1, 2)
    ]
    duplicates_df = repeats.cross_file_duplicates(deliveries(spark, trips))
    january_file, february_file = (trip(month=month)["file_name"] for month in (1, 2))
    assert rows(duplicates_df) == [
        (january_file, january_file, 1, 1, 1),
        (january_file, february_file, 4, 2, 3),
    ]


def test_cleaning_impact_counts_nulled_defaulted_altered_and_unchanged_values(spark):
    trips = [
        trip(passenger_count=9.0, tip_amount=None),
        trip(passenger_count=1.5, tip_amount=1.005),
        trip(),
    ]
    impact = {
        name: counts
        for name, *counts in rows(profiles.cleaning_impact(deliveries(spark, trips)))
    }
    assert impact["passenger_count"] == [1, 0, 1, 1]
    assert impact["tip_amount"] == [0, 1, 1, 1]
    assert impact["extra"] == [0, 0, 0, 3]


@pytest.mark.parametrize(
    "report, count",
    [
        (profiles.cleaning_impact, 17),
        (sketches.distinct_profile, 21),
        (lambda raw_df: profile.null_counts(raw_df, SOURCE_COLUMNS), 20),
        (lambda raw_df: quantiles.upper_median(raw_df, SOURCE_MEASURES), 12),
        (
            lambda raw_df: grain.check_fact_grain(
                create_small_df(raw_df.sparkSession, [], FACT)
            ).drop("passed"),
            6,
        ),
        (
            lambda raw_df: summaries.fact_totals(
                create_small_df(raw_df.sparkSession, [], FACT)
            ),
            1,
        ),
    ],
)
def test_fixed_size_reports_keep_row_count_on_empty_input(spark, report, count):
    result_rows = report(deliveries(spark, [])).collect()
    assert len(result_rows) == count
    assert not any(
        value for row in result_rows for value in row if not isinstance(value, str)
    )


def test_migration_deduplicates_reassigns_keys_and_quarantines_invalid_rows(
    spark, tmp_path
):
    start = trip()["tpep_pickup_datetime"]
    end = trip()["tpep_dropoff_datetime"]

    def make_fact(trip_key, pickup_time, vendor_key):
        return (trip_key, None, pickup_time, end, vendor_key, 5, 5, 5, 2, *[None] * 6)

    archived_facts = [
        make_fact(7, end, 5),
        make_fact(7, end, 5),
        make_fact(None, start, 5),
        make_fact(8, None, 9),
        make_fact(9, start, 9),
    ]
    dimensions = {
        d: create_small_df(
            spark, [(5, 4, "a"), (5, 3, None), (9, None, "b")], d.schema()
        )
        for d in DIMENSIONS
    }
    target = MigratedStarSchema(spark, str(tmp_path))
    assert target.migrate(create_small_df(spark, archived_facts, FACT), dimensions) == (
        5,
        1,
        2,
        2,
    )
    assert rows(
        target.read(),
        "old_trip_key",
        "status",
        "trip_key",
        "vendor_id",
        "vendor_key",
        "trip_count",
    ) == [
        (7, "migrated", 2, 3, 1, 1),
        (8, "missing_time", None, None, None, None),
        (9, "unknown_member", None, None, None, None),
        (None, "migrated", 1, 3, 1, 1),
    ]


def test_iterative_job_removes_intermediate_checkpoints(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tripmart.scratch.shared_folder", lambda _: str(tmp_path))
    paths_df = graphs.shortest_paths(
        create_df(
            spark, "source int, target int, cost int", [(n, n + 1, 2) for n in range(4)]
        )
    )
    assert rows(paths_df.where("source = 0"), "target", "cost") == [
        (1, 2),
        (2, 4),
        (3, 6),
        (4, 8),
    ]
    assert len(list(tmp_path.glob("*/step-*"))) == 1
