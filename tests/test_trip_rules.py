"""Tests for trip cleaning, validation and deduplication against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.samples import NAN, deliveries, rows, trip
from tripmart.functions.names import snake_case
from tripmart.plans.trips import clean_trips, select_fact_trips, stage_trips
from tripmart.quality import faults
from tripmart.schemas import STAGING
from tripmart.session import temporary_settings


@pytest.mark.parametrize(
    "name, expected",
    [
        ("VendorID", "vendor_id"),
        ("PULocationID", "pu_location_id"),
        ("MTATax", "mta_tax"),
        ("tpepPickupDatetime", "tpep_pickup_datetime"),
        (" Trip Distance (mi)", "trip_distance_mi"),
        ("__Zone2B__", "zone2_b"),
        ("Año", "a_o"),
    ],
)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


@pytest.mark.parametrize(
    "source, cleaned, cases",
    [
        (
            "passenger_count",
            "passenger_count",
            {
                0: None,
                0.5: None,
                1: 1,
                2.5: 2,
                2.7: 3,
                3.5: 4,
                8: 8,
                8.4: None,
                NAN: None,
            },
        ),
        (
            "ratecode_id",
            "rate_code_id",
            {-1: None, 0: None, 0.4: 0, 1.5: 2, 99: 99, NAN: None},
        ),
        ("pu_location_id", "pickup_location_id", {-1: None, 0: None, 999: 999}),
        ("payment_type", "payment_type_id", {None: 5, -1: 5, 0: 5, 2: 2, 7: 7}),
        (
            "store_and_fwd_flag",
            "store_and_fwd_flag",
            {"": None, "  ": None, " y ": "y", "N\t": "N\t", "\xa0N": "\xa0N"},
        ),
        (
            "trip_distance",
            "trip_distance",
            {0: 0, 1.005: Decimal("1.01"), -0.004: None, NAN: None},
        ),
        (
            "tip_amount",
            "tip_amount",
            {
                None: 0,
                NAN: 0,
                -0.004: 0,
                -0.005: Decimal("-0.01"),
                20.345: Decimal("20.35"),
                1e15: 10**15,
            },
        ),
    ],
)
def test_column_cleaning_rules(spark, source, cleaned, cases):
    raw_df = deliveries(
        spark,
        [
            trip(revision=case_id, **{source: value})
            for case_id, value in enumerate(cases)
        ],
    )
    assert rows(clean_trips(raw_df, keep=["revision"]), "revision", cleaned) == list(
        enumerate(cases.values())
    )


def test_duration_uses_wall_clock_time(spark):
    trips = [
        trip("2025-03-09 01:50", 80),
        trip("2025-03-09 02:30", 40),
        trip("2025-11-02 00:30", 120),
        trip("2025-12-31 23:59", 0.005),
        trip("2025-06-01 00:00", -0.005),
    ]
    assert rows(
        clean_trips(deliveries(spark, trips)), "trip_date", "trip_duration_minutes"
    ) == [
        (date(2025, 3, 9), 40),
        (date(2025, 3, 9), 80),
        (date(2025, 6, 1), Decimal("-0.01")),
        (date(2025, 11, 2), 120),
        (date(2025, 12, 31), Decimal("0.01")),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "change", [{"fare_amount": 1e18}, {"extra": float("inf")}, {"payment_type": 2**40}]
)
def test_staging_column_overflow_fails_job(spark, ansi, change):
    error_pattern = "does not fit|NUMERIC_VALUE_OUT_OF_RANGE"
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match=error_pattern
    ):
        clean_trips(deliveries(spark, [trip(**change)])).collect()


def test_fact_measure_overflow_passes_staging_but_fails_fact_selection(spark):
    staged_df = stage_trips(deliveries(spark, [trip(fare_amount=1e10)]))
    assert rows(staged_df, "fare_amount") == [(10**10,)]
    with pytest.raises(Exception, match="fare_amount does not fit"):
        select_fact_trips(staged_df, 2025).collect()


@pytest.mark.parametrize(
    "first, second, staged_rows",
    [
        ({"month": 1}, {"month": 7}, 1),
        ({"store_and_fwd_flag": None}, {"store_and_fwd_flag": ""}, 1),
        ({"extra": None}, {"extra": NAN}, 1),
        ({"extra": 0.0}, {"extra": -0.0}, 1),
        ({"store_and_fwd_flag": None}, {"store_and_fwd_flag": " "}, 2),
        ({"extra": None}, {"extra": 0.0}, 2),
        ({"extra": None, "mta_tax": 1.0}, {"extra": 1.0, "mta_tax": None}, 2),
    ],
)
def test_deduplication_equality_rules(spark, first, second, staged_rows):
    pair = [trip(**first), trip(**second)]
    staged_df = stage_trips(deliveries(spark, pair * 2))
    individual_hashes = {
        stage_trips(deliveries(spark, [row])).first().trip_hash for row in pair
    }
    assert staged_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in STAGING
    ]
    assert rows(staged_df, "trip_hash") == sorted(
        (trip_hash,) for trip_hash in individual_hashes
    )
    assert len(individual_hashes) == staged_rows


def test_facts_require_vendor_and_pickup_in_target_year(spark):
    trips = [
        trip("2024-12-31 23:59"),
        trip("2025-12-31 23:59"),
        trip("2026-01-01 00:00"),
        trip(vendor_id=None),
    ]
    staged_df = stage_trips(deliveries(spark, trips))
    assert staged_df.count() == 4
    assert rows(select_fact_trips(staged_df, 2025), "trip_date") == [
        (date(2025, 12, 31),)
    ]


def test_erroneous_and_rejected_rows_are_different_sets(spark):
    cases = [
        ({}, False, None),
        ({"tip_amount": -2.0}, True, None),
        ({"passenger_count": 0.0}, True, None),
        ({"fare_amount": -0.004}, True, None),
        (
            {"fare_amount": None, "total_amount": NAN, "passenger_count": 9.0},
            False,
            None,
        ),
        (
            {"fare_amount": -0.005, "total_amount": -1.0},
            True,
            "negative_fare,negative_total",
        ),
        ({"minutes": 0}, True, "time_inverted"),
        (
            {"tpep_pickup_datetime": None, "pu_location_id": 0},
            False,
            "no_pickup_time,bad_pickup_location",
        ),
        (
            {"do_location_id": None, "trip_distance": NAN},
            True,
            "bad_dropoff_location,bad_distance",
        ),
    ]
    raw_df = deliveries(
        spark,
        [trip(vendor_id=n, **overrides) for n, (overrides, _, _) in enumerate(cases)],
    )
    assert rows(faults.flag_erroneous_trips(raw_df), "vendor_id") == [
        (n,) for n, case in enumerate(cases) if case[1]
    ]
    assert rows(faults.find_rejected_trips(raw_df), "vendor_id", "reasons") == [
        (n, case[2]) for n, case in enumerate(cases) if case[2]
    ]
    assert rows(stage_trips(raw_df), "vendor_id") == [
        (n,) for n, case in enumerate(cases) if not case[2]
    ]
