"""Test that clean builds shuffle each trip once and assign the same keys as a full sort."""

import uuid
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest

from tests.samples import publish, rows, trip
from tripmart.operators import crowding, numbering
from tripmart.operators.constraints import ConstraintViolation
from tripmart.plans import star
from tripmart.plans.warehouse import Warehouse
from tripmart.scratch import materialize
from tripmart.session import temporary_settings
from tripmart.sources.monthly import ALL_MONTHS, MonthlyFolder, file_name


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        prefix=f"t{uuid.uuid4().hex}_",
        lands_files=False,
    )


@pytest.fixture
def load(spark, tmp_path, warehouse):
    def load_trips(trips):
        warehouse.load_raw(
            MonthlyFolder(spark, publish(tmp_path / "published", trips)),
            "yellow",
            2025,
            ALL_MONTHS,
        )
        return warehouse.raw("yellow")

    return load_trips


@pytest.fixture
def sorted_copies():
    """Yield a callable counting sorted trip copies materialized by row numbering, at about eight rows per task."""
    with patch.object(numbering, "materialize", wraps=materialize) as spy, patch.object(
        crowding, "ROWS_PER_TASK", 8
    ):
        yield lambda: sum(
            "pickup_datetime" in call.args[0].columns for call in spy.call_args_list
        )


def generate_year_boundary_trips(year: int = 2025) -> list[dict]:
    """Generate three trips per pickup time, in descending order. Some do not qualify for the fact table."""
    pickup_times = [datetime(year, 1, 3) - timedelta(hours=7 * n) for n in range(10)]
    return [
        trip(pickup, vendor_id=vendor)
        for pickup in pickup_times
        for vendor in (2, None, 1)
    ]


def assert_keys_match_full_sort(clean) -> None:
    assert rows(clean.read_facts()) == rows(
        star.build_facts(clean.read_staging(), clean.read_dimensions(), clean.year)
    )


def test_fact_decimal_overflow_is_rejected_before_staging_is_written(warehouse, load):
    non_fact_trips = [
        trip(vendor_id=None, total_amount=1e10),
        trip(minutes=0, total_amount=1e10),
    ]
    raw = load(
        [
            *non_fact_trips,
            trip(fare_amount=9_999_999_999.99),
            *[trip(tip_amount=-9_999_999_999.996)] * 2,
        ]
    )
    build = warehouse.builds("yellow", 2025).begin()
    with pytest.raises(ConstraintViolation, match=r"decimal\(12,2\): 1 found"):
        build.rebuild(raw)
    assert not build.staging.exists()


def test_trips_with_skewed_pickup_times_are_all_staged_and_numbered(
    warehouse, load, sorted_copies
):
    load(
        [
            *generate_year_boundary_trips(),
            *(trip("2025-01-02 12:00", fare_amount=float(n % 20)) for n in range(50)),
        ]
    )
    with temporary_settings(
        warehouse.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        clean = warehouse.build_clean("yellow", 2025)
    assert (
        clean.read_staging().count(),
        clean.read_facts().count(),
        sorted_copies(),
    ) == (50, 34, 1)
    assert_keys_match_full_sort(clean)


def test_refresh_assigns_fact_keys_without_extra_sort(warehouse, load, sorted_copies):
    load([trip()])
    warehouse.build_clean("yellow", 2025)
    load(generate_year_boundary_trips() * 2)
    clean = warehouse.refresh_clean("yellow", 2025)
    assert (clean.read_facts().count(), sorted_copies()) == (14, 0)
    assert_keys_match_full_sort(clean)


def test_restarted_build_does_not_sort_facts_in_either_attempt(
    warehouse, load, sorted_copies
):
    raw = load(generate_year_boundary_trips())
    first_build = warehouse.builds("yellow", 2025).begin()
    with patch.object(
        first_build.fact, "replace", side_effect=OSError("stopped on purpose")
    ), pytest.raises(OSError):
        first_build.rebuild(raw)
    clean = warehouse.refresh_clean("yellow", 2025)
    assert (clean.namespace, clean.read_facts().count(), sorted_copies()) == (
        first_build.namespace,
        14,
        0,
    )
    assert_keys_match_full_sort(clean)


def test_backfill_assigns_fact_keys_without_extra_sort(
    spark, tmp_path, warehouse, sorted_copies
):
    trips = [
        row | {"file_name": file_name("yellow", 2024, n % 12 + 1)}
        for n, row in enumerate(generate_year_boundary_trips(2024))
    ]
    reports = warehouse.backfill(
        MonthlyFolder(spark, publish(tmp_path / "published", trips)), "yellow", [2024]
    )
    assert (reports[2024].fact_rows, sorted_copies()) == (14, 0)
    assert_keys_match_full_sort(warehouse.clean("yellow", 2024))
