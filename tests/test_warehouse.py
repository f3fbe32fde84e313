"""Tests for idempotency, failure recovery and preservation of existing data in loads, builds and merges."""

import uuid
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.samples import to_source_table, deliveries, create_df, publish, rows, trip
from tripmart.analytics import summaries
from tripmart.operators.constraints import ConstraintViolation
from tripmart.plans import clean_layer, contents, inputs, merges, queries, star
from tripmart.plans.clean_layer import CleanLayer, UnfinishedWork
from tripmart.plans.trips import stage_trips, trip_values
from tripmart.plans.warehouse import LoadReport, Warehouse
from tripmart.scratch import materialize
from tripmart.session import temporary_settings
from tripmart.sources.monthly import (
    ALL_MONTHS,
    MonthlyFolder,
    file_name,
    scan_monthly_parquet,
)

MEMBER_SCHEMA = "dimension string, member_key long, member_id int, member_name string"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), prefix=f"t{uuid.uuid4().hex}_")


@pytest.fixture
def serve(spark, tmp_path):
    """Return a function that publishes trips as monthly files, overwriting existing files for those months."""
    return lambda trips: MonthlyFolder(spark, publish(tmp_path / "published", trips))


def inject_partial_write_failure(table, method_name: str, predicate: str):
    """Patch a table's write method to write only the rows matching ``predicate`` and then raise."""
    original_write = getattr(table, method_name)

    def write_then_fail(df, *args):
        original_write(df.where(predicate), *args)
        raise OSError("stopped on purpose")

    return patch.object(table, method_name, write_then_fail)


def test_load_reuses_landing_files_unless_forced(warehouse, serve):
    raw = warehouse.raw("yellow")
    assert warehouse.load_raw(
        serve([trip(), trip(), trip(month=2)]), "yellow", 2025, [1, 2, 3]
    ) == {1: 2, 2: 1, 3: 0}
    february_rows = rows(raw.read().where("source_month = 2"))

    updated_source = serve([trip(vendor_id=2)])
    warehouse.load_raw(updated_source, "yellow", 2025, [1])
    assert rows(raw.read(), "source_month", "vendor_id") == [(1, 1), (1, 1), (2, 1)]
    warehouse.load_raw(updated_source, "yellow", 2025, [1], force=True)
    assert rows(raw.read(), "source_month", "vendor_id") == [(1, 2), (2, 1)]
    assert rows(raw.read().where("source_month = 2")) == february_rows
    assert rows(raw.read_deliveries(), "file_name") == [
        (file_name("yellow", 2025, month),) for month in (1, 2)
    ]


def test_empty_file_leaves_loaded_month_unchanged(warehouse, serve):
    raw = warehouse.raw("yellow")
    source = serve([trip()])
    raw.load(source, 2025, [1])
    initial_state = rows(raw.read()), raw.loaded_at(2025)
    pq.write_table(to_source_table([]), f"{source.root}/{file_name('yellow', 2025, 1)}")
    assert raw.load(source, 2025, [1], force=True) == {1: 0}
    assert (rows(raw.read()), raw.loaded_at(2025)) == initial_state


def test_retry_completes_interrupted_load(warehouse, serve):
    source = serve(
        [
            trip(month=month, vendor_id=vendor)
            for month in (1, 2, 3)
            for vendor in (1, 2)
        ]
    )
    initial_raw = warehouse.raw("yellow")
    initial_raw.load(source, 2025, [1, 2])
    with inject_partial_write_failure(
        initial_raw, "write_month", "vendor_id = 1"
    ), pytest.raises(OSError):
        initial_raw.load(source, 2025, [2, 4])

    retry_raw = warehouse.raw("yellow")
    with pytest.raises(UnfinishedWork, match=r"months \[2\]"):
        warehouse.build_clean("yellow", 2025)
    assert retry_raw.load_missing(source, 2025, [1, 2, 3, 4]) == {
        1: "skipped",
        2: "loaded",
        3: "loaded",
        4: "absent",
    }
    assert rows(retry_raw.read(), "source_month", "vendor_id") == [
        (m, v) for m in (1, 2, 3) for v in (1, 2)
    ]
    assert retry_raw.unfinished_months(2025) == []
    assert retry_raw.load_missing(source, 2025, [2, 3]) == {2: "skipped", 3: "skipped"}
    assert retry_raw.load_missing(source, 2025, [2], force=True) == {2: "loaded"}


def test_refresh_resumes_interrupted_build_and_rebuilds_after_reload(warehouse, serve):
    raw = warehouse.raw("yellow")
    duplicate_trip = trip(vendor_id=7)
    removed_trip = trip("2025-02-01 08:00", vendor_id=6)
    raw.load(
        serve(
            [
                duplicate_trip,
                {**duplicate_trip, "file_name": removed_trip["file_name"]},
                removed_trip,
            ]
        ),
        2025,
        [1, 2],
    )
    initial_clean = warehouse.clean("yellow", 2025)
    with inject_partial_write_failure(
        initial_clean.fact, "replace", "trip_key = 1"
    ), pytest.raises(OSError):
        initial_clean.rebuild(raw)

    clean = warehouse.clean("yellow", 2025)
    with pytest.raises(UnfinishedWork):
        clean.read_facts()
    staging_files = clean.staging.read().inputFiles()
    assert clean.refresh(raw) == 2
    assert clean.staging.read().inputFiles() == staging_files
    assert rows(clean.read_facts(), "trip_key", "vendor_key") == [(1, 2), (2, 1)]
    summary_df = summaries.vendor_summary(clean.read_facts(), clean.read_dimensions())
    assert rows(summary_df) == [("unknown_vendor", 2, 2.5, 15)]

    fact_files = clean.read_facts().inputFiles()
    clean.refresh(raw)
    assert clean.read_facts().inputFiles() == fact_files

    raw.load(
        serve([trip("2025-01-02 08:00", month=2, vendor_id=2)]), 2025, [2], force=True
    )
    clean.refresh(raw)
    assert rows(clean.read_trips(), "trip_key", "vendor_id") == [(1, 2), (2, 7)]
    vendors_df = warehouse.spark.table(f"{clean.namespace}.dim_vendor")
    assert rows(vendors_df) == [(1, 2, "vendor_2"), (2, 7, "unknown_vendor")]


def test_build_without_valid_trips_creates_six_empty_tables(warehouse, serve):
    warehouse.raw("yellow").load(serve([trip(minutes=0)]), 2025, [1])
    summary_df = contents.summarize_clean_tables(warehouse.build_clean("yellow", 2025))
    assert (
        rows(summary_df, "row_count", "max_key", "total_amount")
        == [(0, None, None)] * 6
    )


def test_duplicate_hash_fails_build(spark, warehouse):
    with patch.object(clean_layer, "distinct_trips", trip_values), pytest.raises(
        ConstraintViolation
    ):
        warehouse.clean("yellow", 2025).write_staging(
            deliveries(spark, [trip(), trip()])
        )


def test_clean_build_requires_all_months_and_propagates_failure(warehouse, serve):
    source = serve([trip(month=month) for month in ALL_MONTHS])
    with patch.object(CleanLayer, "rebuild", side_effect=OSError("stopped on purpose")):
        assert warehouse.load_and_build(
            source, "yellow", 2025, [9, 10, 11, 12]
        ) == LoadReport(4, 4, 4, False)
        with pytest.raises(OSError):
            warehouse.load_and_build(source, "yellow", 2025, range(1, 9))
    assert (
        len(list(Path(warehouse.root, "landing").glob("file_name=*/*.parquet"))) == 12
    )


def test_merge_into_staging_is_idempotent(spark, warehouse):
    staging = warehouse.clean("yellow", 2025).staging
    first_batch_df = deliveries(spark, [trip(), trip(), trip(minutes=0)])
    second_batch_df = deliveries(
        spark, [trip(month=9), trip(month=9), trip("2009-01-01 00:00", month=9)]
    )
    assert merges.merge_into_staging(staging, first_batch_df) == (3, 1, 0, 1, 1)
    assert merges.merge_into_staging(staging, second_batch_df) == (3, 0, 2, 1, 0)
    assert merges.merge_into_staging(staging, second_batch_df) == (3, 0, 3, 0, 0)
    assert rows(staging.read()) == rows(
        stage_trips(first_batch_df.union(second_batch_df))
    )


def test_revision_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    revisions = [
        [
            trip(vendor_id=1),
            trip(vendor_id=2),
            trip(vendor_id=2, tip_amount=1.0),
            trip("2025-06-01", vendor_id=3),
        ],
        [
            trip(vendor_id=1, revision=1, total_amount=99.0),
            trip(vendor_id=4, revision=1),
        ],
        [
            trip(vendor_id=1, revision=2),
            trip(vendor_id=2, revision=2),
            trip(vendor_id=None, revision=2),
        ],
    ]
    for name, order in {"forward": [0, 1, 2], "backward": [2, 1, 0, 1]}.items():
        current_trips = merges.CurrentTrips(spark, str(tmp_path / name))
        for revision in order:
            current_trips.upsert(deliveries(spark, revisions[revision]))
        assert rows(
            current_trips.read(), "vendor_id", "revision", "total_amount", "status"
        ) == [
            (1, 2, 15, "unchanged"),
            (2, 2, 15, "updated"),
            (3, 0, 15, "unchanged"),
            (4, 1, 15, "inserted"),
        ]
    files_before = current_trips.read().inputFiles()
    current_trips.upsert(deliveries(spark, revisions[0]))
    assert current_trips.read().inputFiles() == files_before


def test_upsert_members_preserves_surrogate_keys(spark):
    vendors = [
        (5, 2, "Zed"),
        (5, 2, None),
        (5, 2, "Éa"),
        (6, 2, "A"),
        (3, 1, "  "),
        (40, None, "lost"),
        (None, 7, "x"),
    ]
    existing_df = create_df(
        spark, MEMBER_SCHEMA, [("dim_vendor", *vendor) for vendor in vendors]
    )
    staged_df = stage_trips(
        deliveries(spark, [trip(vendor_id=vendor) for vendor in (7, 6, 2, None)])
    )
    merged_df = materialize(star.upsert_members(existing_df, staged_df))
    assert rows(merged_df) == [
        ("dim_dropoff_location", 1, 200, "dropoff_location_200", "inserted"),
        ("dim_payment_type", 1, 1, "credit_card", "inserted"),
        ("dim_pickup_location", 1, 100, "pickup_location_100", "inserted"),
        ("dim_vendor", 3, 1, "vendor_1", "updated"),
        ("dim_vendor", 5, 2, "Zed", "kept"),
        ("dim_vendor", 41, 6, "unknown_vendor", "inserted"),
        ("dim_vendor", 42, 7, "unknown_vendor", "inserted"),
    ]
    assert rows(star.upsert_members(merged_df.drop("status"), staged_df)) == [
        (*row[:4], "kept") for row in rows(merged_df)
    ]


def test_append_year_is_idempotent_after_partial_write(spark, tmp_path):
    staged_df = materialize(
        stage_trips(deliveries(spark, [trip(), trip("2025-05-01 00:00")]))
    )
    dimensions = star.split_members(materialize(star.build_members(staged_df)))
    history = merges.FactHistory(spark, str(tmp_path))
    history.start_from(
        create_df(
            spark, "trip_key long, trip_count int", [(9, None), (9, None), (None, 2)]
        )
    )
    archived_files = set(history.read().inputFiles())

    with inject_partial_write_failure(
        history.table, "replace_partitions", "trip_key = 10"
    ), pytest.raises(OSError):
        history.append_year(staged_df, dimensions, 2025)
    assert history.append_year(staged_df, dimensions, 2025)
    assert not history.append_year(staged_df, dimensions, 2025)
    assert rows(history.read(), "trip_key", "trip_count", "appended") == [
        (9, None, False),
        (9, None, False),
        (10, 1, True),
        (11, 1, True),
        (None, 2, False),
    ]
    assert archived_files < set(history.read().inputFiles())


def test_query_and_warehouse_build_assign_same_keys_for_skewed_day(spark, tmp_path):
    start = datetime(2025, 5, 5, 8)
    trips = [
        trip(
            start + timedelta(seconds=n % 7), fare_amount=float(n % 11), extra=float(n)
        )
        for n in range(32_000)
    ]
    pq.write_table(
        to_source_table([trip(), *trips]).drop_columns("revision"),
        tmp_path / "trip_records.parquet",
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        query_facts = (
            queries.fact_trip(spark, str(tmp_path)).toArrow().sort_by("trip_key")
        )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        warehouse_facts_df = (
            inputs.create_full_warehouse(spark, str(tmp_path))
            .clean("yellow", 2025)
            .read_facts()
        )
    assert query_facts.equals(warehouse_facts_df.toArrow().sort_by("trip_key"))
    assert query_facts["trip_key"].to_pylist() == list(range(1, 32_002))
    assert query_facts["pickup_datetime"].equals(query_facts["pickup_datetime"].sort())


def test_load_preserves_all_source_columns_and_build_reports_missing_columns(
    spark, warehouse, tmp_path
):
    columns = to_source_table([]).column_names
    green_table = (
        to_source_table([trip()])
        .rename_columns([name.replace("tpep", "lpep") for name in columns])
        .select(range(2, 22))
    )
    source = MonthlyFolder(spark, str(tmp_path))
    raw = warehouse.raw("green")
    for month, extra_columns in (
        (1, {"Zone": 3}),
        (2, {"Zone": 2.5, "Ehail Fee ($)": 1.5}),
    ):
        monthly_table = pa.table(
            green_table.to_pydict()
            | {name: [value] for name, value in extra_columns.items()}
        )
        pq.write_table(monthly_table, tmp_path / file_name("green", 2025, month))
        warehouse.load_raw(source, "green", 2025, [month])

    select_exprs = (
        "source_month",
        "day(lpep_pickup_datetime)",
        "tpep_pickup_datetime",
        "ehail_fee",
        "zone",
    )
    expected = [(1, 15, None, None, 3), (2, 15, None, 1.5, 2.5)]
    assert rows(raw.read(), *select_exprs) == expected
    assert (
        rows(
            scan_monthly_parquet(spark, source.root, "green", 2025, [1, 2]),
            *select_exprs,
        )
        == expected
    )
    assert rows(spark.table(raw.name), *select_exprs[:4]) == [
        row[:4] for row in expected
    ]
    with pytest.raises(ConstraintViolation, match=r"'tpep_pickup_datetime': \[1, 2\]"):
        warehouse.build_clean("green", 2025)


def test_corrupt_file_fails_only_its_month_and_preserves_existing_rows(
    warehouse, serve
):
    raw = warehouse.raw("yellow")
    source = serve([trip(month=month) for month in (1, 2, 3, 4)])
    warehouse.load_raw(source, "yellow", 2025, [3])
    march_loaded_at = raw.loaded_at(2025)[3]
    # Corrupt two files: February is not valid Parquet, and the new March file has a non-numeric vendor ID.
    Path(source.root, file_name("yellow", 2025, 2)).write_bytes(b"unreadable")
    pq.write_table(
        pa.table({"VendorID": ["x"]}), f"{source.root}/{file_name('yellow', 2025, 3)}"
    )
    with pytest.raises(Exception, match="2025-02"):
        warehouse.load_raw(source, "yellow", 2025, [1, 2, 3, 4], force=True)
    assert (
        list(raw.loaded_at(2025)) == [1, 3, 4]
        and raw.loaded_at(2025)[3] == march_loaded_at
    )
    assert rows(raw.read(), "source_month", "vendor_id") == [(1, 1), (3, 1), (4, 1)]


def test_published_build_stays_readable_when_new_build_fails_validation(
    warehouse, serve
):
    raw = warehouse.raw("yellow")
    builds = warehouse.builds("yellow", 2025)
    raw.load(serve([trip()]), 2025, [1])
    builds.rebuild(raw)
    raw.load(serve([trip(month=2, total_amount=1e10)]), 2025, [2])
    for _ in range(2):
        with pytest.raises(ConstraintViolation, match="decimal"):
            builds.refresh(raw)
    clean = warehouse.clean("yellow", 2025)
    assert (
        rows(clean.read_staging(), "total_amount")
        == rows(clean.read_trips(), "total_amount")
        == [(15,)]
    )
    with pytest.raises(ValueError, match="no earlier build"):
        builds.roll_back()
