"""Tests for streaming jobs across micro-batches, restarts and replays."""

import uuid
from datetime import UTC, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import NAN, to_source_table, deliveries, publish, rows, trip
from tripmart.plans.star import VENDOR
from tripmart.plans.trips import stage_trips
from tripmart.schemas import STRING, columns
from tripmart.session import temporary_settings
from tripmart.streaming.base import (
    PUBLISHED_SCHEMA,
    infer_landing_schema,
    read_landing_stream,
)
from tripmart.streaming.demand import BusyPeriods, HourlyDemand
from tripmart.streaming.layers import MonthReplacement, RawIngest, Staging, StarUpsert
from tripmart.streaming.monitor import QualityMonitor
from tripmart.streaming.reversals import ReversalMatching


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one file to the landing directory and processes it with a new job instance.

    With ``crash``, an initial run fails after writing the batch but before Spark commits it to the checkpoint.
    """
    landing_dir = tmp_path / "landing"
    job_dir = str(tmp_path / "job")
    landing_dir.mkdir()

    def run_job(job_factory, trips, crash=False):
        pq.write_table(
            to_source_table(trips), landing_dir / f"{uuid.uuid4().hex}.parquet"
        )
        if crash:
            failing_job = job_factory(spark, job_dir)
            original_apply = failing_job.apply

            def apply_then_fail(batch_df, batch_id):
                original_apply(batch_df, batch_id)
                raise OSError("stopped on purpose")

            failing_job.apply = apply_then_fail
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                failing_job.catch_up(read_landing_stream(spark, str(landing_dir)))
        job = job_factory(spark, job_dir)
        job.catch_up(read_landing_stream(spark, str(landing_dir)))
        return job

    return run_job


def test_raw_ingest_processes_each_file_exactly_once(deliver, tmp_path):
    deliver(RawIngest, [trip(month=3, extra=NAN)] * 2)
    publish(tmp_path / "landing", [trip(month=1, minutes=-1)])
    parts_dir = tmp_path / "landing" / "yellow_tripdata_2025-05.parquet"
    parts_dir.mkdir()
    pq.write_table(
        to_source_table([trip()]).drop_columns(["file_name"]),
        parts_dir / "part-0.parquet",
    )
    raw_df = deliver(RawIngest, []).read()
    assert rows(raw_df, "source_year", "source_month", "extra") == [
        (2025, 1, 0.0),
        (2025, 3, None),
        (2025, 3, None),
        (2025, 5, 0.0),
    ]
    for month, url, ingested_at in rows(
        raw_df, "source_month", "source_file_url", "ingested_at"
    ):
        assert url.endswith(f"2025-{month:02d}.parquet")
        assert abs(datetime.now(UTC) - ingested_at.replace(tzinfo=UTC)) < timedelta(
            minutes=30
        )


def test_raw_ingest_supports_additive_schema_evolution(spark, tmp_path):
    landing_dir = tmp_path / "new files"
    job_dir = str(tmp_path / "job")
    (landing_dir / "nothing yet").mkdir(parents=True)

    def ingest_month(month, **extra_columns):
        table = to_source_table([trip(month=month)])
        for name, value in extra_columns.items():
            table = table.append_column(name, [[value]])
        pq.write_table(table, landing_dir / f"{month}.parquet")
        RawIngest(spark, job_dir).catch_up(
            read_landing_stream(
                spark, str(landing_dir), infer_landing_schema(spark, str(landing_dir))
            )
        )

    ingest_month(1)
    ingest_month(2, TripType=7)
    assert rows(RawIngest(spark, job_dir).read(), "source_month", "trip_type") == [
        (1, None),
        (2, 7),
    ]
    with pytest.raises(ValueError, match="TripType:string"):
        ingest_month(3, TripType="street")
    with pytest.raises(ValueError, match="another type"):
        RawIngest(spark, job_dir).catch_up(
            read_landing_stream(
                spark, str(landing_dir), columns(PUBLISHED_SCHEMA, TripType=STRING)
            )
        )


def test_month_replacement_keeps_latest_revision(spark, deliver, tmp_path):
    MonthReplacement(spark, str(tmp_path / "job")).start_from(
        deliveries(spark, [trip(month=1), trip(month=2)])
    )
    deliver(
        MonthReplacement,
        [trip(revision=2, vendor_id=20), trip(revision=1, vendor_id=10)],
        crash=True,
    )
    next_batch = [
        trip(revision=2, vendor_id=20),
        trip(month=3, revision=1, vendor_id=30),
    ]
    deliver(MonthReplacement, next_batch, crash=True)
    job = deliver(MonthReplacement, [trip(revision=1, vendor_id=11)])
    assert rows(
        job.read(), "substring(file_name, -10, 2)", "revision", "vendor_id"
    ) == [
        ("01", 2, 20),
        ("01", 2, 20),
        ("02", 0, 1),
        ("03", 1, 30),
    ]


def test_staging_deduplicates_regardless_of_lateness(spark, deliver):
    first_batch = [trip(), trip(), trip("2027-06-01 00:00", month=1), trip(minutes=0)]
    second_batch = [trip(month=12), trip("2002-01-07 00:00", month=12)]
    deliver(Staging, first_batch)
    job = deliver(Staging, second_batch, crash=True)
    assert rows(job.read()) == rows(
        stage_trips(deliveries(spark, first_batch + second_batch))
    )


def test_surrogate_keys_are_stable_across_upserts(deliver):
    star_upsert = partial(StarUpsert, year=2025)
    deliver(
        star_upsert,
        [trip("2025-05-01 00:00", vendor_id=7), trip("2024-12-31 00:00", vendor_id=6)],
    )
    job = deliver(
        star_upsert,
        [trip("2025-05-01 00:00", month=9, vendor_id=7), trip(vendor_id=1)],
        crash=True,
    )
    vendors = rows(job.read_dimensions()[VENDOR])
    assert vendors == [
        (1, 6, "unknown_vendor"),
        (2, 7, "unknown_vendor"),
        (3, 1, "vendor_1"),
    ]
    assert rows(job.read(), "trip_key", "vendor_id") == [(1, 7), (2, 1)]


def test_late_rows_still_raise_an_alert(deliver):
    def read_windows(job):
        return rows(
            job.read().where("month(window_start) = 3"),
            "hour(window_start)",
            "row_count",
            "alert",
        )

    valid = trip("2025-03-09 02:30")
    erroneous = trip("2025-03-09 05:59:59", passenger_count=0.0)
    job = deliver(
        QualityMonitor,
        [valid] * 19
        + [erroneous, trip("2027-01-01 00:00"), trip(tpep_pickup_datetime=None)],
    )
    assert read_windows(job) == [(hour, 20, False) for hour in (0, 6, 12, 18)]
    assert read_windows(deliver(QualityMonitor, [erroneous])) == [
        (hour, 21, True) for hour in (0, 6, 12, 18)
    ]


def test_hourly_demand_quarantines_early_and_late_trips(deliver):
    boundary = "2025-01-31 00:00"
    deliver(
        HourlyDemand,
        [
            trip(boundary),
            trip("2025-02-01 23:59:59", month=1),
            trip("2025-02-02 00:00", month=1),
        ],
    )
    february = [
        trip(boundary, month=2),
        trip(boundary, month=2, vendor_id=None),
        trip("2025-01-30 23:59:59", month=2),
    ]
    job = deliver(HourlyDemand, [*february, trip(month=2, minutes=0)], crash=True)
    assert rows(job.read()) == [
        (100, datetime(2025, 1, 31), 2, 30),
        (100, datetime(2025, 2, 1, 23), 1, 15),
    ]
    assert rows(job.set_aside.read(), "tpep_pickup_datetime") == [
        (datetime(2025, 1, 30, 23, 59, 59),),
        (datetime(2025, 2, 2),),
    ]


def test_late_trip_merges_two_busy_periods(deliver):
    times = ["2025-01-31 23:10", "2025-02-01 00:10", "2025-02-01 00:40:00.000001"]
    assert (
        deliver(BusyPeriods, [trip(time, month=1) for time in times]).read().count()
        == 3
    )
    job = deliver(
        BusyPeriods, [trip("2025-01-31 23:40", month=2), trip(times[1])], crash=True
    )
    first, second, third = map(datetime.fromisoformat, times)
    assert rows(job.read()) == [(100, first, second, 3, 45), (100, third, third, 1, 15)]


def test_batch_writes_only_affected_busy_periods(deliver):
    deliver(
        BusyPeriods,
        [trip("2025-01-05 10:00"), trip("2025-01-20 10:00"), trip("2025-01-31 23:50")],
    )
    job = deliver(BusyPeriods, [trip("2025-02-01 00:20"), trip("2025-02-10 08:00")])
    assert rows(job.versions.numbered().where("batch_id = 1"), "trips") == [(1,), (2,)]
    job = deliver(BusyPeriods, [trip("2025-01-20 10:30")])
    expected = [(1, 5, 1), (1, 20, 2), (1, 31, 2), (2, 10, 1)]
    assert (
        rows(job.read(), "month(first_pickup)", "day(first_pickup)", "trips")
        == expected
    )


def test_charge_reversal_pairs_are_written_exactly_once(deliver):
    def reversal(**overrides):
        return trip(total_amount=-15.0, payment_type=4, **overrides)

    first_batch = [
        reversal(),
        trip(total_amount=14.99),
        reversal(vendor_id=2),
        trip(vendor_id=2),
        reversal(vendor_id=None),
    ]
    assert deliver(ReversalMatching, first_batch).read().count() == 1
    second_batch = [
        trip(),
        trip(extra=1.0),
        reversal(month=9),
        reversal(extra=1.0),
        trip(vendor_id=2, payment_type=2),
    ]
    job = deliver(ReversalMatching, second_batch, crash=True)
    pairs = rows(
        job.read(),
        "vendor_id",
        "amount",
        "charge_payment_type_id",
        "reversal_payment_type_id",
    )
    assert pairs == [(1, 15, 1, 4)] * 4 + [(2, 15, 1, 4), (2, 15, 2, 4)]


def test_raw_ingest_splits_large_file_across_tasks(spark, deliver):
    trips = [trip(fare_amount=float(n)) for n in range(4000)]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        raw_df = deliver(RawIngest, trips).read()
    assert rows(raw_df, "fare_amount") == [(n,) for n in range(4000)]
    assert max(pq.read_metadata(file).num_rows for file in raw_df.inputFiles()) <= 2000
