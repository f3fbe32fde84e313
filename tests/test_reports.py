"""Tests for reports, using dense synthetic trips to exercise bucket boundaries."""

import itertools
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.samples import deliveries, create_facts_df, create_df, rows, trip
from tripmart.analytics import summaries, timelines, trends
from tripmart.plans.star import PAYMENT_TYPE, VENDOR
from tripmart.plans.trips import clean_trips
from tripmart.quality import distributions, repeats
from tripmart.quality.near_duplicates import find_near_duplicate_clusters

HOUR = timedelta(hours=1)


def test_near_duplicate_clusters_match_brute_force(spark):
    rng = random.Random(7)
    before_midnight = datetime(2025, 5, 31, 23, 45)
    scattered_trips = [
        trip(
            before_midnight
            + timedelta(seconds=rng.randrange(0, 1800, 5), microseconds=n % 7 // 6),
            minutes=rng.randrange(60, 1200, 5) / 60,
            vendor_id=rng.choice([1, 1, 2]),
            total_amount=float(n),
        )
        for n in range(400)
    ]
    time_cols = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
    clustered_trips = [
        centre
        | {"vendor_id": 3}
        | {
            name: centre[name] + timedelta(seconds=rng.randrange(20))
            for name in time_cols
        }
        for centre in scattered_trips[:80] * 12
    ]
    trips_df = create_facts_df(spark, scattered_trips + clustered_trips)
    points = rows(
        trips_df, "vendor_id", "pickup_datetime", "dropoff_datetime", "total_amount"
    )
    assert len(set(points)) == len(points)
    cluster_by_point = {point: frozenset([point]) for point in points}
    for a, b in itertools.combinations(points, 2):
        if a[0] == b[0] and max(abs(a[1] - b[1]), abs(a[2] - b[2])) <= timedelta(
            seconds=60
        ):
            merged = cluster_by_point[a] | cluster_by_point[b]
            cluster_by_point |= dict.fromkeys(merged, merged)
    expected = []
    for cluster in {
        cluster for cluster in cluster_by_point.values() if len(cluster) > 1
    }:
        vendors, pickups, dropoffs, totals = zip(*cluster)
        expected.append(
            (
                vendors[0],
                100,
                200,
                min(pickups),
                max(pickups),
                min(dropoffs),
                len(cluster),
                sum(totals) - max(totals),
            )
        )
    assert len(expected) > 30
    assert rows(find_near_duplicate_clusters(trips_df)) == sorted(expected)
    assert rows(find_near_duplicate_clusters(trips_df, cells_per_stretch=1)) == sorted(
        expected
    )


def test_trips_in_progress_matches_brute_force(spark):
    rng = random.Random(8)
    base_time = datetime(2025, 12, 31, 12)
    trips = [
        trip(
            base_time + timedelta(minutes=rng.randrange(0, 720, 20)),
            rng.choice([0.01, 20, 40, 60]),
            extra=n,
        )
        for n in range(40)
    ]
    trips_df = create_facts_df(
        spark, [*trips, trip("2025-12-30 22:30", 150), trip("2025-12-31 06:00", 5000)]
    )
    intervals = rows(trips_df, "pickup_datetime", "dropoff_datetime")
    expected = []
    for start in (datetime(2025, 12, 30) + hours * HOUR for hours in range(48)):
        overlaps = [
            (max(a, start), min(b, start + HOUR))
            for a, b in intervals
            if a < start + HOUR and b > start
        ]
        if overlaps:
            peak = max(
                sum(a <= instant < b for a, b in overlaps) for instant, _ in overlaps
            )
            expected.append(
                (
                    start,
                    len(overlaps),
                    pytest.approx(sum((b - a).total_seconds() for a, b in overlaps)),
                    peak,
                )
            )
    assert rows(timelines.trips_in_progress(trips_df, 2025)) == expected


def test_next_pickup_wait_matches_brute_force(spark):
    rng = random.Random(9)
    trips = [
        trip(
            datetime(2025, 3, 8) + timedelta(minutes=rng.randrange(0, 3000, 10)),
            minutes=rng.choice([10, 20, 9.999]),
            vendor_id=rng.choice([1, 2]),
            pu_location_id=rng.choice([1, 2]),
            do_location_id=rng.choice([1, 2, 3]),
            extra=float(n),
        )
        for n in range(300)
    ]
    waits = defaultdict(list)
    for arrival in trips:
        gaps = (
            (
                other["tpep_pickup_datetime"] - arrival["tpep_dropoff_datetime"]
            ).total_seconds()
            for other in trips
            if (other["vendor_id"], other["pu_location_id"])
            == (arrival["vendor_id"], arrival["do_location_id"])
        )
        waits[arrival["do_location_id"]].append(
            min((wait for wait in gaps if 0 <= wait <= 3600), default=None)
        )
    expected = []
    for location, location_waits in sorted(waits.items()):
        matched = [wait for wait in location_waits if wait is not None]
        mean = pytest.approx(statistics.mean(matched)) if matched else None
        expected.append((location, len(location_waits), len(matched), mean))
    for slot_seconds in (1, 60, 86_400):
        assert (
            rows(
                timelines.next_pickup_wait(
                    create_facts_df(spark, trips), slot_seconds=slot_seconds
                )
            )
            == expected
        )


def test_feed_gap_must_exceed_six_hours(spark):
    times = [
        "2025-03-09 00:00",
        "2025-03-09 06:00",
        "2025-03-09 12:00:00.000001",
        "2025-03-09 13:00",
    ]
    gaps_df = timelines.vendor_feed_gaps(
        create_facts_df(
            spark, [*map(trip, times), trip("2025-03-09 09:00", vendor_id=2)]
        )
    )
    assert rows(gaps_df) == [
        (1, *map(datetime.fromisoformat, times[1:3]), pytest.approx(6))
    ]


def test_duration_limits_stop_after_ten_iterations(spark):
    durations = {
        1: [7.0],
        2: [0.07] * 30,
        3: [10.0] * 100 + [3.0**power for power in range(3, 15)],
    }
    trips = [
        trip(minutes=minutes, pu_location_id=location, extra=float(n))
        for location, values in durations.items()
        for n, minutes in enumerate(values)
    ]
    assert rows(
        distributions.compute_duration_limits(create_facts_df(spark, trips))
    ) == [
        (1, 1, 1, 7, 7, 7.0, 0),
        (2, 30, 30, Decimal("0.07"), Decimal("0.07"), 0.07, 0),
        (3, 112, 102, 10, 81, pytest.approx(1108 / 102), 10),
    ]


def test_distance_imputation_falls_back_to_coarser_groups(spark):
    def impute_distances(known):
        missing = [
            (1, 1, None),
            (1, 9, -1.0),
            (1, None, None),
            (None, 1, None),
            (9, 9, None),
        ]
        trips = [
            trip(pu_location_id=a, do_location_id=b, trip_distance=miles)
            for a, b, miles in known + missing
        ]
        imputed_df = distributions.impute_route_median(
            clean_trips(deliveries(spark, trips))
        )
        return [row[3:] for row in rows(imputed_df)]

    assert impute_distances(
        [(1, 1, 1.0), (1, 1, 2.0), (1, None, 3.0), (1, 2, 4.0), *[(None, 1, 50.0)] * 4]
    ) == [
        (1, 1, 2, "route"),
        (1, 9, 3, "pickup"),
        (1, None, 3, "pickup"),
        (9, 9, 50, "overall"),
        (None, 1, 50, "overall"),
    ]
    assert {row[2:] for row in impute_distances([])} == {(None, "none")}


def test_tip_band_boundaries_are_exact(spark):
    fares_and_tips = [
        (0.35, 0.07),
        (0.35, 0.06),
        (10.0, 0.0),
        (10.0, 500.0),
        (0.0, 1.0),
        (10.0, -1.0),
    ]
    trips_df = create_facts_df(
        spark, [trip(fare_amount=fare, tip_amount=tip) for fare, tip in fares_and_tips]
    )
    assert rows(trends.tip_distribution(trips_df), "band", "vendor_share") == [
        (band, 0.25) for band in (0, 15, 20, 50)
    ]


def test_each_revision_is_diffed_against_previous_revision(spark):
    original_df = deliveries(spark, [trip(), trip(), trip(month=2), trip(month=5)])
    revised_df = deliveries(
        spark,
        [
            trip(revision=2),
            trip(revision=5, vendor_id=2),
            trip(month=2, revision=1),
            trip(month=3, revision=1),
        ],
    )
    changes = rows(
        repeats.diff_revisions(original_df, revised_df),
        "revision",
        "vendor_id",
        "copies_before",
        "copies_after",
    )
    assert changes == [(1, 1, 0, 1), (2, 1, 2, 1), (5, 1, 1, 0), (5, 2, 0, 1)]


def test_fact_with_unmatched_dimension_key_gets_null_label(spark):
    facts_df = create_facts_df(spark, [trip()]).selectExpr(
        "*", "1 AS vendor_key", "9 AS payment_type_key"
    )
    dimensions = {
        d: create_df(spark, f"{d.key} int, {d.name} string", [(1, "held")])
        for d in (VENDOR, PAYMENT_TYPE)
    }
    assert rows(
        summaries.trips_with_labels(facts_df, dimensions),
        VENDOR.name,
        PAYMENT_TYPE.name,
    ) == [("held", None)]
    assert rows(summaries.payment_summary(facts_df, dimensions)) == [(None, 1, 15)]


def test_summaries_handle_empty_fact_table(spark):
    empty_df = create_facts_df(spark, [trip(vendor_id=None)]).selectExpr(
        "*", "1 AS trip_count"
    )
    assert rows(summaries.fact_totals(empty_df)) == [(0, None, None, None, None)]
    assert summaries.star_cube(empty_df).isEmpty()
