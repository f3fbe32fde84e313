"""Tests for the query plan properties that determine scalability."""

import re
from unittest.mock import patch

import pytest

from tests.samples import create_facts_df, create_df, rows, trip
from tripmart.analytics import queries as analytics
from tripmart.analytics import timelines
from tripmart.operators import crowding
from tripmart.operators.constraints import check_unique
from tripmart.operators.copies import dedup_by_key, find_duplicate_rows, filter_by_keys
from tripmart.plans import inputs, star
from tripmart.plans import queries as plans
from tripmart.plans.trips import distinct_trips, hash_and_clean
from tripmart.quality import queries as quality
from tripmart.quality.profiles import profile_raw_quality
from tripmart.scratch import materialize
from tripmart.session import temporary_settings
from tripmart.sources.monthly import file_name
from tripmart.sources.tables import DateClusteredTable

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT = 8000


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "query",
    [
        analytics.vendor_summary,
        analytics.star_cube,
        analytics.trips_in_progress,
        analytics.next_pickup_wait,
        quality.upper_median,
        quality.monthly_drift,
        quality.reconcile_counts,
        quality.duplicate_rows,
    ],
)
def test_reports_scan_once_and_avoid_expensive_operators(
    spark, small_data, final_plan, query
):
    plan = final_plan(query(spark, small_data))
    assert plan.count("FileScan") == 1
    assert not re.search("Cartesian|NestedLoop|Python|md5", plan)


def test_staging_shuffles_once_after_partial_aggregation(spark, small_data, final_plan):
    plan = final_plan(inputs.staged(spark, small_data))
    operators = re.findall(r"HashAggregate|SortAggregate|Exchange|Filter ", plan)
    assert operators == ["HashAggregate", "Exchange", "HashAggregate", "Filter "]


@pytest.mark.parametrize(
    "threshold, first_step", [("10MB", "Join"), ("1b", "HashAggregate")]
)
def test_deduplication_precedes_shuffle_joins(
    spark, small_data, capsys, threshold, first_step
):
    raw_df = inputs.deliveries(spark, small_data)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        filter_by_keys(
            distinct_trips(raw_df), raw_df.select("vendor_id").distinct()
        ).explain()
    assert re.findall("Join|HashAggregate", capsys.readouterr().out)[-1] == first_step


def test_month_filter_is_pushed_down(spark, small_data, final_plan):
    (month_df,) = inputs.source(spark, small_data).fetch([file_name("yellow", 2025, 3)])
    assert re.search(r"PushedFilters: .*EqualTo\(file_name", final_plan(month_df))


@pytest.mark.parametrize("threshold, broadcasts", [("10MB", 4), ("1b", 0)])
def test_dimensions_are_broadcast_only_below_threshold(
    spark, small_data, final_plan, threshold, broadcasts
):
    trips_df = inputs.read_valid_rows(spark, small_data)
    dimensions = star.split_members(materialize(star.build_members(trips_df)))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            final_plan(star.lookup_keys(trips_df, dimensions)).count(
                "BroadcastHashJoin"
            )
            == broadcasts
        )


def staging_as_it_is_written(spark, data_dir):
    df = distinct_trips(inputs.deliveries(spark, data_dir)).repartition(
        "tpep_pickup_datetime"
    )
    return (
        hash_and_clean(df)
        .selectExpr("*", "month(trip_date) AS month")
        .sortWithinPartitions("month", "trip_date")
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.typed_trips,
        plans.valid_trips,
        staging_as_it_is_written,
        inputs.trips,
        quality.total_amount_audit,
    ],
)
def test_wide_projection_codegen_stays_under_jit_limit(
    spark, small_data, capsys, query
):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        query(spark, small_data).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT
    )


@pytest.mark.parametrize("max_values, shuffled_sides", [(1000, 0), (10, 2)])
def test_late_key_lookup_does_not_shuffle_old_partitions(
    spark, tmp_path, final_plan, max_values, shuffled_sides
):
    history_df = spark.range(3650).selectExpr(
        "DATE '2025-01-01' + int(id % 365) AS trip_date", "id"
    )
    table = DateClusteredTable(spark, str(tmp_path), history_df.schema)
    table.replace(history_df)
    keys_df = materialize(
        history_df.where("month(trip_date) = 12 OR id IN (0, 40, 80)")
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = table.probe(keys_df, max_values=max_values)
        plan = final_plan(matched_df)
    assert matched_df.count() == 313
    assert table.probe(keys_df, "left_anti", max_values).count() == 900 - 3
    assert (
        plan.count("BroadcastHashJoin"),
        plan.count("Exchange hashpartitioning"),
    ) == (1, shuffled_sides)


@pytest.mark.parametrize("query", [plans.dedup_by_key, analytics.trips_with_labels])
def test_query_uses_one_scan_one_shuffle_and_no_joins(
    spark, small_data, final_plan, query
):
    plan = final_plan(query(spark, small_data))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_quality_profile_shuffles_hashes_instead_of_full_rows(
    spark, small_data, final_plan
):
    plan = final_plan(profile_raw_quality(inputs.deliveries(spark, small_data)))
    shuffle_keys = [
        re.findall(r"(\w+)#", shuffle)
        for shuffle in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]
    assert shuffle_keys == [["file_name"], ["file_name", "hash_1", "hash_2", "mask"]]


def test_uniqueness_check_compares_full_rows_only_for_duplicate_keys(
    spark, small_data, capsys
):
    check_unique(
        inputs.table(spark, small_data, "archive_facts"), ["trip_key"]
    ).explain()
    operators = re.findall(
        "BroadcastHashJoin|Exchange hashpartitioning", capsys.readouterr().out
    )
    assert operators[-1] == "BroadcastHashJoin"


@pytest.mark.parametrize(
    "query", [quality.negative_amount_trips, quality.no_passenger_trips]
)
def test_less_than_filters_are_pushed_down(spark, small_data, final_plan, query):
    assert re.search(r"PushedFilters: .*LessThan", final_plan(query(spark, small_data)))


def test_next_pickup_wait_reuses_exchange_for_slot_aggregates(spark, final_plan):
    df = create_facts_df(
        spark,
        [
            trip(minutes=10),
            trip("2025-01-15 10:15", pu_location_id=200, do_location_id=100),
        ],
    )
    waits_df = timelines.next_pickup_wait(df)
    assert re.search(
        r"ReusedExchange .*Exchange hashpartitioning\(hash#\w+, slot#",
        final_plan(waits_df),
    )
    assert rows(waits_df) == [(100, 1, 0, None), (200, 1, 1, 300.0)]


def test_dedup_sorts_map_side_only_for_skewed_keys(spark, final_plan):
    versions_df = spark.range(60).selectExpr(
        "if(id < 30, id div 2, NULL) AS key", "id AS version"
    )
    with patch.object(crowding, "ROWS_PER_TASK", 10):
        uniform_df, skewed_df = (
            dedup_by_key(df, ["key"], ["version"])
            for df in (versions_df.where("version < 30"), versions_df)
        )
    plan = final_plan(uniform_df)
    assert re.findall("Sort|Exchange", plan)[-1] == "Exchange" and re.search(
        r"hashpartitioning\(\S+, 3\)", plan
    )
    assert re.findall("Sort|Exchange", final_plan(skewed_df))[-1] == "Sort"
    assert rows(skewed_df) == [*((key, 2 * key + 1) for key in range(15)), (None, 59)]


def test_duplicate_detection_aggregates_map_side_only_for_skewed_rows(
    spark, final_plan
):
    df = create_df(spark, "value double", [(0.0,), (-0.0,), (1.0,), *[(None,)] * 30])
    with patch.object(crowding, "ROWS_PER_TASK", 10):
        uniform_df = find_duplicate_rows(df.dropna())
        skewed_df = find_duplicate_rows(df)
    assert re.findall("Aggregate|Exchange", final_plan(uniform_df))[-1] == "Exchange"
    assert re.findall("Aggregate|Exchange", final_plan(skewed_df))[-1] == "Aggregate"
    assert rows(skewed_df) == [(0.0,), *[(None,)] * 29]
