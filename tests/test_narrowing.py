"""Test that builds reduce the shuffle and storage size of trips losslessly."""

from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.samples import NAN, deliveries, create_df, publish, rows, trip
from tripmart.operators.narrowing import repartition_in_cents
from tripmart.plans import clean_layer, inputs
from tripmart.plans.trips import stage_trips
from tripmart.session import temporary_settings
from tripmart.sources.monthly import MonthlyFolder


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amounts_round_trip_whether_or_not_representable_in_cents(spark, ansi):
    amounts = [
        None,
        NAN,
        float("inf"),
        -1e308,
        5e-324,
        0.0,
        0.1 + 0.2,
        1.005,
        21.54,
        327.67,
        -327.67,
        327.675,
        327.68,
    ]
    df = create_df(
        spark,
        "`a.b` double, id int, c double",
        [(x, n, amounts[-n]) for n, x in enumerate(amounts)],
    )
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        shuffled = repartition_in_cents(df, 3, ["id"], ["a.b", "c"])
        assert (shuffled.dtypes, sorted(map(repr, shuffled.collect()))) == (
            df.dtypes,
            sorted(map(repr, df.collect())),
        )


def test_refresh_shuffles_cents_and_compresses_facts_losslessly(spark, tmp_path):
    republished = [
        trip(tip_amount=tip) for tip in (None, NAN, 0.0, -0.0, 2.5, 2.501, -2.5, 400.25)
    ] * 2
    warehouse = inputs.create_empty_warehouse(spark)
    with patch.object(
        clean_layer, "repartition_in_cents", wraps=repartition_in_cents
    ) as shuffle_spy:
        for trips in ([trip(vendor_id=2)], republished):
            warehouse.raw("yellow").load(
                MonthlyFolder(spark, publish(tmp_path, trips)), 2025, [1]
            )
            clean = warehouse.refresh_clean("yellow", 2025)
    assert rows(clean.read_staging()) == rows(
        stage_trips(deliveries(spark, republished))
    )
    (metadata,) = (
        pq.read_metadata(urlparse(file).path)
        for file in clean.read_facts().inputFiles()
    )
    assert (
        shuffle_spy.call_count,
        metadata.num_rows,
        metadata.row_group(0).column(0).compression,
    ) == (2, 6, "ZSTD")
