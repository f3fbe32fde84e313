"""Test that a load writes each file to its partition without sorting."""

from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from tests.samples import publish, rows, trip
from tripmart.plans.warehouse import Warehouse
from tripmart.sources.monthly import MonthlyFolder, file_name


def test_backfill_lands_and_loads_compressed_files_without_sorting(
    spark, tmp_path, capsys
):
    months = [(2023, 12), (2024, 1)]
    source = publish(
        tmp_path / "published",
        [trip(file_name=file_name("yellow", *month)) for month in months],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), prefix="streamed_")
    partition_by = DataFrameWriter.partitionBy

    def explain_and_partition(writer, *columns):
        """Print the plan for the row ordering a partitioned write requires, then call ``partitionBy``."""
        writer._df.sortWithinPartitions(*columns).explain()
        return partition_by(writer, *columns)

    with patch.object(DataFrameWriter, "partitionBy", explain_and_partition):
        warehouse.backfill(MonthlyFolder(spark, source), "yellow", [2023, 2024])
    plans = capsys.readouterr().out
    assert (plans.count("Physical Plan"), plans.count("Sort [")) == (4, 0)
    assert rows(warehouse.raw("yellow").read(), "source_year", "source_month") == months
    part_files = (tmp_path / "warehouse").rglob("part-*")
    assert [
        pq.read_metadata(file).row_group(0).column(0).compression for file in part_files
    ] == ["ZSTD"] * 4
