"""End-to-end CLI tests, from monthly files to reports."""

import uuid
from datetime import datetime

import pytest

from tests.samples import publish, rows, trip
from tripmart.cli import JDBC_URL_ENV_VAR, main


@pytest.fixture(scope="module")
def published(tmp_path_factory):
    trips = [
        trip(datetime(2025, month, day), vendor_id=day)
        for month in range(1, 13)
        for day in (1, 2)
    ]
    return publish(tmp_path_factory.mktemp("published"), trips)


@pytest.fixture(scope="module")
def warehouse(spark, published, tmp_path_factory):
    """Load a warehouse in two runs and return its CLI arguments, with a prefix not yet in the catalog."""
    prefix = f"c{uuid.uuid4().hex}_"
    arguments = [
        "--warehouse",
        str(tmp_path_factory.mktemp("warehouse")),
        "--prefix",
        prefix,
    ]
    assert main(["load", *arguments, "--folder", published, "--months", "1", "2"]) == 0
    assert main(["accept", *arguments]) == 1
    assert main(["catch-up", *arguments, "--folder", published]) == 0
    return [*arguments[:-1], f"later_{prefix}"]


def test_acceptance_and_sql_work_from_a_fresh_catalog(spark, warehouse, tmp_path):
    assert main(["accept", *warehouse]) == 0
    statement = "SELECT vendor_name, count(*) AS n FROM fact_trip JOIN dim_vendor USING (vendor_key) GROUP BY ALL"
    main(["sql", *warehouse, statement, "--csv", str(tmp_path / "result")])
    assert rows(spark.read.csv(str(tmp_path / "result"), header=True)) == [
        ("vendor_1", "12"),
        ("vendor_2", "12"),
    ]


def test_report_prints_table(warehouse, capsys):
    assert main(["report", *warehouse, "vendor_summary"]) == 0
    output_lines = [
        line.replace(" ", "") for line in capsys.readouterr().out.splitlines()
    ]
    assert output_lines[3:5] == ["|vendor_1|12|2.50|15.00|", "|vendor_2|12|2.50|15.00|"]


def test_invalid_requests_print_error_messages(warehouse, published, capsys):
    assert main(["load", *warehouse, "--folder", published, "--months", "13"]) == 2
    assert main(["report", *warehouse, "--year", "2024", "vendor_summary"]) == 2
    stderr = capsys.readouterr().err
    assert "months run from 1 to 12" in stderr and "has no complete build" in stderr


def test_export(warehouse, monkeypatch, capsys):
    monkeypatch.setenv(
        JDBC_URL_ENV_VAR, f"jdbc:derby:memory:cli_{uuid.uuid4().hex};create=true"
    )
    main(
        [
            "export",
            *warehouse,
            "--schema",
            "raw",
            "--table",
            "trips",
            "--mode",
            "replace",
        ]
    )
    assert "24 rows exported" in capsys.readouterr().out


def test_stream(spark, published, tmp_path):
    main(
        [
            "stream",
            "raw",
            "--landing",
            published,
            "--root",
            str(tmp_path),
            "--files-per-batch",
            "5",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "raw")).count() == 24
