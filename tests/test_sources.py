"""Tests for data sources: monthly files, stored tables, CSV and JDBC."""

import csv
import io
import random
import uuid
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.samples import NAN, create_df, publish, rows, trip
from tripmart import scratch
from tripmart.plans import inputs, queries
from tripmart.plans.passengers import HEADER, impute_passenger_file
from tripmart.sources import catalog, storage
from tripmart.sources.csv_files import parse_csv_lines, scan_csv, scan_export, sink_csv
from tripmart.sources.journal import Journal
from tripmart.sources.monthly import validate_months, scan_monthly_parquet
from tripmart.sources.tables import DateClusteredTable, Table, cluster_by_day

# Synthetic strings that exercise CSV edge cases.
EDGE_CASE_STRINGS = [
    None,
    " ",
    "a,b",
    '"',
    '""x',
    'say "hi"',
    "back\\slash\\",
    "N\t",
    "\xa0Ｎ",
    "#1",
    "long " * 3000,
]


@pytest.mark.parametrize("months", [[], [0], [13], [1.5], "1", None])
def test_invalid_month_lists_are_rejected(months):
    with pytest.raises(ValueError):
        validate_months(months)


def test_monthly_files_with_different_schemas_are_unioned(spark, tmp_path):
    publish(tmp_path, [trip(extra=NAN)])
    legacy_table = pa.table(
        {
            "Passenger_Count": pa.array([2], pa.int64()),
            "vendorId": pa.array([7], pa.int64()),
        }
    )
    pq.write_table(legacy_table, tmp_path / "yellow_tripdata_2025-02.parquet")
    scanned_df = scan_monthly_parquet(spark, str(tmp_path), "yellow", 2025, [1, 2, 3])
    assert rows(
        scanned_df,
        "source_month",
        "vendor_id",
        "passenger_count",
        "extra",
        "cbd_congestion_fee",
    ) == [
        (1, 1, 1.0, None, 0.0),
        (2, 7, 2.0, None, None),
    ]
    with pytest.raises(FileNotFoundError):
        scan_monthly_parquet(spark, str(tmp_path), "green", 2025, [1])


def test_journal_ignores_partial_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.read() == {}
    journal.write({"step": 1})
    # Write truncated JSON to simulate a crash mid-write.
    (tmp_path / "00000002.json").write_text('{"step": ')
    assert journal.read() == {"step": 1}
    journal.write({"step": 3})
    assert journal.read() == {"step": 3}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    class FakeClusterSession:
        conf = {"spark.master": "local-cluster[2,1,1024]"}
        sparkContext = type("Context", (), {"getCheckpointDir": lambda self: None})()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(FakeClusterSession())
    FakeClusterSession.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.shared_folder(FakeClusterSession()) == "hdfs:///shared"


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(outer_df).inputFiles()
    assert scoped_files and not any(
        storage.exists(spark, file) for file in scoped_files
    )
    assert outer_df.count() == 3


def test_table_writes_conform_to_schema_and_update_catalog(spark, tmp_path):
    name = f"n{uuid.uuid4().hex}.things"
    schema = StructType.fromDDL("id long, copies int, part int")
    path = f"{tmp_path}/with space/things"
    table = Table(
        spark, path, schema, name=name, partition_by=["part"], defaults={"copies": 1}
    )
    assert rows(table.read()) == []
    table.append(create_df(spark, "part int, id int", [(1, 10), (2, 20)]))
    table.replace_partitions(
        create_df(spark, "part int, id int, copies int", [(2, 21, 5), (3, 30, 5)])
    )
    assert (
        rows(table.read())
        == rows(spark.table(name))
        == [(10, 1, 1), (21, 5, 2), (30, 5, 3)]
    )
    table.replace(create_df(spark, "part int, id int", [(4, 40)]))
    assert rows(table.read()) == rows(spark.table(name)) == [(40, 1, 4)]
    with pytest.raises(ValueError, match="belongs to"):
        catalog.create_namespace(spark, name.split(".")[0], f"{tmp_path}/elsewhere")


def test_read_period_prunes_partitions(spark, tmp_path):
    days_df = spark.range(3650).selectExpr(
        "DATE '2025-01-01' + int(id % 365) AS trip_date", "id"
    )
    table = DateClusteredTable(spark, str(tmp_path / "days"), days_df.schema)
    table.replace(cluster_by_day(days_df, "trip_date"))
    assert table.read_period(date(2025, 12, 1), date(2026, 1, 1)).count() == 310
    assert table.read_period(date(2024, 2, 28), date(2027, 1, 1)).count() == 3650
    assert table.read_period(date(2025, 3, 1), date(2025, 3, 1)).count() == 0

    # Corrupt the other month partitions so the read fails unless they are pruned.
    for file in (tmp_path / "days").glob("*/*.parquet"):
        if file.parent.name != "trip_month=2":
            file.write_bytes(b"unreadable")
    assert (
        rows(table.read_period(date(2025, 2, 28), date(2025, 3, 1)), "trip_date")
        == [(date(2025, 2, 28),)] * 10
    )


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    strings = [*EDGE_CASE_STRINGS, "two\nlines", "dos\r\nlines", "bare\rreturn", "\n"]
    records = [
        (text, datetime(2025, 3, 9, 2, 30, 0, n), Decimal("-0.05") * n)
        for n, text in enumerate(strings)
    ]
    df = create_df(
        spark, "text string, time timestamp_ntz, amount decimal(20,2)", records
    )
    for export_df in (df, df.select("text"), df.limit(0)):
        sink_csv(export_df, str(tmp_path / "export"))
        assert rows(
            scan_export(spark, str(tmp_path / "export"), export_df.schema)
        ) == rows(export_df)


def test_csv_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for target in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            sink_csv(spark.range(1), str(target))
    assert notes_path.read_text() == "keep me"


def test_csv_parser_reads_stdlib_writer_output(spark):
    rng = random.Random(5)
    strings = EDGE_CASE_STRINGS + [
        "".join(rng.choices('a ,"\\ñ', k=rng.randrange(1, 6))) for _ in range(200)
    ]
    records = [(n, *rng.choices(strings, k=3)) for n in range(600)]

    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    lines_df = create_df(
        spark,
        "n int, text string",
        [(n, to_csv_line(fields)) for n, *fields in records],
    )
    schema = StructType.fromDDL("a string, b string, c string")
    assert (
        rows(parse_csv_lines(lines_df, "text", "a,b,c", schema, keep=["n"])) == records
    )


def test_malformed_numbers_become_null_without_affecting_other_fields(spark):
    cases = {
        " 7 , 1.5e1 ,007": (7, 15.0, "007"),
        "NA,NaN,x,surplus": (None, None, "x"),
        "2.5,Infinity": (None, None, None),
        "99999999999,1e999,": (None, None, None),
        '-3,4d,""': (-3, None, None),
        " ": (None, None, None),
    }
    lines_df = create_df(
        spark, "n int, text string", list(enumerate([*cases, "", "i,d,t"]))
    )
    parsed_df = parse_csv_lines(
        lines_df,
        "text",
        "i,d,t",
        StructType.fromDDL("i int, d double, t string"),
        keep=["n"],
    )
    assert rows(parsed_df) == [(n, *values) for n, values in enumerate(cases.values())]


def test_passenger_csv_parsing_matches_stdlib_reader(spark, medium_data):
    def try_cast(text, field_type):
        try:
            return (
                None
                if text == "" or (text == "NaN" and field_type is float)
                else field_type(text)
            )
        except ValueError:
            return None

    field_types = (int, int, int, str, float, int, int, str, float, str)
    expected = [
        (
            line_no,
            *map(
                try_cast,
                next(csv.reader([text])) + [""] * len(field_types),
                field_types,
            ),
        )
        for line_no, text in rows(inputs.table(spark, medium_data, "passenger_csv"))
        if text not in ("", HEADER)
    ]
    assert rows(queries.scan_csv(spark, medium_data)) == expected


def test_passenger_imputation_resolves_columns_by_header_name(spark, tmp_path):
    # Synthetic passengers with a non-standard column order.
    source_path = tmp_path / "passengers.csv"
    source_path.write_text(
        "Name,Fare,Survived,Pclass,Age,SibSp,Parch\n"
        '"One, A",1,0,3,10,,0\n'
        '"Two, ""B""",2,1,3,?,,0\n\n'
        "Three,3,1,1,30,,2\n"
        "Four,4,1,1,20\n"
        "Five,NA,0\n"
    )
    assert rows(
        impute_passenger_file(
            spark, str(source_path), str(tmp_path / "filled"), header=None
        )
    ) == [
        (10.0, 1.0, 0, 3, None, 0),
        (20.0, 2.0, 0, 3, None, 1),
        (20.0, 3.0, 0, 3, None, 0),
        (20.0, 4.0, 0, 1, None, 1),
        (30.0, 3.0, 2, 1, None, 1),
    ]
    headers = {
        part.read_text().splitlines()[0] for part in (tmp_path / "filled").glob("*.csv")
    }
    assert headers == {"Age,Fare,Parch,Pclass,SibSp,Survived"}
    assert dict(scan_csv(spark, str(source_path)).dtypes)["Survived"] == "int"
    with pytest.raises(ValueError, match="no header"):
        scan_csv(spark, str(source_path), StructType.fromDDL("Cabin string"))


@pytest.mark.parametrize("before, after", [([HEADER], []), ([], [HEADER]), ([], [])])
def test_imputation_is_independent_of_header_position(spark, tmp_path, before, after):
    # Synthetic passengers; one record contains the header text in a quoted field.
    records = [f'1,0,3,A,10,0,0,T,1,"see,{HEADER}"', "2,1,1,B,,1,2,T,5,"]
    (tmp_path / "source.csv").write_text("\n".join([*before, *records, *after]))
    imputed_df = impute_passenger_file(
        spark, str(tmp_path / "source.csv"), str(tmp_path / "filled")
    )
    assert rows(imputed_df) == [(10.0, 1.0, 0, 3, 0, 0), (10.0, 5.0, 2, 1, 1, 1)]


@pytest.mark.parametrize("header", [None, "Age,Fare"])
def test_csv_files_with_inconsistent_column_order_are_rejected(spark, tmp_path, header):
    schema = StructType.fromDDL("Fare double, Age int")
    (tmp_path / "a.csv").write_text("Age,Fare\n30,7.5\nAge,Fare\n")
    assert rows(scan_csv(spark, str(tmp_path), schema, header)) == [(7.5, 30)]
    (tmp_path / "b.csv").write_text('"Fare",Age\n8,40\n')
    with pytest.raises(Exception, match="header"):
        scan_csv(spark, str(tmp_path), schema, header).collect()
