"""Test the generic operators, mostly against brute-force results on inputs that include edge cases."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.samples import NAN, create_df, rows
from tripmart.functions.exact import exact_mean, exact_percentage
from tripmart.functions.hashing import fingerprint
from tripmart.operators import constraints, copies, profile, quantiles
from tripmart.operators.bloom import BloomTable
from tripmart.operators.conform import conform_to_schema, normalize_columns
from tripmart.operators.numbering import number_presorted_rows, number_rows, rank_ids
from tripmart.operators.sampling import stratified_sample
from tripmart.sources import storage
from tripmart.session import temporary_settings


@pytest.mark.parametrize("schema", ["VendorID int, vendor_id int", "`#` int"])
def test_normalize_columns_rejects_duplicate_or_empty_names(spark, schema):
    with pytest.raises(ValueError, match="empty or equal"):
        normalize_columns(create_df(spark, schema, []))


def test_conform_matches_by_name_rounds_and_fills_missing_columns(spark):
    df = create_df(
        spark, "extra string, b double, a int", [("x", 2.7, 1), ("y", NAN, None)]
    )
    conformed = conform_to_schema(
        df, StructType.fromDDL("a double, b int, c int, d date"), {"c": 1, "a": 9}
    )
    assert rows(conformed) == [(1.0, 3, 1, None), (None, None, 1, None)]


def test_conform_fails_on_overflow(spark):
    with pytest.raises(Exception, match="a value of a does not fit int"):
        conform_to_schema(
            create_df(spark, "a long", [(2**40,)]), StructType.fromDDL("a int")
        ).collect()


def test_means_and_percentages_are_rounded_once(spark):
    means = create_df(
        spark,
        "total decimal(22,2), n long",
        [(Decimal(100), 20_001), (Decimal(100), 20_000), (None, 0)],
    )
    assert rows(means.select(exact_mean(F.col("total"), F.col("n")))) == [
        (0,),
        (Decimal("0.01"),),
        (None,),
    ]
    shares = create_df(spark, "part long, whole long", [(1, 128), (3, 128), (0, 0)])
    assert rows(shares.select(exact_percentage(F.col("part"), F.col("whole")))) == [
        (Decimal("0.7812"),),
        (Decimal("2.3438"),),
        (None,),
    ]


def test_fingerprint_distinguishes_null_positions(spark):
    df = create_df(
        spark,
        "a int, b int",
        [(None, 1), (1, None), (None, 0), (0, None), (None, None), (1, 0), (0, 1)],
    )
    assert df.select(fingerprint(["a", "b"])).distinct().count() == 7


def test_duplicate_detection_treats_nulls_as_equal(spark):
    df = create_df(spark, "a int, b string", [(1, None)] * 3 + [(1, ""), (2, "x")])
    assert rows(copies.count_duplicates(df)) == [(5, 2)]
    assert rows(copies.find_duplicate_rows(df)) == [(1, None)] * 2
    assert rows(copies.count_duplicates(df.limit(0))) == [(0, 0)]


def test_repeat_rows_across_chunks(spark):
    counts = {"none": 0, "one": 1, "full": 10, "over": 11, "many": 95}
    repeated = copies.repeat_rows(
        create_df(spark, "name string, n long", list(counts.items())), "n", chunk=10
    )
    assert Counter(name for (name,) in repeated.collect()) == +Counter(counts)


def test_dedup_by_key_is_independent_of_order(spark):
    records = [("a", 1, 1), ("b", 1, 2), ("c", 1, 2), ("d", None, 0), ("e", None, None)]
    for input_rows in (records, records[::-1]):
        df = create_df(spark, "note string, id int, version int", input_rows)
        assert rows(copies.dedup_by_key(df, ["id"], prefer=["version"])) == [
            ("c", 1, 2),
            ("d", None, 0),
        ]


def test_null_profile_counts_nan_but_not_empty_strings(spark):
    df = create_df(
        spark,
        "`a.b` double, c string",
        [(NAN, ""), (None, " "), (1.0, "x"), (2.0, "y")],
    )
    assert rows(profile.null_counts(df)) == [("a.b", 4, 2), ("c", 4, 0)]
    assert rows(profile.columns_with_nulls(df), "column_name") == [("a.b",)]
    assert rows(profile.null_percentages(df)) == [("a.b", 50.0), ("c", 0.0)]
    assert rows(profile.null_percentages(df.limit(0))) == [("a.b", None), ("c", None)]


def test_check_functions_report_violations_and_require_functions_raise(spark):
    records = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, None),
        (3, "c"),
        (None, ""),
        (None, ""),
    ]
    df = create_df(spark, "k long, name string", records)
    assert rows(constraints.check_unique(df, ["k"])) == [("k", 1, 2, 1), ("k", 2, 2, 2)]
    assert rows(constraints.check_not_null(df, ["name"])) == [("name", 7, 1, False)]
    assert rows(constraints.check_not_null(df.limit(0), ["name"])) == [
        ("name", 0, 0, True)
    ]
    with pytest.raises(
        constraints.ConstraintViolation, match="t repeats a value of k: 2 found"
    ):
        constraints.require_unique(df, ["k"], "t")
    with pytest.raises(constraints.ConstraintViolation, match="3 found"):
        constraints.require_not_null(df, ["k", "name"], "t")


def test_foreign_keys_with_duplicates_nulls_and_empty_tables(spark):
    fact = create_df(spark, "k long", [(1,), (1,), (9,), (9,), (None,)])
    dimension = create_df(spark, "k long", [(1,), (1,), (2,), (None,)])
    assert rows(constraints.check_foreign_keys(fact, {"k": dimension})) == [
        ("k", 1, 2, 2, 1, 1, False)
    ]
    empty_input_report = constraints.check_foreign_keys(
        fact.limit(0), {"k": dimension.limit(0)}
    )
    assert rows(empty_input_report) == [("k", 0, 0, 0, 0, 0, True)]


@pytest.mark.parametrize("kind", ["double", "decimal(12,2)", "long"])
def test_exact_quantiles_match_sorting(spark, kind):
    rng = random.Random(1)

    def generate_value():
        number = rng.choice([-1, 0, 1, 1]) * rng.randrange(10 ** rng.randrange(1, 10))
        return {
            "double": number / 7e3,
            "decimal(12,2)": Decimal(number) / 100,
            "long": number,
        }[kind]

    records = [
        (rng.choice(["hot", "hot", "cold", None]), generate_value())
        for _ in range(1500)
    ]
    records += [("hot", None), ("empty", None), ("single", generate_value())]
    if kind == "double":
        records += [
            ("extreme", extreme)
            for extreme in (float("-inf"), -1e308, -5e-324, 5e-324, float("inf"))
        ]
    levels = {"low": Fraction(0), "median": quantiles.MEDIAN, "p90": Fraction(9, 10)}

    groups = defaultdict(list)
    for key, number in records:
        groups[key].append(number)
    result = quantiles.exact_quantiles(
        create_df(spark, f"key string, v {kind}", records), ["key"], "v", levels
    ).collect()
    assert len(result) == len(groups)
    for key, count, null_count, *actual in result:
        non_null = sorted(number for number in groups[key] if number is not None)
        assert (count, null_count) == (len(non_null), groups[key].count(None))
        assert actual == [
            non_null[int(q * count)] if non_null else None for q in levels.values()
        ]


def test_impute_median_uses_upper_median(spark):
    records = [
        (1, 5.0, None),
        (2, NAN, None),
        (3, 1.0, None),
        (4, 9.0, None),
        (None, None, None),
    ]
    df = create_df(spark, "even int, odd double, empty double", records)
    imputed = quantiles.impute_median(df, df.columns)
    assert imputed.dtypes == df.dtypes
    assert rows(imputed) == [
        (1, 5.0, None),
        (2, 5.0, None),
        (3, 1.0, None),
        (3, 5.0, None),
        (4, 9.0, None),
    ]
    assert rows(quantiles.upper_median(df.limit(0), ["even"])) == [("even", 0, 0, None)]


def test_rank_ids_across_blocks(spark):
    ids = [-(2**31), -1, 0, 7, 65_535, 65_536, 2**31 - 1]
    df = create_df(
        spark, "g string, id int", [("a", member_id) for member_id in ids] + [("b", 7)]
    )
    expected = [("a", member_id, key) for key, member_id in enumerate(ids, 1)] + [
        ("b", 7, 1)
    ]
    assert rows(rank_ids(df, ["g"], "id", "key")) == expected


@pytest.mark.parametrize("on_the_busy_day", [0, 1000])
def test_row_numbers_are_dense_deterministic_and_assigned_in_small_blocks(
    spark, on_the_busy_day
):
    records = [
        (date(2025, 1, 1) + timedelta(40 if n < on_the_busy_day else n % 90), n)
        for n in range(2000)
    ]
    for input_rows, partitions in ((records, 20), (records[::-1], 33)):
        settings = {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.adaptive.enabled": "false",
        }
        with temporary_settings(spark, settings):
            by_day_and_id = number_rows(
                create_df(spark, "day date, id int", input_rows),
                "key",
                ["day", "id"],
                "id",
                start=11,
            )
            by_day = number_rows(
                create_df(spark, "day date, id int", input_rows),
                "key",
                ["day"],
                "id",
                start=11,
            )
        assert rows(by_day_and_id, "key", "day", "id") == [
            (key, *row) for key, row in enumerate(sorted(records), 11)
        ]
        assert rows(by_day, "key", "day") == rows(by_day_and_id, "key", "day")
        assert (
            max(pq.read_metadata(file).num_rows for file in by_day.inputFiles()) <= 200
        )


@pytest.mark.parametrize(
    "files, left_out, in_place",
    [
        ([[5, 7], [None, 1, 3]], 9, True),
        ([[1, 5], [3, 7]], 9, False),
        ([[1, 3, 5], [7]], 3, False),
    ],
)
def test_sorted_files_are_numbered_in_place_unless_runs_overlap_or_have_gaps(
    spark, tmp_path, files, left_out, in_place
):
    for index, ids in enumerate(files):
        pq.write_table(
            create_df(spark, "day date, id int", [(None, n) for n in ids]).toArrow(),
            tmp_path / f"run{index}",
        )
    source_df = spark.read.parquet(str(tmp_path)).where(
        f"id IS DISTINCT FROM {left_out}"
    )
    numbered_df = number_presorted_rows(source_df, "key", ["id"], "id", "day", start=11)
    expected_ids = sorted(
        (n for ids in files for n in ids if n != left_out), key=lambda n: n or 0
    )
    assert rows(numbered_df, "key", "id") == list(enumerate(expected_ids, 11))
    assert (set(source_df.inputFiles()) <= set(numbered_df.inputFiles())) == in_place


def test_stratified_sample_has_exact_sizes_and_ignores_order(spark):
    sizes = {"one": 1, "hundred": 100, "over": 101, None: 7, "large": 5000}
    records = [(stratum, n) for stratum, size in sizes.items() for n in range(size)]

    def draw_sample(input_rows, seed):
        return rows(
            stratified_sample(
                create_df(spark, "s string, id int", input_rows),
                ["s"],
                ["id"],
                Fraction(1, 100),
                seed,
            )
        )

    sample = draw_sample(records, seed=1)
    assert Counter(row[0] for row in sample) == {
        "one": 1,
        "hundred": 1,
        "over": 2,
        None: 1,
        "large": 50,
    }
    assert all(stratum_rows == sizes[stratum] for stratum, _, stratum_rows, _ in sample)
    assert sum(row[3] for row in sample) == pytest.approx(len(records))
    assert sample == draw_sample(records[::-1], seed=1) != draw_sample(records, seed=2)


def test_bloom_table_is_compact_and_has_no_false_negatives(spark, tmp_path):
    num_members = 200_000
    hashes = spark.range(2 * num_members).selectExpr("id", "xxhash64(id) AS h")
    bloom_table = BloomTable(spark, str(tmp_path))
    bloom_table.build(hashes.where(f"id < {num_members}"), "h", num_members)
    probed = bloom_table.probe(hashes, "h", "maybe")
    assert probed.where(f"maybe AND id < {num_members}").count() == num_members
    assert probed.where(f"maybe AND id >= {num_members}").count() < 0.004 * num_members
    assert storage.get_size_bytes(spark, str(tmp_path)) < 2.6 * num_members
