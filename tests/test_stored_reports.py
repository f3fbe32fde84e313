"""Tests that reports return the same results on the warehouse layers as on the input tables."""

import pytest

from tests.comparison import assert_matches_sql
from tests.samples import rows
from tripmart.crosscheck import statement
from tripmart.plans import inputs
from tripmart.reports import REPORTS, StoredYear
from tripmart.sources import catalog

# On the input tables, these reports also read the archive or earlier years, which are not in the warehouse.
WIDER_SCOPE_REPORTS = {
    "check_year_complete",
    "cross_file_duplicates",
    "check_foreign_keys",
    "check_fact_grain",
}


@pytest.fixture(scope="module")
def stored(spark, small_data):
    return StoredYear(
        inputs.create_full_warehouse(spark, small_data), inputs.DATASET, inputs.YEAR
    )


def test_fact_grain_check_matches_reference_sql_for_stored_year(stored, small_data):
    reference_sql = statement("tripmart.quality", "check_fact_grain")
    year_sql = f"SELECT * EXCLUDE (table_name) FROM ({reference_sql}) WHERE table_name = 'fact_trip'"
    assert_matches_sql(REPORTS["check_fact_grain"](stored), small_data, year_sql)


def test_catalog_distinct_count_estimates_are_within_tolerance(stored):
    column_names = ["trip_date", "vendor_key", "pickup_location_key"]
    stats_df = catalog.read_table_statistics(
        stored.clean.spark, stored.clean.fact.name, column_names
    )
    (exact_counts,) = rows(
        stored.clean.read_facts(), *(f"count(DISTINCT {name})" for name in column_names)
    )
    estimates = dict(rows(stats_df, "column_name", "distinct_estimate"))
    assert estimates == pytest.approx(dict(zip(column_names, exact_counts)), rel=0.15)
