"""Summary reports on the star schema.

Reports that include member names take either facts with their dimension tables, or trips with
business keys and no dimensions, in which case names are derived by the standard labeling rule.
Rows are aggregated first, so names are only added to the small aggregated result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.exact import exact_mean, exact_sum
from tripmart.operators.profile import row_counts
from tripmart.plans.star import (
    DIMENSIONS,
    PAYMENT_TYPE,
    PICKUP_LOCATION,
    VENDOR,
    Dimension,
    DimensionTables,
)
from tripmart.schemas import FACT_REQUIRED_COLUMNS, MEASURES

_KEYS = tuple(dimension.key for dimension in DIMENSIONS)

# Preview columns for inspecting the fact table's foreign keys and its grain (one row per trip), respectively.
KEY_PREVIEW_COLUMNS = (
    *FACT_REQUIRED_COLUMNS[:-1],
    *_KEYS,
    "trip_count",
    "trip_distance",
    "total_amount",
)
GRAIN_PREVIEW_COLUMNS = (
    *FACT_REQUIRED_COLUMNS,
    "trip_distance",
    "total_amount",
    "trip_duration_minutes",
)


def _get_member_column(dimension: Dimension, dimensions: DimensionTables | None) -> str:
    return dimension.key if dimensions else dimension.id


def with_dimension_names(
    facts_df: DataFrame, dimensions: DimensionTables | None, *selected_dims: Dimension
) -> DataFrame:
    """Add the name column of each selected dimension. Unmatched keys get a null name."""
    if not dimensions:
        return facts_df.withColumns(
            {
                dimension.name: dimension.label(F.col(dimension.id))
                for dimension in selected_dims
            }
        )
    for dimension in selected_dims:
        facts_df = facts_df.join(
            dimensions[dimension].select(dimension.key, dimension.name),
            dimension.key,
            "left",
        )
    return facts_df


def preview(
    facts_df: DataFrame,
    columns: Sequence[str] = KEY_PREVIEW_COLUMNS,
    num_rows: int = 20,
) -> DataFrame:
    """Return the given columns of the first ``num_rows`` fact rows, ordered by ``trip_key``."""
    return (
        facts_df.orderBy(F.asc_nulls_last("trip_key")).limit(num_rows).select(*columns)
    )


def trips_with_labels(
    facts_df: DataFrame, dimensions: DimensionTables | None = None
) -> DataFrame:
    """Return each fact row's date and measures with its vendor and payment type names."""
    labeled_df = with_dimension_names(facts_df, dimensions, VENDOR, PAYMENT_TYPE)
    return labeled_df.select("trip_date", VENDOR.name, PAYMENT_TYPE.name, *MEASURES)


def summarize_by_name(
    facts_df: DataFrame,
    dimensions: DimensionTables | None,
    dimension: Dimension,
    mean_columns: Mapping[str, str],
) -> DataFrame:
    """Return trip counts and measure means per member name, by descending count. Members sharing a name are merged."""
    member_totals_df = facts_df.groupBy(_get_member_column(dimension, dimensions)).agg(
        F.count("*").alias("trips"),
        *(F.sum(measure).alias(measure) for measure in mean_columns.values()),
    )
    return (
        with_dimension_names(member_totals_df, dimensions, dimension)
        .groupBy(dimension.name)
        .agg(
            F.sum("trips").alias("total_viajes"),
            *(
                exact_mean(F.sum(measure), F.sum("trips")).alias(name)
                for name, measure in mean_columns.items()
            ),
        )
        .orderBy(F.desc("total_viajes"), dimension.name)
    )


def vendor_summary(
    facts_df: DataFrame, dimensions: DimensionTables | None = None
) -> DataFrame:
    """Return the trip count, mean distance and mean total amount per vendor name."""
    mean_columns = {
        "distancia_promedio": "trip_distance",
        "monto_promedio": "total_amount",
    }
    return summarize_by_name(facts_df, dimensions, VENDOR, mean_columns)


def payment_summary(
    facts_df: DataFrame, dimensions: DimensionTables | None = None
) -> DataFrame:
    """Return the trip count and mean total amount per payment type name."""
    return summarize_by_name(
        facts_df, dimensions, PAYMENT_TYPE, {"promedio_total": "total_amount"}
    )


def fact_totals(facts_df: DataFrame) -> DataFrame:
    """Return one row with the row count, sum of ``trip_count``, and mean distance, total amount and duration."""
    mean_columns = {
        "distancia_promedio": "trip_distance",
        "monto_promedio": "total_amount",
        "duracion_promedio_min": "trip_duration_minutes",
    }
    return facts_df.agg(
        F.count("*").alias("total_viajes"),
        F.sum("trip_count").alias("suma_trip_count"),
        *(
            exact_mean(F.sum(measure), F.count(measure)).alias(name)
            for name, measure in mean_columns.items()
        ),
    )


def dimension_counts(dimensions: DimensionTables) -> DataFrame:
    """Return the member count (``total``) of each dimension table (``tabla``)."""
    return row_counts(
        {dimension.table: df for dimension, df in dimensions.items()}
    ).toDF("tabla", "total")


def star_cube(
    facts_df: DataFrame, dimensions: DimensionTables | None = None
) -> DataFrame:
    """Build a cube of trip counts and measure sums over month, vendor, payment type and pickup location.

    Rolled-up attributes are labeled ``all``. The 16 grouping sets are computed from a pre-aggregate
    at the finest grain, which avoids expanding the fact rows themselves.
    """
    cube_dims = (VENDOR, PAYMENT_TYPE, PICKUP_LOCATION)
    base_agg_df = facts_df.groupBy(
        F.trunc("trip_date", "month").alias("month"),
        *(_get_member_column(d, dimensions) for d in cube_dims),
    ).agg(
        F.count("*").alias("trips"),
        *(F.sum(measure).alias(measure) for measure in MEASURES),
    )
    attributes = ["trip_month", *(dimension.name for dimension in cube_dims)]
    labels = (
        F.expr(f"if(grouping({name}) = 1, 'all', {name}) AS {name}")
        for name in attributes
    )
    return (
        with_dimension_names(base_agg_df, dimensions, *cube_dims)
        .withColumn("trip_month", F.date_format("month", "yyyy-MM"))
        .cube(*attributes)
        .agg(
            F.struct(*labels).alias("cell"),
            F.sum("trips").alias("trips"),
            *(exact_sum(measure).alias(measure) for measure in MEASURES),
        )
        .select("cell.*", "trips", *MEASURES)
    )
