"""Single-pass approximate data profiles that shuffle only sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.hashing import fingerprint
from tripmart.operators.bloom import BloomTable
from tripmart.plans.trips import trip_values
from tripmart.schemas import MEASURES, SOURCE_COLUMNS

PERCENTILES = (1, 25, 50, 75, 95, 99)

# 2^14 registers give a standard error below 1%.
_HLL_PRECISION = 14
# The relative rank error of the quantile sketch is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch with n counters has a maximum error of 3.5 / n of all rows, here about min_share / 5.
_COUNTERS_PER_HEAVY_ROUTE = 18


def _fingerprint_trips(deliveries: DataFrame, *keep_columns: str) -> DataFrame:
    return trip_values(deliveries, keep_columns).select(
        *keep_columns, fingerprint(SOURCE_COLUMNS).alias("fingerprint")
    )


def distinct_profile(deliveries: DataFrame) -> DataFrame:
    """Compute exact non-null counts and approximate distinct counts per column and for entire rows (``whole_row``).

    Results are reported per file, plus an ``all`` rollup computed by merging the per-file HLL sketches.
    """
    hash_exprs = ", ".join(
        f"if({name} IS NULL, NULL, xxhash64({name}))" for name in SOURCE_COLUMNS
    )
    column_names = [*SOURCE_COLUMNS, "whole_row"]
    hashed_df = _fingerprint_trips(
        deliveries.selectExpr("*", f"array({hash_exprs}) AS hashes"),
        "file_name",
        "hashes",
    )
    column_hashes_df = hashed_df.selectExpr(
        "file_name",
        *(f"hashes[{index}] AS {name}" for index, name in enumerate(SOURCE_COLUMNS)),
        "fingerprint AS whole_row",
    )
    agg_exprs = (
        F.expr(
            f"struct(count({name}) AS value_count, hll_sketch_agg({name}, {_HLL_PRECISION}) AS sketch) AS {name}"
        )
        for name in column_names
    )
    # Placeholder rows with no sketch keep every column in the report when the table is empty.
    placeholder_df = deliveries.sparkSession.range(1).select(
        F.lit("all").alias("file_name"),
        F.explode(F.lit(column_names)).alias("column_name"),
        F.lit(0).alias("value_count"),
    )
    return (
        column_hashes_df.groupBy("file_name")
        .agg(*agg_exprs)
        .unpivot("file_name", column_names, "column_name", "summary")
        .selectExpr(
            "explode(array(file_name, 'all')) AS file_name", "column_name", "summary.*"
        )
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("file_name", "column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def estimate_measure_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the ``PERCENTILES`` of each measure per month. Estimates are observed values, not interpolated."""
    quantiles = F.lit([pct / 100 for pct in PERCENTILES])
    agg_exprs = (
        F.percentile_approx(name, quantiles, _QUANTILE_ACCURACY).alias(name)
        for name in MEASURES
    )
    return (
        trips.groupBy(F.month("trip_date").alias("trip_month"))
        .agg(F.count("*").alias("trips"), *agg_exprs)
        .unpivot(["trip_month", "trips"], list(MEASURES), "measure", "estimates")
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .select(
            "trip_month",
            "measure",
            F.get(F.lit(list(PERCENTILES)), "position").alias("pct"),
            "trips",
            "estimate",
        )
    )


def estimate_heavy_routes(
    deliveries: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return routes estimated to make up at least ``min_share`` of the rows with two valid location IDs.

    Counts come from a frequent-items sketch whose size depends on ``min_share``, not on route cardinality.
    Spark raises an error if ``min_share`` is small enough to require more than a million counters.
    """
    route_key_expr = "shiftleft(bigint(pu_location_id), 32) | do_location_id"
    top_k = round(2 / min_share)
    num_counters = round(_COUNTERS_PER_HEAVY_ROUTE / min_share)
    return (
        deliveries.where("pu_location_id > 0 AND do_location_id > 0")
        .selectExpr(
            "count(*) AS all_rows",
            f"approx_top_k({route_key_expr}, {top_k}, {num_counters}) AS routes",
        )
        .select("all_rows", F.inline("routes"))
        .where(F.col("count") >= min_share * F.col("all_rows"))
        .selectExpr(
            "int(shiftright(item, 32)) AS pickup_location_id",
            f"int(item & {2**32 - 1}) AS dropoff_location_id",
            "count AS rows_estimate",
        )
    )


def build_trip_bloom_filter(loaded_df: DataFrame, path: str) -> BloomTable:
    """Build and store a Bloom filter of the loaded trips, using at most 2.5 bytes per row."""
    bloom_filter = BloomTable(loaded_df.sparkSession, path)
    bloom_filter.build(
        _fingerprint_trips(loaded_df), "fingerprint", capacity=loaded_df.count()
    )
    return bloom_filter


def estimate_new_trips(
    republished_df: DataFrame, bloom_filter: BloomTable
) -> DataFrame:
    """Count distinct ``trips`` and ``new_trips`` (those definitely not yet loaded) per file and revision."""
    distinct_trips_df = trip_values(
        republished_df, ["file_name", "revision"]
    ).distinct()
    return (
        bloom_filter.probe(
            _fingerprint_trips(distinct_trips_df, "file_name", "revision"),
            "fingerprint",
            "maybe_known",
        )
        .groupBy("file_name", "revision")
        .agg(
            F.count("*").alias("trips"),
            F.expr("count_if(NOT maybe_known) AS new_trips"),
        )
    )
