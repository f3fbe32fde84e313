"""Registry of warehouse reports, keyed by name. Each report reads the smallest layer that has the data it needs."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tripmart.analytics import network, routes, summaries, timelines, trends
from tripmart.functions.clock import month_period
from tripmart.models import anomalies, classifiers, demand, duration, tariff
from tripmart.operators.constraints import check_foreign_keys
from tripmart.plans import contents
from tripmart.plans.star import DimensionTables
from tripmart.plans.trips import clean_trips
from tripmart.plans.warehouse import Warehouse
from tripmart.quality import (
    audits,
    distributions,
    faults,
    grain,
    near_duplicates,
    profiles,
    repeats,
    sketches,
)


class StoredYear:
    """Reads report inputs from the warehouse for one dataset and year."""

    def __init__(self, warehouse: Warehouse, dataset: str, year: int) -> None:
        self.year = year
        self.raw = warehouse.raw(dataset)
        self.clean = warehouse.clean(dataset, year)

    def deliveries(self) -> DataFrame:
        """Read the raw rows with their source file names."""
        return self.raw.read_deliveries(self.year)

    def staged(self) -> DataFrame:
        """Read the staging table."""
        return self.clean.read_staging()

    def star(self) -> tuple[DataFrame, DimensionTables]:
        """Read the fact table and its dimension tables."""
        return self.clean.read_facts(), self.clean.read_dimensions()

    def trips(self) -> DataFrame:
        """Read the fact rows with their business keys."""
        return self.clean.read_trips()


def _check_stored_foreign_keys(stored: StoredYear) -> DataFrame:
    fact_df, dimensions = stored.star()
    return check_foreign_keys(
        fact_df, {dimension.key: dim_df for dimension, dim_df in dimensions.items()}
    )


REPORTS: dict[str, Callable[[StoredYear], DataFrame]] = {
    "raw_quality_profile": lambda s: profiles.profile_raw_quality(s.deliveries()),
    "missing_value_patterns": lambda s: profiles.find_missing_value_patterns(
        s.deliveries()
    ),
    "cleaning_impact": lambda s: profiles.cleaning_impact(s.deliveries()),
    "late_arrivals": lambda s: profiles.count_late_arrivals(s.deliveries()),
    "check_year_complete": lambda s: profiles.check_year_complete(s.raw.read()),
    "erroneous_trips": lambda s: faults.flag_erroneous_trips(s.deliveries()),
    "error_rate": lambda s: faults.compute_error_rate(
        s.deliveries(), "file_name", "vendor_id"
    ),
    "rejected_trips": lambda s: faults.find_rejected_trips(s.deliveries()),
    "bad_row_rules_compared": lambda s: faults.compare_bad_row_rules(s.deliveries()),
    "cross_file_duplicates": lambda s: repeats.cross_file_duplicates(
        s.raw.read_deliveries()
    ),
    "conflicting_trip_versions": lambda s: repeats.find_conflicting_trip_versions(
        s.deliveries()
    ),
    "reversal_matching": lambda s: repeats.match_reversals(s.deliveries()),
    "net_revenue": lambda s: repeats.compute_net_revenue(s.deliveries(), s.year),
    "reconcile_counts": lambda s: audits.reconcile_counts(s.deliveries(), s.year),
    "impute_route_median": lambda s: distributions.impute_route_median(
        clean_trips(s.deliveries())
    ),
    "route_matrix_completion": lambda s: routes.route_matrix_completion(s.deliveries()),
    "approx_distinct_profile": lambda s: sketches.distinct_profile(s.deliveries()),
    "approx_heavy_routes": lambda s: sketches.estimate_heavy_routes(s.deliveries()),
    "total_amount_audit": lambda s: audits.audit_total_amounts(s.staged()),
    "fare_regression": lambda s: tariff.monthly_tariffs(s.staged(), s.year),
    "trip_anomaly_scores": lambda s: anomalies.score_anomalies(s.staged()),
    "clean_tables": lambda s: contents.summarize_clean_tables(s.clean),
    "check_foreign_keys": _check_stored_foreign_keys,
    "preview": lambda s: summaries.preview(s.clean.read_facts()),
    "grain_preview": lambda s: summaries.preview(
        s.clean.read_facts(), summaries.GRAIN_PREVIEW_COLUMNS
    ),
    "check_fact_grain": lambda s: grain.check_fact_grain(s.clean.read_facts()),
    "fact_totals": lambda s: summaries.fact_totals(s.clean.read_facts()),
    "fact_months": lambda s: contents.summarize_facts_by_month(s.clean.read_facts()),
    "dimension_counts": lambda s: summaries.dimension_counts(s.clean.read_dimensions()),
    "trips_with_labels": lambda s: summaries.trips_with_labels(*s.star()),
    "vendor_summary": lambda s: summaries.vendor_summary(*s.star()),
    "payment_summary": lambda s: summaries.payment_summary(*s.star()),
    "star_cube": lambda s: summaries.star_cube(*s.star()),
    "daily_trend": lambda s: trends.daily_trend(s.trips(), s.year),
    "hour_of_week_demand": lambda s: trends.hour_of_week_demand(s.trips()),
    "tip_distribution": lambda s: trends.tip_distribution(s.trips()),
    "route_summary": lambda s: routes.route_summary(s.trips()),
    "top_destinations": lambda s: routes.top_destinations(s.trips()),
    "location_flow_balance": lambda s: routes.location_flow_balance(s.trips()),
    "location_rank": lambda s: network.location_rank(s.trips()),
    "shortest_travel_times": lambda s: network.shortest_travel_times(s.trips()),
    "location_communities": lambda s: network.location_communities(s.trips()),
    "vendor_feed_gaps": lambda s: timelines.vendor_feed_gaps(s.trips()),
    "trips_in_progress": lambda s: timelines.trips_in_progress(s.trips(), s.year),
    "next_pickup_wait": lambda s: timelines.next_pickup_wait(s.trips()),
    "near_duplicate_clusters": lambda s: near_duplicates.find_near_duplicate_clusters(
        s.trips()
    ),
    "route_fare_outliers": lambda s: distributions.find_route_fare_outliers(s.trips()),
    "duration_limits": lambda s: distributions.compute_duration_limits(s.trips()),
    "monthly_drift": lambda s: distributions.compute_monthly_drift(s.trips()),
    "approx_measure_quantiles": lambda s: sketches.estimate_measure_quantiles(
        s.trips()
    ),
    "duration_prediction": lambda s: duration.predict_held_out_durations(
        s.trips(), date(s.year, 11, 1)
    ),
    "payment_type_inference": lambda s: classifiers.infer_payment_type(
        s.trips(), date(s.year, 11, 1)
    ),
    "demand_forecast": lambda s: demand.forecast_demand(
        s.trips(), *month_period(s.year, 12)
    ),
    "location_clusters": lambda s: demand.cluster_locations(s.trips()),
}
