"""The star schema: four dimensions and the fact table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tripmart.functions.labels import location_label, payment_label, vendor_label
from tripmart.operators.conform import conform_to_schema, union_all
from tripmart.operators.numbering import number_presorted_rows, number_rows, rank_ids
from tripmart.plans.trips import select_fact_trips
from tripmart.schemas import FACT, FACT_DEFAULTS, INT, MEASURES, STRING, columns


@dataclass(frozen=True)
class Dimension:
    """A dimension table ``dim_X`` with surrogate key ``X_key``, business id ``X_id`` and name ``X_name``."""

    subject: str
    label: Callable[[Column], Column] = field(repr=False)

    @property
    def table(self) -> str:
        return f"dim_{self.subject}"

    @property
    def key(self) -> str:
        return f"{self.subject}_key"

    @property
    def id(self) -> str:
        return f"{self.subject}_id"

    @property
    def name(self) -> str:
        return f"{self.subject}_name"

    def schema(self, key_type: DataType = INT) -> StructType:
        """Return the dimension table's schema."""
        return columns(**{self.key: key_type, self.id: INT, self.name: STRING})

    def rows(self, members_df: DataFrame) -> DataFrame:
        """Extract this dimension's table from a DataFrame of all dimension members."""
        return members_df.where(f"dimension = '{self.table}'").selectExpr(
            f"member_key AS {self.key}",
            f"member_id AS {self.id}",
            f"member_name AS {self.name}",
        )


VENDOR = Dimension("vendor", vendor_label)
PAYMENT_TYPE = Dimension("payment_type", payment_label)
PICKUP_LOCATION = Dimension(
    "pickup_location", partial(location_label, "pickup_location_")
)
DROPOFF_LOCATION = Dimension(
    "dropoff_location", partial(location_label, "dropoff_location_")
)
DIMENSIONS = (VENDOR, PAYMENT_TYPE, PICKUP_LOCATION, DROPOFF_LOCATION)

DimensionTables = Mapping[Dimension, DataFrame]

# Fact keys are assigned by sorting on all value columns, so tied rows are interchangeable.
_KEY_ORDER = (
    "pickup_datetime",
    "dropoff_datetime",
    *(dimension.id for dimension in DIMENSIONS),
    *MEASURES,
)

# Staged trips written in this order within each day can be assigned keys without being sorted again.
STAGING_ORDER = ("vendor_id IS NULL", *_KEY_ORDER)

# The staging columns required to build the fact table.
FACT_INPUTS = ("trip_hash", "trip_date", *_KEY_ORDER)


def derive_member_name() -> Column:
    """Derive the member name from the ``dimension`` and ``member_id`` columns."""
    table = F.col("dimension")
    member_id = F.col("member_id")
    return F.coalesce(
        *(F.when(table == d.table, d.label(member_id)) for d in DIMENSIONS)
    )


def get_distinct_members(trips_df: DataFrame) -> DataFrame:
    """Return the distinct non-null ids of all four dimensions as ``dimension`` and ``member_id``, in one pass."""
    ids_df = trips_df.select(
        F.posexplode(F.array(*(d.id for d in DIMENSIONS))).alias(
            "position", "member_id"
        )
    )
    table_names = F.lit([d.table for d in DIMENSIONS])
    return (
        ids_df.where("member_id IS NOT NULL")
        .distinct()
        .select(F.get(table_names, "position").alias("dimension"), "member_id")
    )


def build_members(trips_df: DataFrame) -> DataFrame:
    """Build all members with names and surrogate keys, numbered from 1 by ascending id in each dimension."""
    keyed_df = rank_ids(
        get_distinct_members(trips_df), ["dimension"], "member_id", "member_key"
    )
    return keyed_df.select(
        "dimension",
        F.col("member_key").cast("int"),
        "member_id",
        derive_member_name().alias("member_name"),
    )


def split_members(members_df: DataFrame) -> dict[Dimension, DataFrame]:
    """Split a DataFrame of all members into the four dimension tables."""
    return {dimension: dimension.rows(members_df) for dimension in DIMENSIONS}


def union_dimensions(dimensions: DimensionTables) -> DataFrame:
    """Union the dimension tables into one DataFrame of members. The inverse of ``split_members``."""
    return union_all(
        dim_df.selectExpr(
            f"'{d.table}' AS dimension",
            f"{d.key} AS member_key",
            f"{d.id} AS member_id",
            f"{d.name} AS member_name",
        )
        for d, dim_df in dimensions.items()
    )


def upsert_members(existing_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Upsert the ids in ``trips_df`` into the members in ``existing_df``, preserving existing surrogate keys.

    Existing rows with a null key or id are dropped. The rest are deduplicated by id, keeping the smallest
    key, then the smallest name. ``status`` is ``kept``, ``updated`` (a blank name was filled in) or
    ``inserted``. New keys start above the dimension's highest existing key, including keys of dropped rows.
    """
    deduplicated_df = (
        existing_df.where("member_key IS NOT NULL AND member_id IS NOT NULL")
        .groupBy("dimension", "member_id")
        .agg(
            F.expr("min(struct(member_key, member_name IS NULL, member_name)) AS best")
        )
        .selectExpr(
            "dimension",
            "best.member_key",
            "member_id",
            "best.member_name",
            "if(trim(best.member_name) != '', 'kept', 'updated') AS status",
        )
    )
    new_members_df = get_distinct_members(trips_df).join(
        existing_df.where("member_key IS NOT NULL"),
        ["dimension", "member_id"],
        "left_anti",
    )
    max_keys_df = existing_df.groupBy("dimension").agg(
        F.max("member_key").alias("last_key")
    )
    inserted_df = (
        rank_ids(new_members_df, ["dimension"], "member_id", "place")
        .join(max_keys_df, "dimension", "left")
        .selectExpr(
            "dimension",
            "coalesce(last_key, 0) + place AS member_key",
            "member_id",
            "'inserted' AS status",
        )
    )
    member_name = F.when(F.col("status") == "kept", F.col("member_name")).otherwise(
        derive_member_name()
    )
    return union_all([deduplicated_df, inserted_df]).withColumn(
        "member_name", member_name
    )


def lookup_keys(trips_df: DataFrame, dimensions: DimensionTables) -> DataFrame:
    """Replace business ids with surrogate keys, dropping trips with no matching dimension member.

    Pass dimensions read from storage: Spark needs their size statistics to broadcast them.
    """
    for dimension, dim_df in dimensions.items():
        trips_df = trips_df.join(
            dim_df.select(dimension.id, dimension.key), dimension.id
        ).drop(dimension.id)
    return trips_df


def lookup_ids(facts_df: DataFrame, dimensions: DimensionTables) -> DataFrame:
    """Replace surrogate keys with business ids. Facts with no matching dimension member get a null id."""
    for dimension, dim_df in dimensions.items():
        facts_df = facts_df.join(
            dim_df.select(dimension.key, dimension.id), dimension.key, "left"
        ).drop(dimension.key)
    return facts_df


def assign_trip_keys(
    trips_df: DataFrame, first_key: int = 1, presorted: bool = False
) -> DataFrame:
    """Add ``trip_key``, a deterministic, gapless surrogate key ordered by pickup time.

    Set ``presorted`` if the trips are read from files sorted by ``STAGING_ORDER`` within each day.
    """
    if presorted:
        return number_presorted_rows(
            trips_df, "trip_key", _KEY_ORDER, "trip_hash", "trip_date", first_key
        )
    return number_rows(trips_df, "trip_key", _KEY_ORDER, "trip_hash", first_key)


def build_facts(
    staging_df: DataFrame,
    dimensions: DimensionTables,
    year: int,
    first_key: int = 1,
    presorted: bool = False,
) -> DataFrame:
    """Build a year's fact rows from stored staging and dimension tables. The dimensions must cover all ids."""
    keyed_df = assign_trip_keys(
        select_fact_trips(staging_df.select(*FACT_INPUTS), year), first_key, presorted
    )
    facts_df = lookup_keys(keyed_df, dimensions)
    key_types = {d.key: facts_df.schema[d.key].dataType for d in dimensions}
    return conform_to_schema(facts_df, columns(FACT, **key_types), FACT_DEFAULTS)
