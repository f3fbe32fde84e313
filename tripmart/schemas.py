"""Schema definitions for every warehouse layer."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
STAGED_MEASURE_TYPE = DecimalType(20, 2)
FACT_MEASURE_TYPE = DecimalType(12, 2)
TOTAL_TYPE = DecimalType(30, 2)


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from ``base_schemas``, then ``column_types``. A repeated name overrides the type in place."""
    merged = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | column_types
    return StructType(
        [StructField(name, data_type) for name, data_type in merged.items()]
    )


# The twenty columns of a source trip record, in the order they are hashed.
SOURCE_SCHEMA = columns(
    vendor_id=INT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    ratecode_id=DOUBLE,
    store_and_fwd_flag=STRING,
    pu_location_id=INT,
    do_location_id=INT,
    payment_type=LONG,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    cbd_congestion_fee=DOUBLE,
)
SOURCE_COLUMNS = tuple(SOURCE_SCHEMA.names)

# The nine charges that should sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)
AMOUNT_COLUMNS = (*CHARGE_COLUMNS, "total_amount")
SOURCE_MEASURES = ("passenger_count", "trip_distance", *AMOUNT_COLUMNS)

# A source row with its file name and revision. The first published version of a file is revision 0.
DELIVERY_SCHEMA = columns(columns(file_name=STRING, revision=INT), SOURCE_SCHEMA)

RAW_SCHEMA = columns(
    SOURCE_SCHEMA,
    source_year=INT,
    source_month=INT,
    source_file_url=STRING,
    ingested_at=TIMESTAMP_NTZ,
    revision=INT,
)

STAGING = columns(
    trip_hash=STRING,
    vendor_id=INT,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=INT,
    trip_distance=STAGED_MEASURE_TYPE,
    rate_code_id=INT,
    store_and_fwd_flag=STRING,
    pickup_location_id=INT,
    dropoff_location_id=INT,
    payment_type_id=INT,
    **dict.fromkeys(AMOUNT_COLUMNS, STAGED_MEASURE_TYPE),
    trip_date=DATE,
    trip_duration_minutes=STAGED_MEASURE_TYPE,
)

ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")

# The source has no trip ID, so these columns form the natural key of a ride.
RIDE_KEY = ("vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE_KEY)

MEASURES = (
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "trip_duration_minutes",
)

FACT = columns(
    trip_key=LONG,
    trip_date=DATE,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    vendor_key=INT,
    payment_type_key=INT,
    pickup_location_key=INT,
    dropoff_location_key=INT,
    trip_count=INT,
    **dict.fromkeys(MEASURES, FACT_MEASURE_TYPE),
)
FACT_DEFAULTS = {"trip_count": 1}
FACT_REQUIRED_COLUMNS = (
    "trip_key",
    "trip_date",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_count",
)
