"""Matching of reversals to their charges, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.hashing import compact_hash
from tripmart.operators.copies import repeat_rows
from tripmart.plans.trips import distinct_trips, with_trip_hash
from tripmart.quality.repeats import to_payments, filter_billed_rows
from tripmart.schemas import (
    BOOLEAN,
    BINARY,
    DATE,
    INT,
    LONG,
    RIDE_KEY,
    STAGED_MEASURE_TYPE,
    STAGING,
    columns,
)
from tripmart.scratch import materialize
from tripmart.sources.tables import DateClusteredTable, cluster_by_day
from tripmart.streaming.base import BatchPartitionedTable, ForeachBatchJob

_MATCH_KEY_SCHEMA = columns(
    **{name: STAGING[name].dataType for name in RIDE_KEY}, amount=STAGED_MEASURE_TYPE
)
_PAYMENT_SCHEMA = columns(
    _MATCH_KEY_SCHEMA,
    trip_hash=BINARY,
    payment_type_id=INT,
    is_reversal=BOOLEAN,
    trip_date=DATE,
    batch_id=LONG,
)

PAIR_SCHEMA = columns(
    _MATCH_KEY_SCHEMA, charge_payment_type_id=INT, reversal_payment_type_id=INT
)


class ReversalMatching(ForeachBatchJob):
    """Matches charges to their exact reversals, writing each pair once in the batch that completes it.

    Payments are retained indefinitely, clustered by pickup date, and a batch fetches only those that
    match its rides and amounts. They are pre-aggregated by ride, amount and payment type before the
    join, so a ride with many versions yields products of counts instead of a join explosion.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._payments = DateClusteredTable(
            spark, f"{root}/payments", _PAYMENT_SCHEMA, partition_by=["batch_id"]
        )
        self._pairs = BatchPartitionedTable(spark, f"{root}/pairs", PAIR_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = to_payments(
            with_trip_hash(distinct_trips(filter_billed_rows(batch_df)), compact_hash),
            "trip_hash",
        )
        incoming_df = materialize(
            incoming_df.selectExpr(
                "*", "date(pickup_datetime) AS trip_date", f"{batch_id}L AS batch_id"
            )
        )
        is_earlier_batch = F.col("batch_id") < batch_id
        existing_df = materialize(
            self._payments.probe(
                incoming_df.select("trip_date", *_MATCH_KEY_SCHEMA.names)
            ).where(is_earlier_batch)
        )
        new_df = incoming_df.join(existing_df, "trip_hash", "left_anti")
        self._payments.replace_partitions(cluster_by_day(new_df, "trip_date"))
        payments_df = existing_df.unionByName(new_df).withColumn(
            "waited", is_earlier_batch
        )

        def count_payments(df: DataFrame, side: str) -> DataFrame:
            return df.groupBy(
                *_MATCH_KEY_SCHEMA.names,
                F.col("payment_type_id").alias(f"{side}_payment_type_id"),
            ).agg(
                F.count("*").alias(f"{side}s"),
                F.count_if("waited").alias(f"earlier_{side}s"),
            )

        reversals_df = materialize(
            count_payments(payments_df.where("is_reversal"), "reversal")
        )
        # As long as the reversals can be broadcast, Spark pushes this semi-join below the charge aggregation.
        charges_df = count_payments(
            payments_df.where("NOT is_reversal"), "charge"
        ).join(reversals_df, _MATCH_KEY_SCHEMA.names, "left_semi")
        pairs_df = charges_df.join(reversals_df, _MATCH_KEY_SCHEMA.names).selectExpr(
            *PAIR_SCHEMA.names,
            "charges * reversals - earlier_charges * earlier_reversals AS new_pairs",
        )
        self._pairs.write(repeat_rows(pairs_df, "new_pairs"), batch_id)

    def read(self) -> DataFrame:
        return self._pairs.read()
