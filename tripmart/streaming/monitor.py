"""Error rate monitoring for incoming trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripmart.quality.faults import has_error
from tripmart.schemas import BOOLEAN, DOUBLE, LONG, TIMESTAMP_NTZ, columns
from tripmart.sources.tables import Table
from tripmart.streaming.base import StreamJob

WINDOW_SCHEMA = columns(
    window_start=TIMESTAMP_NTZ,
    row_count=LONG,
    erroneous_rows=LONG,
    error_pct=DOUBLE,
    alert=BOOLEAN,
)


class QualityMonitor(StreamJob):
    """Counts total and erroneous rows in 24-hour pickup time windows that slide every six hours.

    A window sets ``alert`` if it has at least ``min_rows`` rows and its error rate exceeds ``1 / one_in``.
    There is no watermark, so late rows are never dropped. The state is two counters per window and grows
    with the time range, not the trip count, so a few state store partitions are enough on any cluster.
    """

    settings = {"spark.sql.shuffle.partitions": "4"}

    def __init__(
        self, spark: SparkSession, root: str, min_rows: int = 20, one_in: int = 20
    ) -> None:
        super().__init__(spark, root)
        self.min_rows = min_rows
        self.one_in = one_in
        self.table = Table(spark, f"{root}/windows", WINDOW_SCHEMA)

    def writer(self, deliveries_df: DataFrame) -> DataStreamWriter:
        metrics_df = (
            deliveries_df.select("tpep_pickup_datetime", has_error().alias("erroneous"))
            .groupBy(F.window("tpep_pickup_datetime", "24 hours", "6 hours"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("erroneous").alias("erroneous_rows"),
            )
            .selectExpr(
                "*",
                "window.start AS window_start",
                "100D * erroneous_rows / row_count AS error_pct",
                f"row_count >= {self.min_rows} AND erroneous_rows * {self.one_in} > row_count AS alert",
            )
        )
        return metrics_df.writeStream.outputMode("complete").foreachBatch(
            lambda df, _: self.table.replace(df)
        )

    def read(self) -> DataFrame:
        return self.table.read()
