"""Median imputation of missing numeric values in the passenger CSV file."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.quantiles import impute_median
from tripmart.schemas import DOUBLE, INT, LONG, STRING, columns
from tripmart.scratch import materialize
from tripmart.sources.csv_files import scan_csv, scan_export, sink_csv

PASSENGER_SCHEMA = columns(
    PassengerId=LONG,
    Survived=INT,
    Pclass=INT,
    Name=STRING,
    Age=DOUBLE,
    SibSp=INT,
    Parch=INT,
    Ticket=STRING,
    Fare=DOUBLE,
    Remarks=STRING,
)
HEADER = ",".join(PASSENGER_SCHEMA.names)

# Columns to select and impute, in output order.
NUMERIC_SCHEMA = columns(
    Age=DOUBLE, Fare=DOUBLE, Parch=INT, Pclass=INT, SibSp=INT, Survived=INT
)


def impute_passenger_file(
    spark: SparkSession, source_path: str, target_path: str, header: str | None = HEADER
) -> DataFrame:
    """Impute the six numeric columns of ``source_path``, write them to ``target_path`` and return the written rows.

    ``header`` defines the field order, wherever that line appears in the file. If it is None, each
    file's first line is used. The input is parsed once. The job fails if a file has a different
    header, or if the output row count does not match the input record count.
    """
    records_df = materialize(scan_csv(spark, source_path, NUMERIC_SCHEMA, header))
    sink_csv(impute_median(records_df, NUMERIC_SCHEMA.names), target_path)
    written_df = scan_export(spark, target_path, NUMERIC_SCHEMA)
    read_count = records_df.count()
    written_count = written_df.count()
    if read_count != written_count:
        raise RuntimeError(
            f"read {read_count} records from {source_path} but wrote {written_count} to {target_path}"
        )
    return written_df
