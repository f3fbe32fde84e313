"""Read and write CSV with a header row, quoted fields and embedded quotes escaped by doubling."""

import csv
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from tripmart.functions.names import quoted
from tripmart.sources import storage

# By default, Spark escapes with a backslash, trims whitespace on write and truncates timestamps to milliseconds.
_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_EXPORT_OPTIONS = {
    **_DIALECT_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_NUMBER_PATTERN = "^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"


def sink_csv(df: DataFrame, path: str) -> None:
    """Write a directory of UTF-8 CSV files, each with a header, overwriting any previous export."""
    storage.require_safe_overwrite(df.sparkSession, path)
    # With a single column, a null would be written as an empty line, which readers skip.
    null_value = '""' if len(df.columns) == 1 else ""
    df.write.mode("overwrite").options(**_EXPORT_OPTIONS, nullValue=null_value).csv(
        path
    )


def scan_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a ``sink_csv`` export losslessly. A header mismatch or malformed record fails the job."""
    options = {
        **_EXPORT_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    header: str | None = None,
) -> DataFrame:
    """Read external CSV files. Multiline records are not supported, which keeps large files splittable.

    With a schema, columns are matched to the header by name and cast as in ``parse_csv_lines``.
    Without one, all columns are read and their types are inferred in an extra pass.

    If ``header`` is given, lines may be in any order and the header line is optional. Otherwise the first
    line of each file is its header. In both cases, a header with a different column order fails the job.
    """
    if header is None:
        raw_df = spark.read.options(
            **_DIALECT_OPTIONS,
            header=True,
            enforceSchema=False,
            inferSchema=schema is None,
        ).csv(path)
        if schema is None:
            return raw_df
        if not set(schema.names) <= set(raw_df.columns):
            raise ValueError(f"{path} has no header line that names {schema.names}")
        records_df = raw_df.where(
            F.array(*map(quoted, raw_df.columns)) != F.lit(raw_df.columns)
        )
        return records_df.selectExpr(
            *(_build_parse_expr(quoted(field.name), field) for field in schema)
        )
    if schema is None:
        raise ValueError("a declared header needs a schema")

    lines_df = spark.read.text(path)
    line = F.col("value")
    fields = F.regexp_extract_all(line, F.lit('(?:^|,)"?((?<=")(?:[^"]++|"")*+|[^,]*)'))
    has_all_names = reduce(and_, map(line.contains, schema.names))
    is_header_mismatch = (
        has_all_names
        & (line != header)
        & (F.size(F.array_except(F.lit(schema.names), fields)) == 0)
    )
    header_error = F.raise_error(
        F.concat(F.lit(f"expected the header {header} but found "), line)
    )
    return parse_csv_lines(
        lines_df.where(F.when(is_header_mismatch, header_error).otherwise(True)),
        "value",
        header,
        schema,
    )


def parse_csv_lines(
    lines_df: DataFrame,
    line_column: str,
    header: str,
    schema: StructType,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse a column of CSV lines, returning the ``keep`` columns followed by the ``schema`` columns.

    Empty lines and repeated headers are skipped. Empty, missing, unparseable and non-finite values
    become null without affecting the other fields in the row.
    """
    column_names = next(csv.reader([header]))
    string_schema = ", ".join(f"_{index} string" for index in range(len(column_names)))
    return (
        lines_df.where(~F.col(line_column).isin("", header))
        # Use the inline generator so that each line is parsed once, however many fields are read downstream.
        .select(
            *keep,
            F.inline(F.array(F.from_csv(line_column, string_schema, _DIALECT_OPTIONS))),
        ).selectExpr(
            *keep,
            *(
                _build_parse_expr(f"_{column_names.index(field.name)}", field)
                for field in schema
            ),
        )
    )


def _build_parse_expr(column: str, field: StructField) -> str:
    expr = f"try_cast(nullif({column}, '') AS {field.dataType.simpleString()})"
    if isinstance(field.dataType, NumericType):
        expr = f"if({column} RLIKE '{_NUMBER_PATTERN}' AND abs(double({expr})) < double('inf'), {expr}, NULL)"
    return f"{expr} AS {quoted(field.name)}"
