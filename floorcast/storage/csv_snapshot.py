"""Spreadsheet-compatible CSV snapshots of a table that round-trip without data loss."""

from pyspark.sql import DataFrame, SparkSession

from floorcast.operators.frames import with_expressions
from floorcast.storage.table import Table

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_snapshot(df: DataFrame, table: Table, directory: str) -> None:
    """Write CSV files to a new directory, with nulls as empty fields and infinities as inf and -inf.

    Spark has no option to write a byte order mark, so it is prepended to the first column name.
    Each task's output file then starts with one.
    """
    format_exprs = {
        name: f"replace(string({name}), 'Infinity', 'inf')"
        for name in table.columns_of_type("double")
    }
    first_column = next(iter(table.columns))
    output_df = with_expressions(table.conform(df), **format_exprs).withColumnRenamed(
        first_column, _BYTE_ORDER_MARK + first_column
    )
    output_df.write.options(**_CSV_OPTIONS).csv(directory)


def read_snapshot(spark: SparkSession, table: Table, directory: str) -> DataFrame:
    """Read a snapshot using the table's schema, failing on any malformed record."""
    # With the default `nullValue`, a quoted empty string would also be read as null.
    reader = spark.read.schema(table.schema).options(**_CSV_OPTIONS, nullValue="\0")
    return reader.csv(
        directory,
        multiLine=True,
        positiveInf="inf",
        negativeInf="-inf",
        mode="FAILFAST",
    )
