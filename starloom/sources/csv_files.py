"""Lossless CSV reading and writing.

Files are UTF-8 with a header and RFC 4180 quoting. Null is an empty field; an empty string is `""`.
Dates and timestamps use ISO 8601, with microsecond precision.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.model.table import Table

RAW_RECORD = "raw_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", timestampNTZFormat=timestamp_format
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, table: Table, line_sep: str = "\n"
) -> DataFrame:
    """Read files with a table's declared types; a header that names other columns is an error.

    `raw_record` holds the text of a record that cannot be read, and is null for the others.
    Spark parses only the columns that a query uses, so save the result before filtering on it.
    As values may hold line breaks, each file is read by one task: deliver many files, not one.
    """
    # The parser replaces empty fields with the null marker, so it must not occur in the data.
    null_marker = uuid4().hex
    reader = spark.read.schema(f"{table.schema}, {RAW_RECORD} string").options(
        **_CSV_OPTIONS,
        lineSep=line_sep,
        multiLine=True,
        enforceSchema=False,
        nullValue=null_marker,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW_RECORD,
    )
    return reader.csv(path)
