"""Reading and writing well-formed CSV with Spark's built-in data source. For untrusted files, see ``deliveries``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.folders import AtomicDirectory


def scan_csv_inferred(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read headerless CSV files into columns _c0, _c1, ... Passing a schema skips the inference pass."""
    return spark.read.csv(path, schema=schema, inferSchema=schema is None, escape='"')


def scan_csv_header(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header row. Without a schema, every column is a string.

    ``multi_line`` allows line breaks in quoted fields, but makes the files non-splittable.
    """
    return spark.read.csv(
        path, schema=schema, header=True, escape='"', multiLine=multi_line
    )


def write_csv(df: DataFrame, path: str, header: bool) -> str:
    """Write RFC 4180 CSV files to a new directory, without trimming whitespace, and return its path."""
    with AtomicDirectory(df.sparkSession, path).staging() as staging_path:
        df.write.csv(
            staging_path,
            header=header,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return path
