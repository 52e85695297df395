"""Reading the raw and stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FIELD_REPORTS = "field_reports"
FIELD_STORE = "field_store"
QUOTA_REPORTS = "quota_reports"
SERIES_ROWS = "series_rows"
SERIES_PAYLOADS = "series_payloads"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def content_state(spark: SparkSession, path: str) -> str:
    """Names the present content of a folder or file by its length and time of change."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        return "absent"
    return f"{files.getContentSummary(place).getLength()}_{files.getFileStatus(place).getModificationTime()}"


def read_reports(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw report table after the header check: raises naming any missing required column."""
    from wellspring.operators.headers import require_columns

    return require_columns(read_table(spark, data_dir, name), name)


def first_available(readers: list) -> DataFrame | None:
    """The first source that exists, trying each reader in turn; None when all are absent.

    Each reader is a zero-argument callable returning a DataFrame, e.g. a clean
    file, then the raw file it came from. A missing path is the only failure
    that moves on to the next reader.
    """
    from pyspark.errors import AnalysisException

    for reader in readers:
        try:
            df = reader()
            df.schema  # resolves the path
            return df
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
                raise
    return None
