"""Read the platform's tables from a folder holding one Parquet dataset per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one table; column pruning and filters reach the Parquet scan."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def has_rows_written(spark: SparkSession, path: str) -> bool:
    """Whether Parquet files were ever written to ``path``. Only a missing path, or a folder left
    without data files by a failed first write, counts as no; any other failure to read is raised."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written there yet."""
    return spark.read.parquet(path) if has_rows_written(spark, path) else spark.createDataFrame([], schema)
