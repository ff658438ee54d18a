"""Read the pipeline's tables from a directory of Parquet files."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` under `data_dir` (one Parquet file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table; the scan prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))
