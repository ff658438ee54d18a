"""Tables replaced atomically: each write is a new version folder, published by a marker.

A version is written in full (Spark's committer writes `_SUCCESS` last);
only then is an empty marker `_versions/<version>` created.  Readers take
the newest marker, so they see either the old table or the new one, never a
half-written one.  Older versions stay in place until an operator removes
them; nothing here deletes data.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version_name() -> str:
    """Sortable, unique version folder name."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None, fmt: str = "parquet", options: dict | None = None) -> str:
    """Write `df` as a new version of the table at `root` and publish it; returns the version name."""
    spark = df.sparkSession
    version = new_version_name()
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{root.rstrip('/')}/{version}")
    fs, marker = _fs(spark, f"{root.rstrip('/')}/_versions/{version}")
    fs.create(marker, False).close()
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    """Name of the newest published version, or None when there is none."""
    fs, folder = _fs(spark, f"{root.rstrip('/')}/_versions")
    if not fs.exists(folder):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return max(names) if names else None


def read_current(spark: SparkSession, root: str, fmt: str = "parquet", schema=None, options: dict | None = None) -> DataFrame:
    """Read the newest published version of the table at `root`."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    path = f"{root.rstrip('/')}/{version}"
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).load(path)
