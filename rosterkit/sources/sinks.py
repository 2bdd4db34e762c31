"""Table writes that never delete data they did not create.

A table is a folder of versions, ``<table>/v=<version>/``.  Replacing its contents
writes a new version; readers take the newest version whose write committed (Spark
leaves ``_SUCCESS`` only after the job commits).  Older versions stay until the owner
removes them, so a failed or half-written run never destroys the previous contents,
and a failed write raises and fails the job.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def write_table(df: DataFrame, path: str, max_records_per_file: int | None = None,
                partition_by=()) -> str:
    """Write ``df`` as Parquet to a path that must not exist yet; returns the path."""
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_version(df: DataFrame, table_path: str, version: str | None = None,
                  max_records_per_file: int | None = None) -> str:
    """Replace a table's contents by writing a new committed version; returns its path."""
    version = version or new_version()
    return write_table(df, f"{table_path.rstrip('/')}/{VERSION_PREFIX}{version}",
                       max_records_per_file)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system, path object and JVM view for ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def committed_folders(spark: SparkSession, table_path: str, prefix: str = VERSION_PREFIX) -> list[str]:
    """Names of the table's folders whose write was committed, in order; none if there is no table."""
    fs, root, jvm = hadoop_fs(spark, table_path.rstrip("/"))
    if not fs.exists(root):
        return []
    folders = [status.getPath() for status in fs.listStatus(root) if status.isDirectory()]
    return sorted(path.getName() for path in folders if path.getName().startswith(prefix)
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")))


def current_version_path(spark: SparkSession, table_path: str) -> str:
    """Path of the newest committed version of a versioned table."""
    committed = committed_folders(spark, table_path)
    if not committed:
        raise FileNotFoundError(f"no committed version under {table_path}")
    return f"{table_path.rstrip('/')}/{committed[-1]}"


def read_current(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(current_version_path(spark, table_path))
