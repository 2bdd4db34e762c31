"""Read the person-record tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterkit.schema import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; known tables are read with their declared schema.

    Declaring the schema keeps a drifting file from silently changing column types and
    lets the scan skip footer inference.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
