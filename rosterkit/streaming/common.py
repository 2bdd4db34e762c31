"""Shared pieces of the streaming jobs: file-stream sources and epoch-versioned sinks.

Every micro-batch writes its output to a new folder.  Whole results are versions named by the
time of writing, and readers take the newest committed one.  Appended rows are in folders
named by batch id and streaming query, so a batch that is written again counts once, while a
query that starts anew over an old table adds to it.  A consumer never sees a partially
written batch and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rosterkit.sources.sinks import hadoop_fs, read_current, write_table


def table_stream(spark: SparkSession, base_dir: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table as they land.

    The table is what the batch jobs read: ``<base_dir>/<name>.parquet``, a folder of part
    files to which more are added, or one file.  Files of other names are never taken in.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = f"{base_dir.rstrip('/')}/{name}.parquet"
    fs, path, _ = hadoop_fs(spark, table)
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def read_latest(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    return read_current(spark, table_path, schema)


def append_epoch(df: DataFrame, table_path: str, batch_id: int) -> str:
    """Append one micro-batch's rows as a batch folder of an append-only table."""
    query = (df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "").replace("-", "")
    name = f"{batch_id:012d}-{query}-{uuid.uuid4().hex[:8]}"
    return write_table(df, f"{table_path.rstrip('/')}/batch={name}")


def committed_batches(spark: SparkSession, table_path: str) -> list[str]:
    """One committed folder per micro-batch of each query that wrote an append-only table.

    A batch that failed after committing and was replayed on restart leaves two
    folders with the same batch and query id; both hold the same rows (a replay reads the same
    input), so the first committed one by name is taken and the other ignored.
    """
    fs, root, jvm = hadoop_fs(spark, table_path.rstrip("/"))
    if not fs.exists(root):
        return []
    chosen: dict[str, str] = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch=")):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        batch_id = name.rsplit("-", 1)[0]  # all but the suffix of this attempt
        if batch_id not in chosen or name < chosen[batch_id]:
            chosen[batch_id] = name
    return [f"{table_path.rstrip('/')}/{chosen[b]}" for b in sorted(chosen)]


def read_appended(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """All micro-batches of an append-only table, each exactly once."""
    paths = committed_batches(spark, table_path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no committed batch under {table_path}")
        return spark.createDataFrame([], schema)
    return reader.parquet(*paths)
