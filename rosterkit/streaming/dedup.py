"""Continuous first-wins deduplication of typed person records.

Records are validated and cleaned per row; a streaming aggregate keeps the smallest
record_seq per identity, so a late row with a smaller sequence replaces the kept one.
In update mode each micro-batch appends only the identities whose minimum changed to
an append-only change table; the current result is the minimum per identity over
those changes (the latest change is always the smallest).  State grows with the
number of identities and has no watermark, because a late row may still win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterkit.operators.identity import IDENTITY, with_identity
from rosterkit.operators.records import clean_records
from rosterkit.schema import PERSON_RECORDS
from rosterkit.streaming.common import append_epoch, read_appended, table_stream

def first_per_identity(records: DataFrame) -> DataFrame:
    cleaned = with_identity(clean_records(records))
    return cleaned.groupBy(IDENTITY).agg(F.min("record_seq").alias("record_seq"))


def start(spark: SparkSession, source_dir: str, sink_path: str, checkpoint_path: str,
          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = table_stream(spark, source_dir, "person_records", PERSON_RECORDS, max_files_per_trigger)
    writer = (first_per_identity(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, batch_id: append_epoch(df, sink_path, batch_id)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def result(spark: SparkSession, sink_path: str) -> DataFrame:
    changes = read_appended(spark, sink_path)
    current = changes.groupBy(IDENTITY).agg(F.min("record_seq").alias("record_seq"))
    return current.select("record_seq", *[F.col(f"{IDENTITY}.{c}").alias(c)
                                          for c in ["email", "firstname", "lastname"]])
