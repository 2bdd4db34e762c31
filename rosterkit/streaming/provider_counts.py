"""Running user counts per (provider, country) as stored rows arrive.

The streaming aggregate keeps one state row per pair (bounded by the distinct pairs,
not by rows) and every micro-batch writes the full, small result as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterkit.schema import PERSONS
from rosterkit.sources.sinks import write_version
from rosterkit.streaming.common import read_latest, table_stream


def provider_country_counts(persons: DataFrame) -> DataFrame:
    return persons.groupBy("email_provider", "country").agg(F.count(F.lit(1)).alias("users"))


def start(spark: SparkSession, source_dir: str, sink_path: str, checkpoint_path: str,
          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = table_stream(spark, source_dir, "persons", PERSONS, max_files_per_trigger)
    writer = (provider_country_counts(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, batch_id: write_version(df, sink_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def result(spark: SparkSession, sink_path: str) -> DataFrame:
    return read_latest(spark, sink_path)
