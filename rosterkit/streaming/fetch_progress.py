"""Fetch progress per run, continuously, as response attempts land.

State is kept per (run, chunk): the set of response ids seen (a handful per chunk, so
landed copies count once without an unbounded de-duplication state), whether any
attempt succeeded and the latest arrival.  Each micro-batch joins that small chunk
table with the static run plan and writes the per-run summary as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterkit.schema import API_RESPONSES
from rosterkit.sources.responses import OK, parsed_body
from rosterkit.sources.sinks import write_version
from rosterkit.streaming.common import read_latest, table_stream


def chunk_state(responses: DataFrame) -> DataFrame:
    ok = (F.col("status_code") == 200) & (parsed_body("body", exact=False).getField("kind") == OK)
    return (responses.select("run_id", "chunk_no", "response_id", "fetched_at",
                             F.coalesce(ok, F.lit(False)).alias("ok"))
            .groupBy("run_id", "chunk_no")
            .agg(F.collect_set("response_id").alias("response_ids"),
                 F.max(F.col("ok").cast("int")).alias("ok"),
                 F.max("fetched_at").alias("last_fetched_at")))


def summarize(chunks: DataFrame, runs: DataFrame) -> DataFrame:
    planned = runs.select(
        "run_id",
        F.when((F.col("total_quantity") > 0) & (F.col("chunk_size") > 0),
               ((F.col("total_quantity").cast("long") + F.col("chunk_size") - 1)
                / F.col("chunk_size")).cast("long")).otherwise(F.lit(0)).alias("planned_chunks"))
    joined = planned.join(chunks, "run_id", "left")
    in_plan = (F.col("chunk_no") >= 0) & (F.col("chunk_no") < F.col("planned_chunks"))
    return joined.groupBy("run_id", "planned_chunks").agg(
        F.count_if(in_plan & (F.col("ok") == 1)).alias("succeeded_chunks"),
        F.coalesce(F.sum(F.size("response_ids")), F.lit(0)).cast("long").alias("attempts"),
        F.max("last_fetched_at").alias("last_fetched_at"))


def start(spark: SparkSession, source_dir: str, runs: DataFrame, sink_path: str,
          checkpoint_path: str, available_now: bool = True,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = table_stream(spark, source_dir, "api_responses", API_RESPONSES, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(summarize(batch, runs), sink_path)

    writer = (chunk_state(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_path).foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def result(spark: SparkSession, sink_path: str) -> DataFrame:
    return read_latest(spark, sink_path).select(
        "run_id", F.col("planned_chunks").cast("long").alias("planned_chunks"),
        F.col("succeeded_chunks").cast("long").alias("succeeded_chunks"),
        "attempts", "last_fetched_at")
