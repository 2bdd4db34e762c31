"""The response-to-stored-table job, run continuously as response bodies land.

Per micro-batch, after landed copies are dropped by response id (a key-only state):

1. bodies that yield no records are appended to the quarantine table;
2. the batch's records are parsed and checked (the same expressions as the batch
   job) and appended to a narrow parsed-records table, rejects with their reason;
3. the stored table is rebuilt from all parsed records so far as a new version.

Dense ids follow the global response order, so a late response can shift the ids of
every later record; rebuilding the numbered table from the narrow parsed table is
what keeps the result equal to the batch job whatever the arrival order.  The cost of
step 3 grows with the table, so ``rebuild_every`` can space the rebuilds out; call
``rebuild_stored`` once more after the stream stops to publish the final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterkit.operators.numbering import assign_dense_ids
from rosterkit.operators.response_records import RESPONSE_ORDER, parse_records
from rosterkit.plans.prepare import stored_select, unique_response_rows
from rosterkit.schema import API_RESPONSES, MASK_TOKEN
from rosterkit.sources.responses import bodies_without_records, landed_elements
from rosterkit.sources.sinks import write_version
from rosterkit.streaming.common import (
    append_epoch,
    committed_batches,
    read_appended,
    read_latest,
    table_stream,
)

STORED_STREAM_COLUMNS = ["id", "email_provider", "email", "city", "country", "age_group"]


def rebuild_stored(spark: SparkSession, out_dir: str, as_of=None, start_id: int = 1,
                   token: str = MASK_TOKEN) -> str:
    parsed = read_appended(spark, f"{out_dir}/parsed_records")
    unique = unique_response_rows(parsed)
    stored = stored_select(assign_dense_ids(unique, RESPONSE_ORDER, start_id), as_of, token)
    return write_version(stored.select(*STORED_STREAM_COLUMNS), f"{out_dir}/persons")


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_path: str,
          as_of=None, available_now: bool = True, max_files_per_trigger: int | None = None,
          rebuild_every: int = 1) -> StreamingQuery:
    out = out_dir.rstrip("/")
    stream = (table_stream(spark, source_dir, "api_responses", API_RESPONSES, max_files_per_trigger)
              .filter(F.col("status_code") == 200)
              .dropDuplicates(["response_id"]))

    def process(batch: DataFrame, batch_id: int) -> None:
        elements = landed_elements(batch).persist()  # both tables come from one parse
        append_epoch(bodies_without_records(elements), f"{out}/quarantined_bodies", batch_id)
        records = elements.filter(F.col("reason").isNull()).drop("reason")
        append_epoch(parse_records(records).drop("record"), f"{out}/parsed_records", batch_id)
        elements.unpersist()
        if batch_id % rebuild_every == 0:
            rebuild_stored(spark, out, as_of)

    writer = (stream.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(process))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir.rstrip('/')}/persons")


def rebuild_and_read(spark: SparkSession, out_dir: str, as_of=None) -> DataFrame:
    """Publish the stored table from whatever has been parsed so far, then read it."""
    if not committed_batches(spark, f"{out_dir.rstrip('/')}/parsed_records"):
        schema = ", ".join(f"{c} {'bigint' if c == 'id' else 'string'}"
                           for c in STORED_STREAM_COLUMNS)
        return spark.createDataFrame([], schema)
    rebuild_stored(spark, out_dir, as_of)
    return result(spark, out_dir)
