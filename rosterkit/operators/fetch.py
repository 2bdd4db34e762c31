"""Fetch-run bookkeeping: the chunk plan and what each planned chunk received.

A run asks for ``total_quantity`` records in ``ceil(total/chunk)`` requests; request i
asks for ``min(chunk, total - i * chunk)``.  The plan is generated in two levels (blocks
of chunk numbers, then chunks), so no single row ever holds an array proportional to a
huge run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.sources.responses import response_outcomes

_BLOCK = 4096


def chunk_plan(runs: DataFrame, keep=()) -> DataFrame:
    """One row per planned request: run_id, chunk_no, quantity (plus ``keep`` columns)."""
    total = F.col("total_quantity").cast("long")
    size = F.col("chunk_size").cast("long")
    valid = runs.filter((total > 0) & (size > 0)).select(
        "run_id", *keep, total.alias("_total"), size.alias("_size"),
        ((total + size - 1) / size).cast("long").alias("_chunks"))
    blocks = valid.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"),
                                  ((F.col("_chunks") - 1) / _BLOCK).cast("long"))).alias("_block"))
    first = F.col("_block") * _BLOCK
    last = F.least(F.col("_chunks"), first + _BLOCK) - 1
    chunks = blocks.select("*", F.explode(F.sequence(first, last)).alias("_chunk"))
    return chunks.select(
        "run_id", *keep, F.col("_chunk").cast("int").alias("chunk_no"),
        F.least(F.col("_size"), F.col("_total") - F.col("_chunk") * F.col("_size"))
        .cast("int").alias("quantity"))


def per_chunk_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per (run, chunk) seen in the responses: attempts, latest status, success, records.

    One aggregation: the latest attempt is the maximum of (fetched_at, response_id), and
    the latest succeeded one the same maximum over succeeded attempts only.
    """
    latest = F.struct("fetched_at", "response_id")
    return outcomes.groupBy("run_id", "chunk_no").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status_code", latest).alias("last_status"),
        F.max(F.col("succeeded").cast("int")).alias("_ok"),
        F.max_by("received", F.when(F.col("succeeded"), latest)).alias("_received"))


def _status_from(plan: DataFrame, per_chunk: DataFrame) -> DataFrame:
    return (plan.join(per_chunk, ["run_id", "chunk_no"], "left")
            .select("run_id", "chunk_no", "quantity",
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                    F.col("last_status").cast("int").alias("last_status"),
                    F.coalesce(F.col("_ok") == 1, F.lit(False)).alias("succeeded"),
                    F.coalesce("_received", F.lit(0)).cast("long").alias("received")))


def chunk_status(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per planned chunk: attempts, last status, success and records received."""
    return _status_from(chunk_plan(runs), per_chunk_outcomes(response_outcomes(responses)))


def chunks_to_resume(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned chunks of any run without a succeeded response."""
    done = (response_outcomes(responses).filter("succeeded")
            .select("run_id", "chunk_no").distinct())
    return chunk_plan(runs).join(done, ["run_id", "chunk_no"], "left_anti")


def run_summary(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run: chunks planned, succeeded, attempts, records asked for and received.

    Attempts count every distinct response of the run, chunks outside the plan included.
    The plan and the per-chunk aggregate meet in one full outer join, so the responses
    are read once and every figure comes from a single grouping by run.
    """
    per_chunk = per_chunk_outcomes(response_outcomes(responses))
    plan = chunk_plan(runs).withColumn("_planned", F.lit(True))
    both = plan.join(per_chunk, ["run_id", "chunk_no"], "full_outer")
    planned = F.coalesce(F.col("_planned"), F.lit(False))
    per_run = both.groupBy("run_id").agg(
        F.count_if(planned).alias("planned_chunks"),
        F.count_if(planned & (F.col("_ok") == 1)).alias("succeeded_chunks"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.sum(F.when(planned & (F.col("_ok") == 1), F.col("_received"))), F.lit(0))
        .cast("long").alias("received"))
    return (runs.select("run_id", "status", F.col("total_quantity").cast("long").alias("requested"))
            .join(per_run, "run_id", "left")
            .select("run_id", "status",
                    F.coalesce("planned_chunks", F.lit(0)).cast("long").alias("planned_chunks"),
                    F.coalesce("succeeded_chunks", F.lit(0)).cast("long").alias("succeeded_chunks"),
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                    "requested",
                    F.coalesce("received", F.lit(0)).cast("long").alias("received")))
