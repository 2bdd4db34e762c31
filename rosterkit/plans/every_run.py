"""Prepare and report on every fetch run, as if each had been processed on its own.

All runs go through one plan: a record's run is part of its identity and comes first in the
order, so the number of runs adds no Spark jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.masking import utc_date
from rosterkit.operators.numbering import assign_dense_ids
from rosterkit.operators.report import DEFAULT_COUNTRY, DEFAULT_PROVIDER, segment_summary_per
from rosterkit.operators.response_records import RESPONSE_ORDER, parse_records
from rosterkit.plans.prepare import stored_select, unique_response_rows
from rosterkit.schema import MASK_TOKEN, PERSONS
from rosterkit.session import checkpointed
from rosterkit.sources.responses import envelope_records
from rosterkit.sources.sinks import new_version, write_version


@dataclass
class RunReports:
    """The report of every run, each run's stored rows, and the stored table afterwards."""

    reports: DataFrame
    stored_by_run: DataFrame
    stored: DataFrame


def stored_rows_per_run(runs: DataFrame, responses: DataFrame, token: str = MASK_TOKEN) -> DataFrame:
    """The stored rows of each run with its ``run_id``; ids are dense from 1 within the run.

    Ages are taken at the UTC date on which the run started.  Responses of unknown runs are
    left out.
    """
    known = responses.join(runs.select("run_id"), "run_id", "left_semi")
    unique = unique_response_rows(parse_records(envelope_records(known)), within=["run_id"])
    numbered = checkpointed(assign_dense_ids(unique, RESPONSE_ORDER, id_col="_number"))
    first = numbered.groupBy("run_id").agg(F.min("_number").alias("_first"))
    starts = first.join(runs.select("run_id", utc_date("started_at").alias("_as_of")), "run_id")
    rows = numbered.join(checkpointed(starts), "run_id").withColumn("id", F.col("_number") - F.col("_first") + 1)
    return stored_select(rows, F.col("_as_of"), token, keep=["run_id"])


def report_every_run(runs: DataFrame, responses: DataFrame, out_dir: str, provider: str = DEFAULT_PROVIDER,
                     country: str = DEFAULT_COUNTRY, min_age: int = 60, top: int = 3) -> RunReports:
    """Store and report on the rows of every run; the last run's rows become the stored table.

    Tables under ``out_dir``, each a new version: ``persons_by_run``, ``run_reports`` (one row
    per run, with zero counts and NULLs for a run without rows) and ``persons``.  Runs follow
    each other by ``started_at``, then ``run_id``.  Each replaces what the one before stored,
    so only the last run's rows are left there, even if it has none.
    """
    spark, version, out = runs.sparkSession, new_version(), out_dir.rstrip("/")
    by_run = spark.read.parquet(write_version(
        stored_rows_per_run(runs, responses), f"{out}/persons_by_run", version))
    reports = runs.select("run_id").join(
        segment_summary_per(by_run, "run_id", provider, country, min_age, top), "run_id", "left")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("total_users", "senior_users")]
    reports_path = write_version(reports.select(
        "run_id", zero[0], "segment_percentage", "top_countries", zero[1], "age_distribution"),
        f"{out}/run_reports", version)
    last = runs.agg(F.max(F.struct("started_at", "run_id")).getField("run_id").alias("run_id"))
    stored_path = write_version(by_run.join(F.broadcast(last), "run_id").drop("run_id"), f"{out}/persons", version)
    return RunReports(spark.read.parquet(reports_path), by_run, spark.read.schema(PERSONS).parquet(stored_path))
