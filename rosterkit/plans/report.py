"""The segment report job: read the stored table, answer, write results by run time."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.report import (
    DEFAULT_COUNTRY,
    DEFAULT_PROVIDER,
    age_counts_from,
    country_counts_from,
    rank_countries,
    segment_preaggregate,
    segment_summary_from,
)
from rosterkit.sources.sinks import write_table


def run_folder_name(run_ts: dt.datetime) -> str:
    """Folder name of one report run, e.g. ``run_ts=20240630T120000Z`` (UTC)."""
    return "run_ts=" + run_ts.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


@dataclass
class ReportOutputs:
    folder: str
    summary: DataFrame
    top_countries: DataFrame
    age_distribution: DataFrame


def write_segment_report(persons: DataFrame, out_root: str, run_ts: dt.datetime | None = None,
                         provider: str = DEFAULT_PROVIDER, country: str = DEFAULT_COUNTRY,
                         min_age: int = 60, top: int = 3,
                         two_digit_age_start: bool = False) -> ReportOutputs:
    """Write the summary row, top-country rows and age rows under ``<out_root>/run_ts=...``.

    The stored table is scanned once into the small provider pre-aggregate, which is
    written first; the three results are derived from that written aggregate.
    """
    spark = persons.sparkSession
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    folder = f"{out_root.rstrip('/')}/{run_folder_name(run_ts)}"
    pre_path = write_table(segment_preaggregate(persons, provider), f"{folder}/_segment_counts")
    pre = spark.read.parquet(pre_path)
    summary = segment_summary_from(pre, country, min_age, top, two_digit_age_start)
    tops = rank_countries(country_counts_from(pre), top).select(
        "country", "users", F.col("rank").cast("int").alias("rank"),
        F.col("position").cast("int").alias("position"))
    ages = age_counts_from(pre)
    write_table(summary.coalesce(1), f"{folder}/summary")
    write_table(tops.coalesce(1), f"{folder}/top_countries")
    write_table(ages.coalesce(1), f"{folder}/age_distribution")
    return ReportOutputs(folder, spark.read.parquet(f"{folder}/summary"),
                         spark.read.parquet(f"{folder}/top_countries"),
                         spark.read.parquet(f"{folder}/age_distribution"))
