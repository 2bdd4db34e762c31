"""Stored-table versions, write failures, and plan properties of the batch jobs."""

import tempfile

import pytest

from rosterkit import jobs
from rosterkit.plans.prepare import prepare_persons_from_records, read_stored
from rosterkit.sources.sinks import write_table
from tests.conftest import data_root
from tests.rows import record, records_df


def test_second_run_replaces_first_without_deleting_it(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = prepare_persons_from_records(records_df(spark, [record(1), record(2, firstname="Bo")]),
                                         out, "2024-06-30")
    assert read_stored(spark, f"{out}/persons").count() == 2
    second = prepare_persons_from_records(records_df(spark, [record(3)]), out, "2024-06-30")
    assert second.stored_path != first.stored_path
    assert [r.id for r in read_stored(spark, f"{out}/persons").collect()] == [1]
    assert spark.read.parquet(first.stored_path).count() == 2
    assert second.stage_counts.first().fetched == 1


def test_ids_are_dense_from_start_id(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [record(s, firstname=f"p{s}") for s in [50, 10, 30, 20, 40]]
    res = prepare_persons_from_records(records_df(spark, rows), out, "2024-06-30", start_id=7)
    assert sorted(r.id for r in res.stored.collect()) == [7, 8, 9, 10, 11]


def test_a_failed_write_fails_the_job(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = records_df(spark, [record(1)])
    write_table(df, f"{out}/t")
    with pytest.raises(Exception):
        write_table(df, f"{out}/t")


PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF"]

BATCH_JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == "rosterkit.jobs"
              and n not in {"run_date"} and not n.startswith("stream_")]


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_batch_jobs_run_without_python_in_the_plan(spark, name):
    df = getattr(jobs, name)(spark, f"{data_root()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in PYTHON_NODES if node in plan]


@pytest.mark.parametrize("build", ["profile", "summary", "chunk_status"])
def test_reports_read_their_input_once(spark, build):
    from rosterkit.operators import fetch, profile, report
    from rosterkit.sources.tables import read_table

    base = f"{data_root()}/sf0.001"
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        if build == "profile":
            df, table = profile.profile_records(read_table(spark, base, "persons")), "persons"
        elif build == "summary":
            df, table = report.segment_summary(read_table(spark, base, "persons")), "persons"
        else:
            df = fetch.chunk_status(read_table(spark, base, "fetch_runs"),
                                    read_table(spark, base, "api_responses"))
            table = "api_responses"
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    scans = [line for line in plan.split("\n") if "FileScan" in line and f"{table}.parquet" in line]
    assert len(scans) == 1
