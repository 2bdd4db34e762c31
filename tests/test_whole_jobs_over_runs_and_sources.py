"""The job over every fetch run, and the one over files and responses together."""

import json

import pytest

from rosterkit.functions.masking import utc_date
from rosterkit.operators.report import segment_summary
from rosterkit.plans.all_sources import prepare_persons_from_all_sources
from rosterkit.plans.every_run import report_every_run
from rosterkit.plans.prepare import stored_rows_from_records, stored_rows_from_responses
from rosterkit.schema import FETCH_RUNS
from rosterkit.session import work_path
from rosterkit.sources.tables import read_table
from tests.conftest import data_root
from tests.rows import LANDED, address, record, records_df, response, responses_df


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_each_run_is_reported_as_if_it_were_alone(spark, dataset):
    base = f"{data_root()}/{dataset}"
    runs, responses = read_table(spark, base, "fetch_runs"), read_table(spark, base, "api_responses")
    got = report_every_run(runs, responses, work_path(spark, "runs"))
    reports = {r.run_id: r[1:] for r in got.reports.collect()}
    order = runs.select("started_at", "run_id", utc_date("started_at").alias("day")).orderBy("started_at", "run_id")
    stored = None
    for row in order.collect():
        stored = stored_rows_from_responses(responses.filter(f"run_id = {row.run_id}"), row.day)
        assert reports.pop(row.run_id) == tuple(segment_summary(stored).first())
    assert not reports
    assert rows_of(got.stored) == rows_of(stored)


def test_a_last_run_without_rows_empties_the_stored_table(spark):
    # made-up runs; the second one never got a response, and run 9 is unknown
    runs = spark.createDataFrame([(1, "u", 1, 1, LANDED, None, "finished"),
                                  (0, "u", 1, 1, LANDED.replace(year=2025), None, "stopped")], FETCH_RUNS)
    body = json.dumps({"data": [api_record()]})
    got = report_every_run(runs, responses_df(spark, [response(1, body), response(2, body, run_id=9)]),
                           work_path(spark, "runs"))
    assert rows_of(got.reports) == [(0, 0, None, None, 0, None), (1, 1, 0.0, None, 0, None)]
    assert got.stored.count() == 0


def api_record(**changes):
    """An API record made up for the tests, the same person as ``record(1)``."""
    own = {k: v for k, v in record(1).items() if k not in ("record_seq", "source_file", "row_no", "landed_at")}
    return {**own, **changes}


def test_a_person_of_both_sources_is_stored_once(spark, tmp_path):
    typed = [record(7, firstname="ANNA"), record(3, email="first@mail.example", addr=address(city="Bonn"))]
    elements = [
        api_record(id="any"), api_record(email="Api@mail.example", nickname={"a": [1]}), "text",
        api_record(phone=5), api_record(address="1 Main St"), api_record(address={**address(), "latitude": "1.5"}),
        api_record(address={**address(), "id": 1.5}), api_record(email="no address", website=None),
        api_record(email="api@mail.example"), api_record(email="null@mail.example", phone=None, image=None)]
    text = json.dumps({"data": elements})[:-2] + ', {"email": "a@b.c", "email": "d@e.f"}]}'
    responses = responses_df(spark, [response(5, text), response(5, text), response(6, "<html>"),
                                     response(4, json.dumps({"data": [api_record(email="early@mail.example")]}))])
    out = str(tmp_path)
    got = prepare_persons_from_all_sources(records_df(spark, typed), responses, out, "2024-06-30")
    assert [(r.id, r.city, r.country) for r in got.stored.orderBy("id").collect()] == [
        (1, "Bonn", "Germany"), *[(i, "Springfield", "Germany") for i in range(2, 6)]]
    assert sorted((r.position, r.reject_reason) for r in spark.read.parquet(f"{out}/rejected_api_records").collect()) == [
        (2, "not_object"), (3, "wrong_type"), (4, "wrong_type"), (5, "wrong_type"), (6, "wrong_type"),
        (10, "duplicate_key")]
    assert [r.reject_reason for r in got.rejected.collect()] == ["bad_email"]
    assert [r.response_id for r in spark.read.parquet(f"{out}/quarantined_bodies").collect()] == [6]
    assert got.duplicates.count() == 2


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_without_responses_it_is_the_typed_record_job(spark, tmp_path, dataset):
    records = read_table(spark, f"{data_root()}/{dataset}", "person_records")
    nothing = responses_df(spark, [])
    got = prepare_persons_from_all_sources(records, nothing, str(tmp_path), "2024-06-30")
    assert rows_of(got.stored) == rows_of(stored_rows_from_records(records, "2024-06-30"))
