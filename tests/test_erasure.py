"""Erasing people from files and response bodies; all people, emails and bodies are made up."""

import json

import pytest

from rosterkit.plans.erasure import erase_persons
from rosterkit.sources.tables import read_table
from tests.conftest import data_root
from tests.rows import record, records_df, response, responses_df
from tests.test_whole_jobs_over_runs_and_sources import api_record


def ask(spark, *emails):
    return spark.createDataFrame([(e,) for e in emails], "email string")


def test_all_records_of_a_requested_email_go(spark, tmp_path):
    rows = [record(1, email=" GONE@mail.example "), record(2, email="stays@mail.example"), record(3, email=None),
            record(4, email="", source_file="f2"), record(5, email="gone@mail.example", birthday="never")]
    others = ["text gone@mail.example", None, 5, api_record(email=5), api_record(email=["gone@mail.example"]),
              api_record(nickname="Ä \"q\" \\", email="stays@mail.example")]
    repeated = '{"email": "x", "a": {"email": "no"}, "email": "Gone@mail.example", "email": 1}'
    kept_repeated = '{"email": "x", "a": {"email": "gone@mail.example"}, "email": null}'
    mixed = json.dumps({"total": 9, "data": [api_record(email="gone@mail.example"), *others]})[:-2]
    bodies = [response(1, f"{mixed}, {repeated}, {kept_repeated}]}}"), response(2, json.dumps({"data": others})),
              response(3, "<html>gone@mail.example"), response(4, "gone@mail.example", status=503)]
    requests = ask(spark, "Gone@Mail.example", "gone@mail.example ", None, " ", "5")
    got = erase_persons(records_df(spark, rows + rows[:1]), responses_df(spark, bodies + bodies[:1]), requests,
                        str(tmp_path), "2024-06-30")
    assert sorted(map(tuple, got.places.collect())) == [("file", "f1", 3, 2), ("response", "1", 2, 4)]
    assert sorted(r.record_seq for r in got.records.collect()) == [2, 3, 4]
    left = {r.response_id: r.body for r in got.responses.collect()}
    assert {i: left[i] for i in (2, 3, 4)} == {r["response_id"]: r["body"] for r in bodies[1:]}
    pairs = {"object_pairs_hook": list}
    assert json.loads(left[1], **pairs) == [("data", json.loads(f"{json.dumps(others)[:-1]}, {kept_repeated}]", **pairs))]
    assert [r.response_id for r in got.unsearched.collect()] == [3]
    assert got.stored.count() == 1  # the file and both responses hold the same person


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_given_data_against_a_plain_search(spark, tmp_path, dataset):
    base = f"{data_root()}/{dataset}"
    records, responses = read_table(spark, base, "person_records"), read_table(spark, base, "api_responses")
    emails = [r.email for r in records.select("email").distinct().collect() if r.email and r.email.strip(" ")][::3]
    wanted, expected = {e.lower().strip(" ") for e in emails}, {}

    def count(place, values):
        gone = any(isinstance(v, str) and v.lower().strip(" ") in wanted for v in values)
        expected.setdefault(place, [0, 0])[0 if gone else 1] += 1

    for r in records.select("source_file", "email").collect():
        count(("file", r.source_file), [r.email])
    for r in responses.filter("status_code = 200").dropDuplicates(["response_id"]).collect():
        try:
            body = json.loads(r.body or "", object_pairs_hook=tuple)
        except ValueError:
            continue
        data = dict(body).get("data") if isinstance(body, tuple) else None
        for element in data if isinstance(data, list) else []:
            if isinstance(element, tuple):
                count(("response", str(r.response_id)), [v for k, v in element if k == "email"])
    got = erase_persons(records, responses, ask(spark, *emails), str(tmp_path), "2024-06-30")
    assert {(r.source, r.place): [r.erased, r.kept] for r in got.places.collect()} == {
        k: v for k, v in expected.items() if v[0]}
    again = erase_persons(got.records, got.responses, ask(spark, *emails), str(tmp_path / "again"), "2024-06-30")
    assert again.places.count() == 0 and again.stored.count() == got.stored.count()
