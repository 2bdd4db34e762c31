"""Landed response bodies: classification, unnesting, key checks and the record job."""

import json
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from rosterkit.plans.prepare import response_record_rows, stored_rows_from_responses
from rosterkit.sources import responses as resp
from rosterkit.sources.tables import read_table
from tests.conftest import data_root
from tests.rows import response, responses_df


def rec(i, **kw):
    """A person record made up for the tests, with keyword overrides."""
    base = {"id": i, "firstname": "anna", "lastname": "SMITH", "email": f"A{i}@Mail.example",
            "phone": "+1 (555) 01-1", "birthday": "1990-01-01", "gender": "female",
            "address": {"id": 5, "street": "1 Main", "city": "Town", "country": "Germany"},
            "website": "http://w", "image": "http://i"}
    base.update(kw)
    return base


def body(records):
    """A made-up successful API body wrapping the records."""
    return json.dumps({"status": "OK", "code": 200, "total": len(records), "data": records})


def _bodies(spark):
    rows = [
        response(1, body([rec(1), rec(2)])),
        response(1, body([rec(1), rec(2)])),                       # landed copy
        response(2, '{"status": "OK", "code": 200, "total": 0}'),  # no data key
        response(3, '{"status": "OK", "data": null}'),
        response(4, '{"status": "OK", "data": [{"id": 1, "firstname": "x"'),  # cut off
        response(5, "<html><body>502</body></html>"),
        response(6, "[1, 2]"),
        response(7, None),
        response(8, '{"data": []}', requested=3),
        response(9, "<html>error</html>", status=502),
        response(10, '{"data": {"a": 1}}'),
    ]
    return responses_df(spark, rows)


def test_body_classification(spark):
    got = {r.response_id: r.reason for r in resp.malformed_responses(_bodies(spark)).collect()}
    assert got == {2: "no_data", 3: "no_data", 4: "not_json", 5: "not_json", 6: "not_object",
                   7: "not_json", 10: "no_data"}


def test_short_responses_and_unnest(spark):
    df = _bodies(spark)
    short = {r.response_id: r.received for r in resp.short_responses(df).collect()}
    assert short == {8: 0}
    rows = resp.json_envelope_unnest(df).collect()
    assert sorted((r.response_id, r.position) for r in rows) == [(1, 0), (1, 1)]
    assert [json.loads(r.record) for r in sorted(rows, key=lambda r: r.position)] == [rec(1), rec(2)]


def test_repeated_and_undeclared_keys(spark):
    dup = '{"id": 3, "email": "a@b.c", "firstname": "x", "email": "d@e.f"}'
    text = '{"data": [' + json.dumps(rec(1, nickname="n")) + ', ' + dup + ', ' + json.dumps(
        rec(2, address={"id": 1, "street": "s", "city": "c", "country": "k", "floor": 2})) + ']}'
    df = responses_df(spark, [response(1, text)])
    got = [(r.position, r.key_name) for r in resp.duplicate_key_records(df).collect()]
    assert got == [(1, "email")]
    inv = {(r.level, r.key_name): (r.records, r.responses)
           for r in resp.undeclared_key_inventory(df).collect()}
    assert inv == {("record", "nickname"): (1, 1), ("address", "floor"): (1, 1)}


def test_record_rules_keep_absent_null_and_type_apart(spark):
    records = [
        rec(1),
        rec(2, address={"id": 5, "street": "1 Main", "city": None, "country": "Germany"}),
        {k: v for k, v in rec(3).items() if k != "phone"},          # absent phone is fine
        rec(4, phone=None),                                         # null phone is dropped
        rec(5, phone=5551234),                                      # number phone is dropped
        rec(6, firstname=None),
        rec(7, email=123),
        rec(8, birthday="1990-02-30"),
        rec(9, address="1 Main St, Town"),
        {k: v for k, v in rec(10).items() if k != "email"},
        "not an object",
    ]
    df = responses_df(spark, [response(1, body(records))])
    got = {r.position: r.reject_reason for r in response_record_rows(df).collect()}
    assert got == {0: None, 1: None, 2: None, 3: "bad_phone", 4: "bad_phone", 5: "bad_name",
                   6: "bad_email", 7: "bad_date", 8: "bad_address", 9: "missing_field",
                   10: "not_object"}


def test_response_job_dedups_after_cleaning_in_response_order(spark):
    first = [rec(1, id=1), rec(2, email="Second@Mail.example")]
    later = [rec(3, id="1", email="a1@mail.EXAMPLE"),                  # same person as rec(1)
             rec(1, address={"id": 6, "street": "1 Main", "city": "Town", "country": "Germany"})]
    df = responses_df(spark, [response(20, body(later), chunk_no=1),
                              response(10, body(first), chunk_no=0)])
    stored = stored_rows_from_responses(df, "2024-06-30").orderBy("id").collect()
    assert [r.email for r in stored] == ["****@mail.example"] * 3
    assert [r.id for r in stored] == [1, 2, 3]
    assert all(r.age_group == "[30-39]" and r.firstname == "****" for r in stored)


def _python_kind(text):
    if text is None:
        return "not_json"
    try:
        value = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(value, dict):
        return "not_object"
    if not isinstance(value.get("data"), list):
        return "no_data"
    return "ok"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_body_kinds_match_python_json(spark, dataset):
    rs = read_table(spark, f"{data_root()}/{dataset}", "api_responses")
    rows = rs.filter("status_code = 200").select("response_id", "body").collect()
    want = {r.response_id: _python_kind(r.body) for r in rows}
    got = {r.response_id: r.reason for r in resp.malformed_responses(rs).collect()}
    assert got == {k: v for k, v in want.items() if v != "ok"}
    counts = {r.response_id: r.n for r in resp.json_envelope_unnest(rs)
              .groupBy("response_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {r.response_id: len(json.loads(r.body)["data"]) for r in rows
                      if want[r.response_id] == "ok" and json.loads(r.body)["data"]}


def test_bodies_must_be_one_complete_json_value(spark):
    from pyspark.sql import functions as F

    from rosterkit.sources.responses import parsed_body

    # Bodies made up for the test.
    bodies = {'{"data":[{"id":1}]}': "ok", '{"data":[]} x': "not_json", "502 Bad Gateway": "not_json",
              "{'data':[]}": "not_json", '{"data":[NaN]}': "not_json", "": "not_json", "[1,2]": "not_object",
              "1,2": "not_json", "7": "not_object", '{"data":null}': "no_data", '{"code":1}': "no_data"}
    got = {r.body: (r.kind, r.n) for r in spark.createDataFrame([(b,) for b in bodies], "body string").select(
        "body", parsed_body("body").alias("p")).select("body", "p.kind", F.size("p.data").alias("n")).collect()}
    assert {b: k for b, (k, _) in got.items()} == bodies
    assert got['{"data":[{"id":1}]}'][1] == 1


def test_elements_keep_their_json_type(spark):
    person = json.dumps(rec(1))
    data = ["abc", "123", 123, "true", True, [1], "[1]", 'say "x", ', "", person, rec(2)]
    df = responses_df(spark, [response(1, json.dumps({"data": data}))])
    rows = sorted(resp.json_envelope_unnest(df).collect(), key=lambda r: r.position)
    assert [json.loads(r.record) for r in rows] == data
    kept = response_record_rows(df).filter("reject_reason is null").collect()
    assert [r.position for r in kept] == [10]  # the text that looks like a person is no object


def test_a_key_repeated_in_the_address_is_reported_as_such(spark):
    text = json.dumps(rec(1)).replace('"city": "Town"', '"city": "Town", "city": "Village"')
    rows = response_record_rows(responses_df(spark, [response(1, '{"data": [' + text + "]}")]))
    assert [r.reject_reason for r in rows.collect()] == ["duplicate_key"]


def test_duplicates_and_reject_reasons_per_run(spark):
    from rosterkit import jobs

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [response(1, body([rec(1), rec(1, id=9), rec(2)])),
            response(2, body([rec(2, id=7), rec(3, email="none")]), chunk_no=1),
            response(3, body([rec(1)]), run_id=2)]
    responses_df(spark, rows).write.parquet(f"{folder}/api_responses.parquet")
    later = {(r.response_id, r.position): (r.first_response_id, r.first_position)
             for r in jobs.response_duplicate_records(spark, folder).collect()}
    assert later == {(1, 1): (1, 0), (2, 0): (1, 2), (3, 0): (1, 0)}
    reasons = {(r.run_id, r.reason): (r.records, r.responses)
               for r in jobs.response_reject_reason_counts(spark, folder).collect()}
    assert reasons == {(1, "valid"): (4, 2), (1, "bad_email"): (1, 1), (2, "valid"): (1, 1)}


def test_element_types_beside_repeated_keys_and_huge_numbers(spark):
    # made-up bodies: strings that look like objects and numbers, beside an object that repeats a key
    person = json.dumps(rec(1))
    elements = [person, "5", "", "~", '"~5" \\ "Infinity"', "a\nb\u00e9\u4e2d", 5, None, True, [1, "x", "~"],
                {"a": "Infinity", "b~": ['q"~x', {"c": "~"}], "d": -0.5}]
    repeated = '{"a": 1, "b": "~", "a": "Infinity"}'
    texts = [json.dumps(elements)[:-1] + extra + "]" for extra in ["", ", " + repeated, ", 1e400, -2E+999"]]
    rows = [response(i, '{"data": ' + t + "}") for i, t in enumerate(texts)]
    got = {(r.response_id, r.position): json.loads(r.record)
           for r in resp.json_envelope_unnest(responses_df(spark, rows)).collect()}
    assert got == {(i, k): v for i, t in enumerate(texts) for k, v in enumerate(json.loads(t))}
    reasons = {(r.response_id, r.position): r.reject_reason
               for r in response_record_rows(responses_df(spark, rows)).collect()}
    assert all(reasons[i, k] == "not_object" for i in range(3) for k in range(10))
    assert stored_rows_from_responses(responses_df(spark, rows), "2024-06-30").count() == 0


def test_a_body_is_parsed_once_and_never_shuffled(spark):
    df = responses_df(spark, [response(1, body([rec(1)]))])
    for rows in (resp.response_outcomes(df), resp.landed_elements(df)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("StructField(data,") == 1, plan
        moved = re.findall(r"(?:Exchange|Repartition).*", rows._jdf.queryExecution().toString())
        assert moved and not any("body#" in line for line in moved)
