"""The fetcher against a fake transport: retries, failed chunks, resume."""

import json
import tempfile

import pytest

from rosterkit.operators.fetch import chunk_status
from rosterkit.sources.http_fetch import RetryPolicy, fetch_and_land, read_landed, resume


class FlakyApi:
    """Made-up API for the test: fails some quantities, lacks data for one, else answers."""

    def __init__(self, always_fail=(), fail_first=(), no_data=()):
        self.always_fail, self.fail_first, self.no_data = always_fail, fail_first, no_data
        self.seen = {}

    def get(self, url, params, timeout):
        q = params["_quantity"]
        self.seen[q] = self.seen.get(q, 0) + 1
        if q in self.always_fail:
            return 503, "<html>busy</html>"
        if q in self.fail_first and self.seen[q] == 1:
            return 502, "<html>upstream</html>"
        if q in self.no_data:
            return 200, json.dumps({"status": "OK", "total": 0})
        return 200, json.dumps({"status": "OK", "data": [{"id": i + 1} for i in range(q)]})


def _runs(spark):
    rows = [(1, "http://api.invalid/p", 2500, 1000), (2, "http://api.invalid/p", 7, 3),
            (3, "http://api.invalid/p", 0, 10)]
    return spark.createDataFrame(rows, "run_id long, api_url string, total_quantity int, "
                                       "chunk_size int")


def test_retries_and_failed_chunks_are_landed(spark):
    runs = _runs(spark)
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    api = FlakyApi(always_fail=(500,), fail_first=(3,), no_data=(1,))
    policy = RetryPolicy(backoff_factor=0.0)
    fetch_and_land(runs, land, api, policy, max_concurrent=1, sleep=lambda s: None)
    landed = read_landed(spark, land)
    tries = {(r.run_id, r.chunk_no): [] for r in landed.collect()}
    for r in landed.orderBy("attempt").collect():
        tries[(r.run_id, r.chunk_no)].append(r.status_code)
    assert tries[(1, 0)] == [200] and tries[(1, 1)] == [200]
    assert tries[(1, 2)] == [503, 503, 503, 503]          # 1 try + 3 retries, then given up
    assert tries[(2, 0)] == [502, 200] and tries[(2, 1)] == [200]   # only the first ask of 3 fails
    assert tries[(2, 2)] == [200]                          # quantity 1: no data key
    status = {(r.run_id, r.chunk_no): r.succeeded for r in chunk_status(runs, landed).collect()}
    assert status == {(1, 0): True, (1, 1): True, (1, 2): False, (2, 0): True, (2, 1): True,
                      (2, 2): False}


def test_resume_fetches_only_missing_chunks(spark):
    runs = _runs(spark)
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    policy = RetryPolicy(backoff_factor=0.0)
    fetch_and_land(runs, land, FlakyApi(always_fail=(500,)), policy, sleep=lambda s: None)
    before = read_landed(spark, land).count()
    api = FlakyApi()
    resume(runs, read_landed(spark, land), land, api, policy, sleep=lambda s: None)
    after = read_landed(spark, land)
    assert after.count() == before + 1
    assert all(r.succeeded for r in chunk_status(runs, after).collect())
    resume(runs, after, land, FlakyApi(), policy, sleep=lambda s: None)
    assert read_landed(spark, land).count() == before + 1


class SteadyApi:
    """Made-up API for the test: always answers with the requested number of records."""

    def get(self, url, params, timeout):
        q = params["_quantity"]
        return 200, json.dumps({"status": "OK", "data": [{"id": i + 1} for i in range(q)]})


def test_person_api_data_source(spark):
    from rosterkit.sources.person_api import register

    register(spark)
    df = (spark.read.format("person_api")
          .option("url", "http://api.invalid/p").option("total_quantity", 2500)
          .option("chunk_size", 1000).option("run_id", 7).option("max_partitions", 2)
          .option("transport", "tests.test_http_fetch:SteadyApi").load())
    rows = sorted(df.collect(), key=lambda r: r.chunk_no)
    assert [(r.run_id, r.chunk_no, r.requested_quantity, r.status_code) for r in rows] == [
        (7, 0, 1000, 200), (7, 1, 1000, 200), (7, 2, 500, 200)]
    assert [len(json.loads(r.body)["data"]) for r in rows] == [1000, 1000, 500]
    assert df.rdd.getNumPartitions() == 2


class PeopleApi:
    """Made-up API for the test: two people per request, the second always a repeat."""

    def get(self, url, params, timeout):
        people = [{"id": 1, "firstname": "ann", "lastname": "LEE", "email": "Ann@Mail.example",
                   "birthday": "1980-5-1", "phone": "+1 2",
                   "address": {"street": "s", "city": "c", "country": "Germany"}},
                  {"id": 2, "firstname": "ann", "lastname": "LEE", "email": "ann@mail.example",
                   "birthday": "1980-5-1", "phone": "12",
                   "address": {"street": "s", "city": "c", "country": "Germany"}}]
        return 200, json.dumps({"status": "OK", "data": people[:params["_quantity"]]})


def test_process_pipeline_lands_then_prepares(spark):
    from rosterkit.plans.pipeline import process_pipeline

    runs = spark.createDataFrame([(1, "http://api.invalid/p", 4, 2)],
                                 "run_id long, api_url string, total_quantity int, chunk_size int")
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = process_pipeline(runs, land, f"{out}/tables", PeopleApi(), as_of="2024-06-30",
                              sleep=lambda s: None)
    assert read_landed(spark, land).count() == 2
    stored = result.stored.collect()
    assert [(r.id, r.email, r.age_group, r.country) for r in stored] == [
        (1, "****@mail.example", "[40-49]", "Germany")]
    counts = result.stage_counts.first()
    assert (counts.fetched, counts.valid, counts.cleaned, counts.duplicates, counts.stored) == (
        4, 4, 4, 3, 1)


class BrokenOnceApi(SteadyApi):
    """Made-up API for the test: an answer of a wrong type, which can't be landed, fails its task."""

    def get(self, url, params, timeout):
        status, body = super().get(url, params, timeout)
        return ("no number" if params["_quantity"] == 7 else status), body


def test_a_failed_slice_leaves_the_others_landed(spark):
    runs = spark.createDataFrame([(1, "http://api.invalid/p", 207, 10)],
                                 "run_id long, api_url string, total_quantity int, chunk_size int")
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception):
        fetch_and_land(runs, land, BrokenOnceApi(), chunks_per_batch=5)
    landed = {r.chunk_no for r in read_landed(spark, land).collect()}
    assert landed and 20 not in landed
    resume(runs, read_landed(spark, land), land, SteadyApi(), chunks_per_batch=5)
    chunks = [r.chunk_no for r in read_landed(spark, land).collect()]
    assert sorted(chunks) == list(range(21))  # each once: landed chunks aren't fetched again
