"""Streams fed file by file in shuffled order, stopped and restarted, equal the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterkit.operators import identity
from rosterkit.operators.records import clean_records
from rosterkit.plans.prepare import stored_rows_from_responses
from rosterkit.sources.tables import read_table
from rosterkit.streaming import dedup, fetch_progress, prepare, provider_counts
from tests.conftest import data_root


def _landing(table: str, parts: int, seed: int = 5):
    """Split one table into ``parts`` files with rows in shuffled order; return them and the
    folder of tables where they are to land as part files."""
    src = pq.read_table(f"{data_root()}/sf0.01/{table}.parquet")
    import numpy as np
    order = np.random.default_rng(seed).permutation(src.num_rows)
    shuffled = src.take(order)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{folder}/{table}.parquet")
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-src.num_rows // parts)
    files = []
    for i in range(parts):
        part = shuffled.slice(i * step, step)
        path = f"{staged}/{table}-{i:03d}.parquet"
        pq.write_table(part, path)
        files.append(path)
    return folder, files


def _land(folder, files):
    import shutil
    for f in files:
        shutil.copy(f, f"{folder}/{os.path.basename(f).rpartition('-')[0]}.parquet")


def _rows(df, cols):
    from collections import Counter
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def _run_twice(start, folder, files, **kw):
    """Land half the files, run; land the rest, run again on the same checkpoint."""
    half = len(files) // 2
    _land(folder, files[:half])
    start(**kw).awaitTermination()
    _land(folder, files[half:])
    start(**kw).awaitTermination()


def test_provider_counts_stream(spark):
    folder, files = _landing("persons", 6)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run_twice(lambda **kw: provider_counts.start(spark, folder, f"{out}/r", f"{out}/c",
                                                  max_files_per_trigger=1), folder, files)
    got = _rows(provider_counts.result(spark, f"{out}/r"), ["email_provider", "country", "users"])
    persons = read_table(spark, f"{data_root()}/sf0.01", "persons")
    want = _rows(provider_counts.provider_country_counts(persons),
                 ["email_provider", "country", "users"])
    assert got == want


def test_dedup_stream_equals_batch(spark):
    folder, files = _landing("person_records", 5)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run_twice(lambda **kw: dedup.start(spark, folder, f"{out}/ch", f"{out}/c",
                                        max_files_per_trigger=1), folder, files)
    got = _rows(dedup.result(spark, f"{out}/ch"), ["record_seq", "email"])
    recs = read_table(spark, f"{data_root()}/sf0.01", "person_records")
    want = _rows(identity.dedup_keep_first(clean_records(recs)), ["record_seq", "email"])
    assert got == want


@pytest.mark.parametrize("parts", [4])
def test_fetch_progress_stream(spark, parts):
    folder, files = _landing("api_responses", parts)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runs = read_table(spark, f"{data_root()}/sf0.01", "fetch_runs")
    _run_twice(lambda **kw: fetch_progress.start(spark, folder, runs, f"{out}/r", f"{out}/c",
                                                 max_files_per_trigger=1), folder, files)
    got = _rows(fetch_progress.result(spark, f"{out}/r"),
                ["run_id", "planned_chunks", "succeeded_chunks", "attempts"])
    from rosterkit.operators.fetch import run_summary
    rs = read_table(spark, f"{data_root()}/sf0.01", "api_responses")
    want = _rows(run_summary(runs, rs).select(
        "run_id", "planned_chunks", "succeeded_chunks", "attempts"),
        ["run_id", "planned_chunks", "succeeded_chunks", "attempts"])
    assert got == want


def test_prepare_stream_equals_batch(spark):
    folder, files = _landing("api_responses", 4)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run_twice(lambda **kw: prepare.start(spark, folder, f"{out}/t", f"{out}/c",
                                          as_of="2024-06-30", max_files_per_trigger=1),
               folder, files)
    cols = ["id", "email", "city", "country", "age_group"]
    got = _rows(prepare.result(spark, f"{out}/t"), cols)
    rs = read_table(spark, f"{data_root()}/sf0.01", "api_responses")
    want = _rows(stored_rows_from_responses(rs, "2024-06-30"), cols)
    assert got == want
    quarantined = spark.read.parquet(f"{out}/t/quarantined_bodies/batch=*")
    assert quarantined.filter(F.col("reason").isNull()).count() == 0


def test_replayed_batch_is_read_once(spark):
    from rosterkit.streaming.common import append_epoch, read_appended

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    append_epoch(rows, out, 0)
    append_epoch(rows, out, 0)  # the same batch replayed after a restart
    append_epoch(rows.limit(1), out, 1)
    assert read_appended(spark, out).count() == 3


def test_a_new_query_adds_to_the_table_of_an_old_one(spark):
    _, files = _landing("person_records", 2)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, file in enumerate(files):  # each query starts again at batch 0
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        _land(folder, [file])
        dedup.start(spark, folder, f"{out}/ch", f"{out}/c{i}").awaitTermination()
    recs = read_table(spark, f"{data_root()}/sf0.01", "person_records")
    assert (_rows(dedup.result(spark, f"{out}/ch"), ["record_seq", "email"])
            == _rows(identity.dedup_keep_first(clean_records(recs)), ["record_seq", "email"]))


def test_prepare_stream_on_empty_landing_gives_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    prepare.start(spark, folder, f"{out}/t", f"{out}/c", as_of="2024-06-30").awaitTermination()
    stored = prepare.rebuild_and_read(spark, f"{out}/t", "2024-06-30")
    assert stored.count() == 0
    assert stored.columns == ["id", "email_provider", "email", "city", "country", "age_group"]
