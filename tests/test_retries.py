"""Jobs give the same result when tasks fail and are retried."""

import random

from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.operators import identity
from rosterkit.operators.numbering import assign_dense_ids
from rosterkit.operators.records import clean_records
from tests.rows import record, records_df


@F.udf(T.LongType())
def fail_first_attempt(value):
    """Pass the value through, but fail every task's first attempt (test-only UDF)."""
    ctx = TaskContext.get()
    if ctx is not None and ctx.attemptNumber() == 0:
        raise RuntimeError("injected task failure")
    return value


def test_dense_ids_survive_task_retries(spark):
    seqs = random.Random(9).sample(range(10**9), 300)
    base = spark.createDataFrame([(s,) for s in seqs], "record_seq long").repartition(4)
    clean = {r.record_seq: r.id for r in assign_dense_ids(base, ["record_seq"]).collect()}
    flaky = base.select(fail_first_attempt("record_seq").alias("record_seq"))
    retried = {r.record_seq: r.id for r in assign_dense_ids(flaky, ["record_seq"]).collect()}
    assert retried == clean
    assert sorted(clean.values()) == list(range(1, 301))


def test_dedup_survives_task_retries(spark):
    rows = [record(s, firstname=f"p{s % 40}") for s in range(200)]
    cleaned = clean_records(records_df(spark, rows))
    want = sorted(r.record_seq for r in identity.dedup_keep_first(cleaned).collect())
    flaky = cleaned.withColumn("record_seq", fail_first_attempt("record_seq"))
    got = sorted(r.record_seq for r in identity.dedup_keep_first(flaky).collect())
    assert got == want
