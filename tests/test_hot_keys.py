"""Joins in which one key holds half of the rows are split over several tasks."""

import pytest
from pyspark.sql import functions as F

from rosterkit.operators.components import connected_components, large_star, small_star
from rosterkit.operators.identity import record_identity
from rosterkit.operators.matching import star_edges
from rosterkit.plans.prepare import response_duplicates
from tests.rows import record, records_df

ROWS = 40_000
LOW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "5000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5000",
}


@pytest.fixture
def small_partitions(spark):
    before = {key: spark.conf.get(key, None) for key in LOW_THRESHOLDS}
    for key, value in LOW_THRESHOLDS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _is_split(df) -> bool:
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def _half_on_one(spark, hot, other):
    return spark.range(0, ROWS, 1, 8).select("id", F.when(F.col("id") % 2 == 0, hot).otherwise(other).alias("k"))


def test_shared_email(spark, small_partitions):
    rows = _half_on_one(spark, F.lit("none@mail.example"), F.col("id").cast("string"))
    edges = star_edges(rows.select(F.col("id").alias("record_seq"), F.col("k").alias("email")), "email")
    assert _is_split(edges)
    assert edges.agg(F.count("*"), F.max("dst")).first()[:] == (ROWS // 2 - 1, 0)


def test_component_hub(spark, small_partitions):
    hub = _half_on_one(spark, F.lit(ROWS + 1), F.col("id") + 2 * ROWS)
    edges = hub.select(F.col("k").alias("hi"), F.col("id").alias("lo"))
    assert _is_split(small_star(edges))
    below = _half_on_one(spark, F.lit(-1), -F.col("id") - 2)  # the hub is the smaller end
    assert _is_split(large_star(below.select(F.col("id").alias("hi"), F.col("k").alias("lo"))))
    found = connected_components(hub.select(F.col("id").alias("node")), edges, src="hi", dst="lo")
    assert found.filter("component = 0").count() == ROWS // 2


def test_repeated_response_record(spark, small_partitions):
    parsed = _half_on_one(spark, F.lit("placeholder"), F.col("id").cast("string")).select(
        F.lit(1).alias("run_id"), F.lit(0).alias("chunk_no"), F.lit(0).alias("fetched_at"),
        F.col("id").alias("response_id"), F.lit(0).alias("position"),
        F.lit(None).cast("string").alias("reject_reason"), F.struct("k").alias("_identity"))
    later = response_duplicates(parsed)
    assert _is_split(later)
    assert later.agg(F.count("*"), F.max("first_response_id")).first()[:] == (ROWS // 2 - 1, 0)


def test_repeated_typed_record(spark, small_partitions):
    one = records_df(spark, [record(0)]).drop("record_seq", "firstname")
    rows = _half_on_one(spark, F.lit("Anna"), F.col("id").cast("string")).select(
        F.col("id").alias("record_seq"), F.col("k").alias("firstname")).crossJoin(F.broadcast(one))
    labelled = record_identity(rows)
    assert _is_split(labelled)
    assert labelled.filter("identity_id = 0").count() == ROWS // 2
