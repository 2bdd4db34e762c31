"""Comparing the versions of the stored table by its log of writes.

A version is committed if the log has its ``committed_at``.  Rows of other versions, which an
unfinished write left behind, count nowhere.  Versions follow each other by ``committed_at``,
then ``version_id``.  The log has one row per write, so ordering it is cheap; the versions'
rows are read once and never joined with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.operators.profile import PROFILE_COLUMNS

COUNT_NAMES = {"city": "cities", "country": "countries", "age_group": "age_groups", "email_provider": "providers"}
#: 2^14 registers: the standard error of an estimate is 0.8 %.
SKETCH_BITS = 14


def _in_order():
    return Window.orderBy("committed_at", "version_id")


def committed_versions(log: DataFrame) -> DataFrame:
    return log.filter(F.col("committed_at").isNotNull()).select("version_id", "committed_at")


def stored_table_versions(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Every committed version with its number of rows and of distinct non-NULL values."""
    versions = committed_versions(log)
    counts = rows.groupBy("version_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.count_distinct(c).alias(COUNT_NAMES[c]) for c in PROFILE_COLUMNS])
    newest = versions.agg(F.max(F.struct("committed_at", "version_id")).getField("version_id").alias("_newest"))
    return (versions.join(counts, "version_id", "left").crossJoin(newest).select(
        "version_id", "committed_at",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["total_records", *COUNT_NAMES.values()]],
        (F.col("version_id") == F.col("_newest")).alias("is_current")))


def stored_version_changes(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Values whose number of rows differs from the committed version just before.

    A value's rows count for their own version and, as ``previous_users``, for the next one,
    so one aggregate compares all neighbours.  NULL is a value of its own.
    """
    versions = committed_versions(log).select(
        "version_id", F.lag("version_id").over(_in_order()).alias("before"),
        F.lead("version_id").over(_in_order()).alias("after"))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                 for c in PROFILE_COLUMNS])).alias("item")
    counts = rows.select("version_id", values).groupBy("version_id", "item").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    sides = F.explode(F.array(
        F.struct(F.col("version_id").alias("version"), F.col("before").alias("previous"), F.col("n").alias("users"),
                 none.alias("previous_users")),
        F.struct(F.col("after").alias("version"), F.col("version_id").alias("previous"), none.alias("users"),
                 F.col("n").alias("previous_users")))).alias("side")
    compared = counts.join(versions, "version_id").select("item", sides).filter(
        "side.version IS NOT NULL AND side.previous IS NOT NULL")
    return (compared.groupBy("side.version", "side.previous", "item")
            .agg(F.sum("side.previous_users").alias("previous_users"), F.sum("side.users").alias("users"))
            .filter("previous_users != users")
            .select(F.col("version").alias("version_id"), F.col("previous").alias("previous_version_id"),
                    "item.column_name", "item.value", "previous_users", "users"))


def version_sketches(rows: DataFrame) -> DataFrame:
    """A sketch of each version's distinct values per profiled column, to be kept with it."""
    return rows.groupBy("version_id").agg(*[
        F.hll_sketch_agg(c, F.lit(SKETCH_BITS)).alias(c) for c in PROFILE_COLUMNS])


def distinct_values_over_versions(log: DataFrame, sketches: DataFrame) -> DataFrame:
    """Distinct non-NULL values that all versions up to each committed one hold together.

    Only the versions' sketches are read, so their rows may be gone.
    """
    so_far = _in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return committed_versions(log).join(sketches, "version_id", "left").select(
        "version_id", F.count(F.lit(1)).over(so_far).alias("versions"),
        *[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c).over(so_far)), F.lit(0)).alias(COUNT_NAMES[c])
          for c in PROFILE_COLUMNS])
