"""Profile of the stored table: totals, distinct counts, frequency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["city", "country", "age_group", "email_provider"]


def distinct_counts(persons: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """One row: all rows and the distinct non-NULL city, country, age group, provider.

    Exact counts go through one Expand-based aggregate; with ``approx_rsd`` each column
    is a HyperLogLog++ estimate with that relative standard deviation.
    """
    def distinct(c):
        if approx_rsd is None:
            return F.count_distinct(c)
        return F.approx_count_distinct(c, rsd=approx_rsd)

    return persons.agg(
        F.count(F.lit(1)).alias("total_records"),
        distinct("city").alias("cities"),
        distinct("country").alias("countries"),
        distinct("age_group").alias("age_groups"),
        distinct("email_provider").alias("providers"),
    )


def value_frequencies(persons: DataFrame, column: str, top: int | None = None,
                      label: str | None = None) -> DataFrame:
    """Rows per non-NULL value, most frequent first, ties by value; cut at ``top`` if set.

    ``position`` is computed over the aggregated values only, and a ``top`` cut is
    planned as a distributed top-k (per-partition limits before one small merge).
    """
    label = label or column
    counts = (persons.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("records")))
    order = [F.col("records").desc(), F.col(column).asc()]
    ranked = counts.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    if top is not None:
        ranked = ranked.filter(F.col("position") <= top)
    return ranked.select(F.col(column).alias(label), "records", "position")


def value_counts(persons: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """(column, value, n) for every value of the profiled columns, NULL included.

    The columns are unpivoted and counted in one aggregation, so the table is scanned
    once; the result holds one row per distinct value, which is small.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return (persons.select(F.explode(pairs).alias("kv")).select("kv.column", "kv.value")
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))


def profile_records(persons: DataFrame, top: int = 5) -> DataFrame:
    """The whole profile in long form: (metric, value, records), from one scan.

    Every metric is derived from the per-value counts: the total is the sum over one
    column's values (NULL included), distinct counts are the non-NULL values per
    column, and the frequency lists rank the values of one column.  Rows are picked
    with expressions rather than filters over the shared counts, so the optimizer has
    nothing to push into one branch only and both branches reuse the same aggregate.
    """
    counts = value_counts(persons)
    col, value, n = F.col("column"), F.col("value"), F.col("n")
    # Cities are only counted, so each is put alone instead of sorting all of them in one task.
    order = Window.partitionBy("column", F.when(col == "city", value)).orderBy(
        value.isNull(), n.desc(), value.asc())
    ranked = counts.withColumn("_pos", F.row_number().over(order))

    def item(metric, keep):
        return F.when(keep & value.isNotNull(),
                      F.struct(F.lit(metric).alias("metric"), value.alias("value"),
                               n.cast("long").alias("records")))

    lists = ranked.select(F.explode(F.array(
        item("most_common_countries", (col == "country") & (F.col("_pos") <= top)),
        item("age_group_distribution", col == "age_group"),
        item("top_email_providers", (col == "email_provider") & (F.col("_pos") <= top)),
    )).alias("r")).select("r.*").filter(F.col("metric").isNotNull())

    per_column = counts.groupBy("column").agg(F.count("value").alias("_distinct"),
                                              F.sum("n").alias("_rows"))
    names = (per_column.sparkSession.range(1)
             .select(F.explode(F.array(*[F.lit(c) for c in PROFILE_COLUMNS])).alias("column")))
    summary = names.join(per_column, "column", "left").select(F.explode(F.array(
        F.struct(F.lit("unique_values").alias("metric"), col.alias("value"),
                 F.coalesce("_distinct", F.lit(0)).cast("long").alias("records")),
        F.when(col == PROFILE_COLUMNS[0],
               F.struct(F.lit("total_records").alias("metric"),
                        F.lit(None).cast("string").alias("value"),
                        F.coalesce("_rows", F.lit(0)).cast("long").alias("records"))),
    )).alias("r")).select("r.*").filter(F.col("metric").isNotNull())
    return summary.unionByName(lists)


def column_value_profile(persons: DataFrame) -> DataFrame:
    """Per column: non-NULL values, NULLs and distinct non-NULL values.

    The table is unpivoted to (column, value) once; a partial aggregate per distinct
    pair shrinks it map-side before the single shuffle.
    """
    cols = persons.columns
    long = persons.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("kv")).select("kv.column_name", "kv.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return (per_value.groupBy("column_name")
            .agg(F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0))
                 .cast("long").alias("non_null"),
                 F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
                 .cast("long").alias("nulls"),
                 F.count("value").alias("distinct_values")))
