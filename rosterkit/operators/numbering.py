"""Dense surrogate ids in a total order, without a single-partition window.

The rows are range-partitioned on the order key and sorted inside each partition,
then checkpointed so the partition contents are fixed even if an executor is lost and
stages are recomputed.  A small job counts rows per partition; the running offsets
(one row per partition, so their size is bounded by the partition count) are
broadcast, and every row's id is ``start + offset of its partition + its index in the
partition``.  This is the DataFrame form of ``zipWithIndex``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.session import checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def assign_dense_ids(df: DataFrame, order_cols, start_id: int = 1, id_col: str = "id",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start_id`` + number of rows that sort before the row.

    ``order_cols`` must give a total order (ties get distinct ids in an unspecified
    order).  The result is checkpointed, so this call runs two small jobs.
    """
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    spark = df.sparkSession
    checkpoint_dir(spark)
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *order_cols)
    else:
        ranged = df.repartitionByRange(*order_cols)
    fixed = ranged.sortWithinPartitions(*order_cols).checkpoint(eager=True)
    positioned = fixed.select("*", F.spark_partition_id().alias("_part"),
                              F.monotonically_increasing_id().alias("_mono"))
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"))
    index = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _INDEX_BITS)
    return (positioned.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, F.lit(start_id).cast("long") + F.col("_offset") + index)
            .drop("_part", "_mono", "_offset"))
