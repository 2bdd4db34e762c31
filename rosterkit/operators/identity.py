"""Record identity and first-wins deduplication.

Two cleaned records are the same person record when all record fields except ``id``
and the landing columns are equal, NULL equal to NULL.  The identity is one struct
column, so grouping and joining treat NULL fields as equal values.

Skew: one identity (a placeholder record) may hold a large share of all rows.  The
plans therefore never sort or buffer a whole identity group in one task: the first
occurrence comes from a hash aggregate with map-side partial aggregation, and rows
are labelled by joining that one-row-per-identity result back, which adaptive query
execution splits when one join key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.schema import IDENTITY_FIELDS

IDENTITY = "_identity"


def with_identity(cleaned: DataFrame, fields=IDENTITY_FIELDS) -> DataFrame:
    return cleaned.withColumn(IDENTITY, F.struct(*[F.col(f) for f in fields]))


def first_seq_per_identity(cleaned: DataFrame, seq: str = "record_seq") -> DataFrame:
    """One row per identity: the identity struct and its smallest sequence number."""
    return (with_identity(cleaned).groupBy(IDENTITY)
            .agg(F.min(seq).alias("identity_id")))


def record_identity(cleaned: DataFrame, seq: str = "record_seq") -> DataFrame:
    """Every cleaned row labelled with ``identity_id``, the smallest sequence of its identity."""
    return label_identities(cleaned, (), seq)


def dedup_keep_first(cleaned: DataFrame, seq: str = "record_seq") -> DataFrame:
    """The row with the smallest sequence of each identity, all columns kept.

    Rows that share a sequence number are exact copies, so the minimum over
    (sequence, remaining columns) picks exactly that row.  A minimum over a struct is
    planned as a sort-based aggregate; it is still partial on the map side, so a hot
    identity reaches its final task as one row per map partition.
    """
    other = [c for c in cleaned.columns if c not in IDENTITY_FIELDS and c != seq]
    first = (with_identity(cleaned).groupBy(IDENTITY)
             .agg(F.min(F.struct(F.col(seq), *[F.col(c) for c in other])).alias("_first")))
    cols = {c: F.col(f"_first.{c}") for c in [seq] + other}
    cols.update({f: F.col(f"{IDENTITY}.{f}") for f in IDENTITY_FIELDS})
    return first.select(*[cols[c].alias(c) for c in cleaned.columns])


def label_identities(cleaned: DataFrame, keep=(), seq: str = "record_seq") -> DataFrame:
    """Cleaned rows (``seq`` plus ``keep`` columns) with ``identity_id`` attached."""
    rows = with_identity(cleaned).select(seq, *keep, IDENTITY)
    return (rows.join(first_seq_per_identity(cleaned, seq), IDENTITY)
            .select(seq, *keep, "identity_id"))


def duplicates_from_labelled(labelled: DataFrame, seq: str = "record_seq",
                             extra=("source_file",)) -> DataFrame:
    """n copies of an identity give n-1 rows: every row but one with the smallest sequence.

    Rows are counted per (sequence, identity) in one small aggregation, and each
    group is re-emitted ``count - 1`` times for the first sequence of an identity and
    ``count`` times otherwise, so no window has to order a whole identity group.
    """
    counted = labelled.groupBy(seq, *extra, "identity_id").agg(F.count(F.lit(1)).alias("_n"))
    emit = F.col("_n") - F.when(F.col(seq) == F.col("identity_id"), 1).otherwise(0)
    return (counted.filter(emit > 0)
            .select(seq, *extra, F.col("identity_id").alias("first_record_seq"),
                    F.explode(F.sequence(F.lit(1), emit.cast("int"))).alias("_k"))
            .drop("_k"))


def duplicate_records(cleaned: DataFrame, seq: str = "record_seq",
                      extra=("source_file",)) -> DataFrame:
    """Every occurrence but the first of each identity: n copies give n-1 rows."""
    return duplicates_from_labelled(label_identities(cleaned, extra, seq), seq, extra)


def duplicate_group_sizes(cleaned: DataFrame, seq: str = "record_seq") -> DataFrame:
    """Size, file spread and landing span of every identity with more than one row."""
    return (with_identity(cleaned).groupBy(IDENTITY)
            .agg(F.min(seq).alias("first_record_seq"),
                 F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("source_file").alias("distinct_files"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"))
            .filter(F.col("copies") > 1)
            .drop(IDENTITY))
