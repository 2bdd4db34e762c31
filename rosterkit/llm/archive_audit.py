"""Fixity audit of web archives with Merkle trees.

An archive file is a row of WARC records, which lie there in the order of a hash of their page.
Each record is hashed where it is read.  A tree over a file splits it into 64 ranges of
records, each of these into 64 and so on.  The digests of a range's records give its hash, and
the hashes of 64 ranges that of the range above, up to one root for each file.  Two replicas
are compared from the roots down: only children of ranges that differ are looked at, until the
damaged records are found.

Where a range begins depends on the pages' hashes alone.  So a record that is longer, missing or
new moves all later ones to other offsets, but no record to another range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.session import work_path

FAN_BITS = 6
LEVELS = 3  # below a file's root


def _range(place: Column | str, bits: int) -> Column:
    """The leading ``bits`` of a page's place, so ranges of places are numbered in order."""
    return F.shiftrightunsigned(place, 63 - bits)


def warc_index(pages: DataFrame, file_bits: int = 8) -> DataFrame:
    """Lay ``pages`` (page_id, url, html) out as WARC response records and hash each.

    Returns ``file`` (one of 2 to the power of ``file_bits``), ``place`` (a hash of the page_id,
    by which records are ordered), ``start`` (offset), ``length``, ``page_id`` and ``digest``
    (SHA-256 of the record's bytes).  A null html or url counts as empty; repeated rows are
    records of their own.  Two replicas need the same ``file_bits``.
    """
    html = F.coalesce("html", F.lit(""))
    record = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "),
                      F.coalesce("url", F.lit("")), F.lit("\r\nContent-Length: "),
                      F.octet_length(html).cast("string"), F.lit("\r\n\r\n"), html, F.lit("\r\n\r\n"))
    place = F.shiftrightunsigned(F.xxhash64("page_id"), 1)
    hashed = pages.select("page_id", place.alias("place"), record.alias("_record")).select(
        "page_id", _range("place", file_bits).alias("file"), "place",
        F.octet_length("_record").cast("long").alias("length"), F.sha2("_record", 256).alias("digest"))
    before = Window.partitionBy("file").orderBy("place", "page_id", "digest").rowsBetween(
        Window.unboundedPreceding, -1)
    return hashed.select("file", "place", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("start"),
                         "length", "page_id", "digest")


def merkle_levels(records: DataFrame, folder: str, file_bits: int) -> list[DataFrame]:
    """Store the hashes of all ranges of records (replica, place, digest), lowest first.

    Each level has ``replica``, ``node`` (number of the range) and ``hash``; the nodes of the
    last are the files.
    """
    bits = file_bits + FAN_BITS * LEVELS
    child, levels = records.select("replica", _range("place", bits).alias("node"), "place", "digest"), []
    for level in range(LEVELS + 1):
        (child.groupBy("replica", "node")
         .agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("children"))
         .select("replica", "node", F.sha2(F.to_json("children"), 256).alias("hash"))
         .write.parquet(f"{folder}/level-{level}"))
        levels.append(records.sparkSession.read.parquet(f"{folder}/level-{level}"))
        child = levels[-1].select("replica", F.shiftright("node", FAN_BITS).alias("node"),
                                  F.col("node").alias("place"), F.col("hash").alias("digest"))
    return levels


def locate_damage(index: DataFrame, replica: DataFrame, file_bits: int = 8) -> DataFrame:
    """Records of two replicas that differ, found through their trees.

    Both have the columns of ``warc_index``.  Returns one row for each damaged record: ``file``,
    ``start`` and ``length`` (in the first replica, or in the other for an extra record),
    ``page_id``, ``damage`` (``altered``, ``missing`` from the replica or ``extra`` in it),
    ``digest`` and ``replica_digest``.  Of a page's repeated records, equal ones cancel out
    first.  Equal replicas, empty ones included, give no rows.
    """
    spark = index.sparkSession
    folder = work_path(spark, "archive-audit")
    (index.withColumn("replica", F.lit(0)).unionByName(replica.withColumn("replica", F.lit(1)))
     .write.parquet(f"{folder}/records"))
    records = spark.read.parquet(f"{folder}/records")

    suspects = None
    for nodes in reversed(merkle_levels(records, folder, file_bits)):
        if suspects is not None:  # only children of ranges that differ
            nodes = nodes.withColumn("parent", F.shiftright("node", FAN_BITS)).join(suspects, "parent", "left_semi")
        own, other = (F.max(F.when(F.col("replica") == r, F.col("hash"))) for r in (0, 1))
        suspects = (nodes.groupBy("node").agg(own.alias("own"), other.alias("other"))
                    .filter(~F.col("own").eqNullSafe(F.col("other"))).select(F.col("node").alias("parent")))

    parent = _range("place", file_bits + FAN_BITS * LEVELS).alias("parent")
    looked_at = records.select("*", parent).join(suspects, "parent", "left_semi")
    copy = F.row_number().over(Window.partitionBy("replica", "place", "page_id", "digest").orderBy("start"))
    own, other = (F.max(F.when(F.col("replica") == r, F.struct("start", "length"))) for r in (0, 1))
    unmatched = (looked_at.withColumn("copy", copy).groupBy("file", "place", "page_id", "digest", "copy")
                 .agg(own.alias("own"), other.alias("other")).filter("own IS NULL OR other IS NULL")
                 .withColumn("gone", F.col("other").isNull()))
    turn = F.row_number().over(Window.partitionBy("place", "page_id", "gone").orderBy("digest", "copy"))
    first, second = (F.max(F.when(F.col("gone") == gone, F.struct(
        "digest", F.coalesce("own", "other").alias("at")))) for gone in (True, False))
    return (unmatched.withColumn("turn", turn).groupBy("file", "place", "page_id", "turn")
            .agg(first.alias("own"), second.alias("other"))
            .select("file", F.coalesce("own.at.start", "other.at.start").alias("start"),
                    F.coalesce("own.at.length", "other.at.length").alias("length"), "page_id",
                    F.when(F.col("own").isNull(), "extra").when(F.col("other").isNull(), "missing")
                    .otherwise("altered").alias("damage"),
                    F.col("own.digest").alias("digest"), F.col("other.digest").alias("replica_digest")))
