"""Text fingerprints from closed syncmers, in built-in Spark functions only.

The text is taken as a sequence of words.  A run of eight words is a closed syncmer if, among
the hashes of the seven word pairs inside it, the least one is the first or the last.  Whether
a run is chosen depends on its own words alone, so an edit elsewhere never moves an anchor.
Two of seven runs are anchors, and every word lies in at least one.  The fingerprint lists all
anchors in text order, eight hexadecimal digits each, so it grows with the text and two texts
can be matched by the places of their anchors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 8  # words of an anchor
DIGITS = 8  # hexadecimal digits of an anchor
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def with_anchors(df: DataFrame, text: str, into: str) -> DataFrame:
    """``df`` with the anchors of column ``text``, in text order, in the array column ``into``.

    Case, punctuation and white space don't count.  Texts are padded with empty words, so short
    ones and the ends of long ones have anchors too; a text without words, or null, has none.
    """
    padding = F.array_repeat(F.lit(""), RUN - 1)
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _NO_WORD), "")
    pairs = F.expr("transform(sequence(0, size(_words) - 2), i -> xxhash64(_words[i], _words[i + 1]))")
    last = RUN - 2  # the last pair of a run
    inner = ", ".join(f"_pairs[i + {k}]" for k in range(1, last))
    own = ", ".join(f"_pairs[i + {k}]" for k in range(0, last + 1, 2))
    anchors = F.expr(f"""
        transform(filter(sequence(0, size(_pairs) - {last + 1}),
                         i -> least({inner}) >= least(_pairs[i], _pairs[i + {last}])),
                  i -> shiftrightunsigned(xxhash64({own}), {64 - 4 * DIGITS}))""")
    return (df.withColumn("_words", words)
            .withColumn("_words", F.when(F.size("_words") > 0, F.concat(padding, "_words", padding)))
            .withColumn("_pairs", F.when(F.col("_words").isNotNull(), pairs))
            .withColumn(into, F.coalesce(F.when(F.col("_pairs").isNotNull(), anchors),
                                         F.expr("cast(array() as array<bigint>)")))
            .drop("_words", "_pairs"))


def fingerprint(anchors: str) -> Column:
    """The fingerprint of a column of anchors as text; equal texts have equal fingerprints."""
    return F.array_join(F.transform(anchors, lambda h: F.lpad(F.hex(h), DIGITS, "0")), "")


def with_likeness(df: DataFrame, a: str, b: str, into: str) -> DataFrame:
    """``df`` with the similarity (0 to 1) of two columns of anchors in column ``into``.

    Anchors of both texts are numbered in the order of either.  Each counts 1, less the share of
    the numbering by which its place differs, so moved parts count less than those in place.  The
    sum is divided by the number of different anchors of both texts together.  Equal lists have
    1, and an empty one has 0 with any other.
    """
    def numbered(c):  # sorted by anchor, so both orders line up
        return F.sort_array(F.transform(c, lambda h, i: F.shiftleft(h, 31) + i))

    apart = F.aggregate(F.zip_with(numbered("_in_a"), numbered("_in_b"), lambda x, y: F.abs(x - y)),
                        F.lit(0).cast("long"), lambda total, d: total + d)
    df = df.withColumn("_in_a", F.array_intersect(a, b)).withColumn("_in_b", F.array_intersect(b, a))
    both = F.size("_in_a")
    return (df.withColumn(into, F.when(F.col(a) == F.col(b), F.lit(1.0)).when(both == 0, F.lit(0.0))
                          .otherwise((both - apart / both) / F.size(F.array_union(a, b))))
            .drop("_in_a", "_in_b"))


def _ranges(docs: DataFrame, order: str, count: int) -> Column:
    """Number of the range of ``order`` values a row is in, for ``count`` about equal ranges."""
    bounds = docs.agg(F.percentile_approx(order, [i / count for i in range(1, count)] or [0.5], 10_000)
                      .alias("b")).first()["b"] or []
    steps = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast(f"array<{dict(docs.dtypes)[order]}>")
    return F.coalesce(F.size(F.filter(steps, lambda b: b <= F.col(order))), F.lit(0))


def compare_edited_texts(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its last quarter overwritten.

    The last floor(n / 4) of n code points are replaced by the first as many, or all, of the
    next document by ascending ``doc_id``; the first document follows the last.  Returns one
    row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited text and
    to the next document).  Null texts count as empty.  Rows with the same doc_id follow each
    other by text; a null doc_id comes first.  Other columns are ignored.

    Rows are dealt out by ranges of doc_id.  A copy of each range's first row goes to the range
    before it, where it follows the last row; only the ranges' lowest ids are broadcast.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("_range", _ranges(docs, "doc_id", ranges))
    follow = Window.orderBy("_range")  # over one row for each range
    whole = follow.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lowest = (docs.groupBy("_range").agg(F.min(F.struct("doc_id"))["doc_id"].alias("_low"))
              .select(F.col("_range").alias("_r"), "_low",
                      F.coalesce(F.lag("_range").over(follow), F.last("_range").over(whole)).alias("_before")))
    heads = (docs.join(F.broadcast(lowest),
                       (F.col("_range") == F.col("_r")) & F.col("doc_id").eqNullSafe(F.col("_low")))
             .groupBy("_before", "doc_id").agg(F.min("text").alias("text"))
             .select("doc_id", "text", F.col("_before").alias("_range"), F.lit(True).alias("_copy")))

    order = Window.partitionBy("_range").orderBy("_copy", "doc_id", "text")
    rows = docs.withColumn("_copy", F.lit(False)).unionByName(heads)
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    rows = rows.withColumn("_next", F.lead("text").over(order)).select(
        "_range", "_copy", "doc_id", "text", n.cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), n - quarter),
                 F.substring(F.coalesce("_next", F.lit("")), F.lit(1), quarter)).alias("_edited"))
    rows = with_anchors(rows, "text", "_own")
    rows = rows.withColumn("_next", F.lead("_own").over(order)).filter(~F.col("_copy"))
    rows = with_anchors(rows, "_edited", "_changed")
    rows = with_likeness(with_likeness(rows, "_own", "_changed", "near_edited"), "_own", "_next", "near_next")
    return rows.select("doc_id", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"),
                       fingerprint("_own").alias("fingerprint"),
                       fingerprint("_changed").alias("edited_fingerprint"), "near_edited", "near_next")
