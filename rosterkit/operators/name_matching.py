"""People who were probably stored twice: same birthday, names at most one character apart.

No two rows are compared.  Names are one replaced character apart if they are equal without it,
and one deleted character apart if one equals the other without it.  So every name is listed with
each of its characters left out, and equal entries find each other by grouping.  A group holds
one entry per distinct name, and its size is bounded by the number of characters in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.session import checkpointed


def _without_each_character(name: str, make) -> Column:
    """An array with ``make(position, name without the character there)`` for every position."""
    places = F.filter(F.sequence(F.lit(0), F.char_length(name)), lambda i: i > 0)
    return F.transform(places, lambda i: make(i, F.concat(
        F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1, F.char_length(name)))))


def _entries() -> Column:
    """Where a (first, last) name is looked up among people born on the same day.

    ``place`` is 0 for the whole name, else the position of the character left out, negative in the
    last name.  ``names`` is a 128-bit digest of the birthday and what is left of the names, since
    there are many entries for each name and the texts would be most of their size.
    """
    def entry(place: Column, first, last) -> Column:
        text = F.concat_ws(" ", "day", F.char_length(first), first, last)
        return F.struct(place.cast("int").alias("place"), F.unhex(F.md5(text.cast("binary"))).alias("names"))

    first, last = F.col("first"), F.col("last")
    return F.concat(
        F.array(entry(F.lit(0), first, last)),
        _without_each_character("first", lambda i, rest: entry(i, rest, last)),
        _without_each_character("last", lambda i, rest: entry(-i, first, rest)))


def probable_duplicates(unique: DataFrame) -> DataFrame:
    """Rows of ``unique`` that are alike to an earlier one, with the earliest of those.

    ``unique`` has cleaned valid rows, one per identity.  Names are compared without case and
    without spaces at either end.  Returns record_seq, earlier_record_seq and distance (0 or 1).
    """
    key = ["born", "first", "last"]
    rows = checkpointed(unique.select(
        "record_seq", F.transform(F.split("birthday", "-"), lambda part: part.cast("int")).alias("born"),
        F.trim(F.lower("firstname")).alias("first"), F.trim(F.lower("lastname")).alias("last")))
    names = checkpointed(rows.groupBy(*key).agg(F.min("record_seq").alias("same")))
    listed = names.withColumn("day", F.array_join(F.col("born").cast("array<string>"), "-")).select(
        "same", F.explode(_entries()).alias("e")).select("same", "e.*")
    met, met_there = Window.partitionBy("names"), Window.partitionBy("names", "place")
    seq, whole = F.col("same"), F.col("place") == 0
    found = F.when(whole, F.min(F.when(~whole, seq)).over(met)).otherwise(
        F.least(F.min(F.when(whole, seq)).over(met), F.min(seq).over(met_there)))
    near = (listed.select("same", found.alias("near")).filter("near < same")
            .groupBy("same").agg(F.min("near").alias("near")))
    earliest = checkpointed(names.join(near, "same", "left").select(
        *key, "same", F.least("same", "near").alias("earliest")))
    return rows.join(earliest, key).filter(F.col("earliest") < F.col("record_seq")).select(
        "record_seq", F.col("earliest").alias("earlier_record_seq"),
        F.when(F.col("earliest") == F.col("same"), 0).otherwise(1).alias("distance"))
