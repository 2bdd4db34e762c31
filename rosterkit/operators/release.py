"""A copy of the stored table in which no one stands out by city, country, age and provider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.audit import QUASI_IDENTIFIERS
from rosterkit.schema import MASK_TOKEN
from rosterkit.session import checkpointed

_HIDDEN_IN_TURN = ["city", "country"]


def _alike(columns: dict[str, Column]) -> Column:
    """One value per group; as a struct, NULL fields are equal to each other."""
    return F.struct(*[columns[c].alias(c) for c in QUASI_IDENTIFIERS])


def release_k_anonymous(persons: DataFrame, k: int = 5, token: str = MASK_TOKEN) -> DataFrame:
    """Stored rows of which at least ``k`` share their clear-text fields; ids are kept.

    Rows of smaller groups lose their city, then, in groups formed anew, their country too, and
    are withheld if even that leaves fewer than ``k`` alike.  NULL and the token are values like
    any other.  Rows of a group fare alike, so every step works on one row per group, and the
    stored rows are joined with the outcome once.
    """
    rows = checkpointed(persons.select("id", _alike({c: F.col(c) for c in QUASI_IDENTIFIERS}).alias("group")))
    groups = checkpointed(rows.groupBy("group").agg(F.count(F.lit(1)).alias("n")).select(
        "group", F.col("group").alias("now"), "n"))

    def counted_anew(groups: DataFrame) -> DataFrame:
        members = groups.groupBy("now").agg(F.sum("n").alias("members"))
        return groups.join(checkpointed(members), "now")

    for column in _HIDDEN_IN_TURN:
        fields = {c: F.col(f"now.{c}") for c in QUASI_IDENTIFIERS}
        fields[column] = F.when(F.col("members") < k, F.lit(token)).otherwise(fields[column])
        groups = checkpointed(counted_anew(groups).select("group", _alike(fields).alias("now"), "n"))
    released = checkpointed(counted_anew(groups).filter(F.col("members") >= k).select("group", "now"))
    return rows.join(released, "group").select("id", "now.*")
