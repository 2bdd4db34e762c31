"""Checks on the stored table: masking policy and small quasi-identifier groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.functions.masking import age_label_ok
from rosterkit.schema import MASK_TOKEN, MASKED_COLUMNS

QUASI_IDENTIFIERS = ["city", "country", "age_group", "email_provider"]


def masked_output_audit(persons: DataFrame, token: str = MASK_TOKEN) -> DataFrame:
    """Rows breaking the masking policy, with the first rule broken."""
    unmasked = reduce(lambda a, b: a | b,
                      [~F.coalesce(F.col(c) == F.lit(token), F.lit(False)) for c in MASKED_COLUMNS])
    expected_email = F.concat(F.lit(token + "@"), F.col("email_provider"))
    violation = (F.when(unmasked, F.lit("unmasked_column"))
                 .when(~F.col("email").eqNullSafe(expected_email), F.lit("email_mismatch"))
                 .when(~age_label_ok("age_group"), F.lit("bad_age_group")))
    return (persons.select("id", violation.alias("violation"))
            .filter(F.col("violation").isNotNull()))


def small_segment_groups(persons: DataFrame, k: int = 5) -> DataFrame:
    """Quasi-identifier groups with fewer than ``k`` rows (NULL is a group value)."""
    return (persons.groupBy(*QUASI_IDENTIFIERS).agg(F.count(F.lit(1)).alias("members"))
            .filter(F.col("members") < k))


def spelling_variants(persons: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that differ only in letter case or surrounding spaces.

    Segment reports match text exactly, so 'Germany', 'Germany ' and 'GERMANY' are
    different segments; this lists every spelling of such a value with its rows.
    Counting happens per exact value first, so the window only sees aggregated rows.
    """
    per_value = (persons.filter(F.col(column).isNotNull()).groupBy(column)
                 .agg(F.count(F.lit(1)).alias("users")))
    keyed = per_value.withColumn("value_key", F.lower(F.trim(F.col(column))))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("value_key"))
    return (keyed.withColumn("spellings", spellings).filter(F.col("spellings") > 1)
            .select("value_key", F.col(column).alias("spelling"), "users", "spellings"))
