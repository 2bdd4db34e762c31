"""Provider segment reports over the stored table.

Text is matched exactly (case and spaces matter) and NULL never matches.  Every report
first collapses the stored rows into a small pre-aggregate (provider flag, country,
age group, count), so the scan is read once with three columns and all ranking,
packing and windowing runs over aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.functions.masking import age_start
from rosterkit.functions.stats import percent_half_up
from rosterkit.session import checkpointed

DEFAULT_PROVIDER = "gmail.com"
DEFAULT_COUNTRY = "Germany"


def is_provider(provider: str):
    return F.coalesce(F.col("email_provider") == F.lit(provider), F.lit(False))


def provider_rows(persons: DataFrame, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """The stored users of one provider (id, country, age group, provider)."""
    return (persons.filter(F.col("email_provider") == F.lit(provider))
            .select("id", "country", "age_group", "email_provider"))


def segment_preaggregate(persons: DataFrame, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """(is_provider, country, age_group, n); other providers' rows collapse into one group."""
    flag = is_provider(provider)
    return (persons.select(flag.alias("is_provider"),
                           F.when(flag, F.col("country")).alias("country"),
                           F.when(flag, F.col("age_group")).alias("age_group"))
            .groupBy("is_provider", "country", "age_group")
            .agg(F.count(F.lit(1)).alias("n")))


def _provider_counts_by(pre: DataFrame, column: str) -> DataFrame:
    # The provider condition sits inside the aggregate rather than in a filter, so the
    # optimizer cannot push it below the shared pre-aggregate: every branch of a report
    # then reads the same pre-aggregate and its shuffle is reused instead of rescanned.
    return (pre.groupBy(column)
            .agg(F.sum(F.when(F.col("is_provider"), F.col("n"))).cast("long").alias("users"))
            .filter(F.col("users").isNotNull()))


def country_counts_from(pre: DataFrame) -> DataFrame:
    return _provider_counts_by(pre, "country")


def age_counts_from(pre: DataFrame) -> DataFrame:
    return _provider_counts_by(pre, "age_group")


def rank_countries(counts: DataFrame, top: int, partition_by=()) -> DataFrame:
    """Competition rank (ties share, gaps follow) and list position, kept for rank <= top.

    The rank filter is planned with a window group limit, so each partition keeps only
    its own top groups before they meet.
    """
    parts = [F.col(p) for p in partition_by]
    by_count = Window.partitionBy(*parts).orderBy(F.col("users").desc())
    by_position = Window.partitionBy(*parts).orderBy(F.col("users").desc(),
                                                     F.col("country").asc_nulls_last())
    ranked = counts.withColumn("rank", F.rank().over(by_count)).filter(F.col("rank") <= top)
    return ranked.withColumn("position", F.row_number().over(by_position))


def country_counts(persons: DataFrame, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    return (persons.filter(F.col("email_provider") == F.lit(provider))
            .groupBy("country").agg(F.count(F.lit(1)).alias("users")))


def age_distribution(persons: DataFrame, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    return (persons.filter(F.col("email_provider") == F.lit(provider))
            .groupBy("age_group").agg(F.count(F.lit(1)).alias("users")))


def top_countries(persons: DataFrame, provider: str = DEFAULT_PROVIDER, top: int = 3) -> DataFrame:
    ranked = rank_countries(country_counts(persons, provider), top)
    return ranked.select("country", "users", F.col("rank").cast("int").alias("rank"),
                         F.col("position").cast("int").alias("position"))


def _pack(items: DataFrame, label: str, order_sql: str, name: str) -> DataFrame:
    item = F.concat(F.col(label).cast("string"), F.lit(":"), F.col("users").cast("string"))
    return items.select("*", item.alias("_item")).agg(
        F.expr(f"listagg(_item, '; ') WITHIN GROUP (ORDER BY {order_sql})").alias(name))


def packed_strings_from(pre: DataFrame, top: int = 3) -> DataFrame:
    """One row: top countries and age distribution as 'label:count; label:count' text."""
    ranked = rank_countries(country_counts_from(pre), top)
    tops = _pack(ranked, "country", "rank, country", "top_countries")
    ages = _pack(age_counts_from(pre), "age_group", "age_group", "age_distribution")
    return tops.crossJoin(ages)


def packed_strings(persons: DataFrame, provider: str = DEFAULT_PROVIDER, top: int = 3) -> DataFrame:
    return packed_strings_from(segment_preaggregate(persons, provider), top)


def unpack_strings(packed: DataFrame) -> DataFrame:
    """Items of the packed strings as (part, item_no, label, users) rows."""
    parts = []
    for part in ["top_countries", "age_distribution"]:
        parts.append(packed.select(
            F.lit(part).alias("part"),
            F.posexplode(F.split(F.col(part), "; ")).alias("_pos", "_item")))
    items = parts[0].unionByName(parts[1])
    colon = F.length("_item") - F.locate(":", F.reverse("_item")) + F.lit(1)
    has_colon = F.instr("_item", ":") > 0
    return items.select(
        "part",
        (F.col("_pos") + 1).cast("int").alias("item_no"),
        F.when(has_colon, F.col("_item").substr(F.lit(1), colon - F.lit(1)))
        .otherwise(F.col("_item")).alias("label"),
        F.when(has_colon, F.substr("_item", colon + F.lit(1)).try_cast("long")).alias("users"))


def segment_share(persons: DataFrame, provider: str = DEFAULT_PROVIDER,
                  country: str = DEFAULT_COUNTRY) -> DataFrame:
    match = is_provider(provider) & F.coalesce(F.col("country") == F.lit(country), F.lit(False))
    agg = persons.agg(F.count(F.lit(1)).alias("total_users"),
                      F.count_if(match).alias("segment_users"))
    pct = percent_half_up("segment_users", "total_users")
    return agg.select("total_users", "segment_users", pct.alias("segment_percentage"),
                      (F.lit(100.0) - pct).alias("other_percentage"))


def senior_count(persons: DataFrame, provider: str = DEFAULT_PROVIDER, min_age: int = 60,
                 two_digit_age_start: bool = False) -> DataFrame:
    start = age_start("age_group", two_digit_age_start)
    senior = F.coalesce(start >= F.lit(min_age), F.lit(False))
    return (persons.filter(F.col("email_provider") == F.lit(provider))
            .agg(F.count_if(senior).alias("senior_users")))


def segment_summary_from(pre: DataFrame, country: str = DEFAULT_COUNTRY, min_age: int = 60,
                         top: int = 3, two_digit_age_start: bool = False) -> DataFrame:
    """The one-row report: total, segment percentage, seniors, packed top countries and ages."""
    in_country = F.col("is_provider") & F.coalesce(F.col("country") == F.lit(country), F.lit(False))
    start = age_start("age_group", two_digit_age_start)
    senior = F.col("is_provider") & F.coalesce(start >= F.lit(min_age), F.lit(False))
    sums = pre.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_users"),
        F.coalesce(F.sum(F.when(in_country, F.col("n"))), F.lit(0)).cast("long").alias("_seg"),
        F.coalesce(F.sum(F.when(senior, F.col("n"))), F.lit(0)).cast("long").alias("senior_users"))
    return sums.crossJoin(packed_strings_from(pre, top)).select(
        "total_users",
        percent_half_up("_seg", "total_users").alias("segment_percentage"),
        "top_countries", "senior_users", "age_distribution")


def segment_summary(persons: DataFrame, provider: str = DEFAULT_PROVIDER,
                    country: str = DEFAULT_COUNTRY, min_age: int = 60, top: int = 3,
                    two_digit_age_start: bool = False) -> DataFrame:
    return segment_summary_from(segment_preaggregate(persons, provider), country, min_age,
                                top, two_digit_age_start)


def segment_summary_per(persons: DataFrame, by: str, provider: str = DEFAULT_PROVIDER,
                        country: str = DEFAULT_COUNTRY, min_age: int = 60, top: int = 3) -> DataFrame:
    """``segment_summary`` for every value of the column ``by`` at once, from one scan."""
    flag = is_provider(provider)
    pre = checkpointed(persons.select(
        by, flag.alias("is_provider"), F.when(flag, F.col("country")).alias("country"),
        F.when(flag, F.col("age_group")).alias("age_group"))
        .groupBy(by, "is_provider", "country", "age_group").agg(F.count(F.lit(1)).alias("n")))
    in_country = F.col("is_provider") & F.coalesce(F.col("country") == F.lit(country), F.lit(False))
    senior = F.col("is_provider") & F.coalesce(age_start("age_group") >= F.lit(min_age), F.lit(False))
    sums = pre.groupBy(by).agg(
        F.sum("n").alias("total_users"),
        F.coalesce(F.sum(F.when(in_country, F.col("n"))), F.lit(0)).alias("_segment"),
        F.coalesce(F.sum(F.when(senior, F.col("n"))), F.lit(0)).alias("senior_users"))

    def packed(items: DataFrame, label: str, order_sql: str, name: str) -> DataFrame:
        item = F.concat(F.col(label), F.lit(":"), F.col("users").cast("string"))
        return items.withColumn("_item", item).groupBy(by).agg(
            F.expr(f"listagg(_item, '; ') WITHIN GROUP (ORDER BY {order_sql})").alias(name))

    def users(column: str) -> DataFrame:
        return pre.filter("is_provider").groupBy(by, column).agg(F.sum("n").alias("users"))

    tops = packed(rank_countries(users("country"), top, [by]), "country", "rank, country", "top_countries")
    ages = packed(users("age_group"), "age_group", "age_group", "age_distribution")
    return sums.join(tops, by, "left").join(ages, by, "left").select(
        by, "total_users", percent_half_up("_segment", "total_users").alias("segment_percentage"),
        "top_countries", "senior_users", "age_distribution")


def provider_country_share(persons: DataFrame) -> DataFrame:
    """Users and share of all rows for every (provider, country) pair, NULLs as groups."""
    pairs = persons.groupBy("email_provider", "country").agg(F.count(F.lit(1)).alias("users"))
    total = pairs.agg(F.sum("users").cast("long").alias("_total"))
    return (pairs.crossJoin(total)
            .select("email_provider", "country", "users",
                    percent_half_up("users", "_total").alias("share_percentage")))


def provider_top_countries(persons: DataFrame, top: int = 3) -> DataFrame:
    counts = (persons.filter(F.col("email_provider").isNotNull())
              .groupBy("email_provider", "country").agg(F.count(F.lit(1)).alias("users")))
    ranked = rank_countries(counts, top, partition_by=["email_provider"])
    return ranked.select("email_provider", "country", "users",
                         F.col("rank").cast("int").alias("rank"),
                         F.col("position").cast("int").alias("position"))


def provider_age_distribution(persons: DataFrame) -> DataFrame:
    return persons.groupBy("email_provider", "age_group").agg(F.count(F.lit(1)).alias("users"))


def segment_report_batch(segments: DataFrame, persons: DataFrame) -> DataFrame:
    """Share, seniors and packed top countries for every configured segment at once.

    The stored rows are aggregated once to (provider, country, age group) counts; the
    total and every segment's figures come from that aggregate (a NULL provider matches
    no segment), so the work is one scan however many segments are configured.
    """
    pre = (persons.groupBy("email_provider", "country", "age_group")
           .agg(F.count(F.lit(1)).alias("n")))
    total = pre.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_users"))
    seg = segments.select("segment_id", F.col("provider").alias("email_provider"),
                          F.col("country").alias("seg_country"), "min_age", "top_n")
    joined = seg.join(pre, "email_provider", "left")
    start = age_start("age_group")
    in_country = F.coalesce(F.col("country") == F.col("seg_country"), F.lit(False))
    senior = F.coalesce(start >= F.col("min_age"), F.lit(False))
    # One aggregate per (segment, country) feeds both the ranking and the segment totals.
    per_country = joined.groupBy("segment_id", "country", "top_n").agg(
        F.sum("n").cast("long").alias("users"),
        F.sum(F.when(in_country, F.col("n"))).alias("_in_country"),
        F.sum(F.when(senior, F.col("n"))).alias("_senior"))
    sums = per_country.groupBy("segment_id").agg(
        F.coalesce(F.sum("_in_country"), F.lit(0)).cast("long").alias("segment_users"),
        F.coalesce(F.sum("_senior"), F.lit(0)).cast("long").alias("senior_users"))
    by_count = Window.partitionBy("segment_id").orderBy(F.col("users").desc())
    ranked = (per_country.filter(F.col("users").isNotNull())
              .withColumn("rank", F.rank().over(by_count))
              .filter(F.col("rank") <= F.col("top_n")))
    item = F.concat(F.col("country"), F.lit(":"), F.col("users").cast("string"))
    packed = (ranked.withColumn("_item", item).groupBy("segment_id")
              .agg(F.expr("listagg(_item, '; ') WITHIN GROUP (ORDER BY rank, country)")
                   .alias("top_countries")))
    return (sums.join(packed, "segment_id", "left").crossJoin(total)
            .select("segment_id", "total_users", "segment_users",
                    percent_half_up("segment_users", "total_users").alias("segment_percentage"),
                    "senior_users", "top_countries"))


def segment_share_estimate(persons: DataFrame, provider: str = DEFAULT_PROVIDER,
                           country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The segment percentage, unrounded, from one aggregate over all stored rows.

    A sample would have to read every row as well, so counting them all costs no more and
    has no error at any size.  An empty table gives a NULL percentage.
    """
    match = is_provider(provider) & F.coalesce(F.col("country") == F.lit(country), F.lit(False))
    return persons.agg(F.count(F.lit(1)).alias("total_users"), F.count_if(match).alias("_hit")).select(
        "total_users",
        F.when(F.col("total_users") > 0, F.lit(100.0).cast("double") * F.col("_hit") / F.col("total_users"))
        .alias("segment_percentage_estimate"))
