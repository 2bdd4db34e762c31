"""Whole preparation jobs: validate, clean, deduplicate, mask, number and store.

Data flow of the typed-record job.  The wide records are scanned three times: once,
column-pruned, for the quarantine, and twice in one job that labels every cleaned row
with its identity (a hash aggregate of the identity's first sequence joined back).
Everything after that reads the narrow labelled table:

    person_records --rule check--> rejected (quarantine table)
                   +--valid, clean--> identity labels (narrow staging table)
    identity labels --count per sequence--> duplicates table
                    +--first rows--> range partition + checkpoint --> dense ids
                                   --> mask --> stored table version --> profile, counts
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.operators.identity import (
    IDENTITY,
    duplicates_from_labelled,
    first_seq_per_identity,
    label_identities,
)
from rosterkit.operators.numbering import assign_dense_ids
from rosterkit.operators.profile import profile_records
from rosterkit.operators.records import anonymized_columns, clean, rejected_records, validate_records
from rosterkit.operators.response_records import RESPONSE_ORDER, parse_records
from rosterkit.functions.validation import record_valid
from rosterkit.schema import MASK_TOKEN, PERSONS, STORED_COLUMNS
from rosterkit.session import checkpointed
from rosterkit.sources.responses import bodies_without_records, envelope_records, landed_elements
from rosterkit.sources.sinks import new_version, read_current, write_version


@dataclass
class PreparedTables:
    """Paths and read-back tables of one preparation run."""

    stored: DataFrame
    stored_path: str
    rejected: DataFrame
    duplicates: DataFrame
    profile: DataFrame
    stage_counts: DataFrame


def stored_select(numbered: DataFrame, as_of, token: str, keep=()) -> DataFrame:
    """The stored columns of numbered unique rows, after the columns in ``keep``."""
    cols = anonymized_columns(F.col("email"), F.col("city"), F.col("country"),
                              F.col("birthday"), as_of, token)
    return numbered.select(*keep, F.col("id").cast("long").alias("id"), *cols).select(*keep, *STORED_COLUMNS)


def unique_record_rows(records: DataFrame) -> DataFrame:
    """First row of each identity among the cleaned valid records: (record_seq, fields)."""
    first = first_seq_per_identity(clean(validate_records(records)))
    return first.select(F.col("identity_id").alias("record_seq"),
                        F.col(f"{IDENTITY}.email").alias("email"),
                        F.col(f"{IDENTITY}.birthday").alias("birthday"),
                        F.col(f"{IDENTITY}.address.city").alias("city"),
                        F.col(f"{IDENTITY}.address.country").alias("country"))


def numbered_unique_records(records: DataFrame, start_id: int = 1) -> DataFrame:
    """Unique records with dense ids from ``start_id`` in record_seq order."""
    return assign_dense_ids(unique_record_rows(records), ["record_seq"], start_id)


def stored_rows_from_records(records: DataFrame, as_of=None, start_id: int = 1,
                             token: str = MASK_TOKEN) -> DataFrame:
    """The masked, numbered rows of the stored table built from typed records."""
    return stored_select(numbered_unique_records(records, start_id), as_of, token)


def stage_counts(records: DataFrame) -> DataFrame:
    """One row of row counts per stage of the typed-record job."""
    counts = records.agg(F.count(F.lit(1)).alias("fetched"),
                         F.count_if(record_valid()).alias("valid"))
    unique = (first_seq_per_identity(clean(validate_records(records)))
              .agg(F.count(F.lit(1)).alias("unique")))
    return _stage_row(counts.crossJoin(unique).withColumn("cleaned", F.col("valid")))


def _stage_row(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("fetched").cast("long").alias("fetched"),
        F.col("valid").cast("long").alias("valid"),
        F.col("cleaned").cast("long").alias("cleaned"),
        (F.col("cleaned") - F.col("unique")).cast("long").alias("duplicates"),
        F.col("unique").cast("long").alias("unique"),
        F.col("unique").cast("long").alias("anonymized"),
        F.col("unique").cast("long").alias("stored"))


def prepare_persons_from_records(records: DataFrame, out_dir: str, as_of=None,
                                 start_id: int = 1, token: str = MASK_TOKEN,
                                 max_records_per_file: int | None = None) -> PreparedTables:
    """Run the typed-record job and write every table under ``out_dir``.

    Tables, each written as a new version named by this run: ``rejected`` (quarantine
    with reason), ``_identities`` (every cleaned row's identity, narrow), ``duplicates``
    (later copies), ``persons`` (the stored table), ``persons_profile`` and
    ``stage_counts``.  Re-running into the same folder adds versions and never deletes
    one.  Counts come from the written tables, so a recomputed task can never count a
    row twice.
    """
    spark = records.sparkSession
    out = out_dir.rstrip("/")
    version = new_version()
    rejected_path = write_version(rejected_records(records), f"{out}/rejected", version)
    cleaned = clean(validate_records(records)).withColumns(
        {"city": F.col("address.city"), "country": F.col("address.country")})
    stored_inputs = ["email", "birthday", "city", "country"]
    labelled_path = write_version(
        label_identities(cleaned, ["source_file", *stored_inputs]), f"{out}/_identities", version)
    labelled = spark.read.parquet(labelled_path)
    duplicates_path = write_version(duplicates_from_labelled(labelled), f"{out}/duplicates",
                                    version)
    unique = (labelled.filter(F.col("record_seq") == F.col("identity_id"))
              .select("record_seq", *stored_inputs).distinct())
    numbered = assign_dense_ids(unique, ["record_seq"], start_id)
    stored_path = write_version(stored_select(numbered, as_of, token), f"{out}/persons", version,
                                max_records_per_file=max_records_per_file)
    stored_back = spark.read.schema(PERSONS).parquet(stored_path)
    profile_path = write_version(profile_records(stored_back), f"{out}/persons_profile", version)
    rejected_back = spark.read.parquet(rejected_path)
    duplicates_back = spark.read.parquet(duplicates_path)
    one = F.count(F.lit(1))
    counts = (records.agg(one.alias("fetched"))
              .crossJoin(rejected_back.agg(one.alias("_rejected")))
              .crossJoin(stored_back.agg(one.alias("unique")))
              .withColumn("valid", F.col("fetched") - F.col("_rejected"))
              .withColumn("cleaned", F.col("valid")))
    counts_path = write_version(_stage_row(counts), f"{out}/stage_counts", version)
    return PreparedTables(stored_back, stored_path, rejected_back, duplicates_back,
                          spark.read.parquet(profile_path), spark.read.parquet(counts_path))


def response_record_rows(responses: DataFrame) -> DataFrame:
    """Every record of the distinct successful responses, parsed and checked."""
    return parse_records(envelope_records(responses))


def unique_response_rows(parsed: DataFrame, within=()) -> DataFrame:
    """The first kept record of each identity in response order, per value of ``within``."""
    kept = parsed.filter(F.col("reject_reason").isNull())
    order = F.struct(*[F.col(c) for c in RESPONSE_ORDER])
    first = kept.groupBy(*within, IDENTITY).agg(
        F.min(F.struct(order.alias("o"), "email", "birthday", "city", "country")).alias("_f"))
    return first.select(*[F.col(f"_f.o.{c}").alias(c) for c in RESPONSE_ORDER],
                        *[F.col(f"_f.{c}").alias(c) for c in ["email", "birthday", "city", "country"]])


def response_stage_counts(responses: DataFrame) -> DataFrame:
    """One row of record counts per stage of the response-body job.

    fetched = records in the distinct successful data arrays; valid = records passing
    validation; cleaned = valid records whose names and phone are strings; unique =
    first records of their identity; duplicates = cleaned - unique.  Bodies are parsed once.
    """
    groups = response_record_rows(responses).groupBy("reject_reason", IDENTITY).agg(F.count(F.lit(1)).alias("n"))
    kept = F.col("reject_reason").isNull()
    cleaning = F.col("reject_reason").isin("bad_name", "bad_phone")

    def records(which) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))

    return _stage_row(groups.agg(
        records(F.lit(True)).alias("fetched"), records(kept | cleaning).alias("valid"),
        records(kept).alias("cleaned"), F.count_if(kept).alias("unique")))


def stored_rows_from_responses(responses: DataFrame, as_of=None, start_id: int = 1,
                               token: str = MASK_TOKEN) -> DataFrame:
    unique = unique_response_rows(response_record_rows(responses))
    return stored_select(assign_dense_ids(unique, RESPONSE_ORDER, start_id), as_of, token)


def response_duplicates(parsed: DataFrame) -> DataFrame:
    """Later kept records of an identity, with the position of the first one."""
    kept = parsed.filter(F.col("reject_reason").isNull())
    order = F.struct(*[F.col(c) for c in RESPONSE_ORDER])
    first = checkpointed(kept.groupBy(IDENTITY).agg(F.min(order).alias("_first")))
    return (kept.select(order.alias("_o"), "response_id", "position", IDENTITY)
            .join(first, IDENTITY)
            .filter(F.col("_o") > F.col("_first"))
            .select("response_id", "position",
                    F.col("_first.response_id").alias("first_response_id"),
                    F.col("_first.position").alias("first_position")))


def prepare_persons_from_responses(responses: DataFrame, out_dir: str, as_of=None,
                                   start_id: int = 1, token: str = MASK_TOKEN) -> PreparedTables:
    """Run the response-body job and write every table under ``out_dir``.

    Tables, each a new version named by this run: ``quarantined_bodies`` (unparseable
    successful bodies with the reason), ``_parsed_records`` (both, as they were parsed once),
    ``rejected`` (records with the reason), ``duplicates``, ``persons``, ``persons_profile`` and ``stage_counts``.
    """
    spark = responses.sparkSession
    out = out_dir.rstrip("/")
    version = new_version()
    elements = parse_records(landed_elements(responses))
    staged = spark.read.parquet(write_version(
        elements.withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record"))),
        f"{out}/_parsed_records", version))
    write_version(bodies_without_records(staged), f"{out}/quarantined_bodies", version)
    parsed = staged.filter(F.col("reason").isNull()).drop("reason", "record")
    rejected_path = write_version(
        parsed.filter(F.col("reject_reason").isNotNull())
        .select("response_id", "run_id", "chunk_no", "position", "reject_reason"),
        f"{out}/rejected", version)
    duplicates_path = write_version(response_duplicates(parsed), f"{out}/duplicates", version)
    unique = unique_response_rows(parsed)
    stored = stored_select(assign_dense_ids(unique, RESPONSE_ORDER, start_id), as_of, token)
    stored_path = write_version(stored, f"{out}/persons", version)
    stored_back = spark.read.schema(PERSONS).parquet(stored_path)
    profile_path = write_version(profile_records(stored_back), f"{out}/persons_profile", version)
    one = F.count(F.lit(1))
    cleaning = F.col("reject_reason").isin("bad_name", "bad_phone")
    counts = (parsed.agg(one.alias("fetched"))
              .crossJoin(spark.read.parquet(rejected_path).agg(
                  one.alias("_rejected"), F.count_if(cleaning).alias("_dropped")))
              .crossJoin(stored_back.agg(one.alias("unique")))
              .withColumn("valid", F.col("fetched") - F.col("_rejected") + F.col("_dropped"))
              .withColumn("cleaned", F.col("valid") - F.col("_dropped")))
    counts_path = write_version(_stage_row(counts), f"{out}/stage_counts", version)
    return PreparedTables(stored_back, stored_path, spark.read.parquet(rejected_path),
                          spark.read.parquet(duplicates_path),
                          spark.read.parquet(profile_path), spark.read.parquet(counts_path))


def read_stored(spark: SparkSession, table_path: str) -> DataFrame:
    """The current version of a stored table written by these jobs."""
    return read_current(spark, table_path, PERSONS)
