"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads whole tables with their declared schemas and returns a DataFrame.
Jobs that must leave tables behind (quarantine, duplicates, stored versions, reports)
write them into a fresh folder under the session's shared work area (beside
``spark.checkpoint.dir``) and return what they wrote, read back.  With the session setting
``rosterkit.outputDir`` the preparation jobs write there instead: each run replaces the current
version of the stored table, and the report jobs take that folder as their input.

The run date used for age groups is the session setting ``rosterkit.asOf``
(``yyyy-MM-dd``) when given, else the date of the newest landed row of the input, so
re-running a job over the same snapshot always gives the same age groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.operators import audit, fetch, identity, matching, profile, records, report, versions
from rosterkit.operators.name_matching import probable_duplicates
from rosterkit.operators.numbering import assign_dense_ids
from rosterkit.operators.release import release_k_anonymous
from rosterkit.operators.response_records import RESPONSE_ORDER
from rosterkit.plans import all_sources, daily_load, every_run, one_per_person, prepare
from rosterkit.plans.report import write_segment_report
from rosterkit.session import output_path, work_path
from rosterkit.sources import responses as resp
from rosterkit.sources.sinks import hadoop_fs, write_table
from rosterkit.sources.tables import read_table, table_path
from rosterkit.streaming import dedup as stream_dedup
from rosterkit.streaming import fetch_progress as stream_fetch
from rosterkit.streaming import prepare as stream_prepare
from rosterkit.streaming import provider_counts as stream_counts

AS_OF_CONF = "rosterkit.asOf"


def run_date(spark: SparkSession, df: DataFrame | None = None, ts_col: str | None = None):
    """The run date: the ``rosterkit.asOf`` setting, else the newest ``ts_col`` (as a UTC
    date), else today."""
    configured = spark.conf.get(AS_OF_CONF, None)
    if configured:
        return dt.date.fromisoformat(configured)
    if df is not None and ts_col:
        micros = df.agg(F.unix_micros(F.max(ts_col)).alias("m")).first()["m"]
        if micros is not None:
            # The UTC calendar date, whatever the session or machine time zone.
            return (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
                    + dt.timedelta(microseconds=micros)).date()
    return dt.date.today()


def _records(spark, base_dir):
    return read_table(spark, base_dir, "person_records")


def _persons(spark, base_dir):
    """The stored table: ``persons.parquet``, or what a preparation job left in the folder."""
    fs, path, _ = hadoop_fs(spark, table_path(base_dir, "persons"))
    if fs.exists(path):
        return read_table(spark, base_dir, "persons")
    return prepare.read_stored(spark, f"{base_dir.rstrip('/')}/persons")


def _responses(spark, base_dir):
    return read_table(spark, base_dir, "api_responses")


def _runs(spark, base_dir):
    return read_table(spark, base_dir, "fetch_runs")


def _records_as_of(spark, base_dir):
    recs = _records(spark, base_dir)
    return recs, run_date(spark, recs, "landed_at")


# ---- validation -------------------------------------------------------------------

def validate_required_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.flag_required_fields(_records(spark, base_dir))


def validate_email(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.flag_email(_records(spark, base_dir))


def validate_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.flag_date(_records(spark, base_dir))


def validate_address(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.flag_address(_records(spark, base_dir))


def validate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.validate_records(_records(spark, base_dir))


def rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows with the first broken rule, written to a quarantine table."""
    path = write_table(records.rejected_records(_records(spark, base_dir)),
                       work_path(spark, "rejected_records"))
    return spark.read.parquet(path)


def reject_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.reject_reason_counts(_records(spark, base_dir))


# ---- cleaning and masking -------------------------------------------------------------

def normalize_email(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.normalize_emails(_records(spark, base_dir))


def capitalize_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.capitalize_names(_records(spark, base_dir))


def normalize_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.normalize_phones(_records(spark, base_dir))


def clean_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.clean_records(_records(spark, base_dir))


def email_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.email_providers(_records(spark, base_dir))


def mask_email(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.masked_emails(_records(spark, base_dir))


def age_group(spark: SparkSession, base_dir: str) -> DataFrame:
    recs, as_of = _records_as_of(spark, base_dir)
    return records.age_groups(recs, as_of)


def mask_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.mask_columns(_records(spark, base_dir))


def flatten_address(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.flatten_address(_records(spark, base_dir))


def anonymize_records(spark: SparkSession, base_dir: str) -> DataFrame:
    recs, as_of = _records_as_of(spark, base_dir)
    return records.anonymize_records(recs, as_of)


def age_group_lower_bound(spark: SparkSession, base_dir: str) -> DataFrame:
    from rosterkit.functions.masking import age_start
    return _persons(spark, base_dir).select("id", "age_group",
                                            age_start("age_group").alias("age_start"))


# ---- deduplication ----------------------------------------------------------------

def _cleaned(spark, base_dir):
    return records.clean_records(_records(spark, base_dir))


def record_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.record_identity(_cleaned(spark, base_dir))


def dedup_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.dedup_keep_first(_cleaned(spark, base_dir))


def duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Later copies of each identity, written to their own table."""
    path = write_table(identity.duplicate_records(_cleaned(spark, base_dir)),
                       work_path(spark, "duplicate_records"))
    return spark.read.parquet(path)


def duplicate_group_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.duplicate_group_sizes(_cleaned(spark, base_dir))


def person_match_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    unique = identity.dedup_keep_first(_cleaned(spark, base_dir))
    return matching.match_clusters(unique.select("record_seq", "email", "phone"))


def probable_duplicate_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """People stored twice because of a mistyped name or changed contact data."""
    return probable_duplicates(identity.dedup_keep_first(_cleaned(spark, base_dir)))


def surrogate_id(spark: SparkSession, base_dir: str) -> DataFrame:
    unique = prepare.unique_record_rows(_records(spark, base_dir)).select("record_seq")
    return assign_dense_ids(unique, ["record_seq"], 1).select("record_seq", "id")


# ---- whole jobs ---------------------------------------------------------------------

def prepare_persons_from_records(spark: SparkSession, base_dir: str) -> DataFrame:
    recs, as_of = _records_as_of(spark, base_dir)
    out = prepare.prepare_persons_from_records(recs, output_path(spark, "prepare_records"), as_of)
    return out.stored


def prepare_persons_from_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    rs = _responses(spark, base_dir)
    as_of = run_date(spark, rs, "fetched_at")
    out = prepare.prepare_persons_from_responses(rs, output_path(spark, "prepare_responses"), as_of)
    return out.stored


def prepare_persons_from_all_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stored table from typed record files and API responses together."""
    recs, rs = _records(spark, base_dir), _responses(spark, base_dir)
    landed = recs.select("landed_at").unionAll(rs.select("fetched_at"))
    out = all_sources.prepare_persons_from_all_sources(
        recs, rs, output_path(spark, "prepare_all_sources"), run_date(spark, landed, "landed_at"))
    return out.stored


def prepare_one_row_per_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stored row per person, made from the latest of the person's records."""
    recs, as_of = _records_as_of(spark, base_dir)
    return one_per_person.prepare_one_row_per_person(recs, output_path(spark, "one_per_person"), as_of).stored


def append_new_persons_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """People in the order of the days on which they first landed; a later run adds later days."""
    return daily_load.append_new_persons(_records(spark, base_dir), output_path(spark, "daily_load"))


def report_every_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The segment report of every fetch run; the last run's rows become the stored table."""
    return every_run.report_every_run(
        _runs(spark, base_dir), _responses(spark, base_dir), output_path(spark, "every_run")).reports


def prepare_and_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepare the typed records into a stored table, then report on the written table."""
    recs, as_of = _records_as_of(spark, base_dir)
    root = output_path(spark, "prepare_and_report")
    prepare.prepare_persons_from_records(recs, root, as_of)
    written = prepare.read_stored(spark, f"{root}/persons")
    outputs = write_segment_report(written, f"{root}/reports")
    return outputs.summary.select(
        "total_users", "segment_percentage", "top_countries", "senior_users", "age_distribution")


def stage_counts_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.stage_counts(_records(spark, base_dir))


def stage_counts_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.response_stage_counts(_responses(spark, base_dir))


# ---- profile ------------------------------------------------------------------------

def profile_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.distinct_counts(_persons(spark, base_dir))


def profile_distinct_counts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.distinct_counts(_persons(spark, base_dir), approx_rsd=0.01)


def profile_age_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.value_frequencies(_persons(spark, base_dir), "age_group")


def profile_top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.value_frequencies(_persons(spark, base_dir), "country", top=5)


def profile_top_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.value_frequencies(_persons(spark, base_dir), "email_provider", top=5)


def profile_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The long-form profile, written as a table and read back."""
    path = write_table(profile.profile_records(_persons(spark, base_dir)),
                       work_path(spark, "profile_records"))
    return spark.read.parquet(path)


def column_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.column_value_profile(_persons(spark, base_dir))


# ---- audit --------------------------------------------------------------------------

def masked_output_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.masked_output_audit(_persons(spark, base_dir))


def small_segment_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.small_segment_groups(_persons(spark, base_dir))


def release_k_anonymous_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """A copy of the stored table in which at least five users share their clear-text fields."""
    path = write_table(release_k_anonymous(_persons(spark, base_dir)), work_path(spark, "released_persons"))
    return spark.read.parquet(path)


# ---- versions of the stored table -------------------------------------------------------

def _versions(spark, base_dir):
    return read_table(spark, base_dir, "version_log"), read_table(spark, base_dir, "versioned_persons")


def stored_table_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.stored_table_versions(*_versions(spark, base_dir))


def stored_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.stored_version_changes(*_versions(spark, base_dir))


def distinct_values_over_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimates from the sketches that are kept with every version."""
    log, rows = _versions(spark, base_dir)
    path = write_table(versions.version_sketches(rows), work_path(spark, "version_sketches"))
    return versions.distinct_values_over_versions(log, spark.read.parquet(path))


# ---- spelling -------------------------------------------------------------------------

def country_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.spelling_variants(_persons(spark, base_dir), "country")


def provider_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.spelling_variants(_persons(spark, base_dir), "email_provider")


# ---- reports ------------------------------------------------------------------------

def provider_segment_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.provider_rows(_persons(spark, base_dir))


def report_segment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.segment_share(_persons(spark, base_dir))


def report_segment_share_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.segment_share_estimate(_persons(spark, base_dir))


def report_senior_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.senior_count(_persons(spark, base_dir))


def report_country_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.country_counts(_persons(spark, base_dir))


def report_top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.top_countries(_persons(spark, base_dir))


def report_age_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.age_distribution(_persons(spark, base_dir))


def report_packed_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.packed_strings(_persons(spark, base_dir))


def report_unpack_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.unpack_strings(report.packed_strings(_persons(spark, base_dir)))


def persons_segment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored-table report, written under a run-time folder; returns the summary row."""
    out = write_segment_report(_persons(spark, base_dir),
                               f"{output_path(spark, 'segment_report')}/reports")
    return out.summary


def report_outputs_by_run_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the three report results under a run-time folder; list what was written."""
    out = write_segment_report(_persons(spark, base_dir), work_path(spark, "report_outputs"))
    parts = [(name, df) for name, df in [("summary", out.summary),
                                         ("top_countries", out.top_countries),
                                         ("age_distribution", out.age_distribution)]]
    listing = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.lit(f"{out.folder}/{name}").alias("path"), "rows")
        listing = row if listing is None else listing.unionByName(row)
    return listing


def segment_report_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.segment_report_batch(read_table(spark, base_dir, "report_segments"),
                                       _persons(spark, base_dir))


def provider_country_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.provider_country_share(_persons(spark, base_dir))


def provider_top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.provider_top_countries(_persons(spark, base_dir))


def provider_age_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.provider_age_distribution(_persons(spark, base_dir))


# ---- landed responses -----------------------------------------------------------------

def json_envelope_unnest(spark: SparkSession, base_dir: str) -> DataFrame:
    return resp.json_envelope_unnest(_responses(spark, base_dir))


def malformed_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine bodies that yield no records (table written), return the reasons."""
    rs = _responses(spark, base_dir)
    write_table(resp.quarantined_bodies(rs), work_path(spark, "quarantined_bodies"))
    return resp.malformed_responses(rs)


def short_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return resp.short_responses(_responses(spark, base_dir))


def undeclared_key_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return resp.undeclared_key_inventory(_responses(spark, base_dir))


def duplicate_key_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return resp.duplicate_key_records(_responses(spark, base_dir))


def response_reject_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the distinct successful responses per run and first broken rule."""
    parsed = prepare.response_record_rows(_responses(spark, base_dir))
    return (parsed.select("run_id", "response_id", "position",
                          F.coalesce("reject_reason", F.lit("valid")).alias("reason"))
            .groupBy("run_id", "reason")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("response_id").alias("responses")))


def response_duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Later copies among kept response records, with the position of the first copy."""
    folder = work_path(spark, "response-records")  # they are read twice, but parsed once
    prepare.response_record_rows(_responses(spark, base_dir)).filter("reject_reason is null").select(
        *RESPONSE_ORDER, "reject_reason", identity.IDENTITY).write.parquet(folder)
    return prepare.response_duplicates(spark.read.parquet(folder))


# ---- fetch runs -----------------------------------------------------------------------

def fetch_run_chunk_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.chunk_plan(_runs(spark, base_dir))


def fetch_chunk_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.chunk_status(_runs(spark, base_dir), _responses(spark, base_dir))


def resume_stopped_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.chunks_to_resume(_runs(spark, base_dir), _responses(spark, base_dir))


def run_fetch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.run_summary(_runs(spark, base_dir), _responses(spark, base_dir))


# ---- streaming ----------------------------------------------------------------------
# Each runs its stream over everything that has landed (available-now trigger) with a
# checkpoint under the work folder, then returns the sink's current table.


def stream_provider_country_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "stream_provider_country_counts")
    stream_counts.start(spark, base_dir, f"{root}/result", f"{root}/checkpoint").awaitTermination()
    return stream_counts.result(spark, f"{root}/result")


def stream_fetch_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "stream_fetch_progress")
    stream_fetch.start(spark, base_dir, _runs(spark, base_dir), f"{root}/result",
                       f"{root}/checkpoint").awaitTermination()
    return stream_fetch.result(spark, f"{root}/result")


def stream_dedup_person_records(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "stream_dedup_person_records")
    stream_dedup.start(spark, base_dir, f"{root}/changes", f"{root}/checkpoint").awaitTermination()
    return stream_dedup.result(spark, f"{root}/changes")


def stream_prepare_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "stream_prepare_persons")
    as_of = run_date(spark, _responses(spark, base_dir), "fetched_at")
    stream_prepare.start(spark, base_dir, f"{root}/tables", f"{root}/checkpoint",
                         as_of=as_of).awaitTermination()
    try:
        # Every micro-batch rebuilt the stored table, so the last one published it.
        return stream_prepare.result(spark, f"{root}/tables")
    except FileNotFoundError:
        return stream_prepare.rebuild_and_read(spark, f"{root}/tables", as_of)
