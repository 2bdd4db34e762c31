"""Every job with a DuckDB statement of its result must agree with it on the data sets."""

import pytest

from rosterkit import duckdb_sql as sql
from rosterkit import jobs
from tests.compare import assert_same, duck, duck_rows, spark_rows
from tests.conftest import data_root

CASES = {
    "validate_required_fields": sql.VALIDATE_REQUIRED_FIELDS,
    "validate_email": sql.VALIDATE_EMAIL,
    "validate_date": sql.VALIDATE_DATE,
    "validate_address": sql.VALIDATE_ADDRESS,
    "validate_records": sql.VALIDATE_RECORDS,
    "rejected_records": sql.REJECTED_RECORDS,
    "reject_reason_counts": sql.REJECT_REASON_COUNTS,
    "normalize_email": sql.NORMALIZE_EMAIL,
    "capitalize_names": sql.CAPITALIZE_NAMES,
    "normalize_phone": sql.NORMALIZE_PHONE,
    "clean_records": sql.CLEAN_RECORDS,
    "email_provider": sql.EMAIL_PROVIDER,
    "mask_email": sql.MASK_EMAIL,
    "age_group": sql.AGE_GROUP,
    "mask_columns": sql.MASK_COLUMNS,
    "flatten_address": sql.FLATTEN_ADDRESS,
    "anonymize_records": sql.ANONYMIZE_RECORDS,
    "age_group_lower_bound": sql.AGE_GROUP_LOWER_BOUND,
    "record_identity": sql.RECORD_IDENTITY,
    "dedup_keep_first": sql.DEDUP_KEEP_FIRST,
    "duplicate_records": sql.DUPLICATE_RECORDS,
    "duplicate_group_sizes": sql.DUPLICATE_GROUP_SIZES,
    "surrogate_id": sql.SURROGATE_ID,
    "prepare_persons_from_records": sql.PREPARE_PERSONS_FROM_RECORDS,
    "stage_counts_records": sql.STAGE_COUNTS_RECORDS,
    "prepare_and_report": sql.PREPARE_AND_REPORT,
    "profile_distinct_counts": sql.PROFILE_DISTINCT_COUNTS,
    "profile_age_distribution": sql.PROFILE_AGE_DISTRIBUTION,
    "profile_top_countries": sql.PROFILE_TOP_COUNTRIES,
    "profile_top_providers": sql.PROFILE_TOP_PROVIDERS,
    "profile_records": sql.PROFILE_RECORDS,
    "column_value_profile": sql.COLUMN_VALUE_PROFILE,
    "masked_output_audit": sql.MASKED_OUTPUT_AUDIT,
    "small_segment_groups": sql.SMALL_SEGMENT_GROUPS,
    "country_spelling_variants": sql.COUNTRY_SPELLING_VARIANTS,
    "provider_spelling_variants": sql.PROVIDER_SPELLING_VARIANTS,
    "provider_segment_filter": sql.PROVIDER_SEGMENT_FILTER,
    "report_segment_share": sql.REPORT_SEGMENT_SHARE,
    "report_senior_count": sql.REPORT_SENIOR_COUNT,
    "report_country_counts": sql.REPORT_COUNTRY_COUNTS,
    "report_top_countries": sql.REPORT_TOP_COUNTRIES,
    "report_age_distribution": sql.REPORT_AGE_DISTRIBUTION,
    "report_packed_strings": sql.REPORT_PACKED_STRINGS,
    "report_unpack_strings": sql.REPORT_UNPACK_STRINGS,
    "report_segment_share_approx": sql.REPORT_SEGMENT_SHARE_APPROX,
    "persons_segment_report": sql.PERSONS_SEGMENT_REPORT,
    "segment_report_batch": sql.SEGMENT_REPORT_BATCH,
    "provider_country_share": sql.PROVIDER_COUNTRY_SHARE,
    "provider_top_countries": sql.PROVIDER_TOP_COUNTRIES,
    "provider_age_distribution": sql.PROVIDER_AGE_DISTRIBUTION,
    "fetch_run_chunk_plan": sql.FETCH_RUN_CHUNK_PLAN,
    "fetch_chunk_status": sql.FETCH_CHUNK_STATUS,
    "resume_stopped_runs": sql.RESUME_STOPPED_RUNS,
    "run_fetch_summary": sql.RUN_FETCH_SUMMARY,
    "malformed_responses": sql.MALFORMED_RESPONSES,
    "short_responses": sql.SHORT_RESPONSES,
    "stored_table_versions": sql.STORED_TABLE_VERSIONS,
    "stored_version_changes": sql.STORED_VERSION_CHANGES,
    "release_k_anonymous_persons": sql.RELEASE_K_ANONYMOUS_PERSONS,
}

DATASETS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, name, dataset):
    base = f"{data_root()}/{dataset}"
    con = duck(base)
    expected = duck_rows(con, CASES[name])
    got = spark_rows(getattr(jobs, name)(spark, base))
    assert_same(got, expected)
