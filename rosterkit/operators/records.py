"""Per-record stages of the typed-record job: validate, quarantine, clean and mask.

All of them are narrow projections and filters, so Spark fuses them into the scan's
whole-stage-codegen stage and pushes the NULL checks into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.cleaning import capitalize, normalize_email, normalize_phone
from rosterkit.functions.masking import age_group, email_provider, mask_email
from rosterkit.functions.validation import (
    address_ok,
    date_ok,
    email_ok,
    record_valid,
    reject_reason,
    required_fields_ok,
)
from rosterkit.schema import MASK_TOKEN, MASKED_COLUMNS, STORED_COLUMNS


def flag_required_fields(records: DataFrame) -> DataFrame:
    return records.select("record_seq", required_fields_ok().alias("ok"))


def flag_email(records: DataFrame) -> DataFrame:
    return records.select("record_seq", "email", email_ok("email").alias("ok"))


def flag_date(records: DataFrame) -> DataFrame:
    return records.select("record_seq", "birthday", date_ok("birthday").alias("ok"))


def flag_address(records: DataFrame) -> DataFrame:
    return records.select("record_seq", address_ok("address").alias("ok"))


def validate_records(records: DataFrame) -> DataFrame:
    """Rows passing all four rules, every column unchanged."""
    return records.filter(record_valid())


def with_reject_reason(records: DataFrame) -> DataFrame:
    return records.withColumn("reject_reason", reject_reason())


def rejected_records(records: DataFrame) -> DataFrame:
    """Rows breaking a rule, with the first rule they break."""
    return (with_reject_reason(records)
            .filter(F.col("reject_reason").isNotNull())
            .select("record_seq", "source_file", "row_no", "reject_reason"))


def reject_reason_counts(records: DataFrame) -> DataFrame:
    """Rows and distinct records per (source_file, first broken rule or 'valid')."""
    return (records
            .select("source_file", "record_seq",
                    F.coalesce(reject_reason(), F.lit("valid")).alias("reason"))
            .groupBy("source_file", "reason")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("record_seq").alias("distinct_records")))


def normalize_emails(records: DataFrame) -> DataFrame:
    return records.select("record_seq", normalize_email("email").alias("email"))


def capitalize_names(records: DataFrame) -> DataFrame:
    return records.select("record_seq", capitalize("firstname").alias("firstname"),
                          capitalize("lastname").alias("lastname"))


def normalize_phones(records: DataFrame) -> DataFrame:
    return records.select("record_seq", normalize_phone("phone").alias("phone"))


def clean(records: DataFrame) -> DataFrame:
    """Lower-case email, capitalize names, keep phone digits; other columns unchanged."""
    return records.withColumns({
        "email": normalize_email("email"),
        "firstname": capitalize("firstname"),
        "lastname": capitalize("lastname"),
        "phone": normalize_phone("phone"),
    })


def clean_records(records: DataFrame) -> DataFrame:
    """Valid rows, cleaned.  Typed input carries only strings, so cleaning drops none."""
    return clean(validate_records(records))


def email_providers(records: DataFrame) -> DataFrame:
    return records.select("record_seq", email_provider("email").alias("email_provider"))


def masked_emails(records: DataFrame) -> DataFrame:
    return records.select("record_seq", mask_email("email").alias("email"))


def age_groups(records: DataFrame, as_of=None) -> DataFrame:
    return records.select("record_seq", age_group("birthday", as_of).alias("age_group"))


def mask_columns(records: DataFrame, token: str = MASK_TOKEN) -> DataFrame:
    """The fourteen personal columns as the mask token, whatever the input held."""
    return records.select("record_seq", *[F.lit(token).alias(c) for c in MASKED_COLUMNS])


def flatten_address(records: DataFrame) -> DataFrame:
    return records.select("record_seq", F.col("address.city").alias("city"),
                          F.col("address.country").alias("country"))


def anonymized_columns(email, city, country, birthday, as_of=None, token: str = MASK_TOKEN,
                       validate_birthday: bool = False):
    """The 19 stored columns (without ``id``) as expressions over cleaned inputs.

    The fourteen personal columns become the mask token whatever the input held; the
    email keeps only its provider; city and country pass through unchanged.
    """
    def _as_col(c):
        return F.col(c) if isinstance(c, str) else c

    derived = {
        "email": mask_email(email, token),
        "city": _as_col(city),
        "country": _as_col(country),
        "age_group": age_group(birthday, as_of, validate=validate_birthday),
        "email_provider": email_provider(email),
    }
    return [derived[c].alias(c) if c in derived else F.lit(token).alias(c)
            for c in STORED_COLUMNS[1:]]


def anonymize(cleaned: DataFrame, as_of=None, token: str = MASK_TOKEN,
              keep=("record_seq",)) -> DataFrame:
    """Masked 19-column form of cleaned valid rows; ``id`` and other fields are dropped."""
    return cleaned.select(
        *keep,
        *anonymized_columns(F.col("email"), F.col("address.city"), F.col("address.country"),
                            F.col("birthday"), as_of, token))


def anonymize_records(records: DataFrame, as_of=None, token: str = MASK_TOKEN) -> DataFrame:
    return anonymize(clean_records(records), as_of, token)
