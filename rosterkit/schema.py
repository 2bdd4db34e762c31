"""Declared schemas of the person-record tables and the policy constants.

The values below define the stored format and must stay as they are for stored tables
to remain comparable across runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Token that replaces every masked personal value.
MASK_TOKEN = "****"

# Columns of the stored table, in their stored order (``county_code`` is the stored spelling).
STORED_COLUMNS = [
    "id", "firstname", "lastname", "email", "phone", "birthday", "gender", "street",
    "streetName", "buildingNumber", "city", "zipcode", "country", "county_code",
    "latitude", "longitude", "website", "image", "age_group", "email_provider",
]

# The fourteen stored columns that always hold the mask token.
MASKED_COLUMNS = [
    "firstname", "lastname", "phone", "birthday", "gender", "street", "streetName",
    "buildingNumber", "zipcode", "county_code", "latitude", "longitude", "website", "image",
]

# Top-level fields a record must carry, and the address fields it must carry.
REQUIRED_FIELDS = ["firstname", "lastname", "email", "birthday", "address"]
REQUIRED_ADDRESS_FIELDS = ["street", "city", "country"]

# Keys the person API declares, at record level and inside ``address``.
DECLARED_RECORD_KEYS = ["id", "firstname", "lastname", "email", "phone", "birthday",
                        "gender", "address", "website", "image"]
DECLARED_ADDRESS_KEYS = ["id", "street", "streetName", "buildingNumber", "city", "zipcode",
                         "country", "country_code", "latitude", "longitude"]

# Record fields that make up a typed record's identity (landing columns and id excluded).
IDENTITY_FIELDS = ["firstname", "lastname", "email", "phone", "birthday", "gender",
                   "website", "image", "address"]

ADDRESS_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("street", T.StringType()),
    T.StructField("streetName", T.StringType()),
    T.StructField("buildingNumber", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

PERSON_RECORDS = T.StructType([
    T.StructField("record_seq", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("birthday", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("address", ADDRESS_TYPE),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("chunk_no", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_quantity", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FETCH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("api_url", T.StringType()),
    T.StructField("total_quantity", T.IntegerType()),
    T.StructField("chunk_size", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

PERSONS = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in STORED_COLUMNS[1:]]
)

REPORT_SEGMENTS = T.StructType([
    T.StructField("segment_id", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("min_age", T.IntegerType()),
    T.StructField("top_n", T.IntegerType()),
])

VERSION_LOG = T.StructType([
    T.StructField("version_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("committed_at", T.TimestampType()),
])

VERSIONED_PERSONS = T.StructType([T.StructField("version_id", T.LongType())] + PERSONS.fields)

TABLE_SCHEMAS = {
    "person_records": PERSON_RECORDS,
    "api_responses": API_RESPONSES,
    "fetch_runs": FETCH_RUNS,
    "persons": PERSONS,
    "report_segments": REPORT_SEGMENTS,
    "version_log": VERSION_LOG,
    "versioned_persons": VERSIONED_PERSONS,
}
