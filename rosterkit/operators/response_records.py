"""Validation, cleaning and identity of records unnested from API response bodies.

Unlike typed files, JSON records keep three cases apart: an absent key, an explicit
null and a value of the wrong JSON type.  Keys come from ``json_object_keys`` and JSON
types from the variant form of the record (``try_parse_json``), all evaluated on the
JVM.  A record object that repeats a key is rejected before any value is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.cleaning import NON_DIGIT_PATTERN, capitalize
from rosterkit.functions.validation import date_ok, email_ok
from rosterkit.schema import ADDRESS_TYPE, PERSON_RECORDS, REQUIRED_ADDRESS_FIELDS, REQUIRED_FIELDS

# Order in which records of the landed responses are taken: first wins.
RESPONSE_ORDER = ["run_id", "chunk_no", "fetched_at", "response_id", "position"]

RESPONSE_REJECT_REASONS = ["not_object", "duplicate_key", "missing_field", "bad_email",
                           "bad_date", "bad_address", "bad_name", "bad_phone"]


def _json_type(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def _has(keys: Column, names) -> Column:
    return reduce(lambda a, b: a & b, [F.array_contains(keys, k) for k in names])


def _clean_value(k: Column, x: Column) -> Column:
    return (F.when(k == "email", F.lower(x))
            .when(k.isin("firstname", "lastname"), capitalize(x))
            .when(k == "phone", F.regexp_replace(x, NON_DIGIT_PATTERN, ""))
            .otherwise(x))


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (NULL for a kept record) and the cleaned fields of each record.

    Columns added: reject_reason, email, birthday, city, country (cleaned or as sent)
    and ``_identity``: the sorted (key, text) entries of the top-level keys except id and
    address, and of the address keys.  Numbers compare by their text, so 1 equals "1";
    JSON null is a NULL text, equal only to null; an absent key is simply not an entry.
    """
    rec = F.col("record")
    keys = F.json_object_keys(rec)
    v = F.try_parse_json(rec)
    top = F.try_variant_get(v, "$", "map<string,string>")
    addr = F.try_variant_get(v, "$.address", "map<string,string>")
    email_s = F.variant_get(v, "$.email", "string")
    birthday_s = F.variant_get(v, "$.birthday", "string")
    is_str = {k: _json_type(v, k) == "STRING" for k in ["email", "birthday", "firstname",
                                                        "lastname", "phone"]}
    reason = (
        F.when(keys.isNull(), F.lit("not_object"))
        # A key repeated at a deeper level, as in the address, has no variant form either.
        .when((F.size(keys) != F.size(F.array_distinct(keys))) | v.isNull(), F.lit("duplicate_key"))
        .when(~_has(keys, REQUIRED_FIELDS), F.lit("missing_field"))
        .when(~F.coalesce(is_str["email"] & email_ok(email_s), F.lit(False)), F.lit("bad_email"))
        .when(~F.coalesce(is_str["birthday"] & date_ok(birthday_s), F.lit(False)), F.lit("bad_date"))
        .when(addr.isNull() | ~_has(F.map_keys(addr), REQUIRED_ADDRESS_FIELDS), F.lit("bad_address"))
        .when(~F.coalesce(is_str["firstname"] & is_str["lastname"], F.lit(False)), F.lit("bad_name"))
        .when(F.array_contains(keys, "phone") & ~F.coalesce(is_str["phone"], F.lit(False)),
              F.lit("bad_phone"))
    )
    parsed = records.select("*", reason.alias("reject_reason"), top.alias("_top"),
                            addr.alias("_addr"))
    cleaned_top = F.transform_values(F.col("_top"), _clean_value)
    kept_top = F.map_filter(cleaned_top, lambda k, x: ~k.isin("id", "address"))
    identity = F.struct(F.array_sort(F.map_entries(kept_top)).alias("fields"),
                        F.array_sort(F.map_entries(F.col("_addr"))).alias("address"))
    ok = F.col("reject_reason").isNull()
    return parsed.select(
        *records.columns, "reject_reason",
        F.when(ok, F.lower(F.try_element_at("_top", F.lit("email")))).alias("email"),
        F.when(ok, F.try_element_at("_top", F.lit("birthday"))).alias("birthday"),
        F.when(ok, F.try_element_at("_addr", F.lit("city"))).alias("city"),
        F.when(ok, F.try_element_at("_addr", F.lit("country"))).alias("country"),
        F.when(ok, identity).alias("_identity"))


def typed_records(records: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and ``fields``, the record as the fields of a typed record.

    Fields are read by their exact names; absent and null give NULL, and so does the record's
    own ``id``, which may be anything.  Rejected are elements that aren't objects, records that
    repeat a key at any level, and those with a value of the wrong JSON type.
    """
    rec = F.col("record")
    numbers = ["BIGINT", "DOUBLE", "FLOAT", "DECIMAL"]
    kinds = {"string": ["STRING"], "bigint": ["BIGINT"], "double": numbers}
    own = [f for f in PERSON_RECORDS.fields if f.name in
           ("firstname", "lastname", "email", "phone", "birthday", "gender", "website", "image")]
    v = F.col("_value")

    def wrong(path: str, types: list[str]) -> Column:
        kind = F.schema_of_variant(F.try_variant_get(v, f"$.{path}", "variant"))
        return F.coalesce(~F.regexp_extract(kind, "^[A-Z]+", 0).isin("VOID", *types), F.lit(False))

    checks = [wrong("address", ["OBJECT"])]
    checks += [wrong(f.name, ["STRING"]) for f in own]
    checks += [wrong(f"address.{f.name}", kinds[f.dataType.simpleString()]) for f in ADDRESS_TYPE.fields]
    reason = (F.when(F.json_object_keys(rec).isNull(), F.lit("not_object"))
              .when(v.isNull(), F.lit("duplicate_key"))
              .when(reduce(lambda a, b: a | b, checks), F.lit("wrong_type")))

    def value(path: str, kind: str) -> Column:
        return F.try_variant_get(v, f"$.{path}", kind)

    address = F.struct(*[value(f"address.{f.name}", f.dataType.simpleString()).alias(f.name)
                         for f in ADDRESS_TYPE.fields])
    has_address = F.schema_of_variant(value("address", "variant")).startswith("OBJECT")
    fields = F.struct(F.lit(None).cast("long").alias("id"), *[value(f.name, "string").alias(f.name) for f in own],
                      F.when(has_address, address).alias("address"))
    return (records.withColumn("_value", F.try_parse_json(rec)).withColumn("reject_reason", reason)
            .withColumn("fields", F.when(F.col("reject_reason").isNull(), fields)).drop("_value"))
