"""Erase people who ask for it from everything that landed, and rebuild the stored table.

A request is an email address.  Every file row and every record of a response that has it goes,
valid or not.  The landed data is written anew without them, and all prepared tables, the
quarantine and the duplicates included, are built again from what is left.  Nothing is deleted in
place: if a write fails, the tables from before are still whole, and once all is written their
owner removes the older versions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.plans.all_sources import prepare_persons_from_all_sources
from rosterkit.schema import API_RESPONSES, PERSON_RECORDS
from rosterkit.session import checkpointed, work_path
from rosterkit.sources.responses import bodies_without_records, landed_elements
from rosterkit.sources.sinks import new_version, write_version


@dataclass
class Erasure:
    """What was erased from each place, the landed data without it, and the stored table."""

    places: DataFrame
    records: DataFrame
    responses: DataFrame
    unsearched: DataFrame
    stored: DataFrame


def comparable_email(email) -> Column:
    """Lower-cased, without spaces at either end; NULL if nothing is left."""
    text = F.trim(F.lower(F.col(email) if isinstance(email, str) else email))
    return F.when(text != "", text)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _emails_of_repeated_keys(records: pd.Series) -> pd.Series:
    """All texts under the key email of a JSON object that repeats keys; NULL stays NULL."""
    def emails(text):
        if text is None:
            return None
        fields = json.loads(text, object_pairs_hook=tuple, parse_int=float)
        return [v for k, v in fields if k == "email" and isinstance(v, str)]

    return records.map(emails, na_action="ignore")


def searchable_elements(responses: DataFrame) -> DataFrame:
    """``landed_elements`` with ``is_record`` (TRUE for objects) and the record's ``emails``.

    Only records that repeat a key, which have no variant form, are read in Python.
    """
    value, record = F.try_parse_json("record"), F.col("record")
    elements = landed_elements(responses).withColumns({
        "is_record": F.col("reason").isNull() & F.json_object_keys("record").isNotNull(), "_value": value})
    email = F.try_variant_get("_value", "$.email", "variant")
    plain = F.when(F.schema_of_variant(email) == "STRING", F.array(F.try_variant_get("_value", "$.email", "string")))
    repeated = _emails_of_repeated_keys(F.when(F.col("is_record") & F.col("_value").isNull(), record))
    emails = F.when(F.col("is_record"), F.coalesce(plain, repeated, F.array().cast("array<string>")))
    return elements.withColumn("emails", F.transform(emails, comparable_email)).drop("_value")


def _places(source: str, counts: DataFrame) -> DataFrame:
    return counts.filter("erased > 0").select(
        F.lit(source).alias("source"), F.col("place").cast("string").alias("place"), "erased", "kept")


def _without_records(responses: DataFrame, elements: DataFrame) -> DataFrame:
    """Responses of which some elements are erased, once each, with the others as their data.

    The other fields of such a body go, since a total among them would no longer be true.
    """
    left = F.array_sort(F.collect_list(F.when(~F.col("erased"), F.struct("position", "record"))))
    bodies = elements.groupBy("response_id").agg(F.max("erased").alias("_changed"), left.alias("_left")).filter(
        "_changed").select("response_id", F.concat(
            F.lit('{"data":['), F.array_join("_left.record", ","), F.lit("]}")).alias("body"))
    facts = [f.name for f in API_RESPONSES.fields if f.name != "body"]
    return responses.select(facts).dropDuplicates(["response_id"]).join(bodies, "response_id").select(*facts, "body")


def erase_persons(records: DataFrame, responses: DataFrame, requests: DataFrame, out_dir: str,
                  as_of=None) -> Erasure:
    """Erase everyone whose email is in ``requests`` (a column ``email``, in any number of rows).

    Case and spaces at either end don't matter; NULL and blank requests match nothing.  Tables
    under ``out_dir``, each a new version: ``person_records`` and ``api_responses`` (the landed data
    without the erased records), ``unsearched_bodies`` (responses whose body can't be read, to be
    looked at by hand), ``erased`` (counts for each file or response that lost records), and the
    tables of ``prepare_persons_from_all_sources``.
    """
    spark, version, out = records.sparkSession, new_version(), out_dir.rstrip("/")
    wanted = checkpointed(requests.select(comparable_email("email").alias("_email")).dropna().distinct())

    of_file = records.select("source_file", comparable_email("email").alias("_email")).groupBy(
        "source_file", "_email").agg(F.count(F.lit(1)).alias("n"))
    asked = F.col("_asked").isNotNull()
    files = of_file.join(wanted.withColumn("_asked", F.lit(True)), "_email", "left").groupBy(
        F.col("source_file").alias("place")).agg(
        F.coalesce(F.sum(F.when(asked, F.col("n"))), F.lit(0)).alias("erased"),
        F.coalesce(F.sum(F.when(~asked, F.col("n"))), F.lit(0)).alias("kept"))
    records_path = write_version(records.withColumn("_email", comparable_email("email")).join(
        wanted, "_email", "left_anti").select(records.columns), f"{out}/person_records", version)

    folder = work_path(spark, "searched-elements")
    searchable_elements(responses).write.parquet(folder)
    searched = spark.read.parquet(folder)
    unsearched = write_version(bodies_without_records(searched), f"{out}/unsearched_bodies", version)
    changed = checkpointed(  # where the erased records of a response are; the records stay where they are
        searched.select("response_id", "position", F.explode("emails").alias("_email")).join(wanted, "_email")
        .groupBy("response_id").agg(F.collect_set("position").alias("_gone")))

    def elements(how: str) -> DataFrame:
        return searched.filter(F.col("reason").isNull()).join(changed, "response_id", how).select(
            "response_id", "position", "record", "is_record",
            F.coalesce(F.array_contains("_gone", F.col("position")), F.lit(False)).alias("erased"))

    bodies = elements("left").groupBy(F.col("response_id").alias("place")).agg(
        F.count_if("erased").alias("erased"), F.count_if(F.col("is_record") & ~F.col("erased")).alias("kept"))
    untouched = responses.join(changed, "response_id", "left_anti").select(responses.columns)
    rewritten = _without_records(responses.join(changed, "response_id", "left_semi"), elements("inner"))
    responses_path = write_version(untouched.unionByName(rewritten), f"{out}/api_responses", version)

    places = write_version(_places("file", files).unionByName(_places("response", bodies)), f"{out}/erased", version)
    kept_records = spark.read.schema(PERSON_RECORDS).parquet(records_path)
    kept_responses = spark.read.schema(API_RESPONSES).parquet(responses_path)
    stored = prepare_persons_from_all_sources(kept_records, kept_responses, out, as_of).stored
    return Erasure(spark.read.parquet(places), kept_records, kept_responses, spark.read.parquet(unsearched), stored)
