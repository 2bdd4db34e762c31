"""One stored row per person, although the person's records differ.

Records that share an email or a phone number, directly or through others, belong to one person.
The latest of them is stored; the others go to a table of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.matching import match_clusters
from rosterkit.operators.numbering import assign_dense_ids
from rosterkit.operators.profile import profile_records
from rosterkit.operators.records import clean_records, rejected_records
from rosterkit.plans.prepare import stored_select
from rosterkit.schema import MASK_TOKEN, PERSONS
from rosterkit.session import checkpointed
from rosterkit.sources.sinks import new_version, write_version


@dataclass
class MergedPersons:
    """The stored table, the records that later ones replaced, the quarantine and the profile."""

    stored: DataFrame
    superseded: DataFrame
    rejected: DataFrame
    profile: DataFrame


def prepare_one_row_per_person(records: DataFrame, out_dir: str, as_of=None,
                               token: str = MASK_TOKEN) -> MergedPersons:
    """Store each person's latest record, masked and numbered in order of their first records.

    Tables under ``out_dir``, each a new version: ``rejected``, ``_person_records`` (every cleaned
    record with its person), ``superseded`` (record_seq, source_file and the record_seq that is
    stored instead), ``persons`` and ``persons_profile``.  A record that landed twice counts once.
    """
    spark, version, out = records.sparkSession, new_version(), out_dir.rstrip("/")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_version(df, f"{out}/{name}", version))

    rejected = stored(rejected_records(records), "rejected")
    cleaned = checkpointed(clean_records(records).select(
        "record_seq", "source_file", "email", "phone", "birthday",
        F.col("address.city").alias("city"), F.col("address.country").alias("country")).distinct())
    person = match_clusters(cleaned.select("record_seq", "email", "phone"))
    labelled = stored(cleaned.drop("phone").join(person, "record_seq"), "_person_records")

    latest = checkpointed(labelled.groupBy("cluster_id").agg(
        F.max(F.struct("record_seq", "email", "birthday", "city", "country")).alias("latest")))
    kept = latest.select("cluster_id", F.col("latest.record_seq").alias("stored_record_seq"))
    superseded = stored(labelled.join(kept, "cluster_id").filter("record_seq != stored_record_seq").select(
        "record_seq", "source_file", "stored_record_seq"), "superseded")
    numbered = assign_dense_ids(latest.select("cluster_id", "latest.*"), ["cluster_id"])
    path = write_version(stored_select(numbered, as_of, token), f"{out}/persons", version)
    persons = spark.read.schema(PERSONS).parquet(path)
    return MergedPersons(persons, superseded, rejected, stored(profile_records(persons), "persons_profile"))
