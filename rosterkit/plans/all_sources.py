"""One stored table from typed record files and API responses together.

API records are read into the fields of typed records and take their place after the last
typed row, in response order.  From there on they are rows like any other, so a person sent by
both sources is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.numbering import assign_dense_ids
from rosterkit.operators.response_records import RESPONSE_ORDER, typed_records
from rosterkit.plans.prepare import PreparedTables, prepare_persons_from_records
from rosterkit.schema import PERSON_RECORDS
from rosterkit.sources.responses import bodies_without_records, landed_elements
from rosterkit.sources.sinks import new_version, write_version


def records_from_all_sources(records: DataFrame, typed: DataFrame) -> DataFrame:
    """``records`` and the accepted rows of ``typed`` (see ``typed_records``), numbered after them."""
    last = records.agg(F.max("record_seq")).first()[0]
    accepted = typed.filter(F.col("reject_reason").isNull()).select(*RESPONSE_ORDER, "fields.*")
    numbered = assign_dense_ids(accepted, RESPONSE_ORDER, 0 if last is None else last + 1, "record_seq")
    landed = numbered.withColumns({
        "source_file": F.concat(F.lit("response "), F.col("response_id").cast("string")),
        "row_no": F.col("position"), "landed_at": F.col("fetched_at")})
    return records.unionByName(landed.select(*[F.col(f.name).cast(f.dataType) for f in PERSON_RECORDS.fields]))


def prepare_persons_from_all_sources(records: DataFrame, responses: DataFrame, out_dir: str,
                                     as_of=None) -> PreparedTables:
    """Run the typed-record job over both sources and write every table under ``out_dir``.

    Besides that job's tables: ``_api_records`` (every element as it was read),
    ``quarantined_bodies`` and ``rejected_api_records`` (elements that are no objects, repeat a
    key or have a value of the wrong type).
    """
    spark, version, out = records.sparkSession, new_version(), out_dir.rstrip("/")
    read = spark.read.parquet(write_version(
        typed_records(landed_elements(responses)), f"{out}/_api_records", version))
    write_version(bodies_without_records(read), f"{out}/quarantined_bodies", version)
    typed = read.filter(F.col("reason").isNull())
    write_version(typed.filter(F.col("reject_reason").isNotNull()).select(
        "response_id", "run_id", "chunk_no", "position", "reject_reason", "record"),
        f"{out}/rejected_api_records", version)
    everything = records_from_all_sources(records, typed)
    return prepare_persons_from_records(everything, out, as_of)
