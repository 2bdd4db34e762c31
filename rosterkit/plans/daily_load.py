"""Load typed files day by day: new people are appended, and stored rows and ids never change.

Each load writes one folder, ``persons_by_day/through=<day>_<version>``, with the people of all
days since the load before.  Only folders whose write was committed count, so a day is stored
wholly or not at all, and a restart goes on after the last stored day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions.masking import utc_date
from rosterkit.operators.identity import IDENTITY, with_identity
from rosterkit.operators.numbering import assign_dense_ids
from rosterkit.operators.records import clean_records, rejected_records
from rosterkit.plans.prepare import stored_select
from rosterkit.schema import MASK_TOKEN, PERSONS
from rosterkit.sources.sinks import committed_folders, new_version, write_table, write_version

PREFIX = "through="


def people_by_first_day(records: DataFrame) -> DataFrame:
    """One row per identity: the first day it landed on, and its smallest record_seq of that day."""
    first = with_identity(clean_records(records)).groupBy(IDENTITY).agg(
        F.min(F.struct(utc_date("landed_at").alias("loaded_on"), "record_seq")).alias("first"))
    return first.select("first.*", *[F.col(f"{IDENTITY}.{c}").alias(c.split(".")[-1])
                                     for c in ("email", "birthday", "address.city", "address.country")])


def read_loaded(spark: SparkSession, out_dir: str) -> DataFrame:
    """All people loaded so far: ``loaded_on`` and the stored columns."""
    table = f"{out_dir.rstrip('/')}/persons_by_day"
    schema = f"loaded_on date, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in PERSONS.fields)}"
    folders = [f"{table}/{name}" for name in committed_folders(spark, table, PREFIX)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def append_new_persons(records: DataFrame, out_dir: str, through: dt.date | None = None,
                       token: str = MASK_TOKEN) -> DataFrame:
    """Load the days after the last stored one up to ``through`` and return all people stored.

    ``records`` are all landed rows, those of stored days included: they tell who is new.  Load a
    day once it is over, since rows that land on a stored day later aren't loaded.  By default the
    last day of ``records`` is the end.  Ages are taken on the day of loading.  Rejected rows of
    the loaded days go to a new version of ``rejected``.
    """
    spark, out = records.sparkSession, out_dir.rstrip("/")
    through = through or records.agg(F.max(utc_date("landed_at"))).first()[0]
    done = committed_folders(spark, f"{out}/persons_by_day", PREFIX)
    last = dt.date.fromisoformat(done[-1][len(PREFIX):][:10]) if done else None
    if through is None or (last is not None and last >= through):
        return read_loaded(spark, out)

    def to_load(day):
        return (day <= F.lit(through)) & (F.lit(True) if last is None else day > F.lit(last))

    version = new_version()
    write_version(rejected_records(records.filter(to_load(utc_date("landed_at")))), f"{out}/rejected", version)
    stored = read_loaded(spark, out).agg(F.max("id")).first()[0] or 0
    new = assign_dense_ids(people_by_first_day(records).filter(to_load(F.col("loaded_on"))),
                           ["loaded_on", "record_seq"], stored + 1)
    write_table(stored_select(new, F.col("loaded_on"), token, keep=["loaded_on"]),
                f"{out}/persons_by_day/{PREFIX}{through.isoformat()}_{version}")
    return read_loaded(spark, out)
