"""With a lasting output folder, each run replaces the stored table and reports read it."""

import tempfile

from rosterkit import jobs
from rosterkit.session import OUTPUT_CONF
from tests.rows import record, records_df


def test_second_run_replaces_the_stored_table(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set(OUTPUT_CONF, out)
    try:
        for users in [3, 2]:
            landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
            rows = [record(i, email=f"u{i}@gmail.com") for i in range(users)]
            records_df(spark, rows).write.parquet(f"{landing}/person_records.parquet")
            assert jobs.prepare_persons_from_records(spark, landing).count() == users
            counts = jobs.report_country_counts(spark, out).collect()
            assert [(r.country, r.users) for r in counts] == [("Germany", users)]
        assert jobs.persons_segment_report(spark, out).first().total_users == 2
        listing = {r.output: r.rows for r in jobs.report_outputs_by_run_time(spark, out).collect()}
        assert listing == {"summary": 1, "top_countries": 1, "age_distribution": 1}
    finally:
        spark.conf.unset(OUTPUT_CONF)
