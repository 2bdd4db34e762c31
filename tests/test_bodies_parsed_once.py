"""Response bodies are large, so jobs that use their records twice parse them only once."""

from rosterkit import jobs
from tests.conftest import data_root


def test_stage_counts_read_bodies_in_one_pass(spark, capsys):
    jobs.stage_counts_responses(spark, f"{data_root()}/sf0.001").explain()
    assert capsys.readouterr().out.count("posexplode") == 1


def test_duplicates_are_found_among_stored_records(spark):
    files = jobs.response_duplicate_records(spark, f"{data_root()}/sf0.001").inputFiles()
    assert not [f for f in files if "api_responses" in f]
