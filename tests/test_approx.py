"""Approximate jobs stay within their stated error."""

from rosterkit.operators import profile, report
from rosterkit.sources.tables import read_table
from tests.conftest import data_root


def test_distinct_estimates_within_five_percent(spark):
    persons = read_table(spark, f"{data_root()}/sf0.1", "persons")
    exact = profile.distinct_counts(persons).first()
    approx = profile.distinct_counts(persons, approx_rsd=0.01).first()
    assert approx.total_records == exact.total_records
    for c in ["cities", "countries", "age_groups", "providers"]:
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_share_estimate_is_exact(spark):
    persons = read_table(spark, f"{data_root()}/sf0.01", "persons")
    exact = report.segment_share(persons).first()
    est = report.segment_share_estimate(persons).first()
    assert est.segment_percentage_estimate == 100.0 * exact.segment_users / exact.total_users
