"""Property checks: no personal value leaks, and the rules agree with Python on random text."""

import datetime as dt
import re
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterkit.functions.validation import date_ok, email_ok
from rosterkit.operators.audit import masked_output_audit
from rosterkit.plans.prepare import prepare_persons_from_records
from rosterkit.sources.tables import read_table
from tests.conftest import data_root


def test_no_personal_value_reaches_the_stored_table(spark):
    recs = read_table(spark, f"{data_root()}/sf0.01", "person_records")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = prepare_persons_from_records(recs, out, "2024-06-30").stored
    assert masked_output_audit(stored).count() == 0
    personal = set()
    for r in recs.select("firstname", "lastname", "phone", "birthday", "website", "image",
                         F.col("address.street").alias("street")).collect():
        personal.update(v for v in r if v and len(v) > 4)
    values = set()
    for r in stored.drop("id").collect():
        values.update(v for v in r if v)
    assert not (personal & values)


def _python_date_ok(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return False
    y, m, d = (int(p) for p in text.split("-"))
    try:
        dt.date(y, m, d)
    except ValueError:
        return False
    return True


dates = st.one_of(
    st.builds(lambda y, m, d, sep: f"{y:04d}{sep}{m}{sep}{d}",
              st.integers(0, 9999), st.integers(0, 14), st.integers(0, 32),
              st.sampled_from(["-", "-", "-", "/", "--"])),
    st.text(alphabet="0123456789- x\n", max_size=12))
emails = st.text(alphabet="ab@. \n", max_size=8)


@settings(max_examples=4, deadline=None)
@given(st.lists(dates, min_size=50, max_size=200))
def test_date_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(date_ok(F.col("v"))).collect()]
    assert got == [_python_date_ok(v) for v in values]


@settings(max_examples=4, deadline=None)
@given(st.lists(emails, min_size=50, max_size=200))
def test_email_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(email_ok(F.col("v"))).collect()]
    assert got == [bool(re.match(r"[^@]+@[^@]+\.[^@]+", v)) for v in values]
