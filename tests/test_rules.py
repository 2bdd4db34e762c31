"""Validation, cleaning and masking rules on hand-made edge cases and on every data value."""

import re

import pytest
from pyspark.sql import functions as F

from rosterkit.functions.cleaning import capitalize, normalize_email, normalize_phone
from rosterkit.functions.masking import age_group, age_label_ok, age_start, email_provider, mask_email
from rosterkit.functions.stats import percent_half_up
from rosterkit.functions.validation import date_ok, email_ok
from rosterkit.sources.tables import read_table
from tests.conftest import data_root


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_email_shape(spark):
    values = ["a@b.c@d", "a b@c.d", "@a@b.c", "a@b", None, "x@y.z", "a@.c", "a@b.", "a@b.c\n"]
    assert _one(spark, values, email_ok) == [True, True, False, False, False, True, False,
                                             False, True]


def test_date_shape_and_calendar(spark):
    good = ["1990-1-5", "2000-02-29", "0001-01-01", "9999-12-31", "2024-2-29"]
    bad = ["1900-02-29", "0000-01-01", "1990", "1990-001-01", "1990-01-01 x", " 1990-01-01",
           "1990/01/01", "1990-02-30", "1990-13-01", "1990-00-10", "1990-01-00",
           "1990-01-01\n", "+990-01-01", "١٩٩٠-01-01", None, ""]
    assert _one(spark, good, date_ok) == [True] * len(good)
    assert _one(spark, bad, date_ok) == [False] * len(bad)


def test_capitalize_examples(spark):
    values = ["mary ANN", "jean-LUC", "", " anna", None, "ßa", "ΑΣ", "élodie"]
    assert _one(spark, values, capitalize) == ["Mary ann", "Jean-luc", "", " anna", None,
                                               "Ssa", "Ας", "Élodie"]


def test_phone_digits(spark):
    # Arabic-Indic digits are decimal digits and stay.
    values = ["+1 (555) 010-7", "n/a", None, "٠١٢-34", ""]
    assert _one(spark, values, normalize_phone) == ["15550107", "", None, "٠١٢34", ""]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cleaning_matches_python_on_every_value(spark, dataset):
    recs = read_table(spark, f"{data_root()}/{dataset}", "person_records")
    rows = recs.select("firstname", "lastname", "email", "phone",
                       capitalize("firstname").alias("cf"), capitalize("lastname").alias("cl"),
                       normalize_email("email").alias("le"),
                       normalize_phone("phone").alias("np")).collect()
    digits = re.compile(r"\D")
    for r in rows:
        assert r.cf == (None if r.firstname is None else r.firstname.capitalize())
        assert r.cl == (None if r.lastname is None else r.lastname.capitalize())
        assert r.le == (None if r.email is None else r.email.lower())
        assert r.np == (None if r.phone is None else digits.sub("", r.phone))


def test_provider_and_mask(spark):
    values = ["a@b.c@d", "x@Mail.Example ", "ab", "a@", None, "@b"]
    assert _one(spark, values, email_provider) == ["b.c", "mail.example ", None, "", None, "b"]
    assert _one(spark, values, mask_email) == ["****@b.c", "****@mail.example ", None, "****@",
                                               None, "****@b"]


def test_age_groups_at_edges(spark):
    births = ["2024-01-01", "1964-12-31", "1920-06-30", "2025-01-01", "1990-02-30"]
    got = _one(spark, births, lambda c: age_group(c, "2024-06-30"))
    assert got == ["[0-9]", "[60-69]", "[100-109]", "[-10--1]", None]


def test_age_start_both_readings(spark):
    labels = ["[30-39]", "[0-9]", "[100-109]", "[-10--1]", "x", None]
    assert _one(spark, labels, age_start) == [30, 0, 100, -10, None, None]
    assert _one(spark, labels, lambda c: age_start(c, two_digit=True)) == [30, 0, 10, -1, None, None]


def test_age_label_shape(spark):
    labels = ["[30-39]", "[0-9]", "[-10--1]", "[31-40]", "[30-38]", "30-39", None]
    assert _one(spark, labels, age_label_ok) == [True, True, True, False, False, False, False]


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (0, 0), (5, 5)], "n long, t long")
    got = [r[0] for r in df.select(percent_half_up("n", "t")).collect()]
    assert got == [1.01, 33.33, 66.67, None, 100.0]
