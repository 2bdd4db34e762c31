"""Loading day by day, one row per person, and people who were stored twice."""

import datetime as dt
from itertools import product

import pytest
from pyspark.sql import functions as F

from rosterkit import jobs
from rosterkit.operators.identity import dedup_keep_first
from rosterkit.operators.matching import match_clusters
from rosterkit.operators.name_matching import _entries, probable_duplicates
from rosterkit.operators.records import clean_records
from rosterkit.plans.daily_load import append_new_persons
from rosterkit.plans.one_per_person import prepare_one_row_per_person
from rosterkit.sources.tables import read_table
from tests.conftest import data_root
from tests.rows import LANDED, address, record, records_df

DAY = dt.timedelta(days=1)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def apart(a, b):
    """Edits between two words, by the textbook recurrence."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def expected_duplicates(unique):
    people = sorted((r.record_seq, tuple(map(int, r.birthday.split("-"))), r.firstname.lower().strip(" "),
                     r.lastname.lower().strip(" ")) for r in unique.collect())
    by_day, out = {}, []
    for seq, born, first, last in people:
        for earlier, f, l in by_day.setdefault(born, []):
            if abs(len(f) - len(first)) + abs(len(l) - len(last)) < 2 and apart(f, first) + apart(l, last) < 2:
                out.append((seq, earlier, apart(f, first) + apart(l, last)))
                break
        by_day[born].append((seq, first, last))
    return out


def test_names_one_character_apart_are_found(spark):
    names = ["", "a", "b", "ab", "ba", "aab", "aba", "ä", "Ab ", "\U0001f600b"]  # made up, odd on purpose
    rows = [record(i, firstname=f, lastname=l, birthday="1990-1-5" if i % 3 else "1990-01-05")
            for i, (f, l) in enumerate(product(names, names))]
    unique = dedup_keep_first(clean_records(records_df(spark, rows + [record(500, birthday="1990-01-06")])))
    assert rows_of(probable_duplicates(unique)) == expected_duplicates(unique)
    assert probable_duplicates(unique.limit(0)).count() == 0


def test_a_name_is_looked_up_once_for_each_character_and_once_whole(spark):
    name = spark.createDataFrame([("1990-1-5", "anna", "lee")], "day string, first string, last string")
    entries = name.select(F.explode(_entries()).alias("e")).select("e.*").collect()
    assert sorted(e.place for e in entries) == [-3, -2, -1, 0, 1, 2, 3, 4]
    assert {len(e.names) for e in entries} == {16}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_probable_duplicates_of_given_people(spark, dataset):
    base = f"{data_root()}/{dataset}"
    assert rows_of(jobs.probable_duplicate_persons(spark, base)) == expected_duplicates(
        jobs.dedup_keep_first(spark, base))


def test_the_latest_record_of_each_person_is_stored(spark, tmp_path):
    rows = [record(9, email="A@mail.example", phone="1", addr=address(city="Old")),
            record(3, email="b@mail.example", phone="2", addr=address(city="Alone")),
            record(12, email="c@mail.example", phone="+1", addr=address(city="Middle")),
            record(20, email="C@mail.example", phone=None, addr=address(city="New")),
            record(21, email="d@mail.example", phone="no digits", addr=address(city="D")),
            record(22, email="e@mail.example", phone="", addr=address(city="E")), record(30, email="wrong")]
    got = prepare_one_row_per_person(records_df(spark, rows + rows[2:4]), str(tmp_path), "2024-06-30")
    assert [(r.id, r.city) for r in got.stored.orderBy("id").collect()] == [
        (1, "Alone"), (2, "New"), (3, "D"), (4, "E")]
    assert rows_of(got.superseded) == [(9, "f1", 20), (12, "f1", 20)]
    assert [r.record_seq for r in got.rejected.collect()] == [30]


def test_there_are_as_many_persons_as_groups_of_linked_records(spark, tmp_path):
    records = read_table(spark, f"{data_root()}/odd", "person_records")
    groups = match_clusters(clean_records(records).select("record_seq", "email", "phone").distinct())
    stored = prepare_one_row_per_person(records, str(tmp_path), "2024-06-30").stored
    n = groups.select("cluster_id").distinct().count()
    assert sorted(r.id for r in stored.collect()) == list(range(1, n + 1))


def test_people_are_appended_on_the_day_they_first_land(spark, tmp_path):
    rows = [record(5), record(7, email="b@mail.example", addr=address(city="B")),
            record(1, landed_at=LANDED + DAY), record(2, email="late@mail.example", landed_at=LANDED + DAY),
            record(3, email="wrong", landed_at=LANDED + DAY)]
    first = append_new_persons(records_df(spark, rows[:2]), str(tmp_path / "steps"))
    before = rows_of(first)
    assert [(str(r[0]), r[1]) for r in before] == [("2024-03-01", 1), ("2024-03-01", 2)]
    assert rows_of(append_new_persons(records_df(spark, rows[:2]), str(tmp_path / "steps"))) == before
    (tmp_path / "steps" / "persons_by_day" / "through=2024-03-09_unfinished").mkdir()
    after = rows_of(append_new_persons(records_df(spark, rows), str(tmp_path / "steps")))
    assert after[:2] == before and [(str(r[0]), r[1]) for r in after[2:]] == [("2024-03-02", 3)]
    assert rows_of(append_new_persons(records_df(spark, rows), str(tmp_path / "once"))) == after


def test_one_load_of_all_days_equals_one_for_each(spark, tmp_path):
    base = f"{data_root()}/odd"
    records = read_table(spark, base, "person_records")
    whole = rows_of(append_new_persons(records, str(tmp_path / "whole")))
    days = sorted({r[0] for r in whole})
    for day in sorted({days[0], days[len(days) // 2], days[-1]}):
        stored = append_new_persons(records, str(tmp_path / "steps"), day)
    assert rows_of(stored) == whole
    assert len(whole) == jobs.dedup_keep_first(spark, base).count()
