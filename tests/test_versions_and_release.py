"""Versions of the stored table and its released copy, on small tables made up for the tests."""

import datetime as dt

import pytest

from rosterkit import duckdb_sql as sql
from rosterkit import jobs
from rosterkit.operators import versions
from rosterkit.operators.release import release_k_anonymous
from rosterkit.schema import VERSION_LOG, VERSIONED_PERSONS
from tests.compare import duck
from tests.conftest import data_root
from tests.rows import person, persons_df

DAY = dt.datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def history(spark):
    """Version 3 was committed first; 2 never; 4 has no rows; 1 and 5 were committed together."""
    committed = {3: 0, 2: None, 4: 1, 5: 2, 1: 2}
    log = [(v, DAY, None if c is None else DAY + dt.timedelta(c)) for v, c in committed.items()]
    cities = {3: ["A", "A", None], 2: ["Z"], 1: ["A", "a", None, None], 5: ["A", "B"], 9: ["Y"]}
    rows = [{"version_id": v, **person(i, city=c)} for v, names in cities.items() for i, c in enumerate(names, 1)]
    return spark.createDataFrame(log, VERSION_LOG), spark.createDataFrame(rows, VERSIONED_PERSONS)


def test_committed_versions(history):
    got = {r.version_id: (r.total_records, r.cities, r.countries, r.is_current)
           for r in versions.stored_table_versions(*history).collect()}
    assert got == {3: (3, 1, 1, False), 4: (0, 0, 0, False), 1: (4, 2, 1, False), 5: (2, 2, 1, True)}


def test_changes_between_neighbours(history):
    got = {(r.version_id, r.previous_version_id, r.value): (r.previous_users, r.users)
           for r in versions.stored_version_changes(*history).collect() if r.column_name == "city"}
    assert got == {(4, 3, "A"): (2, 0), (4, 3, None): (1, 0), (1, 4, "A"): (0, 1), (1, 4, "a"): (0, 1),
                   (1, 4, None): (0, 2), (5, 1, "a"): (1, 0), (5, 1, None): (2, 0), (5, 1, "B"): (0, 1)}


def test_distinct_values_come_from_the_sketches_alone(history):
    log, rows = history
    got = versions.distinct_values_over_versions(log, versions.version_sketches(rows)).collect()
    assert {r.version_id: (r.versions, r.cities) for r in got} == {3: (1, 1), 4: (2, 1), 1: (3, 2), 5: (4, 3)}
    nothing = versions.distinct_values_over_versions(log, versions.version_sketches(rows.limit(0))).collect()
    assert {(r.cities, r.providers) for r in nothing} == {(0, 0)}


def test_distinct_values_are_within_five_percent(spark):
    base = f"{data_root()}/sf0.1"
    exact = {r[0]: r[1:] for r in duck(base).execute(sql.DISTINCT_VALUES_OVER_VERSIONS).fetchall()}
    got = jobs.distinct_values_over_versions(spark, base).collect()
    assert len(got) == len(exact)
    for row in got:
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(row[1:], exact[row[0]]))


def test_small_groups_lose_city_then_country_then_go(spark):
    rows = [("A", "X")] * 3 + [("B", "X"), ("C", "X")] + [("D", "Y"), (None, "Y")] + [(None, None)] * 2 + [("E", "Z")]
    people = persons_df(spark, [person(i, city=c, country=k) for i, (c, k) in enumerate(rows)])
    got = {r.id: (r.city, r.country) for r in release_k_anonymous(people, 2).collect()}
    assert got == {0: ("A", "X"), 1: ("A", "X"), 2: ("A", "X"), 3: ("****", "X"), 4: ("****", "X"),
                   5: ("****", "Y"), 6: ("****", "Y"), 7: (None, None), 8: (None, None)}
    more = release_k_anonymous(people.union(persons_df(spark, [person(99, city="F", country="W")])), 2)
    assert {r.id: (r.city, r.country) for r in more.collect()}[99] == ("****", "****")
    assert {r.id: (r.city, r.country) for r in release_k_anonymous(people, 1).collect()} == dict(enumerate(rows))
    assert release_k_anonymous(people, 11).count() == 0


@pytest.mark.parametrize("k", [2, 7])
def test_every_released_group_has_k_rows(spark, k):
    stored = jobs.read_table(spark, f"{data_root()}/odd", "persons")
    released = release_k_anonymous(stored.repartition(5), k)
    assert released.groupBy("city", "country", "age_group", "email_provider").count().filter(f"count < {k}").isEmpty()
    assert released.select("id").distinct().count() == released.count() <= stored.count()
