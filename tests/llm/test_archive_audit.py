"""Damage to pages before a replica is laid out, on pages made up for the tests."""

import random

import pytest

from rosterkit.llm.archive_audit import locate_damage, warc_index

SCHEMA = "page_id long, url string, html string, file string"


def pages(n=300):
    return {i: f"page {i} " * (i % 7) for i in range(n)}


def damage(spark, own, other):
    tables = [spark.createDataFrame([(i, "u", t, "x") for i, t in rows], SCHEMA).repartition(3) for rows in (own, other)]
    return sorted(((r["page_id"], r["damage"]) for r in locate_damage(*[warc_index(t, 2) for t in tables], 2).collect()),
                  key=str)


@pytest.mark.parametrize("change, found", [
    ({7: "a much longer text " * 50}, [(7, "altered")]), ({9: None}, [(9, "missing")]),
    ({300: "new"}, [(300, "extra")]), ({}, []),
    ({7: "x", 9: None, 300: "new", 301: "new"}, [(300, "extra"), (301, "extra"), (7, "altered"), (9, "missing")])])
def test_each_change_is_one_row(spark, change, found):
    other = {i: t for i, t in {**pages(), **change}.items() if t is not None}
    assert damage(spark, pages().items(), other.items()) == found


def test_random_damage_equals_a_comparison_of_all_pages(spark):
    rng, own = random.Random(5), pages(2000)
    other = {i: t if rng.random() < 0.9 else t + "!" for i, t in own.items() if rng.random() < 0.95}
    expected = [(i, "missing" if i not in other else "altered") for i in own if other.get(i) != own[i]]
    assert damage(spark, own.items(), other.items()) == sorted(expected, key=str)


def test_repeated_and_odd_pages(spark):
    own = [(1, "a"), (1, "a"), (1, "b"), (None, None), (2, None), (3, "x" * 1_000_000)]
    assert damage(spark, own, own) == []
    assert damage(spark, own, own[1:]) == [(1, "missing")]
    assert damage(spark, own, [(1, "a"), (1, "c"), (1, "b"), (None, "x"), (2, ""), own[5]]) == [
        (1, "altered"), (None, "altered")]
    assert damage(spark, [], own[:1]) == [(1, "extra")] and damage(spark, [], []) == []
