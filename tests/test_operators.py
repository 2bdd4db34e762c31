"""Operators on small made-up inputs: dedup laws, numbering, clusters, ranks, empty input."""

import random

import pytest

from rosterkit.operators import fetch, identity, report
from rosterkit.operators.components import connected_components
from rosterkit.operators.matching import match_clusters
from rosterkit.operators.numbering import assign_dense_ids
from rosterkit.operators.records import clean_records, rejected_records, validate_records
from rosterkit.plans.prepare import stage_counts
from tests.rows import address, person, persons_df, record, records_df


def _dup_rows():
    return [
        record(1),
        record(2, id=99),                                   # differs only in id
        record(3, email="ANNA@mail.example"),               # differs only in email case
        record(4, addr=address(id=2)),                      # other address.id
        record(5, firstname="Bob"),
        record(5, firstname="Bob"),                         # exact repeat (landed twice)
        record(6, firstname="Bob"),
        record(7, birthday="1990-02-30"),                   # rejected
        record(8, addr=None),                               # rejected
    ]


def test_dedup_keeps_first_and_counts_copies(spark):
    cleaned = clean_records(records_df(spark, _dup_rows()))
    first = sorted(r.record_seq for r in identity.dedup_keep_first(cleaned).collect())
    assert first == [1, 4, 5]
    dups = sorted((r.record_seq, r.first_record_seq)
                  for r in identity.duplicate_records(cleaned).collect())
    assert dups == [(2, 1), (3, 1), (5, 5), (6, 5)]
    ids = dict((r.record_seq, r.identity_id) for r in identity.record_identity(cleaned).collect())
    assert ids == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}
    sizes = sorted((r.first_record_seq, r.copies) for r in
                   identity.duplicate_group_sizes(cleaned).collect())
    assert sizes == [(1, 3), (5, 3)]


def test_dedup_laws_on_shuffled_partitions(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(400):
        who = rng.randrange(60)
        rows.append(record(seq, firstname=f"p{who}", email=f"P{who}@x.example" if seq % 2 else
                           f"p{who}@x.example", id=rng.randrange(5)))
    rows += rows[:30]  # exact repeats
    base = records_df(spark, rows)
    cleaned = clean_records(base)
    one = sorted(r.record_seq for r in identity.dedup_keep_first(cleaned.repartition(1)).collect())
    many = sorted(r.record_seq for r in identity.dedup_keep_first(cleaned.repartition(7)).collect())
    assert one == many
    again = sorted(r.record_seq for r in identity.dedup_keep_first(
        identity.dedup_keep_first(cleaned)).collect())
    assert again == one
    assert len(one) + identity.duplicate_records(cleaned).count() == cleaned.count()


def test_stage_counts_laws(spark):
    recs = records_df(spark, _dup_rows())
    row = stage_counts(recs).first()
    assert row.fetched == 9 and row.valid == 7
    assert row.valid + rejected_records(recs).count() == row.fetched
    assert row.unique + row.duplicates == row.cleaned
    assert row.unique == 3


def test_rejected_reason_order(spark):
    rows = [record(1, firstname=None, email="bad"), record(2, email="bad", birthday="x"),
            record(3, birthday="x", addr=address(city=None)), record(4, addr=address(city=None)),
            record(5, addr=address(street=None)), record(6)]
    got = {r.record_seq: r.reject_reason for r in rejected_records(records_df(spark, rows)).collect()}
    assert got == {1: "missing_field", 2: "bad_email", 3: "bad_date", 4: "bad_address",
                   5: "bad_address"}
    assert validate_records(records_df(spark, rows)).count() == 1


def test_dense_ids_are_dense_and_ordered(spark):
    seqs = random.Random(3).sample(range(10**12), 500)
    df = spark.createDataFrame([(s,) for s in seqs], "record_seq long").repartition(5)
    got = assign_dense_ids(df, ["record_seq"], start_id=10, num_partitions=4).collect()
    pairs = sorted((r.record_seq, r.id) for r in got)
    assert [p[1] for p in pairs] == list(range(10, 510))


def _union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: min(u for u in range(n) if find(u) == find(v)) for v in range(n)}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    n = 120
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(90)]
    edges += [(i, i + 1) for i in range(40, 70)]  # a long chain
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(nodes, e).collect()}
    assert got == _union_find(n, edges)


def test_match_clusters_link_by_email_or_phone(spark):
    rows = [(1, "a@x", "111"), (2, "a@x", "222"), (3, "b@x", "222"), (4, "c@x", ""),
            (5, "d@x", ""), (6, "e@x", None), (7, "f@x", None)]
    unique = spark.createDataFrame(rows, "record_seq long, email string, phone string")
    got = {r.record_seq: r.cluster_id for r in match_clusters(unique).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7}


def test_top_countries_with_ties(spark):
    rows, i = [], 0
    for country, n in [("A", 5), ("B", 4), ("C", 3), ("D", 3), ("E", 1)]:
        for _ in range(n):
            i += 1
            rows.append(person(i, country=country))
    got = [(r.country, r.users, r.rank, r.position) for r in
           report.top_countries(persons_df(spark, rows)).orderBy("position").collect()]
    assert got == [("A", 5, 1, 1), ("B", 4, 2, 2), ("C", 3, 3, 3), ("D", 3, 3, 4)]


def test_null_country_ranks_but_vanishes_from_packed_text(spark):
    rows = [person(i, country=None) for i in range(1, 4)] + [person(4, country="X")]
    rows.append(person(5, provider="other.example", country="Y"))
    df = persons_df(spark, rows)
    tops = {r.country: (r.rank, r.position) for r in report.top_countries(df).collect()}
    assert tops == {None: (1, 1), "X": (2, 2)}
    packed = report.packed_strings(df).first()
    assert packed.top_countries == "X:1"
    assert packed.age_distribution == "[30-39]:4"


def test_empty_input_reports_zeros_and_nulls(spark):
    empty = persons_df(spark, [])
    row = report.segment_summary(empty).first()
    assert (row.total_users, row.segment_percentage, row.top_countries, row.senior_users,
            row.age_distribution) == (0, None, None, 0, None)
    share = report.segment_share(empty).first()
    assert (share.total_users, share.segment_users, share.segment_percentage) == (0, 0, None)


def test_unpack_round_trip(spark):
    rows = [person(1, country="A"), person(2, country="A"), person(3, country="B",
                                                                    age_group="[100-109]")]
    packed = report.packed_strings(persons_df(spark, rows))
    items = sorted((r.part, r.item_no, r.label, r.users)
                   for r in report.unpack_strings(packed).collect())
    assert items == [("age_distribution", 1, "[100-109]", 1), ("age_distribution", 2, "[30-39]", 2),
                     ("top_countries", 1, "A", 2), ("top_countries", 2, "B", 1)]


def test_senior_count_centenarians(spark):
    rows = [person(1, age_group="[60-69]"), person(2, age_group="[100-109]"),
            person(3, age_group="[50-59]"), person(4, age_group="[60-69]", provider="x.example")]
    df = persons_df(spark, rows)
    assert report.senior_count(df).first().senior_users == 2
    assert report.senior_count(df, two_digit_age_start=True).first().senior_users == 1


def test_chunk_plan(spark):
    runs = spark.createDataFrame([(1, 2500, 1000), (2, 0, 100), (3, 7, 7), (4, 10001, 1)],
                                 "run_id long, total_quantity int, chunk_size int")
    plan = fetch.chunk_plan(runs)
    got = {r: [] for r in [1, 2, 3, 4]}
    for row in plan.orderBy("run_id", "chunk_no").collect():
        got[row.run_id].append(row.quantity)
    assert got[1] == [1000, 1000, 500] and got[2] == [] and got[3] == [7]
    assert len(got[4]) == 10001 and sum(got[4]) == 10001
    chunk_nos = [r.chunk_no for r in plan.filter("run_id = 4").orderBy("chunk_no").collect()]
    assert chunk_nos == list(range(10001))


def test_segment_share_denominator_is_all_users(spark):
    rows = [person(1, country="Germany"), person(2, country="Germany "),
            person(3, country="Germany", provider="GMAIL.com"), person(4, country=None)]
    row = report.segment_share(persons_df(spark, rows)).first()
    assert (row.total_users, row.segment_users, row.segment_percentage,
            row.other_percentage) == (4, 1, 25.0, 75.0)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_match_clusters_on_data_match_union_find(spark, dataset):
    from rosterkit import jobs
    from rosterkit.sources.tables import read_table
    from tests.conftest import data_root

    base = f"{data_root()}/{dataset}"
    unique = identity.dedup_keep_first(clean_records(read_table(spark, base, "person_records")))
    nodes = [(r.record_seq, r.email, r.phone) for r in unique.collect()]
    index = {seq: i for i, (seq, _, _) in enumerate(nodes)}
    parent = list(range(len(nodes)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by = {}
    for seq, email, phone in nodes:
        for key in [("e", email), ("p", phone)]:
            if key[1] is None or (key[0] == "p" and key[1] == ""):
                continue
            if key in first_by:
                a, b = find(index[seq]), find(index[first_by[key]])
                parent[max(a, b)] = min(a, b)
            else:
                first_by[key] = seq
    smallest = {}
    for seq, _, _ in nodes:
        root = find(index[seq])
        smallest[root] = min(smallest.get(root, seq), seq)
    want = {seq: smallest[find(index[seq])] for seq, _, _ in nodes}
    got = {r.record_seq: r.cluster_id for r in jobs.person_match_clusters(spark, base).collect()}
    assert got == want


def test_empty_profile_has_zero_total_and_distinct_counts(spark):
    from rosterkit.operators.profile import profile_records

    rows = sorted(tuple(r) for r in profile_records(persons_df(spark, [])).collect())
    assert rows == [("total_records", None, 0), ("unique_values", "age_group", 0),
                    ("unique_values", "city", 0), ("unique_values", "country", 0),
                    ("unique_values", "email_provider", 0)]
