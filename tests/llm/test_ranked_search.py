"""Ranked search against scoring every document, on invented texts."""

import math
import random
import re
from collections import Counter

import pytest

from rosterkit.llm import ranked_search


def terms(text):
    return re.findall("[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in queries:
        scored = []
        for i, c in counted:
            m = 100 - 50 + (50 * sum(c.values()) * n_docs) // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]
    return out


def corpus():
    rng = random.Random(11)
    topics = [[f"t{t}w{i}" for i in range(40)] for t in range(4)] + [["É", "x1", "中文", "the", "of"]]
    docs = []
    for i in range(700):
        topic = rng.choice(topics[:4])
        docs.append((i, " ".join(rng.choice(topic if rng.random() < 0.6 else topics[4] + topics[0])
                                 for _ in range(rng.randrange(1, 60)))))
    docs += [(i + 1000, docs[3][1]) for i in range(30)]  # ties
    return [*docs, (2000, None), (2001, ""), (2002, "..!"), (2003, "THE t1w1 " * 20_000)]


@pytest.mark.parametrize("slice_bytes, block", [(1 << 20, 8), (20_000, 64), (20_000, 4)])
def test_results_equal_scoring_every_document(spark, monkeypatch, slice_bytes, block):
    monkeypatch.setattr(ranked_search, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 12)  # several groups of queries
    docs = corpus()
    queries = [("a", "The of T1W1, t1w2 t1w3 the"), ("b", docs[3][1]), ("c", "nowhere"), ("d", None),
               ("e", "x1 中文 É é"), (None, "t2w5")]
    index = ranked_search.build_index(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score long").repartition(3))
    got = ranked_search.search(index, spark.createDataFrame(
        [(*q, 7) for q in queries], "item_id string, text string, rank int"), 20)
    order = lambda r: (r[0] or "", r[1])
    assert sorted(map(tuple, got.collect()), key=order) == sorted(expected(docs, queries, 20), key=order)


def test_nothing_to_search(spark):
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    for docs in ([], [(1, None)], [(1, "c")]):
        index = ranked_search.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
        assert ranked_search.search(index, queries).collect() == []
    assert ranked_search.search(index, queries.limit(0)).collect() == []


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "a b"), (4, "b b"), (6, "c")], "doc_id long, text string")
    rows = ranked_search.search(ranked_search.build_index(docs), spark.createDataFrame(
        [(1, "a"), (1, "A")], "item_id long, text string")).collect()
    assert [(r["rank"], r["doc_id"]) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, None), (2, 5), (3, 5)]


def test_slices_are_written_and_read_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SLICE_BYTES", 1000)
    docs = spark.createDataFrame([(i, f"word{i} " * 100) for i in range(20)], "doc_id long, text string").coalesce(1)
    index = ranked_search.build_index(docs)
    assert 5 < index.slices.count() == len(index.slices.inputFiles())
