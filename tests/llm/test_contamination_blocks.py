"""Benchmark search, whole and in blocks, against a word-by-word comparison."""

import hashlib
import random
import re

import pytest

from rosterkit.llm.contamination import find_contamination

WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def split(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain_search(text, items, window):
    words, hit, found = split(text), set(), set()
    for name, item in items:
        own = split(item)
        size = min(window, len(own))
        if name is None or not own:
            continue
        for start in range(len(own) - size + 1):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[start:start + size]:
                    hit.update(range(at, at + size))
                    found.add(name)
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


@pytest.mark.parametrize("block_chars", [1, 150, 10**9])
def test_search_equals_a_plain_one_at_every_block_size(spark, block_chars):
    rng = random.Random(4)
    few = ["a", "B", "é", "c1", "É"]  # few words, so that many passages occur and overlap
    items = [(f"q{i}", " ".join(rng.choices(few, k=rng.choice([1, 3, 4, 6, 9])))) for i in range(14)]
    items = [(n, t) for n, t in items if len(t) > 1] + [("q1", "b b b b"), ("q3", None), (None, "a"), ("q5", "!")]
    texts = [", ".join(rng.choices(few, k=k)) for k in (0, 1, 3, 5, 20, 40, 300)] + [None, "x y z"]
    rows = [*enumerate(texts), (4, texts[4]), (4, "a b"), (None, texts[5]), (None, texts[5])]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, items string")
    got = find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"), 4, block_chars)
    expected = [(i, *plain_search(t, items, 4)) for i, t in rows]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "some words")], "item_id string, text string")
    assert find_contamination(docs.limit(0), items).count() == 0
    assert [r["n_hit"] for r in find_contamination(docs, items.limit(0)).collect()] == [0]
