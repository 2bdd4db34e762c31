"""Fingerprints against a plain version of their definition, and what likeness makes of edits."""

import hashlib
import random

import pytest

from rosterkit.llm.fingerprints import compare_edited_texts, with_anchors, with_likeness

ROWS = "a string, b string"


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(100_000)}" for _ in range(n)]


def likeness(spark, pairs):
    df = with_anchors(with_anchors(spark.createDataFrame(pairs, ROWS), "a", "_a"), "b", "_b")
    return [r["near"] for r in with_likeness(df, "_a", "_b", "near").select("near").collect()]


def test_every_edit_of_a_long_text_shows(spark):
    text = words(5000, 1)
    changed = [*text[:2500], "new", *text[2501:]]
    longer = [*words(300, 2), *text]
    pairs = [(text, changed), (text, text[2500:] + text[:2500]), (text, ["new", *text[1:]]), (text, text[:-1]),
             (text, longer), (text, text), (text, words(5000, 3))]
    one, swapped, first, last, added, same, other = likeness(spark, [(" ".join(a), " ".join(b)) for a, b in pairs])
    assert 0.99 < one < 1 and 0.99 < first < 1 and 0.99 < last < 1
    assert 0.4 < swapped < 0.6 and 0.9 < added < 0.97 and same == 1 and other == 0


def test_short_and_empty_texts(spark):
    assert likeness(spark, [("One", "one!"), ("one", "two"), (None, ""), ("", "one"), ("a b c", "a b d")])[:4] == [
        1, 0, 1, 0]


def test_every_word_lies_in_an_anchor_that_is_chosen_by_its_own_words(spark):
    texts = [words(n, n) for n in (1, 2, 7, 8, 9, 40, 200)] + [["same"] * 30]
    hashed = spark.createDataFrame([(i, k, *pair) for i, t in enumerate(texts) for k, pair in enumerate(
        zip([""] * 7 + t + [""] * 7, ([""] * 7 + t + [""] * 7)[1:]))], "i int, k int, v string, w string")
    pairs = {}
    for r in hashed.selectExpr("i", "k", "xxhash64(v, w) h").collect():
        pairs.setdefault(r["i"], {})[r["k"]] = r["h"]
    got = with_anchors(spark.createDataFrame([(" ".join(t), "") for t in texts], ROWS), "a", "_a").collect()
    for i, text in enumerate(texts):
        values = [pairs[i][k] for k in range(len(pairs[i]))]
        chosen = [k for k in range(len(values) - 6) if min(values[k:k + 7]) in (values[k], values[k + 6])]
        assert len(got[i]["_a"]) == len(chosen)
        assert {k + j for k in chosen for j in range(8)} >= set(range(7, 7 + len(text)))


@pytest.mark.parametrize("partitions", ["1", "3"])
def test_each_row_is_edited_with_the_next_document(spark, partitions):
    texts = {i * 7 % 40: " ".join(words(20 + i, i)) for i in range(40)}
    rows = [*texts.items(), (None, "no id at all"), (12, texts[12]), (50, None), (51, "")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = compare_edited_texts(docs.selectExpr("*", "'x' _range", "'y' fingerprint")).collect()
        assert compare_edited_texts(docs.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ordered = sorted(((-1 if i is None else i, t or "") for i, t in rows))
    expected = []
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        expected.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in got) == sorted(expected)
    twins = [r for r in got if r["doc_id"] == 12]
    assert twins[0]["fingerprint"] == twins[1]["fingerprint"] and 1 in [r["near_next"] for r in twins]
