"""Texts that only share a long passage, made up for the test, with a few real near copies among them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterkit.llm import similar_texts
from tests.llm.test_corpus_operators import by_id, table, words

SHARED = words(100, 1)


def texts():
    """300 texts of which half is the same; 30, 60 and 90 are texts 0, 1 and 2 with one word changed."""
    out = [SHARED + words(100, 100 + i) for i in range(300)]
    for i in range(3):
        out[30 * i + 30] = out[i][:150] + ["changed"] + out[i][151:]
    return [" ".join(t) for t in out]


@pytest.mark.parametrize("block", [20_000, 40])
def test_a_shared_passage_brings_only_similar_texts_together(spark, monkeypatch, block):
    monkeypatch.setattr(similar_texts, "BLOCK_SIGNATURES", block)
    sketches = similar_texts._sketches(table(spark, texts()), 5, 16, 4)
    bucket = sketches.withColumns({"bucket": F.lit(1), "size": F.lit(300)})
    edges = {(min(r), max(r)) for r in similar_texts._family_edges(bucket, 0.8).collect()}
    assert edges == {(0, 30), (1, 60), (2, 90)}


def test_classes_are_those_of_a_comparison_of_all_texts(spark):
    given = texts() + [" ".join(words(60, 900)[:50 + i % 9] + [f"x{i}"]) for i in range(40)]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, given)]
    near = np.array([[len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets])
    keys = {t: sum(u == t for u in given) for t in given}
    got = by_id(similar_texts.similar_text_classes(table(spark, given)))
    reached = np.eye(len(given), dtype=bool)
    for _ in range(10):
        reached = (reached.astype(int) @ near) > 0
    assert [got[i]["class_id"] for i in range(len(given))] == [int(np.flatnonzero(r)[0]) for r in reached]
    assert [got[i]["n_links"] for i in range(len(given))] == [
        int(n) - keys[t] for n, t in zip(near.sum(1), given)]
