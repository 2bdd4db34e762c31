"""Spelling variants against a search of every two words, on invented words."""

import random

import numpy as np

from rosterkit.llm import spelling_variants as sv


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def invented_words():
    rng = random.Random(3)
    words = {"": 5, "zz": 1, "z" * 40_000: 3, "z" * 39_999: 40, "a": 1, "b": 1}
    while len(words) < 500:
        base = "".join(rng.choice("abcdeéÿ") for _ in range(rng.randrange(5, 9)))
        for k in range(rng.randrange(4)):
            words.setdefault(base, 10 ** rng.randrange(4) * rng.randrange(1, 3))
            at = rng.randrange(len(base))
            base = base[:at] + rng.choice(["", "a", "xy"[:1] + base[at]]) + base[at + 1:]
    return words


def expected(words, times=10):
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best is not None and words[best] >= times * words[w] else None
    rows = set()
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, words[w], len(near[w]), words.get(forms[w])))
    return rows


def test_variants_equal_a_search_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(sv, "BLOCK_LETTERS", 50)  # blocks of several parts
    monkeypatch.setattr(sv, "BLOCK_WORDS", 2)
    words = invented_words()
    table = spark.createDataFrame([(w, n, "x") for w, n in [*words.items(), (None, 3)]],
                                  "word string, n long, form string")
    rows = [tuple(r) for r in sv.spelling_variants(table).collect()]
    del words[""]
    assert len(rows) == len(words) and set(rows) == expected(words)
    assert any(r[2] not in (r[0], r[1]) for r in rows)  # some chain has two steps


def test_near_words_have_one_edit():
    a, b = sv.letter_codes(["abcd", "aabb"]), sv.letter_codes(["abcd", "abdc", "xbcd", "bbaa", "aabc"])
    assert [x.tolist() for x in sv.near_pairs(a, b)] == [[0, 1], [2, 4]]
    i, j = sv.near_pairs(a, sv.letter_codes(["aabbb", "abcde", "dabcx", "ab-cd"]))
    assert list(zip(i.tolist(), j.tolist())) == [(0, 1), (0, 3), (1, 0)]
    assert sv.near_pairs(a[:0], np.zeros((0, 4), "<u4"))[0].size == 0


def test_counting_words(spark):
    texts = ["Letters LETTERS-lettersŸletters", "École ÉCOLESÉ ÉcolesÉ short", None, "", "letters" * 2000]
    docs = spark.createDataFrame([(t, 1) for t in texts] * 2, "text string, n long")
    assert {tuple(r) for r in sv.count_words(docs).collect()} == {
        ("letters", 8), ("ÉcolesÉ", 4), ("letters" * 2000, 2)}


def test_no_words(spark):
    docs = spark.createDataFrame([], "text string")
    assert sv.spelling_variants(sv.count_words(docs)).collect() == []
