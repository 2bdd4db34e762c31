"""Small invented texts with odd rows: nulls, empty and very long texts, repeats, clashing columns."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rosterkit.llm import (archive_audit, contamination, fingerprints, language, packing,
                           quality, similar_texts, token_counts)

SCHEMA = "doc_id long, text string, score string, text_b string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10_000)}" for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_similar_texts(spark):
    base = words(200, 1)
    edited = base[:100] + ["new"] + base[101:]
    texts = [" ".join(base), " ".join(words(200, 2)), " ".join(edited), " ".join(base).upper(), None, "", "one", "one"]
    got = by_id(similar_texts.similar_text_classes(table(spark, texts)))
    assert [got[i]["class_id"] for i in range(8)] == [0, 1, 0, 0, 4, 5, 6, 6]
    assert got[0]["n_links"] == 1 and got[0]["n_copies"] == 2
    assert similar_texts.similar_text_classes(table(spark, texts).limit(0)).count() == 0


def test_similar_texts_link_every_two_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK_TEXTS", 25)
    base, texts = words(200, 1), []
    for i in range(80):
        at = random.Random(i).randrange(195)
        texts.append(base[:at] + [f"x{i}"] + base[at + 1:] + words(i % 20, i))
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    expected = [sum(len(a & b) / len(a | b) >= 0.8 for b in sets) - 1 for a in sets]
    got = by_id(similar_texts.similar_text_classes(table(spark, [" ".join(t) for t in texts])))
    assert [got[i]["n_links"] for i in range(80)] == expected
    assert {r["class_id"] for r in got.values()} == {0}


def test_contamination_matches_a_plain_search(spark):
    item = words(14, 5)
    docs = table(spark, ["a " + " ".join(item[2:13]).upper() + ", b", "short  item!", "w1", None, " ".join(item[:9])])
    benchmark = spark.createDataFrame([("q2", " ".join(item)), ("q10", "Short item"), (None, "w1"), ("q3", None)],
                                      "item_id string, text string")
    got = by_id(contamination.find_contamination(docs, benchmark))
    assert [(got[i]["n_words"], got[i]["n_hit"], got[i]["n_items"]) for i in range(5)] == [
        (13, 11, 1), (2, 2, 1), (1, 0, 0), (0, 0, 0), (9, 0, 0)]
    assert got[0]["items_sha256"] == hashlib.sha256(b"q2").hexdigest()


@needs_tokenizers
def test_token_counts_match_the_tokenizer(spark):
    texts = ["Hello  WORLD, it's <|endoftext|>x", None, "", "é ñandú ½ x1 中文\x1cy", "long " * 5000]
    own = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    got = by_id(token_counts.count_tokens(table(spark, texts), f"{TOKENIZERS}/word_bpe_49k.json"))
    assert [got[i]["n_tokens"] for i in range(5)] == [
        len(own.encode(t or "", add_special_tokens=False).ids) for t in texts]


@needs_tokenizers
def test_packing_keeps_every_token(spark):
    texts = [" ".join(words(n, n)) for n in (1, 30, 700, 5)] + [None, "", "a \n b  c."]
    rows = packing.pack_documents(table(spark, texts), f"{TOKENIZERS}/byte_bpe_50k.json", 64).collect()
    own = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    assert sum(r["length"] for r in rows) == sum(len(own.encode(t or "").ids) + 1 for t in texts)
    filled = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert filled.get(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64


def test_merging_groups_of_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 5)
    pieces = spark.createDataFrame([(i, 0, 10 + i % 40) for i in range(60)], "doc_id long, piece int, length long")
    rows = packing.pack_pieces(pieces, 100).collect()
    filled = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert filled.get(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert len(rows) == 60 and max(filled.values()) <= 100


def test_fingerprints(spark):
    texts = [" ".join(words(120, 7)), " ".join(words(120, 8)), None, "", "one", " ".join(words(120, 7))]
    got = by_id(fingerprints.compare_edited_texts(table(spark, texts)))
    assert got[0]["fingerprint"] == got[5]["fingerprint"] and got[5]["near_next"] == 1
    assert got[0]["near_next"] < 0.1 < 0.4 < got[0]["near_edited"]
    n = len(texts[0]) // 4
    edited = texts[0][:len(texts[0]) - n] + texts[1][:n]
    assert got[0]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_quality_and_language_learn_from_examples(spark):
    good = [" ".join(words(50, i)) for i in range(60)]
    bad = [" ".join(f"{w}%%%" for w in words(50, i + 100)) for i in range(60)]
    model = quality.train([t.encode() for t in good[:50] + bad[:50]], [1] * 50 + [0] * 50)
    got = by_id(quality.score_quality(table(spark, [*good[50:], *bad[50:], None, ""]), model))
    assert all(got[i]["score"] > 0.5 for i in range(10)) and all(got[i]["score"] < 0.5 for i in range(10, 20))
    assert got[20]["score"] == got[21]["score"]
    rows = [(i, t, lang) for i, (t, lang) in enumerate(
        [("the cat and the dog", "en"), ("der hund und die katze", "de")] * 5 + [(None, "en"), ("x", None)])]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = by_id(language.identify_languages(table(spark, ["the dog", "und der hund", None, "12 !"]), model))
    assert [got[i]["lang_pred"] for i in range(4)] == ["en", "de", "und", "und"]


def test_archive_audit_finds_each_kind_of_damage(spark):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", "x" * i) for i in range(300)],
                                  "page_id long, url string, html string")
    index = archive_audit.warc_index(pages)
    altered = index.filter("page_id != 7").selectExpr(
        "file", "place", "start", "length", "page_id", "if(page_id = 9, 'damaged', digest) as digest")
    found = {r["page_id"]: r["damage"] for r in archive_audit.locate_damage(index, altered).collect()}
    assert found == {7: "missing", 9: "altered"}
    assert archive_audit.locate_damage(index, index).count() == 0


def test_code_length_is_the_sum_over_bytes_after_their_longest_known_context():
    counts = {"a": {b" ab": 3, b" a": 3, b" ab ": 3}, "b": {b" b": 2, b" bc": 1, b" b ": 1, b" bc ": 1}}
    trees = {lang: language.ContextTree(seen) for lang, seen in counts.items()}
    texts = ["ab", "", "  b\tbc\n\nab ", "hé \x00 abbbbbbbc", "ab" * 3000]

    def expected(tree, text):
        marked = [b" " + word + b" " for word in text.encode().split()]
        return sum(tree.byte_bits(w[max(i - language.ORDER, 0):i + 1]) for w in marked for i in range(1, len(w)))

    got = language.LanguageModel(trees).text_bits([t.encode() for t in texts])
    for text, bits in zip(texts, got):
        assert bits.tolist() == pytest.approx([expected(trees[lang], text) for lang in "ab"])


def test_quality_features_are_the_words_and_ngrams_of_each_text():
    texts = [b"ab  ab\tc", b"", "é ab".encode()]
    entries, owners, words, starts = quality.text_features(texts)
    assert starts.tolist() == [0, 3, 3, 5]
    assert words[0] == words[1] == words[4] and len(set(words.tolist())) == 3
    # " ab " has 3 + 2 + 1 n-grams of 2 to 4 characters, " c " has 2 + 1, and each word counts itself
    assert np.bincount(owners, minlength=3).tolist() == [2 * 7 + 4, 0, 4 + 7]
    alone = [np.sort(quality.text_features([t])[0]).tolist() for t in texts]
    assert alone == [np.sort(entries[owners == i]).tolist() for i in range(3)]
