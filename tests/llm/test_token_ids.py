"""Token ids against the tokenizer itself, on small invented texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from rosterkit.llm import token_ids

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def byte_level():
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return file, Tokenizer.from_file(file)


def texts():
    rng = random.Random(4)
    letters = "ab E.,'s!  \n\t\x1c　é中½\U0001f600\x00"
    odd = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [None, "", "the  cat's\n\n hat <|endoftext|> x<|endoftext|><|endoftext|>", "long word " * 20_000,
            "x" * 50_000, "same", "same", *odd]


def test_ids_and_texts_equal_the_tokenizers(spark, monkeypatch):
    monkeypatch.setattr(token_ids, "SLICE_BYTES", 2000)  # many slices share words
    monkeypatch.setattr(token_ids, "SLICE_IDS", 50)
    file, own = byte_level()
    rows = [(i // 2, t, "a", "b") for i, t in enumerate(texts())]  # every id occurs twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, slice string")
    got = token_ids.decode_ids(token_ids.encode_texts(docs, file), file).collect()
    ids = [own.encode(t or "", add_special_tokens=False).ids for _, t, _, _ in rows]
    expected = [(r[0], i, own.decode(i, skip_special_tokens=False)) for r, i in zip(rows, ids)]
    assert sorted((r["doc_id"], r["ids"], r["text"]) for r in got) == sorted(expected)
    assert sorted(r["text"] for r in got) == sorted(t or "" for t in texts())


def test_no_texts(spark):
    file, _ = byte_level()
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_ids.decode_ids(token_ids.encode_texts(docs, file), file).collect() == []


def test_decoding_broken_ids(spark):
    file, own = byte_level()
    half = own.encode("中", add_special_tokens=False).ids[:1]
    rows = [(1, half), (2, None), (3, [None, 900_000, -5]), (None, []), (4, own.encode("a b").ids)]
    got = token_ids.decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>"), file).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: own.decode(half), 2: None, 3: "", None: "", 4: "a b"}
