"""The stages from raw documents to sequences, on small texts made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, score string, predicted string, n_links string, count string"


def sentence(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    """Labels (even documents are good, odd ones are junk) and one benchmark item."""
    spark.createDataFrame([(i, (i + 1) % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, sentence("benchmark", 20))], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def table(spark, texts):
    return spark.createDataFrame([(i, t, f"own {i}", "p", "n", "c") for i, t in texts], SCHEMA)


def junk(text):
    return " ".join(f"{w}%%%" for w in text.split())


def test_quality_keeps_columns_of_any_name(spark, folder):
    docs = table(spark, [(i, sentence(i) if i % 2 == 0 else junk(sentence(i))) for i in range(100)] + [(0, sentence(0))])
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.score) for r in kept.collect()) == sorted(
        (i, f"own {i}") for i in [0, *range(0, 100, 2)])


def test_one_row_of_each_group_stays(spark, folder):
    one, other = sentence(1), sentence(2)
    docs = table(spark, [(1, one), (1, one), (2, one + " more"), (3, other), (3, other), (3, "unlike"), (4, None),
                         (None, one), (None, one), (5, other.upper())])
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, one), (3, other), (3, "unlike"), (4, None), (None, one), (None, one)], key=str)


def test_contaminated_documents_go_with_all_their_rows(spark, folder):
    item = sentence("benchmark", 20)
    docs = table(spark, [(1, f"before {item} after"), (1, "clean"), (2, None), (3, sentence(3)), (None, "x")])
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, None}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_all_stages(spark, folder):
    passage = sentence("passage", 70)
    texts = [(i, f"{sentence(i)} {passage}" if i in (10, 20) else sentence(i) if i % 2 == 0 else junk(sentence(i)))
             for i in range(100)]
    texts += [(200, sentence(0)), (202, f"{sentence(202)} {sentence('benchmark', 20)}")]
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(range(0, 100, 2))
    assert max(r.offset + r.length for r in packed) <= 1024


def test_no_documents(spark, folder):
    docs = table(spark, [])
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, folder).count() == 0
