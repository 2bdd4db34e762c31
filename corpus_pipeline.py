"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a stored table: documents of
low quality go, one document of each group of near duplicates stays, passages that an
earlier document holds are cut, documents with benchmark passages go, and the rest is packed.

All columns of the documents stay until they are packed, whatever their names.  A null text
counts as empty in every stage.  Rows without a ``doc_id`` can't be told apart by it: they are
judged for quality and packed, and otherwise left as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.contamination import find_contamination
from rosterkit.llm.packing import pack_documents
from rosterkit.llm.quality import fit_quality_model, score_quality
from rosterkit.llm.repeated_passages import cut_repeated_passages, repeated_passages
from rosterkit.llm.similar_texts import similar_text_classes
from rosterkit.session import work_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; repeated rows fare alike."""
    model = fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    own = {c: f"own {c}" for c in ("score", "predicted") if c in docs.columns}
    scored = score_quality(docs.withColumnsRenamed(own), model).filter("predicted = 1").drop("score", "predicted")
    return scored.withColumnsRenamed({renamed: c for c, renamed in own.items()}).select(docs.columns)


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id`` and text; rows without an id all stay."""
    repeated = docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    if repeated.isEmpty():  # then texts need not be compared, which would shuffle them
        return docs
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class, once if its row repeats."""
    docs = without_repeated_rows(docs)
    later = similar_text_classes(docs).filter("class_id != doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds; a text cut to nothing goes."""
    return cut_repeated_passages(docs, repeated_passages(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage; all rows of an id go together."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.filter("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1024 tokens; repeated rows are packed as often as they occur."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's result is stored first."""
    folder = work_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
