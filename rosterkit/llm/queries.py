"""Runnable corpus jobs: each takes a session and the folder holding the input tables.

Tokenizer files are looked up in ``tokenizers``, by default the folder that the environment
variable TOKENIZER_DIR names on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.contamination import find_contamination
from rosterkit.llm.fingerprints import compare_edited_texts
from rosterkit.llm.language import fit_languages, identify_languages
from rosterkit.llm.packing import pack_documents
from rosterkit.llm.quality import fit_quality_model, score_quality
from rosterkit.llm.ranked_search import build_index, search
from rosterkit.llm.similar_texts import similar_text_classes
from rosterkit.llm.token_counts import count_tokens
from rosterkit.llm.token_ids import decode_ids, encode_texts


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """Which fold a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_token_counts(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2048 tokens."""
    return count_tokens(_table(spark, base_dir, "documents"), _tokenizer(tokenizers, "word_bpe_49k.json"))


def document_similarity_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return similar_text_classes(_table(spark, base_dir, "documents"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited text and the next document."""
    return compare_edited_texts(_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from training."""
    docs = _table(spark, base_dir, "documents")
    model = fit_quality_model(docs, _table(spark, base_dir, "labels").filter(_fold(5) != 0))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document tokenized and packed into sequences of 1024 tokens."""
    return pack_documents(_table(spark, base_dir, "documents"), _tokenizer(tokenizers, "byte_bpe_50k.json"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages."""
    return find_contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.filter(_fold(4) != 2))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_token_ids(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of the text that they decode to."""
    file = _tokenizer(tokenizers, "byte_bpe_50k.json")
    decoded = decode_ids(encode_texts(_table(spark, base_dir, "documents"), file), file)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return search(build_index(_table(spark, base_dir, "documents")), _table(spark, base_dir, "benchmark"))
