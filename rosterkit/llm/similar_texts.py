"""Similarity join of whole texts: Jaccard of word 5-grams, found with MinHash LSH.

Every text gets MinHash values for several trees.  Texts whose first values in a tree agree
share a bucket.  How many must agree is the same everywhere: as many as still let a pair at
the threshold meet in some tree with the wanted recall (``prefix_depth``).

In a bucket of few texts every two are a candidate pair, verified on the exact sets of n-grams.
In larger buckets the MinHash values of all trees tell first which texts can be similar at all, so
that a passage which many different texts share brings none of them together.  Texts that are
connected by such likeness are a family.  Every two texts of a family are compared on their exact
sets, block by block, and only counts and one link for each text leave a block, so the rows
grow with the texts of a family and not with its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.text_columns import (BoundedCache, hash_cache, mix, shingles, signed, slices,
                                        text_bytes, word_hashes)
from rosterkit.operators.components import connected_components
from rosterkit.session import work_path

SMALL = 8  # texts of a bucket that are paired row by row; larger buckets make families
SIGNATURE = 128  # MinHash values of a text, of which a byte each is kept; at least
BLOCK_SIGNATURES = 20_000  # of a large bucket's block, about
BLOCK_TEXTS, BLOCK_CHARS = 1000, 8_000_000  # of a family's block, about
COMMON = 32  # texts that hold an n-gram which is counted by matrix product


def prefix_depth(threshold: float, trees: int, recall: float, deepest: int = 12) -> int:
    """The longest prefix that still meets a pair at ``threshold`` with ``recall``."""
    for depth in range(deepest, 0, -1):
        if 1 - (1 - threshold ** depth) ** trees >= recall:
            return depth
    return 1


def _minima(grams: np.ndarray, starts: np.ndarray, functions: int) -> np.ndarray:
    """MinHash values, one row for each function and one column for each text with n-grams."""
    rng = np.random.default_rng(20240229)
    factors = rng.integers(0, 1 << 31, functions, np.uint32) * np.uint32(2) + np.uint32(1)
    terms = rng.integers(0, 1 << 32, functions, np.uint32)
    low = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.empty((functions, len(starts)), np.uint32)
    for i in range(functions):
        out[i] = np.minimum.reduceat(low * factors[i] + terms[i], starts)
    return out


def _sketches(docs: DataFrame, gram: int, trees: int, depth: int) -> DataFrame:
    """doc_id, text_key (equal for equal word sequences), each tree's bucket, and the signature."""
    functions = max(SIGNATURE, trees * depth)

    def run(batches):
        cache = hash_cache()
        for part in slices(batches):
            words, word_starts = word_hashes(text_bytes(part.column("text")), cache)
            grams, starts = shingles(words, word_starts, gram)
            has = np.flatnonzero(np.diff(starts))
            if not len(has):
                continue
            values = _minima(grams, starts[has], functions)
            minima = values[:trees * depth].reshape(trees, depth, -1)
            buckets = np.repeat(np.arange(trees, dtype=np.uint64)[:, None], len(has), 1)
            for level in range(depth):
                buckets = mix(buckets * np.uint64(0x100000001B3) + minima[:, level])
            keys = [xxhash.xxh3_128_digest(words[word_starts[i]:word_starts[i + 1]].tobytes())
                    for i in has]
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(0, len(has) * trees + 1, trees, dtype=np.int32)),
                pa.array(signed(np.ascontiguousarray(buckets.T)).ravel()))
            signatures = [x.tobytes() for x in values.astype(np.uint8).T]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(has)), pa.array(keys, pa.binary()), lists,
                 pa.array(signatures, pa.binary())], ["doc_id", "text_key", "buckets", "signature"])

    return docs.mapInArrow(run, "doc_id long, text_key binary, buckets array<long>, signature binary")


def alike(signatures: np.ndarray, least: float) -> np.ndarray:
    """The first member of each one's group, if signatures of which a share ``least`` agrees are linked.

    Every text is compared with those not reached yet.  Copies are reached at once, so a large
    group of them costs little more than reading it.
    """
    group, left = np.arange(len(signatures)), np.arange(len(signatures))
    while len(left):
        first, reached, left = left[0], [left[0]], left[1:]
        while reached and len(left):
            near = (signatures[left] == signatures[reached.pop()]).mean(1) >= least
            group[left[near]] = first
            reached.extend(left[near])
            left = left[~near]
    return group


def _family_edges(large: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between texts of large buckets that can be similar, judged by their signatures.

    ``large`` has rows (bucket, size, doc_id, signature).  A pair at ``threshold`` is told from its
    signatures unless they agree by four standard deviations less than they should.
    """
    def screen(table: pa.Table) -> pa.Table:
        docs = table.column("doc_id").to_numpy()
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(docs), -1)
        slack = 4 * np.sqrt(threshold * (1 - threshold) / signatures.shape[1])
        first = docs[alike(signatures, threshold - slack)]
        linked = first != docs
        return pa.table({"a": docs[linked], "b": first[linked]})

    dealt = (large.withColumn("blocks", F.ceil(F.col("size") / BLOCK_SIGNATURES))
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .filter("blocks = 1 or other != block"))  # two blocks together cover each one's own pairs
    return (dealt.select("bucket", "doc_id", "signature", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"))
            .groupBy("bucket", "low", "high").applyInArrow(screen, "a long, b long"))


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two arrays of distinct values."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / max(len(a) + len(b) - both, 1)


def verified_links(links: DataFrame, docs: DataFrame, gram: int, threshold: float) -> DataFrame:
    """The links (a, b) whose exact Jaccard similarity reaches ``threshold``."""
    def run(batches):
        words = hash_cache()

        def grams(text: bytes) -> np.ndarray:
            return np.unique(shingles(*word_hashes([text], words), gram)[0])

        sets = BoundedCache(grams, 200)
        for part in slices(batches, "text_b"):
            keep = [jaccard(sets[x], sets[y]) >= threshold
                    for x, y in zip(text_bytes(part.column("text_a")),
                                    text_bytes(part.column("text_b")))]
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = docs.select("doc_id", "text")
    return (links.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"))


def similar_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which two of ``sets`` (arrays of distinct values) reach ``threshold``, as a square of booleans."""
    n, lengths = len(sets), np.array([len(x) for x in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), lengths)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    _, column, held = np.unique(values, return_inverse=True, return_counts=True)
    rare = held[column] <= COMMON
    both = np.zeros((n, n), np.float64)
    here, of = column[rare], owner[rare]
    for k in range(1, min(COMMON, len(here))):
        same = np.flatnonzero(here[k:] == here[:-k])
        if not len(same):
            break
        both += np.bincount(of[same] * n + of[same + k], minlength=n * n).reshape(n, n)
    both += both.T
    here, of = np.unique(column[~rare], return_inverse=True)[1], owner[~rare]
    for first in range(0, here[-1] + 1 if len(here) else 0, 4096):
        part = slice(*np.searchsorted(here, [first, first + 4096]))
        holds = np.zeros((n, 4096), np.float32)
        holds[of[part], here[part] - first] = 1
        both += holds @ holds.T
    return both / np.maximum(lengths[:, None] + lengths - both, 1) >= threshold


def _linked(similar: np.ndarray) -> np.ndarray:
    """The first member of each one's connected component."""
    root = np.full(len(similar), -1)
    for i in range(len(similar)):
        reached = np.array([i]) if root[i] < 0 else np.zeros(0, np.int64)
        while len(reached):
            root[reached] = i
            reached = np.flatnonzero(similar[reached].any(0) & (root < 0))
    return root


def _family_links(members: DataFrame, gram: int, threshold: float, folder: str) -> DataFrame:
    """For texts (family, doc_id, text): a text, one it is connected with, and its number of links.

    A text has a row for each two blocks in which it has links; their numbers add up.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        docs, words = table.column("doc_id").to_numpy(), hash_cache()
        similar = similar_sets([np.unique(shingles(*word_hashes([t], words), gram)[0])
                                for t in text_bytes(table.column("text").combine_chunks())], threshold)
        own = np.flatnonzero(np.diff(docs, prepend=docs[0] - 1))  # an id may have several texts
        if len(own) < len(docs):
            similar = np.logical_or.reduceat(np.logical_or.reduceat(similar, own, 0), own, 1)
        docs, block = docs[own], table.column("block").to_numpy()[own]
        if table["low"][0] != table["high"][0]:
            similar &= block[:, None] != block  # pairs inside a block are counted by themselves
        np.fill_diagonal(similar, False)
        n = similar.sum(1)
        has = np.flatnonzero(n)
        return pa.table({"a": docs[has], "b": docs[_linked(similar)[has]], "n": n[has]})

    members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum(F.char_length("text")) / BLOCK_CHARS)).alias("blocks")
    ).write.parquet(f"{folder}/blocks")  # stored, so that Spark can split the join of a large family
    dealt = (members.join(members.sparkSession.read.parquet(f"{folder}/blocks"), "family")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return (dealt.select("family", "doc_id", "text", "block", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"))
            .groupBy("family", "low", "high").applyInArrow(compare, "a long, b long, n long"))


def _all_links(texts: DataFrame, docs: DataFrame, gram: int, threshold: float, folder: str) -> DataFrame:
    """Rows (a, b, n): text a is connected with b; the n of a text add up to its similar texts."""
    spark = docs.sparkSession
    rows = texts.select("doc_id", F.explode("buckets").alias("bucket"))
    (rows.groupBy("bucket").agg(F.count("*").alias("size"))
     .filter("size > 1").write.parquet(f"{folder}/buckets"))
    rows.join(spark.read.parquet(f"{folder}/buckets"), "bucket").write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")

    large = (met.filter(F.col("size") > SMALL).join(texts.select("doc_id", "buckets", "signature"), "doc_id")
             .filter(F.array_contains("buckets", F.col("bucket"))))  # an id may have several texts
    _family_edges(large, threshold).distinct().write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    ends = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    connected_components(ends, edges, src="a", dst="b", component="family").write.parquet(f"{folder}/families")
    families = spark.read.parquet(f"{folder}/families")
    docs.join(families.withColumnRenamed("node", "doc_id"), "doc_id").select(
        "family", "doc_id", "text").write.parquet(f"{folder}/members")
    inside = _family_links(spark.read.parquet(f"{folder}/members"), gram, threshold, folder)

    pairs = (met.filter(F.col("size") <= SMALL).groupBy("bucket").agg(F.collect_list("doc_id").alias("docs"))
             .select(F.expr("inline(flatten(transform(docs, a -> transform(filter(docs, b -> b > a), "
                            "b -> struct(a as a, b as b)))))")).distinct())
    apart = (pairs.join(families.toDF("a", "family_a"), "a", "left")
             .join(families.toDF("b", "family_b"), "b", "left")
             .filter("family_a is null or family_b is null or family_a != family_b").select("a", "b"))
    apart = verified_links(apart, docs, gram, threshold).distinct()
    both_ways = apart.select(F.expr("inline(array(struct(a as a, b as b, 1L as n), struct(b as a, a as b, 1L as n)))"))
    inside.unionByName(both_ways).write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def similar_text_classes(docs: DataFrame, gram: int = 5, threshold: float = 0.8,
                         trees: int = 16, recall: float = 0.999) -> DataFrame:
    """Class of near-duplicate texts for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row for
    each distinct doc_id: ``doc_id``, ``class_id`` (smallest doc_id of the class),
    ``n_copies`` (documents with the same words, itself included) and ``n_links`` (other
    texts that its text is similar to).  Null and empty texts, and texts without any word,
    are alone in their class.  Rows without a doc_id can't be named and are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(
        "doc_id is not null")
    spark = docs.sparkSession
    depth = prefix_depth(threshold, trees, recall)
    folder = work_path(spark, "similar-texts")
    _sketches(docs, gram, trees, depth).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    texts = sketches.groupBy("text_key").agg(
        F.min(F.struct("doc_id", "buckets", "signature")).alias("first"),
        F.count_distinct("doc_id").alias("n_copies"))
    texts.select("text_key", "n_copies", "first.*").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    links = _all_links(texts, docs, gram, threshold, folder)

    classes = connected_components(texts.select(F.col("doc_id").alias("node")).distinct(), links,
                                   src="a", dst="b")
    degree = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    by_text = (texts.select("text_key", "n_copies", F.col("doc_id").alias("node"))
               .join(classes, "node").join(degree, "node", "left")
               .select("text_key", "n_copies", "component", F.coalesce("n_links", F.lit(0)).alias("n_links")))
    member = (sketches.select("doc_id", "text_key").join(by_text, "text_key")
              .groupBy("doc_id").agg(F.min("component").alias("class_id"),
                                     F.max("n_copies").alias("n_copies"),
                                     F.max("n_links").alias("n_links")))
    return docs.select("doc_id").distinct().join(member, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
