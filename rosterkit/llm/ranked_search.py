"""The best documents for many queries, by the terms that they share.

Every slice of documents is indexed on its own: a posting list for each term.  The slice's
documents are put in an order in which similar ones are neighbours, so that cutting a posting
list into blocks clusters it.  A block keeps the largest weight that each frequent term has in
any of its documents.  The sum of these for a query's terms is a bound that no document of the
block exceeds, so a block is read only if its bound reaches the worst result so far.

Documents that hold a query term which is rare in the slice are always scored.  Thus a block's
bound needs only the frequent terms.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rosterkit.llm.text_columns import slices, split_words, text_bytes
from rosterkit.session import work_path

SLICE_BYTES = 8 << 20  # text indexed together
BLOCK = 64  # documents in a block of a posting list
QUERY_TERMS = 500_000  # terms of queries answered together
_STEP = 4096  # weights are rounded up to multiples of it in a block's summary
_NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id and sorts like one


class SearchIndex(NamedTuple):
    """``slices``: one stored row for each slice; the numbers of documents with terms, and of terms."""
    slices: DataFrame
    n_docs: int
    n_terms: int


def term_weights(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """Weight of a term that occurs ``counts`` times in a document of ``lengths`` terms."""
    spread = 50 + 50 * lengths.astype(np.int64) * n_docs // n_terms
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 20 * spread)


def rarity(n_docs: int, holding: int) -> int:
    """Weight of a term in a query, from the number of documents that hold it."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def _corpus_size(docs: DataFrame) -> tuple[int, int]:
    def run(batches):
        for part in slices(batches):
            sizes = [len(split_words(t)) for t in text_bytes(part.column("text"))]
            yield pa.RecordBatch.from_pydict({"docs": [sum(map(bool, sizes))], "terms": [sum(sizes)]})

    sums = docs.select("text").mapInArrow(run, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    return sums[0] or 0, sums[1] or 0


def similar_order(doc: np.ndarray, term: np.ndarray, holding: np.ndarray, n_docs: int) -> np.ndarray:
    """Document numbers, similar ones together: each is put with the most similar of some of them."""
    folded = np.bincount(doc * 256 + term % 256, 1 / np.sqrt(holding[term]), n_docs * 256)
    folded = folded.reshape(n_docs, 256).astype(np.float32)
    folded /= np.maximum(np.sqrt((folded * folded).sum(1, keepdims=True)), 1e-9)
    return np.argsort((folded @ folded[::BLOCK].T).argmax(1), kind="stable")


def _indexed(part: pa.RecordBatch, n_docs: int, n_terms: int) -> dict:
    """Posting lists and block summaries of a slice of documents."""
    known: defaultdict[bytes, int] = defaultdict()
    known.default_factory = known.__len__
    texts = [np.fromiter(map(known.__getitem__, split_words(t)), np.int64) for t in text_bytes(part.column("text"))]
    lengths = np.array([len(t) for t in texts], np.int64)
    names = sorted(known)
    rank = np.empty(len(names), np.int64)
    rank[[known[name] for name in names]] = np.arange(len(names))
    cells, counts = np.unique(np.repeat(np.arange(len(texts)), lengths) * len(names)
                              + rank[np.concatenate(texts)], return_counts=True)
    doc, term = np.divmod(cells, max(len(names), 1))
    holding = np.bincount(term, minlength=len(names))

    order = similar_order(doc, term, holding, len(texts))
    place = np.empty(len(texts), np.int64)
    place[order] = np.arange(len(texts))
    lengths, doc = lengths[order], place[doc]
    by_term = np.lexsort((doc, term))
    doc, term, counts = doc[by_term], term[by_term], counts[by_term]
    starts = np.concatenate([[0], np.cumsum(holding)])

    frequent = np.flatnonzero(holding >= 2 * BLOCK)
    column = np.full(len(names), -1)
    column[frequent] = np.arange(len(frequent))
    here = column[term] >= 0
    weights = np.zeros((len(texts), len(frequent)), np.uint8)
    weights[doc[here], column[term[here]]] = -(
        -term_weights(counts[here], lengths[doc[here]], n_docs, n_terms) // _STEP)
    summaries = [np.maximum.reduceat(weights[doc[starts[t]:starts[t + 1]]], np.arange(0, holding[t], BLOCK))
                 for t in frequent]
    return {"doc_id": part.column("doc_id").take(pa.array(order)), "length": lengths,
            "term": pa.array(names, pa.binary()).cast(pa.string()), "start": starts, "doc": doc, "count": counts,
            "frequent": frequent, "summary": np.concatenate([np.zeros(0, np.uint8), *map(np.ravel, summaries)])}


def build_index(docs: DataFrame) -> SearchIndex:
    """Index every row of ``docs`` (doc_id as a whole number, text); the index is stored.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z.  A null
    text has none.  Repeated rows are documents of their own; other columns are ignored.
    """
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "search-index")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_docs, n_terms = _corpus_size(docs)

    def run(batches):
        for part in slices(batches, max_bytes=SLICE_BYTES):
            lists = _indexed(part, n_docs, max(n_terms, 1))
            summary = lists.pop("summary").tobytes()
            kinds = {"doc_id": pa.int64(), "term": pa.string()}
            values = [pa.array(v, kinds.get(k, pa.int32())) for k, v in lists.items()]
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays([0, len(v)], v) for v in values), pa.array([summary], pa.binary())],
                [*lists, "summary"])

    docs.mapInArrow(run, "doc_id array<long>, length array<int>, term array<string>, start array<int>, "
                         "doc array<int>, count array<int>, frequent array<int>, summary binary").write.option(
        "maxRecordsPerFile", 1).parquet(folder)  # rows of one file are written and read together, in memory
    return SearchIndex(spark.read.parquet(folder), n_docs, n_terms)


class _Best:
    """The ``k`` best results of a query so far: largest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a further result needs."""
        return max(int(self.scores[-1]), 1) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least()
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


class _SliceSearch:
    """Answers queries from one slice of the index."""

    def __init__(self, row: dict[str, pa.Array], index_size: tuple[int, int]):
        self.ids = row["doc_id"].fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        self.terms = row["term"]
        self.length, self.start, self.doc, self.count, frequent = (
            row[c].to_numpy() for c in ("length", "start", "doc", "count", "frequent"))
        self.size = index_size
        self.column = {int(t): i for i, t in enumerate(frequent)}
        blocks = -(-np.diff(self.start)[frequent] // BLOCK) if len(frequent) else np.zeros(0, int)
        self.first_block = np.concatenate([[0], np.cumsum(blocks)])
        self.summary = np.frombuffer(row["summary"], np.uint8).reshape(-1, max(len(frequent), 1))
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold a term, and its weight in each."""
        if term not in self.lists:
            own = slice(self.start[term], self.start[term + 1])
            docs = self.doc[own]
            self.lists[term] = docs, term_weights(self.count[own], self.length[docs], *self.size)
        return self.lists[term]

    def scores(self, docs: np.ndarray, terms: list[int], weights: np.ndarray) -> np.ndarray:
        total = np.zeros(len(docs), np.int64)
        for term, weight in zip(terms, weights.tolist()):
            holding, inside = self.postings(term)
            at = np.minimum(np.searchsorted(holding, docs), len(holding) - 1)
            total += np.where(holding[at] == docs, inside[at] * weight, 0)
        return total

    def search(self, terms: list[int], weights: np.ndarray, best: _Best) -> None:
        """Add this slice's results for a query of ``terms`` (their numbers here) to ``best``."""
        frequent = [t for t in terms if t in self.column]
        rare = [self.postings(t)[0] for t in terms if t not in self.column]
        done = np.zeros(len(self.ids), bool)

        def score(lists: list[np.ndarray]) -> None:
            wanted = np.zeros(len(done), bool)
            wanted[np.concatenate(lists)] = True
            docs = np.flatnonzero(wanted & ~done)
            done[docs] = True
            best.add(self.scores(docs, terms, weights), self.ids[docs])

        if rare:
            score(rare)
        if not frequent:
            return
        columns = [self.column[t] for t in frequent]
        of_frequent = np.array([w for t, w in zip(terms, weights) if t in self.column], np.int64) * _STEP
        rows = [np.arange(self.first_block[c], self.first_block[c + 1]) for c in columns]
        bounds = self.summary[np.concatenate(rows)][:, columns] @ of_frequent
        blocks = [self.postings(t)[0][k:k + BLOCK] for t in frequent for k in range(0, len(self.postings(t)[0]), BLOCK)]
        order, at, size = np.argsort(-bounds, kind="stable"), 0, 4
        while at < len(order) and bounds[order[at]] >= best.least():
            score([blocks[b] for b in order[at:at + size] if bounds[b] >= best.least()])
            at, size = at + size, 2 * size


def _query_terms(queries: DataFrame) -> DataFrame:
    kind = queries.schema["item_id"].dataType.simpleString()

    def run(batches):
        for part in slices(batches):
            terms = [sorted(set(split_words(t))) for t in text_bytes(part.column("text"))]
            rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id").take(pa.array(rows)),
                 pa.array(chain.from_iterable(terms), pa.binary()).cast(pa.string())], ["item_id", "term"])

    return queries.select("item_id", "text").mapInArrow(run, f"item_id {kind}, term string").distinct()


def _holding(index: SearchIndex, terms: list[str]) -> dict[str, int]:
    """How many documents hold each of ``terms``."""
    shared = index.slices.sparkSession.sparkContext.broadcast(pa.array(terms, pa.string()))

    def run(batches):
        for batch in batches:
            for own, start in zip(batch.column("term"), batch.column("start")):
                at = pc.index_in(shared.value, value_set=own.values).to_numpy(zero_copy_only=False)
                found = np.flatnonzero(~np.isnan(at))
                n = np.diff(start.values.to_numpy())[at[found].astype(int)]
                yield pa.RecordBatch.from_arrays(
                    [shared.value.take(pa.array(found)), pa.array(n, pa.int64())], ["term", "n"])

    rows = index.slices.select("term", "start").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n"))
    return dict(rows.collect())  # no more rows than ``terms``


def _search_block(index: SearchIndex, terms: list[tuple], k: int) -> tuple[DataFrame, list]:
    """Candidates for the queries with ``terms`` ((item, term) pairs): query, doc_id, score.

    ``query`` is a place in the list of items, which is returned as well.
    """
    names = sorted({t for _, t in terms})
    holding = _holding(index, names)
    number = {name: i for i, name in enumerate(names)}
    queries: dict = defaultdict(list)
    for item, term in terms:
        queries[item].append(number[term])
    shared = index.slices.sparkSession.sparkContext.broadcast((
        names, np.array([rarity(index.n_docs, holding.get(n, 0)) for n in names], np.int64),
        [np.array(q) for q in queries.values()]))
    size = (index.n_docs, index.n_terms)

    def run(batches):
        names, weights, queries = shared.value
        best, names = [_Best(k) for _ in queries], pa.array(names, pa.string())
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                part = _SliceSearch({c: v.as_py() if c == "summary" else v.values for c, v in row.items()}, size)
                local = pc.index_in(names, value_set=part.terms).fill_null(-1).to_numpy(zero_copy_only=False)
                for query, results in zip(queries, best):
                    known = query[local[query] >= 0]
                    if len(known):
                        part.search(local[known].tolist(), weights[known], results)
        for i, results in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(results.ids), i)),
                 pa.array(results.ids, mask=results.ids == _NO_ID), pa.array(results.scores)],
                ["query", "doc_id", "score"])

    return index.slices.mapInArrow(run, "query long, doc_id long, score long"), list(queries)


def _top(rows: DataFrame, keys: list, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(index: SearchIndex, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query (item_id, text).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``; equal scores are ranked by
    ``doc_id``, null first.  Rows with the same ``item_id`` are one query with the terms of
    all.  A query without terms has no results.  Queries are answered in groups, so their
    number isn't limited.
    """
    spark: SparkSession = queries.sparkSession
    folder = work_path(spark, "search")
    _query_terms(queries).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    groups = max(1, -(-terms.count() // QUERY_TERMS))
    kind = queries.schema["item_id"].dataType.simpleString()
    for group in range(groups):
        own = terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group)
        found, items = _search_block(index, [tuple(r) for r in own.collect()], k)
        names = spark.createDataFrame(list(enumerate(items)), f"query long, item_id {kind}")
        first = _top(found, ["query", F.pmod(F.xxhash64("doc_id"), F.lit(16))], k)  # no task has all of a query
        (_top(first.drop("rank"), ["query"], k).join(F.broadcast(names), "query")
         .select("item_id", "rank", "doc_id", "score").write.parquet(f"{folder}/found/group={group}"))
    return spark.read.parquet(f"{folder}/found").select("item_id", "rank", "doc_id", "score")
