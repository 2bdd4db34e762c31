"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

A pattern is a window of consecutive words of a benchmark item.  The search looks at the
last two words of a possible occurrence.  A shift table says how far the next occurrence
can start at the earliest, so most positions are never looked at.  Where the shift is zero,
the hash of the whole window selects a bucket of patterns, and these are compared word by
word.  Many places of a batch of texts are searched side by side.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.text_columns import slices, split_words, text_bytes

BLOCK_CHARS = 16_000_000  # of benchmark text searched at once; its patterns fit in a worker
_STRIDE = 512  # words searched one after the other; the strides of a batch go side by side
_PRIME = np.uint64(0x100000001B3)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class _WordNumbers(dict):
    def __missing__(self, word):
        return 0  # a word of no item


class PatternTable:
    """Patterns of one length with their shift table and buckets."""

    def __init__(self, words: np.ndarray, items: np.ndarray):
        self.words = words  # a row for each pattern
        self.items = items  # the item that each pattern is from
        self.length = self.words.shape[1]
        self.block = min(2, self.length)
        self.bits = min(22, max(12, (8 * len(self.items) * self.length).bit_length()))
        self.shifts = np.full(1 << self.bits, self.length - self.block + 1, np.int32)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shifts, self._blocks(self.words, end), self.length - 1 - end)
        keys = self._window_hash(self.words)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def _blocks(self, words: np.ndarray, end) -> np.ndarray:
        value = words[..., end].astype(np.uint64)
        if self.block == 2:
            value = value * _PRIME + words[..., end - 1].astype(np.uint64)
        return ((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    @staticmethod
    def _window_hash(windows: np.ndarray) -> np.ndarray:
        value = np.zeros(len(windows), np.uint64)
        for column in windows.T:
            value = value * _PRIME + column.astype(np.uint64)
        return value

    def search(self, words: np.ndarray):
        """(first word, pattern) of all occurrences in a sequence of word numbers."""
        at = np.arange(self.length - 1, len(words), _STRIDE)
        stop = np.minimum(at + _STRIDE, len(words))
        zero = []
        while len(at):
            shift = self.shifts[self._blocks(words, at)]
            zero.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(zero) if zero else np.zeros(0, np.int64)
        windows = words[ends[:, None] + np.arange(1 - self.length, 1)]
        hashes = self._window_hash(windows)
        first = np.searchsorted(self.keys, hashes, "left")
        last = np.searchsorted(self.keys, hashes, "right")
        for k in np.flatnonzero(last > first):
            for pattern in self.order[first[k]:last[k]]:
                if np.array_equal(self.words[pattern], windows[k]):
                    yield int(ends[k]) - self.length + 1, int(pattern)


def build_patterns(items: list[tuple[str, bytes]], window: int):
    """Item ids, word numbers and one pattern table for each pattern length."""
    vocabulary, patterns = _WordNumbers(), defaultdict(list)
    for number, (_, text) in enumerate(items):
        words = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in split_words(text)], np.int32)
        if len(words):
            windows = np.lib.stride_tricks.sliding_window_view(words, min(window, len(words)))
            patterns[windows.shape[1]].append((windows, np.full(len(windows), number, np.int32)))
    return [name for name, _ in items], vocabulary, [
        PatternTable(*(np.concatenate(x) for x in zip(*p))) for p in patterns.values()]


def benchmark_blocks(benchmark: DataFrame, max_chars: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items of a benchmark in blocks of about ``max_chars``; an item is never cut."""
    rows = benchmark.selectExpr("cast(item_id as string) as item_id", "text").filter(
        "item_id is not null and text is not null")
    block, chars = [], 0
    for r in rows.toLocalIterator():
        if block and chars + len(r["text"]) > max_chars:
            yield block
            block, chars = [], 0
        block.append((r["item_id"], r["text"].encode()))
        chars += len(r["text"])
    yield block


def _search_block(docs: DataFrame, block: list[tuple[str, bytes]], window: int) -> DataFrame:
    """Number of words, stretches of hit words (start, end) and items found, for each document."""
    shared = docs.sparkSession.sparkContext.broadcast((block, window))

    def run(batches):
        names, vocabulary, tables = build_patterns(*shared.value)
        lookup = vocabulary.__getitem__
        for part in slices(batches):
            raw = text_bytes(part.column("text"))
            texts = [split_words(t) for t in raw]
            n = np.array([len(t) for t in texts], np.int64)
            starts = np.cumsum(n + 1) - n  # a word of no item stands before each text
            words = np.zeros(int((n + 1).sum()), np.int64)
            for start, text in zip(starts.tolist(), texts):
                words[start:start + len(text)] = list(map(lookup, text))
            change = np.zeros(len(words) + 1, np.int64)
            found = defaultdict(set)
            for table in tables:
                for first, pattern in table.search(words):
                    change[first] += 1
                    change[first + table.length] -= 1
                    found[int(np.searchsorted(starts, first, "right")) - 1].add(names[table.items[pattern]])
            hit = np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)
            edges = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
            spans = [[] for _ in texts]
            for d, (start, end) in zip(np.searchsorted(starts, edges[:, 0], "right") - 1, edges.tolist()):
                spans[d].append({"start": start - int(starts[d]), "end": end - int(starts[d])})
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([hashlib.sha256(t).digest() for t in raw], pa.binary()),
                 pa.array(n), pa.array(spans, _SPANS),
                 pa.array([sorted(found.get(d, ())) for d in range(len(n))], pa.list_(pa.string()))],
                ["doc_id", "text_key", "n_words", "spans", "items"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, text_key binary, n_words long, spans array<struct<start: long, end: long>>, "
             "items array<string>")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Which words of each document lie in passages of benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored.  Words are lower-cased runs of ASCII letters, digits and non-ASCII
    characters.  A passage is ``window`` consecutive words of an item, or the whole item if it
    is shorter.  Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words in
    any passage), ``n_items``, ``items_sha256`` (of the item ids, sorted as text and joined
    by commas) and ``contaminated``.  Null texts have no words; items without an id are
    left out, and rows that repeat an item's id count as one item.

    A benchmark of any size is searched in blocks of about ``block_chars`` characters.  Only one
    block at a time is on the driver and in a task, and a document's hits of all blocks are
    united afterwards.
    """
    found = [_search_block(docs, block, window) for block in benchmark_blocks(benchmark, block_chars)]
    hits = found[0]
    if len(found) > 1:  # rows with the same id and text have the same hits, and stay as many
        hits = (reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_key", "n_words")
                .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans")))).alias("spans"),
                     F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
                     (F.count("*") / len(found)).cast("int").alias("copies"))
                .withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))))
    n_hit = F.expr("""aggregate(spans, named_struct('hit', 0L, 'done', 0L),
        (x, s) -> named_struct('hit', x.hit + greatest(s.end - greatest(s.start, x.done), 0L),
                               'done', greatest(x.done, s.end)), x -> x.hit)""")
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
