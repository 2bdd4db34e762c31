"""Language identification by prediction by partial matching.

For each language, context trees hold which bytes followed the last one to four bytes.  A
byte's code length comes from the longest context that has seen it; each shorter step costs
an escape, whose probability is the number of different followers over all followers and
their kinds.  The text goes to the language that codes it in the fewest bits.

The statistics are frozen after training and contexts start anew at white space.  The code
length of a text is therefore the exact sum over its bytes, each looked up with the few bytes
before it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rosterkit.llm.text_columns import slices, text_bytes

ORDER = 4
LENGTH_AT = np.uint64(8 * (ORDER + 1))  # where a packed window holds its length
SAMPLE = 400  # documents learned from for each language, at most
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


class ContextTree:
    """Byte statistics of one language, from how often each window (see coded_windows) occurs."""

    def __init__(self, windows: dict[bytes, int]):
        followers: dict[bytes, Counter] = defaultdict(Counter)
        for window, times in windows.items():
            for start in range(len(window)):
                followers[window[start:-1]][window[-1]] += times
        self.bits: dict[bytes, dict[int, float]] = {}
        self.escape: dict[bytes, float] = {}
        for context, seen in followers.items():
            total, kinds = sum(seen.values()), len(seen)
            self.bits[context] = {b: float(np.log2((total + kinds) / n)) for b, n in seen.items()}
            self.escape[context] = float(np.log2((total + kinds) / kinds))

    def byte_bits(self, window: bytes) -> float:
        """Bits for the last byte of ``window`` after the bytes before it."""
        for start in range(len(window)):
            context = window[start:-1]
            seen = self.bits.get(context)
            if seen is None:
                continue
            found = seen.get(window[-1])
            if found is not None:
                return found + self._escapes(window, start)
        return 8.0 + self._escapes(window, len(window))  # a byte the language never had

    def _escapes(self, window: bytes, stop: int) -> float:
        return sum(self.escape.get(window[k:-1], 0.0) for k in range(stop))


def coded_windows(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte to code, with the bytes of its word before it: positions and packed windows.

    ``data`` starts with white space.  Coded are the bytes of all words and the first white
    space after each.  A window holds up to ORDER bytes before the coded one, back to the white
    space before the word.  It is packed into a number, with its length above its bytes.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    data = np.where(space, np.uint8(32), data).astype(np.uint64)
    at = np.flatnonzero(~(space[1:] & space[:-1])) + 1
    window, length = data[at], np.ones(len(at), np.uint64)
    reaches = np.ones(len(at), bool)
    for k in range(1, ORDER + 1):
        before = np.maximum(at - k, 0)
        window |= np.where(reaches, data[before] << np.uint64(8 * k), np.uint64(0))
        length += reaches
        reaches &= ~space[before]
    return at, window | length << LENGTH_AT


def pack(window: bytes) -> int:
    return int.from_bytes(window, "big") | len(window) << int(LENGTH_AT)


def unpack(window: int) -> bytes:
    length = window >> int(LENGTH_AT)
    return (window & (1 << 8 * length) - 1).to_bytes(length, "big")


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``known``, and which of them are there."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


class LanguageModel:
    """The context trees of all languages as sorted tables, one column for each language."""

    def __init__(self, trees: dict[str, ContextTree]):
        self.langs = sorted(trees)
        ordered = [trees[lang] for lang in self.langs]
        windows = {pack(c + bytes([b])): c + bytes([b]) for t in ordered for c, seen in t.bits.items()
                   for b in seen}
        contexts = {pack(c): c for t in ordered for c in t.escape}
        self.windows, self.contexts = (np.array(sorted(x), np.uint64) for x in (windows, contexts))
        self.bits = np.array([[t.byte_bits(windows[w]) for t in ordered] for w in sorted(windows)])
        self.escapes = np.array([[t.escape.get(contexts[c], 0.0) for t in ordered]
                                 for c in sorted(contexts)])

    def window_bits(self, windows: np.ndarray) -> np.ndarray:
        """Code length of each packed window's last byte in each language."""
        total = np.zeros((len(windows), len(self.langs)))
        left, rest = np.arange(len(windows)), windows
        for _ in range(ORDER + 1):
            row, found = _find(self.windows, rest)
            total[left[found]] += self.bits[row[found]]
            left, rest = left[~found], rest[~found]
            shorter = (rest >> LENGTH_AT) - np.uint64(1)
            seen = rest & ((np.uint64(1) << LENGTH_AT) - np.uint64(1))
            row, found = _find(self.contexts, seen >> np.uint64(8) | shorter << LENGTH_AT)
            total[left[found]] += self.escapes[row[found]]
            unseen = shorter == 0  # a byte that no language had
            total[left[unseen]] += 8.0
            rest = seen & ((np.uint64(1) << np.uint64(8) * shorter) - np.uint64(1)) | shorter << LENGTH_AT
            left, rest = left[~unseen], rest[~unseen]
        return total

    def text_bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length of each text in each language."""
        at, windows = coded_windows(np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8))
        kinds = pa.array(windows).dictionary_encode()
        table, index = self.window_bits(kinds.dictionary.to_numpy()), kinds.indices.to_numpy()
        owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])[at - 1]
        return np.stack([np.bincount(owner, bits[index], len(texts)) for bits in table.T], axis=1)


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """A model of every non-null ``lang`` of ``docs`` (doc_id, text, lang).

    Each language is learned from at most ``sample`` documents, chosen by a hash of the id.
    """
    usable = docs.filter("lang is not null and text is not null and doc_id is not null")
    chosen = (usable.select("doc_id", "lang").withColumn("_place", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
        .filter(F.col("_place") <= sample).select(F.col("doc_id").alias("_id")).distinct())
    texts = usable.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("lang", "text")

    def count(batches):
        for part in slices(batches, max_bytes=1 << 20):
            langs = np.array(part.column("lang").to_pylist(), object)
            texts = np.array(text_bytes(part.column("text")), object)
            for lang in set(langs):
                data = b" " + b" ".join(texts[langs == lang]) + b" "
                windows, times = np.unique(coded_windows(np.frombuffer(data, np.uint8))[1],
                                           return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(windows), pa.string()), pa.array(windows.view(np.int64)),
                     pa.array(times)], ["lang", "window", "n"])

    counts: dict[str, dict[bytes, int]] = defaultdict(dict)
    for row in (texts.mapInArrow(count, "lang string, window long, n long")
                .groupBy("lang", "window").agg(F.sum("n").alias("n")).toLocalIterator()):
        counts[row["lang"]][unpack(row["window"])] = row["n"]
    return LanguageModel({lang: ContextTree(seen) for lang, seen in counts.items()})


def _has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced.

    ``score`` is the likelihood of the language against the other learned ones (0 to 1).
    ``lang_pred`` is ``und``, with score 0, if the text is null or has no letter, or if
    nothing was learned.  Equal code lengths go to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def run(batches):
        model = shared.value
        langs = model.langs
        for part in slices(batches, max_bytes=1 << 20):
            texts = text_bytes(part.column("text"))
            if langs:
                total = model.text_bits(texts)
                best = total.argmin(axis=1)
                score = 1 / np.exp2(total.min(axis=1, keepdims=True) - total).sum(axis=1)
            told = [bool(langs) and _has_letter(t) for t in texts]
            yield (part.append_column("lang_pred", pa.array(
                [langs[best[i]] if ok else "und" for i, ok in enumerate(told)], pa.string()))
                .append_column("score", pa.array(
                    [float(score[i]) if ok else 0.0 for i, ok in enumerate(told)])))

    return docs.mapInArrow(run, StructType([
        *docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
