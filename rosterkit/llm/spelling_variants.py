"""Rare words that are one letter away from a much more frequent one.

Two words are near if one inserted, deleted or replaced letter makes them equal.  Near words
have almost the same letters: the squared distance between their letter counts is 1 or 2.  So
words are put in blocks, and a product of two blocks' letter counts (a Gram matrix) gives the
distances of all their words at once.  The few pairs at most 2 apart are then compared letter
by letter.

A block holds words of one length and one key, the sum of a constant for each letter's group.
One edit changes the key by a constant or by the difference of two, so a block is compared
with few others: of the same length, or one letter longer.  The number of letter groups grows
with the vocabulary, which keeps blocks small, and large blocks are split by hash.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.text_columns import slices, text_bytes
from rosterkit.session import checkpointed, work_path

LETTERS = "A-Za-z\u00c0-\u00ff"
BLOCK_LETTERS = 1 << 15  # letters in a part of a block; a longer word is a part of its own
BLOCK_WORDS = 500  # words that an average block should not exceed
#: Of the words' usual length, for which blocks are planned.
_USUAL_LENGTH = 9
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Constants whose sums tell letter groups apart; sums of a word's letters fit 64 bits.
_GROUP_KEYS = [int(x) for x in np.random.default_rng(20).integers(1 << 30, 1 << 36, 24)]


def count_words(docs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for runs of Latin letters.

    Only A-Z are lower-cased.  Shorter and rarer words are left out; a null text has none.
    """
    run_of_letters = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def run(batches):
        for part in slices(batches):
            seen: Counter[str] = Counter()
            for text in text_bytes(part.column("text")):
                seen.update(run_of_letters.findall(text.translate(_LOWER).decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    return (docs.select("text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def letter_groups(n_words: int) -> int:
    """Into how many groups letters are put, so that blocks of ``n_words`` words are small."""
    return next((k for k in range(3, len(_GROUP_KEYS))
                 if n_words <= BLOCK_WORDS * math.comb(_USUAL_LENGTH + k - 1, k - 1)), len(_GROUP_KEYS))


def letter_codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.array(words).view("<u4").reshape(len(words), -1)


def _keyed(words: DataFrame, groups: int) -> DataFrame:
    """``words`` with ``length`` and ``key``, the sum over its letters of their groups' constants."""
    keys = np.array(_GROUP_KEYS[:groups])

    def run(batches):
        for batch in batches:
            texts = batch.column("word").to_pylist()
            sizes = np.array([len(t) for t in texts], np.int64)
            codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
            sums = np.concatenate([[0], np.cumsum(keys[codes % groups])])
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes])],
                ["word", "n", "length", "key"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, length long, key long")


def word_blocks(words: DataFrame, groups: int) -> DataFrame:
    """Blocks of words of one length and key: length, key, part, words and n, most frequent first."""
    keyed = checkpointed(_keyed(words, groups))
    in_part = F.greatest(F.lit(1), F.floor(F.lit(BLOCK_LETTERS) / F.col("length")))
    parts = keyed.groupBy("length", "key").agg(F.count("*").alias("members")).select(
        "length", "key", F.ceil(F.col("members") / in_part).alias("parts"))
    dealt = keyed.join(parts, ["length", "key"]).withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "word")))
    return dealt.groupBy("length", "key", "part").agg(ordered.alias("ordered")).select(
        "length", "key", "part", F.col("ordered.word").alias("words"),
        F.transform("ordered.less", lambda less: -less).alias("n"))


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often letters of each of 32 classes occur in every word."""
    cells = np.arange(len(codes))[:, None] * 32 + codes % 32
    return np.bincount(cells.ravel(), minlength=32 * len(codes)).reshape(-1, 32).astype(np.float32)


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (letter codes) that one edit makes equal, ordered by the row of ``a``.

    Words of ``b`` are as long as those of ``a`` or one letter longer.
    """
    x, y = _letter_counts(a), _letter_counts(b)
    apart = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)
    i, j = np.nonzero(apart <= 2)
    step = max(1, (1 << 20) // a.shape[1])
    near = [_one_edit(a[i[k:k + step]], b[j[k:k + step]]) for k in range(0, len(i), step)]
    kept = np.concatenate([np.zeros(0, bool), *near])
    return i[kept], j[kept]


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    size = a.shape[1]
    same = a == b[:, :size]
    if b.shape[1] == size:
        return same.sum(1) == size - 1
    start = np.logical_and.accumulate(same, axis=1).sum(1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return start + end >= size


def _near_counts(blocks: DataFrame, groups: int) -> DataFrame:
    """For words near to another: ``word``, ``n_near``, and ``form_n`` and ``form`` of the most frequent."""
    keys = _GROUP_KEYS[:groups]
    # one letter more, none changed group, or a letter of group i became one of group j
    steps = [(1, k) for k in keys] + [(0, 0)] + [(0, b - a) for i, a in enumerate(keys) for b in keys[:i]]
    step = F.explode(F.array(*[F.struct(F.lit(a).alias("longer"), F.lit(b).cast("long").alias("moved"))
                               for a, b in steps])).alias("step")
    left = blocks.select("*", step).select(
        (F.col("length") + F.col("step.longer")).alias("length"), (F.col("key") + F.col("step.moved")).alias("key"),
        F.col("part").alias("left_part"), F.col("words").alias("left_words"), F.col("n").alias("left_n"),
        (F.col("step.moved") == 0).alias("own"))
    pairs = left.join(blocks, ["length", "key"]).filter(~F.col("own") | (F.col("left_part") <= F.col("part")))

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one, two = (batch.column(c)[row].values for c in ("left_words", "words"))
                i, j = near_pairs(letter_codes(one.to_pylist()), letter_codes(two.to_pylist()))
                same_block = batch.column("own")[row].as_py() and (
                    batch.column("left_part")[row].as_py() == batch.column("part")[row].as_py())
                sides = [(i, j, one, two, "n")]
                if not same_block:  # else every pair comes in both orders
                    order = np.lexsort((i, j))
                    sides.append((j[order], i[order], two, one, "left_n"))
                for word, other, words, others, n in sides:
                    # blocks have frequent words first, so the first near word is the form
                    at, first, count = np.unique(word, return_index=True, return_counts=True)
                    form = pa.array(other[first])
                    yield pa.RecordBatch.from_arrays(
                        [words.take(pa.array(at)), pa.array(count, pa.int64()),
                         batch.column(n)[row].values.take(form), others.take(form)],
                        ["word", "n_near", "form_n", "form"])

    found = pairs.select("own", "left_part", "part", "left_words", "words", "left_n", "n").mapInArrow(
        run, "word string, n_near long, form_n long, form string")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    ).select("word", "n_near", (-F.col("best.less")).alias("form_n"), F.col("best.form").alias("form"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.

    Each form is many times as frequent as its word, so chains are short; a round doubles the
    length that is followed.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Near words and the likely right form of every row of ``words`` (word, n).

    ``words`` must have each word once, with a positive ``n``; null and empty words are left
    out.  Returns ``word``, ``form`` (its near word of largest ``n``, the first in code-point
    order at a tie, if that is at least ``times`` the word's own; else null), ``root`` (where
    following forms ends, the word itself if it has none), ``n``, ``n_near`` (number of near
    words) and ``form_n`` (the form's ``n`` or null).
    """
    spark, folder = words.sparkSession, work_path(words.sparkSession, "words")
    words.select("word", F.col("n").cast("long").alias("n")).filter("word != ''").write.parquet(folder)
    words = spark.read.parquet(folder)
    groups = letter_groups(words.count())
    near = _near_counts(checkpointed(word_blocks(words, groups)), groups)
    is_form = F.col("form_n") >= times * F.col("n")
    rows = checkpointed(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")))
    return rows.join(_roots(rows.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
