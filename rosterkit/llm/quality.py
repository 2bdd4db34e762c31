"""Text quality classifier: subword embeddings averaged over a document, then a softmax.

A word is looked up together with its character n-grams in one hashed table of vectors, so
unseen spellings still have a meaning.  Two more features tell how a text repeats itself: a
word that equals the one before it, and a word pair that the text held earlier.  The vectors
and the softmax layer are learned together by stochastic gradient descent in numpy.

The softmax of an average is linear in the features, so a trained model boils down to one
number for each table entry, and scoring costs one look-up for each word and n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rosterkit.llm.text_columns import mix, slices, text_bytes

TABLE_BITS = 17
TABLE = 1 << TABLE_BITS
SAME_WORD, SEEN_PAIR = TABLE, TABLE + 1  # entries after the hashed ones
GRAMS = (2, 3, 4)
SAMPLE = 6000  # labelled documents that a model is trained on, at most


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Table entries of all words and character n-grams, and the text that each stands in.

    White space next to a word counts as a character, so n-grams know where a word begins and
    ends.  Also returns the word hashes, and where each text's words start (one more at the end).
    """
    decoded = [t.decode("utf-8", "replace") for t in texts]
    chars = np.frombuffer(f" {' '.join(decoded)} ".encode("utf-32-le"), np.uint32)
    space = (chars == 32) | ((chars >= 9) & (chars <= 13))
    chars = np.where(space, np.uint32(32), chars)
    bounds = np.zeros(len(texts) + 1, np.int64)  # the space before each text
    np.cumsum([len(t) + 1 for t in decoded], out=bounds[1:])
    text_at = np.repeat(np.arange(len(texts)), np.diff(bounds))

    entries, owners = [], []
    value, allowed = chars, None
    for n in range(2, max(GRAMS) + 1):
        value = value[:-1] * np.uint32(0x01000193) + chars[n - 1:]
        if n == 2:
            inside = ~(space[:-1] & space[1:])
        else:  # no white space between the first and the last character
            allowed = ~space[1:-1] if n == 3 else allowed[:-1] & ~space[n - 2:-1]
            inside = allowed
        if n in GRAMS:
            at = np.flatnonzero(inside)
            entries.append((value[at] * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS))
            owners.append(text_at[at])

    first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    last = np.flatnonzero(~space[:-1] & space[1:]) + 1
    place = np.arange(len(chars)) - np.maximum.accumulate(np.where(space, np.arange(len(chars)), 0))
    factors = np.uint64(0x100000001B3) ** np.arange(place.max(initial=0) + 1, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(chars * factors[place], dtype=np.uint64)])
    words = mix(sums[last] - sums[first])
    entries.append((words >> np.uint64(64 - TABLE_BITS)).astype(np.uint32))
    owners.append(text_at[first])
    return (np.concatenate(entries), np.concatenate(owners), words, np.searchsorted(first, bounds))


def repeats(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text: words equal to the one before, and word pairs it held earlier.

    ``words`` are word hashes, ``starts`` where each text begins (one more at the end).
    """
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = text[1:] == text[:-1]
    same = np.bincount(text[1:][inside & (words[1:] == words[:-1])], minlength=len(starts) - 1)
    pairs = mix(words[1:] * np.uint64(31) + words[:-1] + text[1:].astype(np.uint64))[inside]
    _, first = np.unique(pairs, return_index=True)
    of = text[1:][inside]
    return same, np.bincount(of, minlength=len(same)) - np.bincount(of[first], minlength=len(same))


@dataclass
class QualityModel:
    """One logit per table entry, and the bias."""

    logits: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Score of each text, 0 to 1."""
        entries, owners, words, starts = text_features(texts)
        same, pairs = repeats(words, starts)
        n = np.maximum(np.diff(starts), 1)
        total = np.bincount(owners, self.logits[entries], len(texts))
        z = (total / np.maximum(np.bincount(owners, minlength=len(texts)), 1) + self.bias
             + self.logits[SAME_WORD] * same / n + self.logits[SEEN_PAIR] * pairs / n)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(texts: list[bytes], labels: list[int], size: int = 8, epochs: int = 6,
          rate: float = 2.0, seed: int = 7) -> QualityModel:
    """Learn vectors and softmax layer from labelled texts."""
    examples = []
    for text in texts:
        entries, _, words, starts = text_features([text])
        ids, counts = np.unique(entries, return_counts=True)
        same, pairs = repeats(words, starts)
        n = max(len(words), 1)
        examples.append((np.append(ids, [SAME_WORD, SEEN_PAIR]),
                         np.append(counts / max(counts.sum(), 1), [same[0] / n, pairs[0] / n])))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (TABLE + 2, size))
    layer, bias = np.zeros((size, 2)), np.zeros(2)
    steps = max(epochs * len(examples), 1)
    for step, i in enumerate(np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
                             if examples else []):
        ids, weights = examples[i]
        hidden = weights @ vectors[ids]
        logits = hidden @ layer + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        now = rate * (1 - step / steps)
        back = layer @ error
        layer -= now * np.outer(hidden, error)
        bias -= 0.1 * now * error
        vectors[ids] -= now * weights[:, None] * back
    toward = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ toward).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Train on ``docs`` (doc_id, text) joined to ``labels`` (doc_id, quality 0 or 1).

    At most ``sample`` labelled documents are used, chosen by a hash of their id.  One task
    trains; only the finished table comes to the driver.
    """
    chosen = (labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").coalesce(64)

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "quality"], kind="stable")
        model = train([(t or "").encode() for t in part["text"]], part["quality"].astype(int).tolist())
        return pd.DataFrame({"logits": [model.logits.tobytes()], "bias": [model.bias]})

    found = rows.groupBy(F.lit(0).alias("all")).applyInPandas(fit, "logits binary, bias double").first()
    if found is None:  # nothing is labelled
        return QualityModel(np.zeros(TABLE + 2, np.float32), 0.0)
    return QualityModel(np.frombuffer(found["logits"], np.float32), found["bias"])


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold``).

    Columns of these names are replaced, all others stay.  Null and empty texts get the
    score of a text without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "predicted")

    def run(batches):
        for part in slices(batches, max_bytes=1 << 20):
            yield part.append_column("score", pa.array(shared.value.score(text_bytes(part.column("text")))))

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return docs.mapInArrow(run, schema).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
