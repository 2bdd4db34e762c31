"""Count the tokens of texts for a BPE vocabulary whose words end in a marker.

Most words of a text are one token.  Which vocabulary strings encode alone as one token is
proved once, by encoding each of them (``whole_tokens``).  In the tasks a word is split
into the vocabulary's pre-tokens; those found in that set count as one, and only the rest
go through the merge rules.  The count of a word is remembered, so a repeated word costs
one look-up.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterkit.llm.text_columns import BoundedCache, slices

WORD_END = "</w>"
#: White space for Python's split, but not for the tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Pre-tokens, in the vocabulary's own letters, that encode alone as one token."""
    words = [v for v in tokenizer.get_vocab() if v.endswith(WORD_END)]
    return frozenset(w for v in words if (w := v.removesuffix(WORD_END))
                     and [t.value for t in tokenizer.model.tokenize(w)] == [v])


def word_counter(tokenizer: Tokenizer, whole: frozenset[str]):
    """A function from a word without white space to its number of tokens."""
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    normalize, split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
    merge = tokenizer.model.tokenize

    def count(word: str) -> int:
        if any(s in word for s in special):
            return len(tokenizer.encode(word, add_special_tokens=False).ids)
        return sum(1 if part in whole else len(merge(part)) for part, _ in split(normalize(word)))

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Tokens of every text, as the tokenizer gives them without begin or end tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than
    ``limit`` tokens).  A null text counts as empty.  ``tokenizer_file`` must be readable
    on the driver; its content travels with the tasks.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer.to_str(), whole_tokens(tokenizer)))

    def run(batches):
        content, whole = shared.value
        own = Tokenizer.from_str(content)
        counts = BoundedCache(word_counter(own, whole))
        for part in slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            n = [len(own.encode(t, add_special_tokens=False).ids) if _SEPARATORS.search(t)
                 else sum(map(counts.__getitem__, t.split())) for t in texts]
            sizes = pc.binary_length(part.column("text")).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), sizes, pa.array(n, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
