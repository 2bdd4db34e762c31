"""Token ids of whole texts from a table of distinct words, and texts from token ids.

Texts are split at places where a byte-level tokenizer always splits, so a word has the same
ids wherever it stands.  A task numbers the words of a slice of texts and writes each text as
word numbers.  The slices' words meet by hash, where each distinct word is encoded once, and
its ids go back to every slice that has it.  There, the numbers of a text become its ids.

Decoding joins each id with its piece of the vocabulary, a table bounded by the tokenizer.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rosterkit.llm.text_columns import slices
from rosterkit.session import work_path

SLICE_BYTES = 12 << 20  # text whose words are numbered together
SLICE_IDS = 1 << 20  # ids decoded together
#: White space as Unicode defines it; Python's \s has four characters more.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


@lru_cache(1)  # a Python worker runs many tasks
def _tokenizer(content: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _special(tokenizer: Tokenizer) -> list[str]:
    return [t.content for t in tokenizer.get_added_tokens_decoder().values()]


def word_splitter(special: list[str]):
    """A function from a text to its words, which joined are the text again.

    A string of ``special`` is a word of its own.
    """
    between = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None

    def split(text: str) -> list[str]:
        if between is None or not any(s in text for s in special):
            return _WORD.findall(text)
        parts = between.split(text)  # every second part is a special string
        return list(chain.from_iterable(
            [part] if k % 2 else _WORD.findall(part) for k, part in enumerate(parts)))

    return split


def _pack(data: bytes) -> bytes:
    return zstandard.compress(data, 3)


def _pack_numbers(numbers: np.ndarray) -> bytes:
    """Compressed unsigned 32-bit numbers: all their lowest bytes first, which compress best."""
    return _pack(numbers.astype("<u4").view("u1").reshape(-1, 4).T.tobytes())


def _numbers(data: bytes) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(data), "u1").reshape(4, -1)
    return np.ascontiguousarray(columns.T).view("<u4").ravel()


def _free_memory() -> None:
    """Return what Arrow keeps for later to the system: other Python workers may need it."""
    pa.default_memory_pool().release_unused()


def numbered_words(docs: DataFrame, tokenizer_file: str, buckets: int) -> DataFrame:
    """Slices of ``docs`` as word numbers, and the slices' words.

    A slice has one row with bucket -1: its ``doc_id`` values, the number of words of each
    text, ``data`` (the texts' word numbers) and ``bucket_of`` (the bucket of each word).  Its
    words are in one row for each bucket, in the order of their numbers.
    """
    special = _special(Tokenizer.from_file(tokenizer_file))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        split, task = word_splitter(special), TaskContext.get().partitionId()
        for number, part in enumerate(slices(batches, max_bytes=SLICE_BYTES)):
            place = (task << 32) | number
            known: defaultdict[str, int] = defaultdict()
            known.default_factory = known.__len__  # a new word gets the next number
            texts = [np.fromiter(map(known.__getitem__, split(t or "")), "<u4")
                     for t in (text.as_py() for text in part.column("text"))]
            bucket_of = np.fromiter((zlib.crc32(w.encode()) % buckets for w in known), "<u4", len(known))
            by_bucket: dict[int, list[str]] = defaultdict(list)
            for word, bucket in zip(known, bucket_of.tolist()):
                by_bucket[bucket].append(word)
            rows = [(-1, _pack_numbers(np.concatenate(texts)), _pack_numbers(bucket_of))]
            rows += [(b, _pack(json.dumps(words).encode()), None) for b, words in by_bucket.items()]
            bucket, data, of = zip(*rows)
            ends = pa.array([0] + [len(texts)] * len(rows), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([place] * len(rows), pa.int64()), pa.array(bucket, pa.int32()),
                 pa.array(data, pa.binary()), pa.array(of, pa.binary()),
                 pa.ListArray.from_arrays(ends, part.column("doc_id")),
                 pa.ListArray.from_arrays(ends, pa.array([len(t) for t in texts], pa.int32()))],
                ["slice", "bucket", "data", "bucket_of", "doc_id", "n_words"])
            del known, texts, by_bucket, bucket_of
            _free_memory()

    return docs.select("doc_id", "text").mapInArrow(
        run, f"slice long, bucket int, data binary, bucket_of binary, doc_id array<{kind}>, n_words array<int>")


def _stored_by_slice(rows: DataFrame, buckets: int) -> DataFrame:
    """``rows`` as a stored table that needs no shuffle to be joined on ``slice``."""
    spark, folder = rows.sparkSession, work_path(rows.sparkSession, "numbered-words")
    name = f"numbered_words_{folder[-12:]}"
    rows.write.bucketBy(buckets, "slice").option("path", folder).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files are outside the warehouse
    return stored


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs`` (doc_id, text).

    The ids are those of the byte-level tokenizer without begin or end tokens, truncation and
    padding.  A null text counts as empty and has no ids.  Repeated rows are encoded as often
    as they occur; other columns are ignored.  ``tokenizer_file`` must be readable on the
    driver.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = _stored_by_slice(numbered_words(docs, tokenizer_file, buckets), buckets)
    content = spark.sparkContext.broadcast(Tokenizer.from_file(tokenizer_file).to_str())

    def encode(words: pa.Table) -> pa.Table:
        tokenizer = _tokenizer(content.value)
        known: dict[str, bytes] = {}
        out = []
        for data in words.column("data").to_pylist():
            own = json.loads(zstandard.decompress(data))
            for word in own:
                if word not in known:
                    known[word] = np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
            ids = [known[word] for word in own]
            out.append((_pack_numbers(np.frombuffer(b"".join(ids), "<u4")),
                        _pack_numbers(np.array([len(i) // 4 for i in ids]))))
        ids, sizes = zip(*out)
        _free_memory()
        return pa.table({"slice": words.column("slice"), "bucket": words.column("bucket"),
                         "ids": pa.array(ids, pa.binary()), "sizes": pa.array(sizes, pa.binary())})

    def join(texts: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("bucket")
        row = texts.to_pylist()[0]
        at = np.argsort(_numbers(row["bucket_of"]), kind="stable")  # numbers in the order of the words' ids
        parts = {c: np.concatenate([np.zeros(0, "<u4"), *map(_numbers, words.column(c).to_pylist())])
                 for c in ("ids", "sizes")}
        ends = np.concatenate([[0], np.cumsum(parts["sizes"], dtype=np.int64)])
        place = np.empty(len(at), np.int32)
        place[at] = np.arange(len(at))
        used = place[_numbers(row["data"])]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(parts["ids"].view("<i4")))
        ids = lists.take(pa.array(used)).flatten()
        before = np.concatenate([[0], np.cumsum(parts["sizes"][used], dtype=np.int64)])
        _free_memory()
        text_ends = before[np.concatenate([[0], np.cumsum(row["n_words"], dtype=np.int64)])]
        return pa.table({"doc_id": texts.column("doc_id").combine_chunks().flatten(),
                         "ids": pa.ListArray.from_arrays(pa.array(text_ends, pa.int32()), ids)})

    encoded = stored.filter("bucket >= 0").select("slice", "bucket", "data").groupBy("bucket").applyInArrow(
        encode, "slice long, bucket int, ids binary, sizes binary")
    return stored.filter("bucket = -1").groupBy("slice").cogroup(encoded.groupBy("slice")).applyInArrow(
        join, f"doc_id {kind}, ids array<int>")


def vocabulary_pieces(tokenizer: Tokenizer) -> pa.Array:
    """The bytes that each id of a byte-level vocabulary stands for; empty for unused ids."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}  # the vocabulary writes each byte as one printable letter
    letters |= {chr(256 + i): b for i, b in zip(count(), (b for b in range(256) if b not in plain))}
    known = tokenizer.get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(known.values()) + 1)
    for piece, i in known.items():
        own = all(c in letters for c in piece)
        pieces[i] = bytes(letters[c] for c in piece) if own else piece.encode()
    return pa.array(pieces, pa.binary())


def _id_slices(batches) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``SLICE_IDS`` ids; an array is never cut."""
    for batch in batches:
        piece = batch.column("ids").offsets.to_numpy()[:-1] // SLICE_IDS
        starts = np.flatnonzero(np.diff(piece, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, what the ids stand for, special tokens included.

    Bytes that aren't UTF-8 become U+FFFD.  Ids outside the vocabulary and null ids stand for
    nothing; a null array gives a null text.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(
        vocabulary_pieces(Tokenizer.from_file(tokenizer_file)))
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches):
        table = pieces.value
        for batch in _id_slices(batches):
            lists = batch.column("ids")
            first, last = lists.offsets[0].as_py(), lists.offsets[-1].as_py()
            ids = lists.values[first:last].fill_null(-1).to_numpy(zero_copy_only=False)
            known = pa.array(ids, pa.int32(), mask=(ids < 0) | (ids >= len(table)))
            found = table.take(known).fill_null(b"")
            sizes = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1, found.offset * 4)
            data = found.buffers()[2]
            data = data.to_pybytes() if data else b""
            ends = sizes[lists.offsets.to_numpy() - first].tolist()
            texts = [data[a:b].decode("utf-8", "replace") if ok else None
                     for a, b, ok in zip(ends, ends[1:], lists.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
