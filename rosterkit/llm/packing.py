"""Pack tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and one shorter first piece.
Full pieces are sequences of their own.  The shorter ones are packed in levels: each group
of pieces is packed best-fit on its own and its nearly full sequences are final; the least
filled ones go up a tree, where several groups' sequences are packed together as items,
again best-fit, until one group is left.

Best-fit leaves at most one sequence of half the length or less in a group, as two of them
would have been put together, and any merge needs such a one.  So a group hands up a fixed
number of its least filled sequences, and no task ever holds more than its own group.
"""

from __future__ import annotations

import json
import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterkit.llm.text_columns import slices
from rosterkit.llm.token_ids import vocabulary_pieces
from rosterkit.session import work_path

GROUP_ROWS = 250_000  # pieces packed by one task
HANDED_UP = 32  # least filled sequences of a group that go up the tree
FAN_IN = 8
#: How the byte-level pre-tokenizer splits a text.
_PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Outside these blocks, letters were added to Unicode lately, which not all libraries know.
_RECENT = re.compile("[^\x00-\u052f\u2000-\u20ff]")


def _ranked_encoding(content: str) -> tiktoken.Encoding | None:
    """A faster encoder of the same ids for a vocabulary numbered in the order of its merges."""
    model = json.loads(content)["model"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    tokenizer = Tokenizer.from_str(content)
    special = set(tokenizer.get_added_tokens_decoder())
    pieces = vocabulary_pieces(tokenizer).to_pylist()
    return tiktoken.Encoding("ranked", pat_str=_PRE_TOKENS, special_tokens={}, mergeable_ranks={
        piece: i for i, piece in enumerate(pieces) if i not in special})


@lru_cache(1)  # a Python worker runs many tasks
def _ids(content: str):
    """A function from a text to its token ids as little-endian unsigned 32-bit bytes."""
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def encode(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    ranked = _ranked_encoding(content)

    def ids(text: str) -> bytes:
        if ranked is None or any(s in text for s in special) or not text.isascii() and _RECENT.search(text):
            return encode(text)
        try:
            return ranked.encode_to_numpy(text).astype("<u4").tobytes()
        except ValueError:  # its pattern can't match hundreds of thousands of white space characters
            return encode(text)

    return ids


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, length: int, end_id: int) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids_crc32."""
    content = docs.sparkSession.sparkContext.broadcast(Tokenizer.from_file(tokenizer_file).to_str())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        ids = _ids(content.value)
        for part in slices(batches):
            rows = []
            for row, text in enumerate(part.column("text").to_pylist()):
                data = ids(text or "") + end
                n = len(data) // 4
                cuts = [0, *range(n % length or length, n + 1, length)]
                rows += [(row, k, a, b - a, zlib.crc32(data[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            row, piece, start, size, crc = (pa.array(x) for x in zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(row), piece.cast(pa.int32()), start, size, crc],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and offset, and the fill of every bin."""
    order = np.argsort(-sizes, kind="stable")
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[list[int]] = [[] for _ in range(length + 1)]
    free, fill = 0, []  # bit r of free: some bin has room r
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        fits = free >> size
        if fits:
            r = size + (fits & -fits).bit_length() - 1
            b = room[r].pop()
            if not room[r]:
                free ^= 1 << r
        else:
            r, b = length, len(fill)
            fill.append(0)
        bins[i], offsets[i] = b, fill[b]
        fill[b] += size
        if r > size:
            room[r - size].append(b)
            free |= 1 << (r - size)
    return bins, offsets, np.array(fill, np.int64)


def pack_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs ``length`` of 1 to ``length`` each.

    ``pieces`` is read more than once, so it should be a stored table.
    """
    spark = pieces.sparkSession
    folder = work_path(spark, "packing")
    full = pieces.filter(F.col("length") == length)
    short = pieces.filter(F.col("length") < length)
    groups = max(1, -(-short.count() // GROUP_ROWS))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bins, rows["offset"], fill = best_fit(rows["length"].to_numpy(), length)
        rows["sequence_id"] = (rows["_group"].to_numpy() << 32) | bins
        rows["fill"] = fill[bins]
        return rows

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = short.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    (dealt.groupBy("_group").applyInPandas(
        pack, f"{columns}, _group long, offset long, sequence_id long, fill long")
     .write.parquet(f"{folder}/level-0"))
    packed = spark.read.parquet(f"{folder}/level-0")
    moves = _merge_up(packed, groups, length) if groups > 1 else None
    if moves is not None:  # at most HANDED_UP rows for each group
        packed = packed.join(F.broadcast(moves), "sequence_id", "left").select(
            *pieces.columns, F.coalesce("into", "sequence_id").alias("sequence_id"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
    alone = full.select(*pieces.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                        F.lit(0).cast("long").alias("offset"))
    return packed.select(*pieces.columns, "sequence_id", "offset").unionByName(alone)


def _merge_up(packed: DataFrame, groups: int, length: int) -> DataFrame:
    """Where the sequences that groups hand up go: sequence_id, into, shift."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        # rows: sequences with the sequence they are in so far; those of one are one item
        items = rows.groupby("into", sort=True)["fill"].sum()
        if len(items) > FAN_IN * HANDED_UP:
            items = items.nsmallest(FAN_IN * HANDED_UP)
        bins, offsets, _ = best_fit(items.to_numpy(), length)
        head = pd.Series(items.index).groupby(bins).first()
        target = pd.Series(head.loc[bins].to_numpy(), items.index)
        shift = pd.Series(offsets, items.index)
        moved = rows["into"].isin(items.index)
        old = rows.loc[moved, "into"]
        rows.loc[moved, "shift"] += old.map(shift).to_numpy()
        rows.loc[moved, "into"] = old.map(target).to_numpy()
        rows["_group"] //= FAN_IN
        return rows

    least = packed.groupBy("_group", "sequence_id").agg(F.first("fill").alias("fill"))
    rows = least.groupBy("_group").applyInPandas(
        lambda g: g.nsmallest(HANDED_UP, "fill"), "_group long, sequence_id long, fill long")
    rows = rows.select("_group", "sequence_id", "fill", F.col("sequence_id").alias("into"),
                       F.lit(0).cast("long").alias("shift")).withColumn(
                           "_group", F.floor(F.col("_group") / FAN_IN))
    while True:
        rows = rows.groupBy("_group").applyInPandas(
            merge, "_group long, sequence_id long, fill long, into long, shift long").checkpoint()
        groups = -(-groups // FAN_IN)
        if groups == 1:
            return rows.select("sequence_id", "into", "shift")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024,
                   end_id: int = 2) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them into sequences of ``length`` tokens.

    Every document ends with ``end_id``; a null text counts as empty, so it is that one
    token.  Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit numbers), ``sequence_id`` and ``offset``.  Repeated rows are packed as often as
    they occur; other columns are ignored.
    """
    folder = work_path(docs.sparkSession, "pieces")
    tokenized_pieces(docs, tokenizer_file, length, end_id).write.parquet(folder)
    return pack_pieces(docs.sparkSession.read.parquet(folder), length)
