"""Packing tokenised documents into training sequences."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow.llm.common import documents, groups_of, ship
from wxflow.llm.tokens import load_tokenizer

ship(__name__)

#: Bytes of text and rows that a group of documents holds on average.
GROUP_BYTES = 32 << 20
#: Bytes of token ids in one batch of results.
BATCH_BYTES = 4 << 20

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class CapacityTree:
    """A tournament over bins: every inner node holds the larger free space of its two halves."""

    def __init__(self, bins: int, capacity: int) -> None:
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put an item of that size into the first bin with room for it and return the bin."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            node += free[node] < size
        found = node - self.leaves
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return found


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item when the largest items go first, each into the first bin that has room."""
    tree = CapacityTree(len(sizes), capacity)
    bins = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bins[item] = tree.place(sizes[item])
    return bins


def pack_group(docs: list[tuple[int | None, bytes]], length: int) -> Iterator[tuple]:
    """Cut one group's documents (id, token ids as bytes) and give every piece a sequence and an offset.

    Whole stretches of ``length`` tokens are sequences of their own; what is
    left of each document is packed. Yields doc_id, start, ids, doc_tokens,
    the sequence's number within the group, and the offset.
    """
    docs = sorted(docs, key=lambda d: (-(len(d[1]) // 4 % length), d[0] is None, d[0] or 0, d[1]))
    rests = [len(ids) // 4 % length for _, ids in docs]
    bins = first_fit_decreasing([r for r in rests if r], length)
    used = [0] * len(bins)
    sequence = max(bins, default=-1) + 1
    packed = iter(bins)
    for (doc_id, ids), rest in zip(docs, rests):
        tokens = len(ids) // 4
        for start in range(0, tokens - rest, length):
            yield doc_id, start, ids[4 * start : 4 * (start + length)], tokens, sequence, 0
            sequence += 1
        if rest:
            into = next(packed)
            yield doc_id, tokens - rest, ids[4 * (tokens - rest) :], tokens, into, used[into]
            used[into] += rest


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    length: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``length`` tokens.

    A document is its token ids and a closing id 0. One row per piece:
    ``doc_id``, ``start`` (tokens of its document before it), ``ids`` (unsigned
    32-bit little-endian numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (its place in the sequence).

    Documents are dealt at random, by a hash, into groups of about
    ``group_bytes`` of text and rows, and each group is packed on its own by one task,
    so no task's memory grows with the corpus. A null text counts as empty and
    yields the closing id alone; repeated rows are packed as often as they
    occur; an empty table gives no pieces. ``tokenizer_dir`` defaults to the
    environment's TOKENIZER_DIR and must be readable on the executors.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    groups = groups_of(rows, "text", group_bytes)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(folder)
        group = [
            (key, encode(value) + b"\0\0\0\0")
            for batch in batches
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1))
            for value in [value.as_py()]
        ]
        first = TaskContext.get().partitionId() << 40
        out, held = [], 0
        for piece in pack_group(group, length):
            out.append(piece)
            held += len(piece[2])
            if held > BATCH_BYTES:
                yield _as_batch(out, first)
                out, held = [], 0
        if out:
            yield _as_batch(out, first)

    spread = rows.repartition(groups, F.xxhash64("doc_id", "text"))
    return spread.mapInArrow(pack, PIECES)


def _as_batch(pieces: list[tuple], first_sequence: int) -> pa.RecordBatch:
    ids, starts, tokens, totals, sequences, offsets = zip(*pieces)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()),
            pa.array(starts, pa.int64()),
            pa.array(tokens, pa.binary()),
            pa.array(totals, pa.int64()),
            pa.array(np.array(sequences, dtype=np.int64) + first_sequence),
            pa.array(offsets, pa.int64()),
        ],
        names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
    )


def packed_pieces(spread: DataFrame) -> DataFrame:
    """The pieces with their length and checksum instead of their ids."""
    return spread.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packed_pieces(pack_documents(documents(spark, tables_dir)))
