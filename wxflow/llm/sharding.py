"""Globally shuffled, equally sized shards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxflow.llm.common import documents, free_name, groups_of, saved, ship

ship(__name__)

#: Bytes of text and rows that a bucket holds on average; one task shuffles a bucket in memory.
BUCKET_BYTES = 32 << 20
BATCH_ROWS = 2_000


def shuffle_buckets(docs: DataFrame, names: tuple[str, str], text: str, seed: int, buckets: int) -> DataFrame:
    """Scatter the rows over buckets by a seeded hash and shuffle each bucket.

    Adds the bucket and the row's place in it under the two names given. The
    order depends on the rows and the seed alone, so a repeated task gives it again.
    """
    key = free_name(docs, "scatter_key")
    scattered = docs.withColumn(key, F.xxhash64(F.lit(seed), *docs.columns)).repartition(buckets, key)

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        bucket = TaskContext.get().partitionId()
        rows = pa.Table.from_batches(held)
        # Rows arrive in any order; the same start makes the same shuffle.
        start = np.argsort(rows.column(key).to_numpy(), kind="stable")
        # NumPy's permutation is a Fisher-Yates shuffle.
        order = start[np.random.default_rng([seed, bucket]).permutation(len(start))]
        rows = rows.drop_columns([key])
        for first in range(0, len(order), BATCH_ROWS):
            part = rows.take(pa.array(order[first : first + BATCH_ROWS])).combine_chunks()
            places = pa.array(np.arange(first, first + part.num_rows, dtype=np.int64))
            part = part.append_column(names[0], pa.array([bucket] * part.num_rows, pa.int64()))
            yield from part.append_column(names[1], places).to_batches()

    added = [T.StructField(name, T.LongType()) for name in names]
    return scattered.mapInArrow(shuffle, T.StructType([*docs.schema.fields, *added]))


def shuffled_shards(
    docs: DataFrame, shards: int = 16, text: str = "text", seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """All rows with ``shard`` and ``slot``, in a random order over the whole table.

    The first pass scatters the rows into buckets that fit in memory, the
    second shuffles each bucket and writes it to the shared checkpoint folder.
    The buckets one after another are the new order, and every shard is a
    stretch of it, so shards differ by at most one row and a shard's files can
    be written without moving rows again (``write_shards``). Slots count from 0
    in each shard. Rows with null values or equal to others are ordinary rows;
    with fewer rows than shards some shards are empty.
    """
    names = free_name(docs, "bucket"), free_name(docs, "place")
    bucket, place = names
    rows = saved(shuffle_buckets(docs, names, text, seed, groups_of(docs, text, bucket_bytes)), "buckets")
    sizes = rows.groupBy(bucket).agg(F.count("*").alias("n"))
    earlier = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = free_name(docs, "rows_before")
    starts = sizes.select(bucket, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    n_rows = max(1, rows.count())
    shard = F.expr(f"((`{before}` + `{place}` + 1) * {shards} - 1) div {n_rows}")
    slot = F.expr(f"`{before}` + `{place}` - (CAST(shard AS long) * {n_rows}) div {shards}")
    return (
        # One number for each BUCKET_BYTES, so even a very large table's starts are small.
        rows.join(F.broadcast(starts), bucket)
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", slot)
        .drop(bucket, place, before)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, ``shard=<number>``; ``slot`` gives the order."""
    sharded.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(documents(spark, tables_dir)).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
