"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxflow.llm.common import documents, free_name, saved, ship
from wxflow.llm.components import connected_components

ship(__name__)

BITS = 64
HASH_SEED = 42
#: Reference fingerprints whose distances fill a fingerprint's row of the distance table.
PIVOTS = 8
#: Shingle hashes turned into bits at a time, which bounds memory for long texts.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text as an unsigned 64-bit number; zero without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), CHUNK):
        octets = hashes[start : start + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, column: str, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Add each document's fingerprint as a signed 64-bit number, keeping all columns."""
    place = docs.columns.index(text)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).cast(pa.binary())
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(prints.view(np.int64))], names=[*batch.schema.names, column]
            )

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(column, T.LongType())]))


def _pivot_distances(fp: Column) -> Column:
    """Hamming distances to the reference fingerprints, one byte each in a long."""
    far = [F.bit_count(fp.bitwiseXOR(F.xxhash64(F.lit(i)))).cast("long") for i in range(PIVOTS)]
    return reduce(Column.bitwiseOR, [F.shiftleft(d, 8 * i) for i, d in enumerate(far)])


def _keys(fp: Column, max_distance: int) -> Column:
    """Two fingerprints within the distance agree on at least one of these keys.

    The bits are cut into ``max_distance + 2`` blocks. At most ``max_distance``
    of them differ, so two agree; there is a key for each two blocks.
    """
    blocks = max_distance + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return F.array(
        *(
            F.struct(
                F.lit(n).alias("pair"),
                fp.bitwiseAND(F.lit((a | b) - (1 << BITS) * ((a | b) >> (BITS - 1)))).alias("bits"),
            )
            for n, (a, b) in enumerate(combinations(masks, 2))
        )
    )


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs of distinct fingerprints (``node`` < ``other``) at most ``max_distance`` bits apart.

    ``prints`` has one column, ``fingerprint``, without repeats. Two
    fingerprints meet when they agree on two blocks of bits, which all close
    ones do. The distance table then discards a pair as soon as the two differ
    by more than ``max_distance`` from one of the reference fingerprints, as
    the triangle inequality allows, and the survivors' own distance decides.
    """
    table = prints.select(
        "fingerprint",
        _pivot_distances(F.col("fingerprint")).alias("far"),
        F.explode(_keys(F.col("fingerprint"), max_distance)).alias("key"),
    )

    def coordinate(side: str, i: int) -> Column:
        return F.shiftrightunsigned(F.col(f"{side}.far"), 8 * i).bitwiseAND(F.lit(255))

    near = [F.abs(coordinate("a", i) - coordinate("b", i)) <= max_distance for i in range(PIVOTS)]
    bits_apart = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    return (
        table.alias("a")
        .join(
            table.alias("b"),
            reduce(
                Column.__and__,
                [
                    F.col("a.key.pair") == F.col("b.key.pair"),
                    F.col("a.key.bits") == F.col("b.key.bits"),
                    F.col("a.fingerprint") < F.col("b.fingerprint"),
                    *near,
                    bits_apart <= max_distance,
                ],
            ),
        )
        .select(F.col("a.fingerprint").alias("node"), F.col("b.fingerprint").alias("other"))
        .distinct()
    )


def fingerprint_groups(rows: DataFrame, max_distance: int = 3) -> DataFrame:
    """``fingerprint`` and ``component`` (a fingerprint of the group) for every distinct fingerprint of ``rows``."""
    prints = rows.select("fingerprint").distinct()
    labels = connected_components(fingerprint_links(prints, max_distance))
    return prints.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component")
    )


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id among the documents that a chain of
    links reaches, null ids aside. Copies share a fingerprint, so they meet in
    an aggregation and never as pairs. A null or blank text has fingerprint
    zero and is linked like any other; repeated rows are returned as often as
    they occur; an empty table gives an empty result.
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = saved(with_fingerprints(narrow, "fingerprint", "text", shingle_words).drop("text"), "fingerprints")
    groups = saved(fingerprint_groups(rows, max_distance), "fingerprint-groups")
    lowest = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("low")).join(groups, "fingerprint")
    named = groups.join(lowest.groupBy("component").agg(F.min("low").alias("component_id")), "component")
    return rows.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """The documents with one row left of each near-duplicate group, all columns kept.

    The row with the smallest id stays (null ids last; among equal ids any one).
    """
    mark, tag = free_name(docs, "fingerprint"), free_name(docs, "row_tag")
    rows = saved(
        with_fingerprints(docs, mark, text, shingle_words).withColumn(tag, F.monotonically_increasing_id()),
        "fingerprinted",
    )
    keys = rows.select(
        F.col(mark).alias("fingerprint"),
        F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col(tag).alias("tag")).alias("row"),
    )
    groups = fingerprint_groups(keys, max_distance)
    first = keys.groupBy("fingerprint").agg(F.min("row").alias("row"))
    winners = first.join(groups, "fingerprint").groupBy("component").agg(F.min("row").alias("row"))
    return rows.join(winners.select(F.col("row.tag").alias(tag)), tag, "left_semi").select(*docs.columns)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    return near_duplicate_groups(documents(spark, tables_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
