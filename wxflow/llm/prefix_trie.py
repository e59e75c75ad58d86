"""The trie of conversations that begin with the same turns.

A conversation is a path: one fixed-width record per turn, made of a digest of
its role and text and of the text's length. Paths are kept in containers under
trie heads. A container that grows too large is burst: its paths move into new
containers, one for each next turn. What remains is sorted and swept into nodes
by one task per container, and the nodes above all containers are added up from
what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wxflow.llm.common import saved, ship

ship(__name__)

#: Bytes of a turn's record: 16 of its digest, 4 of its text's length.
TURN = 20
#: Bytes of paths that a container may hold before it is burst.
CONTAINER_BYTES = 1 << 20
#: Bytes of member ids written into one row before they are digested.
ID_BYTES = 1 << 20
#: Nodes in a batch of results.
BATCH_NODES = 10_000
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

#: A node of the trie. ``node`` and ``parent`` are digests of the turns that lead there.
NODES = (
    "node string, parent string, container string, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, turn_bytes long, state string"
)


def turn_record(role: Column, text: Column) -> Column:
    """A turn as ``TURN`` bytes in hexadecimal; null role or text counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    size = F.octet_length(text)
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text))
    return F.concat(digest, F.lpad(F.hex(size), 8, "0"))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path`` (its turns' records in order) of every conversation.

    Turns come in the order of ``turn``, null first; among equal ones the record decides.
    """
    records = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct("turn", turn_record(F.col("role"), F.col("text")).alias("record")).alias("turn")
    )
    ordered = F.sort_array(F.collect_list("turn"))
    return records.groupBy("conv_id").agg(F.unhex(F.array_join(ordered["record"], "")).alias("path"))


def continued_paths(paths: DataFrame, family: int = 5, most_shared: int = 9) -> DataFrame:
    """Let conversations go on from the opening of the first one of their family.

    Conversation ``c`` belongs to ``c - c % family``. Its first ``h`` turns give
    way to those of that one (fewer if it has fewer, none if it is absent),
    where ``h`` is the CRC-32 of its number as text modulo ``most_shared``.
    """
    head = F.col("conv_id") - F.pmod("conv_id", F.lit(family))
    shared = (F.crc32(F.col("conv_id").cast("string")) % most_shared * TURN).cast("int")
    openings = paths.where(head == F.col("conv_id")).select(
        F.col("conv_id").alias("family"), F.substring("path", 1, TURN * (most_shared - 1)).alias("opening")
    )
    return (
        paths.select("conv_id", "path", head.alias("family"), shared.alias("shared"))
        .join(openings, "family", "left")
        .select(
            "conv_id",
            F.concat(
                F.coalesce(F.expr("substring(opening, 1, shared)"), F.lit(b"")), F.expr("substring(path, shared + 1)")
            ).alias("path"),
        )
    )


def distinct_paths(paths: DataFrame) -> DataFrame:
    """One row per different path: ``path``, ``n`` members, ``low`` (smallest id) and ``ends_sha256``.

    The digest covers all members' ids in numerical order. A path may belong to
    any share of all conversations, so its ids are sorted and written out in
    pieces by many tasks, and one task only digests the finished pieces.
    """
    members = saved(paths.select(F.md5("path").alias("key"), "conv_id"), "trie-members")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, size = None, [], 0
        for batch in batches:
            for new, number in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if new != key or size > ID_BYTES:
                    if ids:
                        yield _piece(key, ids)
                    key, ids, size = new, [], 0
                ids.append(number)
                size += 12
        if ids:
            yield _piece(key, ids)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, count, low, out = None, None, 0, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["key"] != key:
                    if key is not None:
                        out.append((key, count, low, state.hexdigest()))
                    key, state, count, low = row["key"], hashlib.sha256(), 0, row["low"]
                else:
                    state.update(b",")
                state.update(row["ids"].encode())
                count += row["n"]
            if len(out) > BATCH_NODES:
                yield _rows(out, ENDS)
                out = []
        if key is not None:
            yield _rows([*out, (key, count, low, state.hexdigest())], ENDS)

    pieces = (
        members.repartitionByRange("key", "conv_id")
        .sortWithinPartitions("key", "conv_id")
        .mapInArrow(write, "key string, low long, n long, ids string")
    )
    ends = (
        pieces.repartition("key")
        .sortWithinPartitions("key", "low")
        .mapInArrow(digest, "key string, n long, low long, ends_sha256 string")
    )
    return paths.groupBy("path").agg(F.md5("path").alias("key")).join(ends, "key").drop("key")


ENDS = pa.schema([("key", pa.string()), ("n", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])


def _piece(key: str, ids: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"key": [key], "low": [ids[0]], "n": [len(ids)], "ids": [",".join(map(str, ids))]}
    )


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths begin with in common."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // TURN
    return int((np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)).argmax()) // TURN


def containers(paths: DataFrame, container_bytes: int = CONTAINER_BYTES) -> DataFrame:
    """Put every path into a container: ``head`` (turns that lead to it) and ``container`` (their digest).

    All paths start in one container under the root. One that holds more than
    ``container_bytes`` and different paths is burst by the first turn that
    tells them apart. A path that ends where its container is burst stays
    behind alone, marked ``ended``: other containers lie under the same head.
    """

    @F.pandas_udf("long")
    def stem(low: pd.Series, high: pd.Series) -> pd.Series:
        """What the first and the last path of a container share, all between them share too."""
        return pd.Series([shared_turns(a, b) for a, b in zip(low, high)], dtype="int64")

    spread = paths.withColumn("head", F.lit(0).cast("long")).withColumn("container", F.md5(F.lit(b"")))
    settled, columns = [], [*paths.columns, "head", "container"]
    while True:
        sizes = spread.groupBy("container").agg(
            F.sum(F.octet_length("path") + TURN).alias("size"), F.min("path").alias("low"), F.max("path").alias("high")
        )
        burst = saved(
            sizes.where((F.col("size") > container_bytes) & (F.col("low") < F.col("high"))).select(
                "container", stem("low", "high").alias("stem")
            ),
            "trie-bursts",
        )
        settled.append(spread.join(burst, "container", "left_anti").select(*columns, F.lit(False).alias("ended")))
        if burst.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        ended = F.octet_length("path") == F.col("stem") * TURN
        head = F.when(ended, F.col("stem")).otherwise(F.col("stem") + 1)
        moved = saved(
            spread.join(burst, "container").select(*paths.columns, head.alias("head"), ended.alias("ended")), "trie-moved"
        ).withColumn("container", F.md5(F.expr(f"substring(path, 1, cast(head * {TURN} as int))")))
        settled.append(moved.where("ended").select(*columns, "ended"))
        spread = moved.where("not ended").select(*columns)


@dataclass(slots=True)
class _Node:
    """A node while its container is swept."""

    depth: int
    low: int
    turn_bytes: int
    convs: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str = NO_MEMBERS
    n_children: int = 0
    children: list[_Node] = field(default_factory=list)


class _Sweep:
    """Turns the sorted paths of one container after another into nodes.

    Only the nodes on the current path are open. A closed node waits with its
    parent, whose smallest member is known when it closes too.
    """

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.open: list[_Node] = []
        self.container, self.path, self.head = None, b"", 0

    def add(self, path: bytes, n: int, low: int, ends: str, head: int, container: str, ended: bool) -> None:
        if container != self.container:
            self.finish()
            self.container, self.path, self.head = container, path, head
            size = int.from_bytes(path[TURN * head - 4 : TURN * head], "big") if head else 0
            self.open = [_Node(head, low, size)]
        shared = shared_turns(self.path, path)
        while self.open[-1].depth > shared:
            self._close()
        for depth in range(self.open[-1].depth + 1, len(path) // TURN + 1):
            self.open.append(_Node(depth, low, int.from_bytes(path[TURN * depth - 4 : TURN * depth], "big")))
        node = self.open[-1]
        node.convs, node.low, node.ends = n, min(node.low, low), ends
        self.path = path
        if ended:
            # The node itself is added up from all containers under it.
            self._above(head + 1, n, low, 0, 0, ends)
            self.open = []

    def _close(self) -> _Node:
        node = self.open.pop()
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * node.turn_bytes
        for child in node.children:
            self._row(child, None, node.low, "done")
        node.n_children, node.children = len(node.children), []
        if self.open:
            parent = self.open[-1]
            parent.convs += node.convs
            parent.leaves += node.leaves
            parent.saved += node.saved
            parent.low = min(parent.low, node.low)
            parent.children.append(node)
        return node

    def _row(self, node: _Node, parent: str | None, parent_low: int | None, state: str) -> None:
        self.rows.append(
            (None, parent, self.container, node.low, node.depth, parent_low, node.convs, node.n_children, node.leaves,
             node.saved, node.ends, node.turn_bytes, state)
        )

    def finish(self) -> None:
        """Close the container; its top node still has to meet its parent."""
        top = None
        while self.open:
            top = self._close()
        if top is None:
            return
        if self.head:
            parent = self._above(self.head, top.convs, top.low, top.leaves, top.saved, None)
            self._row(top, parent, None, "top")
        else:
            self._row(top, None, None, "done")

    def _above(self, levels: int, convs: int, low: int, leaves: int, saved: int, ends: str | None) -> str:
        """Pass a share on to each of the first ``levels`` nodes of the path; returns the last one's digest."""
        state, parent = hashlib.md5(), None
        for depth in range(levels):
            record = self.path[TURN * (depth - 1) : TURN * depth] if depth else b""
            state.update(record)
            node = state.copy().hexdigest()
            size = int.from_bytes(record[-4:], "big")
            own = ends if depth == levels - 1 else None
            self.rows.append(
                (node, parent, self.container, low, depth, None, convs, 0, leaves, saved, own, size, "share")
            )
            parent = node
        return parent


def swept_nodes(paths: DataFrame) -> DataFrame:
    """The nodes of all containers, and what each container adds to the nodes above it."""
    schema = to_arrow_schema(StructType.fromDDL(NODES))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _Sweep()
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                state.add(*row)
                if len(state.rows) > BATCH_NODES:
                    yield _rows(state.rows, schema)
                    state.rows = []
        state.finish()
        if state.rows:
            yield _rows(state.rows, schema)

    columns = ["path", "n", "low", "ends_sha256", "head", "container", "ended"]
    dealt = paths.select(*columns).repartition("container").sortWithinPartitions("container", "path")
    return dealt.mapInArrow(sweep, NODES)


def upper_nodes(shares: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes above all containers, added up from the containers' shares.

    What such a node saves itself is known only after adding up. It is credited
    to one container below it, so that a running total up each container's
    stem gives every node the savings of all nodes under it exactly once.
    """
    nodes = saved(
        shares.groupBy("node").agg(
            F.first("parent").alias("parent"),
            F.first("depth").alias("depth"),
            F.first("turn_bytes").alias("turn_bytes"),
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("below"),
            F.coalesce(F.max("ends_sha256"), F.lit(NO_MEMBERS)).alias("ends_sha256"),
            F.min("container").alias("credited"),
        ),
        "trie-upper-nodes",
    )
    own = F.when(F.col("container") == F.col("credited"), (F.col("n_convs") - 1) * F.col("turn_bytes")).otherwise(0)
    upward = Window.partitionBy("container").orderBy(F.desc("depth"))
    stems = (
        shares.select("node", "container")
        .join(nodes.select("node", "credited", "n_convs", "turn_bytes", "depth"), "node")
        .select("node", F.sum(own).over(upward).alias("credit"))
    )
    credits = stems.groupBy("node").agg(F.sum("credit").alias("credit"))
    children = (
        nodes.select("parent").unionByName(tops.select("parent")).groupBy("parent").agg(F.count("*").alias("n_children"))
    )
    return (
        nodes.join(credits, "node")
        .join(children.withColumnRenamed("parent", "node"), "node")
        .withColumn("saved_tokens", F.col("below") + F.col("credit"))
    )


def path_trie(paths: DataFrame, container_bytes: int = CONTAINER_BYTES) -> DataFrame:
    """The nodes of the trie over ``conv_id`` and ``path`` rows, with the columns of ``conversation_trie``."""
    distinct = saved(distinct_paths(paths), "trie-paths")
    swept = saved(swept_nodes(containers(distinct, container_bytes)), "trie-swept")
    tops = swept.where("state = 'top'")
    upper = saved(upper_nodes(swept.where("state = 'share'"), tops), "trie-upper")
    lows = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_low"))
    below = (
        tops.unionByName(upper, allowMissingColumns=True)
        .join(lows, "parent", "left")
        .withColumn("parent_conv_id", F.col("parent_low"))
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return swept.where("state = 'done'").select(*columns).unionByName(below.select(*columns))


def conversation_trie(turns: DataFrame, container_bytes: int = CONTAINER_BYTES) -> DataFrame:
    """The trie of all continued conversations: one row for each different beginning.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns
    are ignored. Conversations go on from their family's opening (see
    ``continued_paths``). Returns for each node ``conv_id`` (its smallest
    member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (bytes of text that members share, over the
    subtree) and ``ends_sha256`` (a digest of the members that end there).

    Rows without a ``conv_id`` are left out; null roles and texts count as
    empty; repeated rows are turns of their own; an empty table has no nodes.
    A conversation is held as one value of 20 bytes a turn, whatever the
    length of its texts.
    """
    paths = saved(continued_paths(saved(conversation_paths(turns), "conversation-paths")), "continued-paths")
    return path_trie(paths, container_bytes)


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of a tables folder's conversations."""
    return conversation_trie(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
