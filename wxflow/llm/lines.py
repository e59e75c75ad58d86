"""Removing lines that repeat, exactly or nearly, across documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow.llm.bloom import blocked_filter, possible_members
from wxflow.llm.common import documents, free_name, given, saved

#: Lines at most this many edits apart are the same.
EDITS = 2
#: Lines with fewer characters are the same only if they are equal: a few edits make another line of them.
SHORTEST_LINE = 30
#: Characters whose numbers are compared before two lines are.
COUNTED = " acdehilmnoprstu"


def _segment(length: Column, number: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a segment when a line of that length is cut into EDITS + 1 even ones."""
    start = F.floor(length * number / (EDITS + 1)).cast("int")
    return start, F.floor(length * (number + 1) / (EDITS + 1)).cast("int") - start


def _probe(line: Column, length: Column, number: int, start: Column, size: Column) -> Column:
    """The key of a segment: the indexed line's length, the segment's number and its characters."""
    return F.xxhash64(length, F.lit(number), F.substring(line, start + 1, size))


def index_keys(line: Column) -> Column:
    """The keys of a line's own segments."""
    length = F.length(line)
    return F.array(*(_probe(line, length, i, *_segment(length, i)) for i in range(EDITS + 1)))


def probe_shifts() -> list[tuple[int, int, int]]:
    """(characters shorter, segment, places moved) for every way to find a similar line's segment."""
    return [
        (shorter, i, moved)
        for shorter in range(EDITS + 1)
        for i in range(EDITS + 1)
        for moved in range(max(-i, shorter - (EDITS - i)), min(i, shorter + (EDITS - i)) + 1)
    ]


def probe_keys(line: Column) -> Column:
    """The keys under which a line finds all lines within EDITS edits that are as long or shorter.

    One of the EDITS + 1 segments of such a line occurs in this one unchanged.
    How far it may have moved follows from the number of segments, and so of
    edits, on either side of it and from the difference in length.
    """
    keys = []
    for shorter, i, moved in probe_shifts():
        length = F.length(line) - shorter
        start, size = _segment(length, i)
        keys.append(_probe(line, length, i, start + moved, size))
    return F.array(*keys)


def _common_start(one: Column, two: Column) -> Column:
    """The number of characters that two different texts begin with alike, found by halving."""
    steps = F.array(*(F.lit(1 << i) for i in range(29, -1, -1)))
    return F.aggregate(
        steps, F.lit(0), lambda n, step: F.when(F.left(one, n + step) == F.left(two, n + step), n + step).otherwise(n)
    )


def _without_common_ends(one: Column, two: Column, margin: int) -> Column:
    """A struct of the texts ``a`` and ``b`` without what they begin and end with alike, ``margin`` characters aside."""

    def cut(a: Column, b: Column, same: Column) -> Column:
        after = F.greatest(same - margin, F.lit(0)) + 1
        return F.struct(
            F.reverse(F.substring(a, after, F.length(a))).alias("a"), F.reverse(F.substring(b, after, F.length(b))).alias("b")
        )

    backwards = given(_common_start(one, two), lambda same: cut(one, two, same))
    return given(backwards, lambda t: given(_common_start(t["a"], t["b"]), lambda same: cut(t["a"], t["b"], same)))


def letter_counts(line: Column) -> Column:
    """How often each of the COUNTED characters occurs, four bits each (so up to a multiple of 16)."""
    counts = [F.octet_length(line) - F.octet_length(F.replace(line, F.lit(c), F.lit(""))) for c in COUNTED]
    return reduce(
        Column.bitwiseOR, [F.shiftleft(n.bitwiseAND(F.lit(15)).cast("long"), 4 * i) for i, n in enumerate(counts)]
    )


def _letters_apart(one: Column, two: Column) -> Column:
    """The sum of differences between letter counts. An edit adds at most two to it."""

    def apart(bit: Column) -> Column:
        count = lambda letters: F.call_function("shiftrightunsigned", letters, bit).bitwiseAND(F.lit(15))
        return given(F.abs(count(one) - count(two)), lambda n: F.least(n, 16 - n))

    places = F.array(*(F.lit(4 * i) for i in range(len(COUNTED))))
    return F.aggregate(places, F.lit(0).cast("long"), lambda total, bit: total + apart(bit))


def edit_distance(one: Column, two: Column, most: int = EDITS) -> Column:
    """The edits between two texts, or ``most`` + 1 if there are more.

    Both texts are longer than ``most``. What they begin and end with alike is
    set aside. The band of the alignment matrix
    around its diagonal is one machine word: its bits say where the distance
    rises or falls down a column, and a few operations on the whole word give
    the next column (Hyyrö's banded form of Myers' bit-parallel algorithm).
    """
    band = 2 * most + 1
    full = F.lit((1 << band) - 1).cast("long")
    bit = lambda word, at: F.getbit(word, at).cast("int")

    def matches(a: Column, b: Column) -> Column:
        """For each character of b, which of the characters of a in its band are the same."""
        places = F.sequence(F.lit(0), F.size(b) - 1)
        same = lambda j, d: F.when((j + d >= most) & (F.get(a, j + (d - most)) == F.get(b, j)), 1 << d).otherwise(0)
        return F.transform(places, lambda j: reduce(Column.__add__, [same(j, d) for d in range(band)]).cast("long"))

    def advance(state: Column, same: Column, n: Column) -> Column:
        rises, falls = state["rises"], state["falls"]
        carried = (same.bitwiseAND(rises) + rises).bitwiseXOR(rises)
        level = carried.bitwiseOR(same).bitwiseOR(falls).bitwiseAND(full)

        def following(level: Column) -> Column:
            right_up = falls.bitwiseOR(level.bitwiseOR(rises).bitwiseXOR(full))
            right_down = level.bitwiseAND(rises)
            shifted = F.shiftright(level, 1)
            # The lowest cell of the band runs down to the last row and then along it.
            over = state["column"] + most - n
            along = F.greatest(F.lit(0), band - 2 - over)
            return F.struct(
                right_down.bitwiseOR(shifted.bitwiseOR(right_up).bitwiseXOR(full)).alias("rises"),
                shifted.bitwiseAND(right_up).alias("falls"),
                (
                    state["edits"]
                    + F.when(over < 0, 1 - bit(level, F.lit(band - 1))).otherwise(bit(right_up, along) - bit(right_down, along))
                ).alias("edits"),
                (state["column"] + 1).alias("column"),
            )

        return given(level, following)

    def count(a: Column, b: Column) -> Column:
        start = F.struct(
            F.lit(((1 << (most + 1)) - 1) << most).cast("long").alias("rises"),
            F.lit(0).cast("long").alias("falls"),
            F.lit(most).alias("edits"),
            F.lit(0).alias("column"),
        )
        return F.aggregate(matches(a, b), start, lambda s, x: advance(s, x, F.size(a)), lambda s: s["edits"])

    edits = given(
        _without_common_ends(one, two, most + 1),
        lambda t: given(
            F.struct(F.split(t["a"], "").alias("a"), F.split(t["b"], "").alias("b")), lambda c: count(c["a"], c["b"])
        ),
    )
    close = F.abs(F.length(one) - F.length(two)) <= most
    return F.when(one == two, 0).when(close, F.least(edits, F.lit(most + 1))).otherwise(most + 1)


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """The lines that can repeat, which blank short ones cannot: document key, line number, hashes and the line."""
    rows = docs.select("doc", F.posexplode(F.split(text, "\n", -1)).alias("number", "line"))
    return rows.where((F.length("line") >= SHORTEST_LINE) | F.col("line").rlike(r"\S")).select(
        "doc", "number", F.xxhash64("line").alias("hash"), F.hash("line").alias("check"), "line"
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line: its hashes, first ``place``, number of ``copies``, and keys in columns of their own.

    Lines below SHORTEST_LINE characters have no keys.
    """
    long = F.length("line") >= SHORTEST_LINE
    own, probes = F.when(long, index_keys(F.col("line"))), F.when(long, probe_keys(F.col("line")))
    keyed = lines.select(
        "hash",
        "check",
        F.struct("doc", "number").alias("place"),
        own.alias("own"),
        probes.alias("probes"),
    )
    keys = {f"own{i}": F.get("own", F.lit(i)) for i in range(EDITS + 1)}
    keys |= {f"probe{i}": F.get("probes", F.lit(i)) for i in range(len(probe_shifts()))}
    return (
        keyed.select("hash", "check", "place", *(value.alias(name) for name, value in keys.items()))
        .groupBy("hash", "check")
        .agg(F.min("place").alias("place"), F.count("*").alias("copies"), *(F.min(name).alias(name) for name in keys))
    )


def later_variants(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """The ``hash`` of each line that another line within EDITS edits stands before.

    ``distinct`` has each line's ``hash`` and its keys in columns of their own,
    so that copies of a line meet no others. Only lines that share a key with
    another line are compared, and only their texts are fetched, behind a Bloom
    filter. Both joins stop at the first line that fits and return no pairs: a
    group of many variants adds at most as many rows as it has keys.
    """
    names = [name for name in distinct.columns if name.startswith(("own", "probe"))]
    keyed = distinct.where(F.col("own0").isNotNull()).select("hash", F.posexplode(F.array(*names)).alias("at", "key")).select(
        "hash", "key", F.col("at").isin(*range(EDITS + 1)).alias("indexed")
    )

    def meet(rows: DataFrame, *conditions: Column) -> DataFrame:
        """The rows whose key another line has too, as an index key if it is a probe here and the other way round."""
        one, two = F.col("one.indexed"), F.col("two.indexed")
        fits = reduce(Column.__and__, [one != two, F.col("one.hash") != F.col("two.hash"), *conditions])
        return rows.alias("one").join(rows.alias("two"), (F.col("one.key") == F.col("two.key")) & fits, "left_semi")

    shared = saved(meet(keyed), "shared-line-keys")
    wanted = shared.select("hash").distinct()
    texts = (
        possible_members(lines.select("hash", "doc", "number", "line"), "hash", blocked_filter(wanted, "hash"))
        .join(wanted, "hash", "left_semi")
        .groupBy("hash")
        .agg(F.min(F.struct("doc", "number")).alias("place"), F.min("line").alias("line"))
        .withColumn("letters", letter_counts(F.col("line")))
    )
    return (
        meet(
            shared.join(texts, "hash"),
            F.col("one.place") > F.col("two.place"),
            _letters_apart(F.col("one.letters"), F.col("two.letters")) <= 2 * EDITS,
            edit_distance(F.col("one.line"), F.col("two.line")) <= EDITS,
        )
        .select("hash")
        .distinct()
    )


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str | None = None
) -> DataFrame:
    """The documents without lines that stand in an earlier place too, exactly or within EDITS edits.

    Places are ordered by document id (null ids first) and line number. Every
    document stays, with its other columns and lines as they are, even if no
    line is left; null texts stay null. Lines below SHORTEST_LINE characters
    go only as exact repeats, and blank ones of them stay. Rows that repeat in
    full keep the same lines. With ``removed``, a column of that name counts
    the lines taken out.

    All copies of a line are one row before lines are compared, and a document's
    text moves once, to meet the numbers of its removed lines.
    """
    key, numbers, shown = free_name(docs, "doc"), free_name(docs, "numbers"), removed or free_name(docs, "removed")
    identity = F.struct(
        F.col(doc_id).isNotNull().alias("has_id"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(0)).alias("id"),
        F.xxhash64(text).alias("text"),
    )
    lines = _lines(docs.select(identity.alias("doc"), F.col(text).alias("text")), "text")
    distinct = saved(distinct_lines(lines), "distinct-lines")
    near = later_variants(lines, distinct).withColumn("near", F.lit(True))
    repeated = distinct.select("hash", "check", "copies", "place").join(near, "hash", "left").where("copies > 1 OR near")
    gone = (
        lines.select("doc", "number", "hash", "check")
        .join(repeated, ["hash", "check"])
        .where(F.col("near") | (F.struct("doc", "number") > F.col("place")))
        .groupBy("doc")
        .agg(F.collect_set("number").alias(numbers))
        .withColumnRenamed("doc", key)
    )
    split = F.split(text, "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col(numbers))
    kept = F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n")
    return (
        docs.withColumn(key, identity)
        .join(gone, key, "left")
        .withColumns(
            {
                text: F.when(F.col(numbers).isNull(), F.col(text)).otherwise(kept),
                shown: F.coalesce(F.size(numbers), F.lit(0)).cast("long"),
            }
        )
        .select(*docs.columns, *([removed] if removed else []))
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, and how many were taken out."""
    return drop_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"), removed="n_removed")
