"""Finding benchmark passages in training documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow.llm.common import documents, ship

ship(__name__)

#: Characters (UTF-8 bytes) in a q-gram.
Q = 12
#: Edits allowed for each character of a passage.
EDIT_RATE = 0.06
#: Characters in the finer grams that decide which regions are worth an alignment.
FINE = 4
#: Passages with fewer bytes are looked for as they are, between word boundaries.
SHORTEST_EDITED = 50
#: Finer grams compared at a time.
FINE_AT_A_TIME = 4 << 20
#: Bytes of document text looked through at a time.
BLOCK_BYTES = 4 << 20
#: Bytes of benchmark passages sent to the executors at a time; more are looked for in further passes.
PASSAGE_BYTES = 16 << 20
TABLE_BITS = 22
#: Bytes that belong to words: letters, digits and everything beyond ASCII.
WORD_BYTES = np.array([i > 127 or chr(i).isalnum() for i in range(256)])
SPACES = bytes(32 if chr(i).isspace() and i < 128 else i for i in range(256))

MATCHES = "doc_id long, item_id long, start long, end long, edits long"


class Passages(NamedTuple):
    """Benchmark passages and an index of their q-grams."""

    ids: list[int | None]
    texts: list[bytes]
    joined: bytes
    starts: np.ndarray
    sizes: np.ndarray
    budgets: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    listed: np.ndarray
    #: Passages without any q-gram: their length to their sorted texts and numbers.
    tiny: dict[int, tuple[np.ndarray, np.ndarray]]


def plain(text: bytes) -> bytes:
    """The text with A-Z in lower case and every white space a blank, byte for byte."""
    return text.lower().translate(SPACES)


def q_grams(text: np.ndarray) -> np.ndarray:
    """A hash of the q-gram at each place."""
    if len(text) < Q:
        return np.zeros(0, dtype=np.uint64)
    eights = np.ndarray((len(text) - 7,), dtype="<u8", buffer=text.data, strides=(1,))
    tail = Q - 8
    return (eights[:-tail] * np.uint64(0x9E3779B97F4A7C15)) ^ (eights[tail:] * np.uint64(0xC2B2AE3D27D4EB4F))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - TABLE_BITS)


def index_passages(items: list[tuple[int | None, str]]) -> Passages | None:
    """Index the passages; None if there are none with more than white space.

    An edit destroys at most Q q-grams, so a passage of m bytes with k edits
    still shares m + 1 - Q - k * Q of them. The budget k is EDIT_RATE of m, or
    less where none would be left, and zero below SHORTEST_EDITED bytes.
    """
    kept = [(key, text) for key, text in ((key, plain(text.encode())) for key, text in items) if text.strip()]
    if not kept:
        return None
    ids, texts = map(list, zip(*kept))
    sizes = np.array([len(text) for text in texts])
    budgets = np.minimum((sizes * EDIT_RATE).astype(np.int64), (sizes - Q) // Q)
    budgets[sizes < SHORTEST_EDITED] = 0
    each = [q_grams(np.frombuffer(text, dtype=np.uint8)) for text in texts]
    grams = np.concatenate(each)
    owners = np.repeat(np.arange(len(texts)), [len(g) for g in each])
    places = np.concatenate([np.arange(len(g)) for g in each])
    order = np.argsort(grams, kind="stable")
    listed = np.zeros(1 << TABLE_BITS, dtype=bool)
    listed[_slot(grams)] = True
    tiny = {}
    for size in np.unique(sizes[sizes < Q]):
        numbers = np.flatnonzero(sizes == size)
        words = np.array([texts[i] for i in numbers], dtype=f"S{size}")
        by_text = np.argsort(words, kind="stable")
        tiny[int(size)] = words[by_text], numbers[by_text]
    return Passages(
        ids=ids,
        texts=texts,
        joined=b"".join(texts),
        starts=np.cumsum(sizes) - sizes,
        sizes=sizes,
        budgets=budgets,
        needed=sizes + 1 - Q - budgets * Q,
        grams=grams[order],
        owners=owners[order],
        places=places[order],
        listed=listed,
        tiny=tiny,
    )


def candidate_regions(text: np.ndarray, passages: Passages) -> Iterator[tuple[int, int, int]]:
    """(passage, first diagonal, last diagonal) wherever enough q-grams are shared in a band.

    A diagonal is a place in the text less the place in the passage. Bands are
    twice as wide as the budget and overlap by half, so an occurrence, whose
    diagonals drift by no more than its edits, lies in one of them whole.
    """
    grams = q_grams(text)
    places = np.flatnonzero(passages.listed[_slot(grams)])
    low = np.searchsorted(passages.grams, grams[places], "left")
    counts = np.searchsorted(passages.grams, grams[places], "right") - low
    total = int(counts.sum())
    if not total:
        return
    hits = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(total)
    owners = passages.owners[hits]
    diagonals = np.repeat(places, counts) - passages.places[hits]
    widths = passages.budgets + 1
    span = int(len(text) + max(map(len, passages.texts))) * 2
    shift = max(map(len, passages.texts))
    halves, shared = np.unique(owners * span + (diagonals + shift) // widths[owners], return_counts=True)
    ahead = np.zeros_like(shared)
    ahead[:-1] = np.where(halves[1:] == halves[:-1] + 1, shared[1:], 0)
    behind = np.zeros_like(shared)
    behind[1:] = np.where(halves[1:] == halves[:-1] + 1, shared[:-1], 0)
    owner = halves // span
    enough = (shared + ahead >= passages.needed[owner]) & ((shared >= ahead) | (behind + shared < shared + ahead))
    items = owner[enough]
    first = halves[enough] % span * widths[items] - shift
    last = first + 2 * widths[items] - 1
    parts = np.cumsum(passages.sizes[items]) // FINE_AT_A_TIME
    for part in np.split(np.arange(len(items)), np.flatnonzero(np.diff(parts)) + 1):
        alike = part[_shares_fine_grams(text, passages, items[part], first[part], last[part])]
        yield from zip(items[alike].tolist(), first[alike].tolist(), last[alike].tolist())


def _fine_grams(text: np.ndarray | bytes) -> np.ndarray:
    return np.ndarray((max(0, len(text) - FINE + 1),), dtype="<u4", buffer=text, strides=(1,))


def _shares_fine_grams(
    text: np.ndarray, passages: Passages, items: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Which regions share enough of the passage's finer grams, each near its own diagonal.

    A phrase that opens many passages has enough long q-grams for all of them.
    An edit destroys fewer of the finer grams, so the rest of the passage must
    be there as well.
    """
    if not len(items):
        return np.zeros(0, dtype=bool)
    budgets, sizes = passages.budgets[items], passages.sizes[items] - FINE + 1
    first, last = first - budgets, last + budgets
    # Only the stretches of text that some region covers are sorted.
    edges = np.zeros(len(text) + 1, dtype=np.int32)
    np.add.at(edges, np.clip(first, 0, len(text)), 1)
    np.add.at(edges, np.clip(last + sizes, 0, len(text)), -1)
    covered = np.flatnonzero(np.cumsum(edges)[: len(text) - FINE + 1])
    known = np.sort((_fine_grams(text)[covered].astype(np.int64) << 31) + covered)
    begins = np.cumsum(sizes) - sizes
    places = np.arange(int(sizes.sum())) - np.repeat(begins, sizes)
    grams = _fine_grams(passages.joined)[np.repeat(passages.starts[items], sizes) + places].astype(np.int64) << 31
    lowest = np.maximum(np.repeat(first, sizes) + places, 0)
    highest = np.repeat(last, sizes) + places
    following = np.append(known, np.iinfo(np.int64).max)[np.searchsorted(known, grams + lowest)]
    shared = np.add.reduceat(following <= grams + np.minimum(highest, (1 << 31) - 1), begins, dtype=np.int64)
    return shared >= sizes - FINE * budgets


def _stands_alone(text: bytes, start: int, end: int) -> bool:
    """Whether no word goes on across either end of the stretch."""
    around = lambda at: 0 < at < len(text) and bool(WORD_BYTES[text[at - 1]] and WORD_BYTES[text[at]])
    return not around(start) and not around(end)


def tiny_passages(text: np.ndarray, passages: Passages) -> Iterator[tuple[int, int]]:
    """(passage, start) of passages shorter than a q-gram, wherever they stand between word boundaries."""
    if not passages.tiny:
        return
    inside = np.zeros(len(text) + 1, dtype=bool)
    inside[1:-1] = WORD_BYTES[text[1:]] & WORD_BYTES[text[:-1]]
    for size, (words, numbers) in passages.tiny.items():
        if len(text) < size:
            continue
        starts = np.flatnonzero(~inside[: len(text) - size + 1] & ~inside[size:])
        found = np.ndarray((len(text) - size + 1,), dtype=f"S{size}", buffer=text, strides=(1,))[starts]
        low, high = np.searchsorted(words, found, "left"), np.searchsorted(words, found, "right")
        for i in np.flatnonzero(high > low):
            yield from ((int(number), int(starts[i])) for number in numbers[low[i] : high[i]])


def banded_alignment(passage: bytes, text: bytes, first: int, last: int, budget: int) -> tuple[int, int] | None:
    """(edits, end in the text) of the passage's best occurrence within the diagonals, or None above the budget.

    Row by row, the band holds the fewest edits between a prefix of the passage
    and a stretch of the text that starts anywhere and ends on that diagonal.
    """
    first -= budget
    width = last + budget - first + 1
    padded = np.full(len(passage) + width + 1, 256, dtype=np.int64)
    low, high = max(0, first), min(len(text), first + len(padded))
    if high > low:
        padded[low - first : high - first] = np.frombuffer(text[low:high], dtype=np.uint8)
    steps = np.arange(width)
    edits = np.zeros(width, dtype=np.int64)
    for row, byte in enumerate(passage):
        following = edits + (padded[row : row + width] != byte)
        following[:-1] = np.minimum(following[:-1], edits[1:] + 1)
        edits = np.minimum.accumulate(following - steps) + steps
        if edits.min() > budget:
            return None
    best = int(edits.argmin())
    return int(edits[best]), min(len(text), first + best + len(passage))


def find_passages(texts: list[bytes], passages: Passages) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, passage, start, end, edits) of occurrences; ``start`` and ``end`` are bytes of the text."""
    gap = b"\0" * Q
    starts = np.cumsum([0, *(len(text) + Q for text in texts)])
    joined = np.frombuffer(gap.join(texts), dtype=np.uint8)
    seen = set()
    for item, first, last in candidate_regions(joined, passages):
        passage, budget = passages.texts[item], int(passages.budgets[item])
        middle = min(max(0, (first + last + len(passage)) // 2), len(joined) - 1)
        number = int(np.searchsorted(starts, middle, "right")) - 1
        text, base = texts[number], int(starts[number])
        low = max(0, first - base - budget)
        exact = text.find(passage, low, max(0, last - base) + len(passage) + budget + 1)
        if exact >= 0:
            found = 0, exact + len(passage)
            if len(passage) < SHORTEST_EDITED and not _stands_alone(text, exact, found[1]):
                continue
        elif not budget:
            continue
        else:
            found = banded_alignment(passage, text, first - base, last - base, budget)
        if found and found[0] <= budget and (number, item, found[1]) not in seen:
            seen.add((number, item, found[1]))
            yield number, item, max(0, found[1] - len(passage)), found[1], found[0]
    for item, start in tiny_passages(joined, passages):
        number = int(np.searchsorted(starts, start, "right")) - 1
        base, end = int(starts[number]), start + len(passages.texts[item])
        yield number, item, start - base, end - base, 0


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in blocks of about BLOCK_BYTES, each with the number of its first text."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held > BLOCK_BYTES:
            yield first, texts[first : i + 1]
            first, held = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def _passage_sets(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Passages]:
    """The benchmark in parts of bounded size, each indexed."""
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // PASSAGE_BYTES) or 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        passages = index_passages(sorted({(r.id, r.text) for r in rows}, key=lambda r: (r[0] is None, r[0] or 0, r[1])))
        if passages:
            yield passages


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Where documents contain benchmark passages, exactly or with few edits.

    One row per occurrence: ``doc_id``, ``item_id``, ``start`` and ``end`` (in
    characters of the document) and ``edits``. Case and the kind of white space
    do not matter. Passages below SHORTEST_EDITED bytes count only as they are and
    between word boundaries. Documents without text and null or blank passages
    match nothing; without any document or passage the result is empty; repeated
    documents are reported as often as they occur. Very long texts are looked
    through whole. The benchmark goes to the executors in parts of at
    most about PASSAGE_BYTES, with one pass over the documents for each.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def matches(passages: Passages) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                ids = batch.column(0).to_pylist()
                raw = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
                found = [
                    (ids[first + n], known.ids[item], _chars(raw[first + n], start), _chars(raw[first + n], end), edits)
                    for first, block in _blocks([plain(t) for t in raw])
                    for n, item, start, end, edits in find_passages(block, known)
                ]
                columns = zip(*found) if found else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), pa.int64()) for c in columns],
                    names=["doc_id", "item_id", "start", "end", "edits"],
                )

        return rows.mapInArrow(find, MATCHES)

    parts = [matches(p) for p in _passage_sets(benchmark, item_id, item_text)]
    return reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], MATCHES)


def _chars(text: bytes, end: int) -> int:
    return len(text[:end].decode("utf-8", "ignore"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The documents that contain no benchmark passage, with their columns as they are."""
    place = docs.columns.index(text)

    def without(rows: DataFrame, passages: Passages) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [plain(t or b"") for t in batch.column(place).cast(pa.binary()).to_pylist()]
                clean = np.ones(batch.num_rows, dtype=bool)
                for first, block in _blocks(texts):
                    clean[[first + n for n, *_ in find_passages(block, shared.value)]] = False
                yield batch.filter(pa.array(clean))

        return rows.mapInArrow(keep, docs.schema)

    return reduce(without, _passage_sets(benchmark, item_id, item_text), docs)


def document_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return benchmark_matches(documents(spark, tables_dir), benchmark)
