"""Quality rules on how much a document repeats itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxflow.llm.common import documents, free_name, ship

ship(__name__)

#: Words sorted in one suffix array, unless a single text has more.
BLOCK_WORDS = 400_000
WHITE_SPACE = b"\t\n\v\f\r "
SYMBOLS = b"#*$%&|<>"
#: Window of words whose repetition fails a document outright.
WINDOW = 3
#: Shortest repeated substring, in words, that counts towards the covered fraction.
SHORTEST_REPEAT = 8
#: A document fails if repeated substrings cover more than this part of its words (good ones stay below),
MOST_COVERED = 0.3
#: or if one of them has more words than this.
LONGEST_REPEAT = 100
FEWEST_WORDS = 50

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest substring that starts there and occurs elsewhere too.

    Sorts all suffixes by doubling the length compared, which leaves suffixes
    already told apart alone, and takes the longest common prefix of each
    suffix with its neighbours in that order. The last element must be unlike
    all others.
    """
    n = len(words)
    suffixes = np.argsort(words, kind="stable")
    ranks = np.empty(n, dtype=np.int64)
    ranks[suffixes] = _first_of_run(words[suffixes], np.arange(n))
    levels = [ranks]
    slots = _shared(ranks[suffixes])
    while len(slots):
        step = 1 << (len(levels) - 1)
        where = suffixes[slots]
        # A suffix that shares its rank has at least this many elements left.
        keys = ranks[where] * n + ranks[where + step]
        order = np.argsort(keys, kind="stable")
        where, keys = where[order], keys[order]
        suffixes[slots] = where
        ranks = ranks.copy()
        ranks[where] = _first_of_run(keys, slots)
        levels.append(ranks)
        slots = slots[_shared(ranks[where])]
    one, two = suffixes[:-1], suffixes[1:]
    alike = np.flatnonzero(levels[0][one] == levels[0][two])
    one, two = one[alike], two[alike]
    common = np.zeros(len(alike), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][one + common] == levels[level][two + common]
        common += same.astype(np.int64) << level
    repeats = np.zeros(n, dtype=np.int64)
    repeats[one] = common
    repeats[two] = np.maximum(repeats[two], common)
    return repeats


def _first_of_run(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The place of the first of each run of equal values."""
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return np.maximum.accumulate(np.where(new, places, 0))


def _shared(values: np.ndarray) -> np.ndarray:
    """Indices of the values, in runs, that occur more than once."""
    same = np.zeros(len(values) + 1, dtype=bool)
    same[1:-1] = values[1:] == values[:-1]
    return np.flatnonzero(same[1:] | same[:-1])


def _covered(repeats: np.ndarray, shortest: int, longest: int | None = None) -> np.ndarray:
    """Which words lie in a repeated substring of at least ``shortest`` words (of which ``longest`` count)."""
    places = np.arange(len(repeats))
    lengths = repeats if longest is None else np.minimum(repeats, longest)
    return np.maximum.accumulate(np.where(repeats >= shortest, places + lengths, 0)) > places


def _repetition(texts: list[list[bytes]]) -> np.ndarray:
    """n_repeat_words, n_covered_words and longest_repeat of each list of words."""
    sizes = np.array([len(words) + 1 for words in texts])
    ends = np.cumsum(sizes)
    flat = pa.array([word for words in texts for word in (*words, None)], pa.binary()).dictionary_encode()
    ids = flat.indices.fill_null(-1).to_numpy().astype(np.int64) + 1
    # A word of another text is another element, and so is the end of each text.
    repeats = longest_repeats(ids + np.repeat(np.arange(len(texts)), sizes) * (len(flat.dictionary) + 1))
    starts = ends - sizes
    return np.stack(
        [
            np.add.reduceat(_covered(repeats, WINDOW, WINDOW), starts, dtype=np.int64),
            np.add.reduceat(_covered(repeats, SHORTEST_REPEAT), starts, dtype=np.int64),
            np.maximum.reduceat(repeats, starts),
        ]
    )


def _plain_counts(text: bytes, words: list[bytes]) -> tuple[int, int, int, int]:
    """n_words, word_chars, n_symbols and n_dup_lines."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)] if words else []
    chars = len(text.decode("utf-8", "replace")) - (len(text) - len(text.translate(None, WHITE_SPACE)))
    return len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines))


def measure_texts(texts: list[bytes]) -> np.ndarray:
    """The measures of each text, one row for each of MEASURES."""
    out, block, held = [], [], 0
    plain = np.zeros((len(texts), 4), dtype=np.int64)
    for i, text in enumerate(texts):
        words = text.split()
        plain[i] = _plain_counts(text, words)
        if block and held + len(words) > BLOCK_WORDS:
            out.append(_repetition(block))
            block, held = [], 0
        block.append(words)
        held += len(words)
    return np.concatenate([plain.T, np.concatenate([*out, _repetition(block)], axis=1)])


def with_measures(docs: DataFrame, column: str, text: str = "text") -> DataFrame:
    """Add a struct of MEASURES for each document's whole text, keeping all columns.

    Words are stretches without ASCII white space. A null, empty or blank text
    has zeros throughout. ``n_repeat_words`` counts the words in windows of
    three words that occur more than once in the text, ``n_covered_words``
    those in repeated substrings of SHORTEST_REPEAT words or more.
    """
    place = docs.columns.index(text)
    added = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = [t or b"" for t in batch.column(place).cast(pa.binary()).to_pylist()]
            found = pa.StructArray.from_arrays([pa.array(row) for row in measure_texts(texts)], names=MEASURES)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, column])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(column, added)]))


def fails_outright(m: Column) -> Column:
    """Too few words, or more than half of them in repeated windows of three words."""
    return (m["n_words"] < FEWEST_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def passes_repetition(
    m: Column, most_covered: float = MOST_COVERED, longest_repeat: int = LONGEST_REPEAT
) -> Column:
    """Repeated substrings cover little enough of the text, and none is too long."""
    return (m["n_covered_words"] <= most_covered * m["n_words"]) & (m["longest_repeat"] <= longest_repeat)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass all quality rules, with their columns as they are."""
    column = free_name(docs, "measures")
    measured = with_measures(docs, column, text)
    m = measured[column]
    return measured.where(~fails_outright(m) & passes_repetition(m)).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether the quality rules keep it."""
    m = F.col("measures")
    return (
        with_measures(documents(spark, tables_dir).select("doc_id", "text"), "measures")
        .select("doc_id", "measures.*", fails_outright(m).alias("base_failed"), passes_repetition(m).alias("passes"))
        .select(
            "doc_id",
            *MEASURES[:5],
            "base_failed",
            (~F.col("base_failed") & F.col("passes")).alias("kept"),
            *MEASURES[5:],
        )
    )
