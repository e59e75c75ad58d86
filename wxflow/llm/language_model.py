"""Scoring documents with an interpolated n-gram language model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow.llm.common import documents, saved, ship

ship(__name__)

#: UTF-8 bytes of text whose n-grams are counted together.
CHUNK_BYTES = 6 << 20
#: Context frequencies fall into one class for each doubling; an unseen context has class 0.
CLASSES = 64
#: Steps for each doubling of a probability when the weights are learned.
STEPS = 4
#: Probabilities below 2 ** -LOWEST count as that.
LOWEST = 60
ROUNDS = 200
END = b""

ASKED = "bucket int, chunk int, grams binary, counts binary"
ANSWERED = "chunk int, bucket int, totals binary"
COUNTED = (
    "doc_id long, learned boolean, n_tokens long, n_known long, log_counts double, "
    "words binary, pairs binary, train_tokens long, vocabulary long"
)
SCORED = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
CELLS = "context int, pair int, word int, n long"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, one after another, and the number of tokens of each text.

    Tokens are stretches without ASCII white space, with A-Z in lower case,
    and an end after the last one.
    """
    words = [text.lower().split() for text in texts.cast(pa.binary()).to_pylist()]
    sizes = np.array([len(w) + 1 for w in words], dtype=np.int64)
    flat = pa.array([x for w in words for x in (*w, END)], pa.binary()).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in flat.dictionary.to_pylist()], dtype=np.uint64)
    return hashes[flat.indices.to_numpy()], sizes


def grams(words: np.ndarray) -> np.ndarray:
    """A key for each word and one for each word with the one before it; the lowest bit tells them apart."""
    before = np.roll(words, 1)
    before[:1] = xxhash.xxh64_intdigest(END)
    pairs = (before * np.uint64(0x9E3779B97F4A7C15)) ^ (words + np.uint64(0x632BE59BD9B4E019))
    pairs ^= pairs >> np.uint64(29)
    pairs *= np.uint64(0xBF58476D1CE4E5B9)
    return np.concatenate([words | np.uint64(1), pairs & ~np.uint64(1)])


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers as the lowest bytes of all, then the next ones and so on, which compresses well if most are small."""
    return np.ascontiguousarray(numbers).view("u1").reshape(-1, 8).T.tobytes()


def unpacked(data: bytes, kind: str = "<i8") -> np.ndarray:
    return np.frombuffer(data, dtype="u1").reshape(8, -1).T.copy().view(kind).ravel()


def _bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins among the sorted keys; a bucket is a range of keys."""
    starts = np.array([(i << 64) // buckets for i in range(buckets)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, starts), len(keys))


def count_grams(chunked: DataFrame, buckets: int) -> DataFrame:
    """For every n-gram of every chunk, how often the learned documents of all chunks have it.

    Each task sorts and counts the n-grams of its chunk and sends each range of
    keys to the task that adds up that range, once per chunk however often they
    occur. The answer has the totals in the order asked for. One more row per
    task, with a negative chunk, has the numbers of learned tokens and words.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        numbers = table.column("chunk").to_numpy()
        for chunk in np.unique(numbers):
            rows = table.filter(pa.array(numbers == chunk))
            words, sizes = tokens(rows.column("text").combine_chunks())
            learned = np.tile(np.repeat(rows.column("learned").to_numpy(), sizes), 2)
            keys, place = np.unique(grams(words), return_inverse=True)
            counts = np.bincount(place[learned], minlength=len(keys)).astype("<i8")
            bounds = _bucket_bounds(keys, buckets)
            parts = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([i for i, _ in parts], pa.int32()),
                    pa.array([chunk] * len(parts), pa.int32()),
                    # Sorted keys lie close together, so their differences are small.
                    pa.array([packed(np.diff(keys[part], prepend=np.uint64(0))) for _, part in parts], pa.binary()),
                    pa.array([packed(counts[part]) for _, part in parts], pa.binary()),
                ],
                names=["bucket", "chunk", "grams", "counts"],
            )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
        if not rows:
            return
        asked = [np.cumsum(unpacked(row[2], "<u8"), dtype=np.uint64) for row in rows]
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.concatenate([unpacked(row[3]) for row in rows])
        totals = np.bincount(place, weights=counts, minlength=len(keys)).astype("<i8")
        words = totals[(keys & np.uint64(1)).astype(bool)]
        summary = np.array([words.sum(), np.count_nonzero(words)], dtype="<i8")
        ends = np.cumsum([len(a) for a in asked])
        for row, part in zip(rows, np.split(place, ends[:-1])):
            yield _answer(row[1], row[0], packed(totals[part]))
        yield _answer(-1 - rows[0][0], rows[0][0], packed(summary))

    return chunked.mapInArrow(ask, ASKED).repartition(buckets, "bucket").mapInArrow(answer, ANSWERED)


def _answer(chunk: int, bucket: int, totals: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([chunk], pa.int32()), pa.array([bucket], pa.int32()), pa.array([totals], pa.binary())],
        names=["chunk", "bucket", "totals"],
    )


def _with_counts(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Each document with the totals of its words and pairs of words, token by token."""
    if not texts.num_rows:
        # A task's own row: the numbers of learned tokens and words in its range.
        sums = sum(unpacked(t.as_py()) for t in answers.column("totals"))
        row = dict.fromkeys(("doc_id", "learned", "n_tokens", "n_known", "log_counts", "words", "pairs"))
        return pa.Table.from_pylist(
            [row | {"train_tokens": int(sums[0]), "vocabulary": int(sums[1])}], schema=_counted_schema()
        )
    words, sizes = tokens(texts.column("text").combine_chunks())
    _, place = np.unique(grams(words), return_inverse=True)
    ordered = answers.sort_by("bucket").column("totals")
    totals = np.concatenate([unpacked(t.as_py()) for t in ordered])
    of_words, of_pairs = totals[place].reshape(2, -1)
    starts = np.cumsum(sizes) - sizes
    cut = lambda values: [packed(part.astype("<i8")) for part in np.split(values, starts[1:])]
    return pa.Table.from_arrays(
        [
            texts.column("doc_id"),
            texts.column("learned"),
            pa.array(sizes),
            pa.array(np.add.reduceat(of_words > 0, starts, dtype=np.int64)),
            pa.array(np.add.reduceat(np.log10(of_words + 1.0), starts)),
            pa.array(cut(of_words), pa.binary()),
            pa.array(cut(of_pairs), pa.binary()),
            pa.nulls(len(sizes), pa.int64()),
            pa.nulls(len(sizes), pa.int64()),
        ],
        schema=_counted_schema(),
    )


def _counted_schema() -> pa.Schema:
    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    return pa.schema([(field.split()[0], kind) for field, kind in zip(COUNTED.split(", "), kinds)])


def _evidence(words: bytes, pairs: bytes, ends: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Totals of each token, of its pair with the token before, and of that token. ``ends``: the total of the end token."""
    own = unpacked(words)
    context = np.roll(own, 1)
    context[0] = ends
    return own, unpacked(pairs), context


def _in_parts(batch: pa.RecordBatch, rows: int = 50) -> Iterator[pa.RecordBatch]:
    """A few documents at a time: what is worked out for each token takes many times the room of its counts."""
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def _context_class(totals: np.ndarray) -> np.ndarray:
    return np.where(totals > 0, np.log2(np.maximum(totals, 1)).astype(np.int64) + 1, 0)


def learn_weights(cells: np.ndarray, unseen: float) -> np.ndarray:
    """Weights of pairs, single words and unseen words for each class of context frequency.

    ``cells`` has rows of context class, steps below 1 of the pair's and the
    word's held-out probability (-1 for none), and how many tokens fall there.
    Expectation-maximisation finds the mixture that makes those tokens most
    likely; a class without tokens leaves everything to the lower orders.
    """
    weights = np.tile([0.0, 0.9, 0.1], (CLASSES, 1))
    for context in np.unique(cells[:, 0]):
        _, pair, word, n = cells[cells[:, 0] == context].T
        chances = np.stack([np.where(x < 0, 0.0, 2.0 ** (-x / STEPS)) for x in (pair, word)] + [np.full(len(n), unseen)])
        mixture = np.array([0.4, 0.5, 0.1])
        for _ in range(ROUNDS):
            shares = mixture[:, None] * chances
            mixture = (shares / shares.sum(axis=0) * n).sum(axis=1) / n.sum()
        weights[context] = mixture
    return weights


def score_documents(
    docs: DataFrame, learned: str, doc_id: str = "doc_id", text: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """The log10 probability of every document's whole text.

    ``learned`` is a condition on the documents the model learns from (null:
    no). A token's probability mixes its relative frequency after the token
    before it, its relative frequency anywhere, and an even share for unseen
    words. The weights depend on how frequent the token before it is and are
    learned by deleted interpolation: each learned token in turn is held out
    of the counts.

    Returns ``doc_id``, ``learned``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (unigrams with one added to each count) and ``score``. A null
    text is empty and has only its end; repeated rows count as often as they
    occur; without any documents to learn from every token is unseen.
    """
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(F.expr(learned), F.lit(False)).alias("learned"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = -(-total // chunk_bytes) or 1
    # The same shuffle serves to count n-grams and to hand out the totals.
    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int")).repartition(
        chunks, "chunk"
    )
    answers = count_grams(chunked, chunks)
    counted = saved(
        chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_with_counts, COUNTED), "token-counts", "zstd"
    )
    sums = counted.agg(F.sum("train_tokens"), F.sum("vocabulary"), F.count_if("learned")).first()
    n, vocabulary, ends = (value or 0 for value in sums)
    unseen = 1 / (vocabulary + 1)
    texts = counted.where("n_tokens IS NOT NULL")

    def hold_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count tokens by context class and held-out probabilities, which has a bounded number of outcomes."""
        side = STEPS * LOWEST + 2

        def counted_codes(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            """One number for each cell, since sorting numbers is much faster than sorting rows, and its tokens."""
            found = [_evidence(*pair, ends) for pair in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
            word, pair, context = (np.concatenate(part) - 1 for part in zip(*found))
            steps = [
                np.where(a > 0, np.minimum(np.rint(-STEPS * np.log2(np.maximum(a, 1) / np.maximum(b, 1))), STEPS * LOWEST), -1)
                for a, b in ((pair, context), (word, np.full(len(word), n - 1)))
            ]
            codes = (_context_class(context) * side + steps[0].astype(np.int64) + 1) * side + steps[1].astype(np.int64) + 1
            return np.unique(codes, return_counts=True)

        for batch in batches:
            if not batch.num_rows:
                continue
            codes, times = (np.concatenate(x) for x in zip(*map(counted_codes, _in_parts(batch))))
            codes, place = np.unique(codes, return_inverse=True)
            times = np.bincount(place, weights=times).astype(np.int64)
            cells = codes // side**2, codes // side % side - 1, codes % side - 1
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int32()) for c in cells), pa.array(times)], names=["context", "pair", "word", "n"]
            )

    cells = (
        texts.where("learned").select("words", "pairs").mapInArrow(hold_out, CELLS).groupBy("context", "pair", "word").agg(F.sum("n"))
    )
    weights = learn_weights(np.array([tuple(row) for row in cells.collect()], dtype=np.int64).reshape(-1, 4), unseen)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _in_parts(whole)):
            scores = []
            for pair_of in zip(batch.column("words").to_pylist(), batch.column("pairs").to_pylist()):
                word, pair, context = _evidence(*pair_of, ends)
                mix = weights[_context_class(context)]
                chance = mix[:, 0] * pair / np.maximum(context, 1) + mix[:, 1] * word / max(n, 1) + mix[:, 2] * unseen
                scores.append(float(np.log10(chance).sum()))
            size = batch.column("n_tokens")
            base = pc.subtract(batch.column("log_counts"), pc.multiply(size.cast(pa.float64()), np.log10(n + vocabulary + 1)))
            names = ["doc_id", "learned", "n_tokens", "n_known"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array([n] * len(size), pa.int64()), base, pa.array(scores, pa.float64())],
                names=[*names, "train_tokens", "base_score", "score"],
            )

    return texts.mapInArrow(score, SCORED)


#: Documents held out of training: those whose id's checksum leaves this remainder.
FOLDS, HELD_OUT_FOLD = 7, 2


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language-model score of every document, learned from six sevenths of them."""
    learned = f"crc32(CAST(CAST(doc_id AS string) AS binary)) % {FOLDS} <> {HELD_OUT_FOLD}"
    return score_documents(documents(spark, tables_dir), learned).select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
