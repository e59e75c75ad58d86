"""Encoding whole texts with a word-level BPE vocabulary, and decoding the ids.

A word's BPE result is the one way to cut it into tokens that all survive side
by side. So the tokens are guessed first, longest match from the left, all
neighbouring pairs of a batch are then tested at once, and only words with a
pair that merging would have broken up are merged step by step, many of them
side by side. Each different word of a block of texts is encoded once.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxflow.llm.common import documents, ship

ship(__name__)

VOCABULARY = "word_bpe_49k.json"
#: Marks a word's last symbol.
WORD_END = "</w>"
#: Distance from a symbol to its form at the end of a word; all symbols lie below it.
LAST = 0xE000
#: What the vocabulary's tokenizer takes for white space.
WHITE_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: How the vocabulary's tokenizer cuts lower-case ASCII text without white space into words.
ASCII_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+"
#: Characters of texts encoded together, and bytes in a batch of results.
TEXT_BLOCK = 2_000_000
RESULT_BYTES = 4 << 20
NEVER = np.iinfo(np.int64).max
NO_MERGE = (NEVER, 0)
#: Symbols from which on a word's merges are kept in a queue.
LONG_WORD = 200
#: Words from which on merging them side by side is faster than one after the other.
MANY_WORDS = 32


class Merges:
    """The vocabulary's merges: which two tokens become one, and how early."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]) -> None:
        self.ids = vocabulary
        self.size = max(vocabulary.values(), default=0) + 1
        self.rank: dict[tuple[int, int], tuple[int, int]] = {}
        # How each token is made; one that no merge makes is made before all of them.
        self.left = np.arange(self.size)
        self.right = np.arange(self.size)
        self.made = np.full(self.size, -1)
        for rank, (a, b) in enumerate(merges):
            pair, whole = (vocabulary[a], vocabulary[b]), vocabulary[a + b]
            if pair in self.rank:
                continue
            self.rank[pair] = (rank, whole)
            if self.made[whole] < 0:
                self.left[whole], self.right[whole], self.made[whole] = *pair, rank
        keys = np.array([a * self.size + b for a, b in self.rank], dtype=np.int64)
        ranks = np.array([rank for rank, _ in self.rank.values()], dtype=np.int64)
        wholes = np.array([whole for _, whole in self.rank.values()], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], NEVER), np.append(ranks[order], NEVER)
        self.wholes = np.append(wholes[order], 0)
        # Tokens that merging their own text gives back; only these may be guessed.
        tokens = np.arange(self.size)
        whole = (self.made < 0) | self.stay_apart(self.left, self.right, self.made)
        while True:
            sound = whole & whole[self.left] & whole[self.right]
            if (sound == whole).all():
                break
            whole = sound
        self.length = np.zeros(self.size, dtype=np.int64)
        for name, token in vocabulary.items():
            self.length[token] = len(name.removesuffix(WORD_END))
        self.guessable = ahocorasick.Automaton()
        # The token of each single symbol, -1 if there is none.
        self.single = np.full(2 * LAST, -1)
        for name, token in vocabulary.items():
            symbols = _closed(name[: -len(WORD_END)]) if name.endswith(WORD_END) else name
            if len(symbols) == 1:
                self.single[ord(symbols)] = token
            if whole[token]:
                self.guessable.add_word(symbols, token)
        self.guessable.make_automaton()

    def look_up(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair of tokens, the rank of its merge (NEVER if there is none) and the token that it makes."""
        key = first * self.size + second
        found = np.searchsorted(self.keys, key)
        return np.where(self.keys[found] == key, self.ranks[found], NEVER), self.wholes[found]

    def stay_apart(self, first: np.ndarray, second: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """For each pair of neighbouring tokens, whether no merge crosses their border before ``until``.

        Goes back through the making of both tokens. At each moment the two
        parts at the border would merge with each other if that came earlier
        than what happened to them next; of equal merges the left one is first.
        """
        a, b = first.astype(np.int64), second.astype(np.int64)
        next_rank = np.broadcast_to(np.asarray(until, dtype=np.int64), a.shape).copy()
        next_is_right = np.zeros(a.shape, dtype=bool)
        apart = np.ones(a.shape, dtype=bool)
        at = np.arange(len(a))
        while len(at):
            x, y = a[at], b[at]
            rank, _ = self.look_up(x, y)
            crossed = (rank < next_rank[at]) | ((rank == next_rank[at]) & next_is_right[at] & (rank < NEVER))
            apart[at[crossed]] = False
            made_x, made_y = self.made[x], self.made[y]
            # Of two equal merges the right one came last.
            undo_right = made_y >= made_x
            next_rank[at] = np.maximum(made_x, made_y)
            next_is_right[at] = undo_right
            b[at[undo_right]] = self.left[y[undo_right]]
            a[at[~undo_right]] = self.right[x[~undo_right]]
            at = at[~crossed & (np.maximum(made_x, made_y) >= 0)]
        return apart

    def guess(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The longest known token from the left, again and again, for all words: the tokens and each one's word.

        A word's last symbol differs from the same one inside a word, so no token reaches into the next word.
        """
        symbols, owner = _symbols(words)
        found = self.guessable.iter_long(symbols.tobytes().decode("utf-32-le"))
        ends, tokens = np.fromiter(chain.from_iterable(found), dtype=np.int64).reshape(-1, 2).T
        return tokens, owner[ends]

    def merge(self, symbols: str) -> list[int]:
        """The word's tokens by merging its symbols in order of rank, the leftmost of equal pairs first.

        Symbols outside the vocabulary are left out, as the tokenizer does.
        """
        marked = [*symbols[:-1], symbols[-1] + WORD_END]
        tokens = [self.ids[s] for s in marked if s in self.ids]
        return self._merge_long(tokens) if len(tokens) > LONG_WORD else self._merge_short(tokens)

    def _merge_short(self, tokens: list[int]) -> list[int]:
        """Look for the earliest merge again after each one."""
        rank = self.rank
        ranks = [rank.get(pair, NO_MERGE) for pair in pairwise(tokens)]
        while ranks:
            first = min(ranks)
            if first is NO_MERGE:
                break
            at = ranks.index(first)
            tokens[at : at + 2] = [first[1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank.get((tokens[at - 1], first[1]), NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank.get((first[1], tokens[at + 1]), NO_MERGE)
        return tokens

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Keep possible merges in a queue, which takes time in proportion to the word's length."""
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def consider(at: int) -> None:
            if at >= 0 and after[at] < len(tokens):
                pair = tokens[at], tokens[after[at]]
                if pair in self.rank:
                    heapq.heappush(waiting, (self.rank[pair][0], at, *pair))

        for at in range(len(tokens)):
            consider(at)
        while waiting:
            _, at, first, second = heapq.heappop(waiting)
            gone = after[at]
            if tokens[at] != first or gone >= len(tokens) or tokens[gone] != second:
                continue
            tokens[at], tokens[gone] = self.rank[first, second][1], -1
            after[at] = after[gone]
            if after[at] < len(tokens):
                before[after[at]] = at
            consider(before[at])
            consider(at)
        return [t for t in tokens if t >= 0]

    def merge_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words by merging, and each one's word; words of usual length take each step together."""
        together = [at for at, word in enumerate(words) if len(word) <= LONG_WORD]
        if len(together) < MANY_WORDS:
            together = []
        alone = set(range(len(words))).difference(together)
        done = [_owned(self.merge(words[at]), at) for at in alone]
        symbols, owner = _symbols([words[at] for at in together])
        tokens, owner = self.single[symbols], np.array(together, dtype=np.int64)[owner]
        tokens, owner = tokens[tokens >= 0], owner[tokens >= 0]
        ranks, wholes = np.full(len(tokens), NEVER), np.zeros(len(tokens), dtype=np.int64)

        def rate(places: np.ndarray) -> None:
            """Look up what the tokens at these places make with the next one of their word."""
            ranks[places] = NEVER
            places = places[places + 1 < len(tokens)]
            places = places[owner[places] == owner[places + 1]]
            ranks[places], wholes[places] = self.look_up(tokens[places], tokens[places + 1])

        rate(np.arange(len(tokens)))
        while len(tokens):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(tokens)))
            if len(starts) < MANY_WORDS:
                parts = np.split(tokens, starts[1:])
                done += [_owned(self._merge_short(part.tolist()), at) for part, at in zip(parts, owner[starts])]
                break
            first = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            kept = first < NEVER
            done.append((tokens[~kept], owner[~kept]))
            at = np.flatnonzero((ranks == first) & kept)
            # Of a word's equal merges only the leftmost is sure to come next.
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])[: len(at)]]
            tokens[at] = wholes[at]
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            tokens, owner, ranks, wholes = tokens[kept], owner[kept], ranks[kept], wholes[kept]
            rate(at)
            rate(at[at > 0] - 1)
        return _in_order(*done)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, one word after the other, and each one's word.

        They are guessed, verified together, and merged where the guess was wrong.
        """
        tokens, owner = self.guess(words)
        inside = owner[1:] == owner[:-1]
        right = np.ones(len(words), dtype=bool)
        right[owner[1:][inside][~self.stay_apart(tokens[:-1][inside], tokens[1:][inside])]] = False
        # A symbol that no token covers is missing from the guess.
        covered = np.bincount(owner, weights=self.length[tokens], minlength=len(words))
        right &= covered == np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        wrong = np.flatnonzero(~right)
        merged, word = self.merge_all([words[at] for at in wrong])
        return _in_order((tokens[right[owner]], owner[right[owner]]), (merged, wrong[word]))


def _symbols(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, each word's last symbol changed as in ``_closed``, and each one's word."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    symbols = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").copy()
    symbols[np.cumsum(sizes) - 1] += LAST
    return symbols, np.repeat(np.arange(len(words)), sizes)


def _owned(tokens: list[int], owner: int) -> tuple[np.ndarray, np.ndarray]:
    """One owner's tokens, with the owner beside each."""
    return np.array(tokens, dtype=np.int64), np.full(len(tokens), owner)


def _in_order(*parts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Values and their owners from several parts, sorted by owner; an owner's values keep their order."""
    nothing = np.zeros(0, dtype=np.int64)
    values, owner = (np.concatenate(arrays) for arrays in zip((nothing, nothing), *parts))
    order = np.argsort(owner, kind="stable")
    return values[order], owner[order]


def _lists(values: np.ndarray, owner: np.ndarray, owners: int) -> pa.ListArray:
    """Each owner's values, which lie in the owners' order."""
    offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=owners)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def _closed(symbols: str) -> str:
    """A word or token with its last symbol changed to one that stands for the end of a word."""
    return symbols[:-1] + chr(ord(symbols[-1]) + LAST)


class WordCoder:
    """Encodes and decodes texts as the vocabulary file's tokenizer does."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = _model(path)
        self.merges = Merges(model["vocab"], map(_pair, model["merges"]))
        added = tokenizer.get_added_tokens_decoder()
        self.special = {token.content: number for number, token in added.items()}
        names = {number: name for name, number in tokenizer.get_vocab(with_added_tokens=True).items()}
        self.names = pa.array([names.get(number) for number in range(max(names) + 1)], pa.string())
        self.breaks = "|".join(["(" + "|".join(map(re.escape, self.special)) + ")"] * bool(self.special) + [WHITE_SPACE])
        self.normalise = tokenizer.normalizer.normalize_str
        self.words = tokenizer.pre_tokenizer.pre_tokenize_str

    def _other_words(self, pieces: list[str]) -> tuple[list[str], list[int]]:
        """The words of pieces of any text without white space, and each one's piece."""
        text = self.normalise(" ".join(pieces))
        found = self.words(text)
        ends = np.cumsum([len(piece) + 1 for piece in text.split(" ")])
        return [word for word, _ in found], np.searchsorted(ends, [start for _, (start, _) in found], side="right")

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """The ids of each piece of text without white space."""
        special = pc.index_in(pieces, value_set=pa.array(list(self.special), pa.string())).fill_null(-1).to_numpy()
        other = pc.match_substring_regex(pieces, "[^!-~]").to_numpy(zero_copy_only=False)
        plain, other = np.flatnonzero(~other & (special < 0)), np.flatnonzero(other & (special < 0))
        cut = pc.split_pattern(pc.replace_substring_regex(pc.ascii_lower(pieces.take(plain)), ASCII_WORDS, r"\0 "), " ")
        words, piece = self._other_words(pieces.take(other).to_numpy(zero_copy_only=False).tolist())
        words = pa.concat_arrays([cut.flatten(), pa.array(words, pa.string())])
        piece = np.append(plain[pc.list_parent_indices(cut)], other[piece])
        given = pc.not_equal(words, "")
        words, piece = words.filter(given).dictionary_encode(), piece[given]
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = _lists(*self.merges.encode(different), len(different)).take(words.indices)
        own = np.flatnonzero(special >= 0)
        return _lists(
            *_in_order(
                (ids.flatten().to_numpy(), np.repeat(piece, ids.value_lengths())),
                (np.array(list(self.special.values()), dtype=np.int64)[special[own]], own),
            ),
            len(pieces),
        )

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Each text's ids as unsigned 32-bit little-endian numbers, and what they decode to.

        Special tokens in a text keep their own ids. White space always ends a
        word, so texts are cut at their spaces and each different piece is
        encoded once. Ids decode to the tokens' own texts with spaces between
        them, as a tokenizer without a decoder gives.
        """
        spaced = pc.replace_substring_regex(pa.array(texts, pa.string()), self.breaks, r" \1 " if self.special else " ")
        cut = pc.split_pattern(spaced, " ")
        pieces = cut.flatten().dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        bounds, ids = ids.offsets.take(cut.offsets), ids.flatten()
        decoded = pc.binary_join(pa.ListArray.from_arrays(bounds, self.names.take(ids)), " ")
        numbers, bounds = ids.to_numpy().astype("<u4"), bounds.to_pylist()
        for start, end, text in zip(bounds, bounds[1:], decoded):
            yield numbers[start:end].tobytes(), text.as_py()


def _model(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)["model"]


def _pair(merge: str | list[str]) -> tuple[str, str]:
    """Both spellings of a merge that vocabulary files use."""
    return tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge)


def encode_texts(
    docs: DataFrame, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every text's token ids and the text that they decode to.

    Returns ``doc_id``, ``ids`` (unsigned 32-bit little-endian numbers) and
    ``decoded`` for each row, in the same partitions. A null or blank text has
    no ids; repeated rows are encoded as often as they occur; an empty table
    gives no rows; long texts are encoded whole. ``tokenizer_dir`` defaults to
    the environment's TOKENIZER_DIR and must be readable on the executors.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
        keys, texts, size = [], [], 0
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                texts.append(value.as_py())
                size += len(texts[-1]) + 1
                if size > TEXT_BLOCK:
                    yield keys, texts
                    keys, texts, size = [], [], 0
        if keys:
            yield keys, texts

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, out, size = None, [], 0
        for keys, texts in blocks(batches):
            coder = coder or WordCoder(path)
            for key, (ids, decoded) in zip(keys, coder.encode(texts)):
                out.append((key, ids, decoded))
                size += len(ids) + len(decoded)
                if size > RESULT_BYTES:
                    yield _as_batch(out)
                    out, size = [], 0
        if out:
            yield _as_batch(out)

    return rows.mapInArrow(encode, "doc_id long, ids binary, decoded string")


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    keys, ids, decoded = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
        names=["doc_id", "ids", "decoded"],
    )


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, and digests of its ids and of the decoded text."""
    return encode_texts(documents(spark, tables_dir)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
