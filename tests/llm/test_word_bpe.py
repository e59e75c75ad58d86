import os
import random

import numpy as np
from tokenizers import Tokenizer

from wxflow.llm import word_bpe


def library_result(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY))
    encoded = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    return [(np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)) for ids in encoded]


def test_equals_the_library(spark, make_docs, odd_rows):
    pick = random.Random(8)
    bits = ["a", "aa", "th", "e", "ing", "'s", "'LL", " ", "  ", "\n", "\x85", "é", "́", "Σ", "İ", "12", "!", "#", "日本",
            "<|endoftext|>", "<|start", "</w>", "​"]
    texts = ["".join(pick.choices(bits, k=pick.randrange(1, 20))) for _ in range(3_000)]
    texts += ["".join(pick.choices("aehrst", k=pick.randrange(2, 30))) for _ in range(3_000)]
    # Equal merges side by side, and one word long enough for the queue of merges.
    texts += [unit * n for unit in ("a", "ha", "!") for n in range(1, 50)] + ["".join(pick.choices("aehrst", k=20_000))]
    rows = [*odd_rows, *((100 + i, t) for i, t in enumerate(texts))]
    got = sorted((r.doc_id is None, r.doc_id or 0, bytes(r.ids), r.decoded) for r in word_bpe.encode_texts(make_docs(rows)).collect())
    expected = sorted((i is None, i or 0, *result) for (i, _), result in zip(rows, library_result([t for _, t in rows])))
    assert got == expected
    assert word_bpe.encode_texts(make_docs([])).count() == 0


def test_few_words_need_merging(monkeypatch):
    merged = []
    coder = word_bpe.WordCoder(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY))
    merge = coder.merges.merge
    monkeypatch.setattr(coder.merges, "merge", lambda word: merged.append(word) or merge(word))
    text = "the harbour master wrote down every unexpectedly late arrival of a fishing boat during the winter season"
    assert [r[0] for r in coder.encode([text])] == [r[0] for r in library_result([text])]
    assert len(merged) <= 2


def test_many_words_are_merged_together(monkeypatch):
    alone = []
    coder = word_bpe.WordCoder(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY))
    for name in ("_merge_short", "_merge_long"):
        merge = getattr(coder.merges, name)
        monkeypatch.setattr(coder.merges, name, lambda tokens, merge=merge: alone.append(tokens) or merge(tokens))
    # Made-up words, of which guessing gets about half wrong.
    pick = random.Random(5)
    syllables = ["an", "ation", "ble", "ea", "er", "ha", "ing", "nt", "on", "or", "re", "sh", "th", "the", "ti"]
    texts = [" ".join("".join(pick.choices(syllables, k=4)) for _ in range(100)) for _ in range(20)]
    assert list(coder.encode(texts)) == library_result(texts)
    assert len(alone) < 100
