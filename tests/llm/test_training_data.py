import math
import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from wxflow.llm import language_model, packing, sharding


def test_packed_pieces_give_every_document_back(make_docs, odd_rows):
    rows = [*odd_rows, (9, "two  spaces\n and <|endoftext|> lines\n"), (10, "it's 5 o'clock  ")]
    pieces = packing.pack_documents(make_docs(rows), length=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter(
        (i, np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()) for i, t in rows
    )
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, len(p.ids) // 4))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    # Ids that stand once have their pieces in order.
    once = {i for i in Counter(i for i, _ in rows) if [j for j, _ in rows].count(i) == 1}
    for i in once:
        ids = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start))
        assert expected[(i, ids)] == 1
    assert sum(len(p.ids) for p in pieces) == sum(len(ids) * n for (_, ids), n in expected.items())
    assert packing.pack_documents(make_docs([])).count() == 0


def test_first_fit_decreasing():
    assert packing.first_fit_decreasing([5, 7, 5, 3, 2], 10) == [1, 0, 1, 0, 2]


def test_shards_hold_every_row_once(make_docs, odd_rows):
    docs = make_docs(odd_rows * 5)
    rows = sharding.shuffled_shards(docs, shards=7, bucket_bytes=1 << 20).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(odd_rows * 5)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert set(slots) == set(range(7)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shuffled_shards(docs, shards=7, bucket_bytes=1 << 20).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert sharding.shuffled_shards(make_docs([])).count() == 0


def test_rows_without_text_are_spread_over_groups(make_docs, monkeypatch):
    docs = make_docs([(i, None if i % 2 else "") for i in range(1_000)])
    pieces = packing.pack_documents(docs, length=64, group_bytes=16_000).collect()
    assert len(pieces) == 1_000 and len({p.sequence_id >> 40 for p in pieces}) > 4
    buckets, shuffle = [], sharding.shuffle_buckets
    monkeypatch.setattr(sharding, "shuffle_buckets", lambda *args: buckets.append(args[-1]) or shuffle(*args))
    assert sharding.shuffled_shards(docs, bucket_bytes=16_000).count() == 1_000 and buckets[0] > 4


def test_language_model_predicts_held_out_texts(make_docs):
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(50)]

    def text():
        at, out = random.integers(50), []
        for _ in range(60):
            out.append(words[at])
            # Each word is mostly followed by one of two others.
            at = (at * 7 + random.integers(2)) % 50 if random.random() < 0.9 else random.integers(50)
        return " ".join(out)

    rows = [(i, text()) for i in range(120)] + [(None, None), (200, "")]
    scored = language_model.score_documents(make_docs(rows), "doc_id % 6 <> 0", chunk_bytes=5_000).collect()
    assert len(scored) == len(rows)
    known = Counter(w for i, t in rows if i is not None and i % 6 for w in [*t.split(), ""])
    total = sum(known.values())
    texts = dict(rows)
    for r in scored:
        tokens = [*(texts[r.doc_id] or "").split(), ""]
        base = sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in tokens)
        assert (r.n_tokens, r.train_tokens) == (len(tokens), total) and math.isclose(r.base_score, base, rel_tol=1e-9)
    held_out = [r for r in scored if r.doc_id is not None and r.doc_id < 120 and not r.learned]
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)
