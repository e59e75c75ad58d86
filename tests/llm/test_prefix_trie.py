import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from wxflow.llm import prefix_trie


def brute_force(rows):
    """Every node from a dictionary of all beginnings."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    whole = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 9
        whole[c] = tuple(turns.get(c - c % 5, [])[:h] + own[h:])
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, path in whole.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])
        ends[path].append(c)
    sums = {}
    for p in sorted(members, key=len, reverse=True):
        own = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        below = [sums[q] for q in children[p]]
        sums[p] = (sum(n for n, _ in below) or 1, own + sum(s for _, s in below))
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), *sums[p],
         hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items()
    )


def made_up_turns():
    """Invented chats: shared openings, copies, one very long chat, gaps in the numbers, nulls and repeated rows."""
    pick = random.Random(3)
    says = ["", "hi", "how are you", "é", "tell me more " * 40, None]
    rows = []
    for conv in range(300):
        if conv % 17 == 5:
            continue
        seed = random.Random(conv % 7) if conv % 3 else pick
        for turn in range(seed.randrange(1, 12)):
            rows.append((conv, turn, seed.choice(["user", "system", None]), seed.choice(says)))
    rows += [(1000, turn, "user", says[turn % 3]) for turn in range(400)]
    rows += [(1001, turn, "user", says[turn % 3]) for turn in range(401)]
    rows += [(1010, None, "user", "x"), (1010, 0, None, None), (None, 1, "user", "x"), *rows[:4]]
    return rows


def found(spark, rows, **kwargs):
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, path string")
    trie = prefix_trie.conversation_trie(turns, **kwargs).collect()
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in trie)


@pytest.mark.parametrize("container_bytes", [1 << 20, 3_000, 60])
def test_equals_a_dictionary_of_all_beginnings(spark, monkeypatch, container_bytes):
    # Small pieces, so that the digest of one node's members is put together from several.
    monkeypatch.setattr(prefix_trie, "ID_BYTES", 50)
    rows = made_up_turns()
    assert found(spark, rows, container_bytes=container_bytes) == brute_force(rows)


def test_no_conversations(spark):
    assert found(spark, []) == []
