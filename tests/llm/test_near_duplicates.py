import random

import pytest
import xxhash
from pyspark.sql import functions as F

from wxflow.llm import simhash
from wxflow.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_fingerprints_of_odd_rows(make_docs, odd_rows):
    rows = simhash.near_duplicate_groups(make_docs(odd_rows)).collect()
    got = sorted((str(r.doc_id), r.fingerprint % (1 << 64)) for r in rows)
    assert got == sorted((str(i), plain_fingerprint(t)) for i, t in odd_rows)
    # Texts without words share fingerprint zero; the least id stands for them.
    assert {r.component_id for r in rows if r.fingerprint == 0} == {3}


def test_links_equal_all_pairs(spark):
    random.seed(7)
    centres = [random.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 5))) for c in centres for _ in range(25)}
    prints |= {0, (1 << 64) - 1, 1 << 63, 7}
    signed = sorted(p - (1 << 64) * (p >> 63) for p in prints)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert expected and {tuple(r) for r in links} == expected


@pytest.mark.parametrize("shape", ["chain", "random", "star"])
def test_components(spark, shape):
    random.seed(3)
    edges = {
        "chain": [(i, i + 1) for i in range(60)],
        "random": [(random.randrange(120), random.randrange(120)) for _ in range(70)],
        "star": [(500, i) for i in range(80)] + [(900, 901), (901, 901)],
    }[shape]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "node long, other long")).collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert got == groups_of(linked, [(a, b) for a, b in edges if a != b])


def test_one_row_of_each_group_stays(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    prints = {}
    for i, t in odd_rows:
        prints.setdefault(plain_fingerprint(t), []).append(i)
    assert kept.count() == len(prints)
    assert kept.where(F.col("text").startswith("every morning")).select("doc_id").collect()[0].doc_id == 1


def test_no_documents(make_docs):
    assert simhash.near_duplicate_groups(make_docs([])).count() == 0
    assert simhash.keep_one_per_group(make_docs([])).count() == 0
