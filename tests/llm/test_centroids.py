import hashlib
import math
import random

from wxflow.llm import centroids


def brute_force(rows, k, rounds, dims, seed=2):
    """The same clustering with plain loops over all centroids."""
    points = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    ]

    def nearest(p, centres):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centres))

    rank = lambda p: (hashlib.sha256(f"{seed}:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1])
    centres = [p for _, p in sorted(points, key=rank)[:k]]
    for _ in range(rounds):
        groups = {}
        for _, p in points:
            groups.setdefault(nearest(p, centres)[1], []).append(p)
        centres = [[sum(c) // len(groups[n]) for c in zip(*groups[n])] if n in groups else c for n, c in enumerate(centres)]
    return sorted(((i, n, d) for i, p in points for d, n in [nearest(p, centres)]), key=str), centres


def make(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster string")


def test_equals_a_search_of_all_centroids(spark):
    pick = random.Random(5)
    middles = [[pick.choice([-1, 0, 1]) / 2 for _ in range(6)] for _ in range(5)]
    rows = [(i, [m + pick.randrange(-64, 64) / 256 for m in pick.choice(middles)]) for i in range(700)]
    # Many ties, repeated rows, and vectors that can't be used.
    rows += [(i, [float(i % 2)] * 6) for i in range(700, 760)] + rows[:3]
    rows += [(None, [0.0] * 6), (900, None), (901, []), (902, [1.0] * 5), (903, [None] + [0.0] * 5)]
    rows += [(904, [math.nan] + [0.0] * 5), (905, [math.inf] + [0.0] * 5)]
    found, centres = centroids.cluster_vectors(make(spark, rows), k=12, rounds=3, dims=6)
    expected, expected_centres = brute_force(rows, 12, 3, 6)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected
    assert centres.tolist() == expected_centres


def test_few_or_no_vectors(spark):
    found, centres = centroids.cluster_vectors(make(spark, [(1, [0.5, -0.1]), (2, [0.25, 0.0])]), k=9, dims=2)
    assert len(centres) == 2 and sorted(r.distance for r in found.collect()) == [0, 0]
    found, centres = centroids.cluster_vectors(make(spark, [(1, None)]), k=9, dims=2)
    assert found.count() == 0 and len(centres) == 0
