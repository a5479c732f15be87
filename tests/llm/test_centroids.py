import hashlib
import math
import random

from careflow.llm import queries


def plain_clusters(rows, k=16, rounds=3):
    """The same clustering with Python's own numbers, one vector after the other."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = {i: nearest(v) for i, v in kept}
    spread = [sum(d for d, c in found.values() if c == i) for i in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (c, d, spread[c], sum(spread), digests[c]) for i, (d, c) in found.items()}


def check(spark, folder, rows):
    (spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, id int, chunk string")
     .repartition(3).write.parquet(f"{folder}/embeddings.parquet"))
    got = queries.vector_clusters(spark, folder).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == plain_clusters(rows)


def test_matches_a_plain_loop(spark, scratch):
    # made-up vectors: eighths tie often; some are unfit, one is very large, and a third are the same
    rng = random.Random(6)
    rows = [(i, [rng.randrange(-8, 9) / 8 for _ in range(64)]) for i in range(300)]
    rows += [(1000 + i, [0.5] * 64) for i in range(150)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [1.0] * 63 + [None]), (2004, [math.nan] * 64),
             (2005, [math.inf] * 64), (2006, [2.0**20] + [-0.001] * 63), (2007, [2.0, -2.0] * 32)]
    check(spark, f"{scratch}/vectors", rows)


def test_few_and_no_vectors(spark, scratch):
    check(spark, f"{scratch}/vectors-few", [(1, [0.1] * 64), (2, [0.1] * 64), (3, [-0.3] * 64)])
    check(spark, f"{scratch}/vectors-none", [(1, None)])
