from collections import defaultdict

import numpy as np
import pytest

from careflow.llm import mixing
from careflow.llm.mixing import Mixture


def test_targets_stop_at_the_cap_and_share_the_excess():
    got = mixing.targets([100, 100, 100], Mixture())
    assert got == pytest.approx([200, 250 * 2 / 3, 250 / 3])
    assert mixing.targets([0, 10], Mixture()) == pytest.approx([0, 15])
    assert mixing.targets([], Mixture()) == []


def test_quotas_are_split_exactly():
    quotas = np.array([100, 7, 0, 1])
    got = mixing.split_quotas(quotas, 13, seed=1)
    assert (got.sum(axis=0) == quotas).all() and (got >= 0).all()
    assert got.sum(axis=1).max() - got.sum(axis=1).min() <= 1
    assert (got == mixing.split_quotas(quotas, 13, seed=1)).all()


def _docs(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(rng.integers(1, 200)), ["a", "b", "c", None][min(3, i % 7)]) for i in range(2000)]
    rows += [(5000, None, "a"), (5001, " ", "b"), (None, "x y", "c"), rows[0], rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as size")


def test_each_source_comes_near_its_target(spark):
    docs = _docs(spark)
    rows = mixing.take_documents(docs).collect()
    assert len(rows) == docs.count()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.copies <= 2 and len(r.shards) == r.copies and (r.size > 0 or r.copies == 0)
        taken[r.source_size] += r.copies * r.size
        target[r.source_size] = r.target
    for source, words in taken.items():
        assert abs(words - target[source]) <= 0.01 * target[source]
    again = mixing.take_documents(docs.repartition(5)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_sizes_are_counts_of_words(spark):
    texts = ["a b  c", "\t", "", None, "x\u00a0y z", " a\nb\x0bc\x0cd "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'s' as source")
    got = {r.doc_id: r["size"] for r in mixing.take_documents(docs).collect()}
    assert got == {0: 3, 1: 0, 2: 0, 3: 0, 4: 2, 5: 4}


@pytest.mark.parametrize("long", [3000, 6000, 20000])
def test_a_long_text_does_not_keep_its_source_from_its_target(spark, long):
    rows = [(0, "w " * long, "a")] + [(i, "w " * 10, "abc"[i % 3]) for i in range(1, 3000)]
    rows = mixing.take_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for target in {r.target for r in rows}:
        assert abs(sum(r.copies * r["size"] for r in rows if r.target == target) - target) <= 10


def test_every_shard_gets_its_part_of_each_source(spark):
    rows = [(i, "w " * (5 + i % 7), "ab"[i % 2]) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = defaultdict(int)
    for r in mixing.take_documents(docs, Mixture(shards=4, block_docs=8)).collect():
        for shard in r.shards:
            words[r.target, shard] += r["size"]
    assert len(words) == 8
    assert all(abs(n - target / 4) < 0.15 * target / 4 for (target, _), n in words.items())


def test_large_mixes_have_more_shards():
    assert Mixture().parts(1000) == (64, 4096)
    assert Mixture().parts(15 * 10**12) == (112_500, 1_800_000)


def test_mix_holds_the_documents_as_often_as_taken(spark):
    docs = _docs(spark).dropDuplicates(["doc_id", "text"])
    mix = mixing.mixed_documents(docs, Mixture(shards=4))
    assert mix.columns == docs.columns
    got = defaultdict(int)
    for r in mix.collect():
        got[r.doc_id] += 1
    assert got == {r.doc_id: r.copies for r in mixing.take_documents(docs, Mixture(shards=4)).collect() if r.copies}


def test_empty_table(spark):
    docs = _docs(spark).limit(0)
    assert mixing.take_documents(docs).collect() == []
    assert mixing.mixed_documents(docs).collect() == []
