import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from careflow.llm import domain_loss


def plain_loss(text, others, everything, vocabulary):
    """Mean loss of a text under a bigram model of some other texts, counted with dictionaries."""
    def count(texts):
        words, pairs = Counter(), Counter()
        for other in texts:
            w = other.lower().split()
            words.update(w)
            pairs.update(zip(w, w[1:]))
        return words, pairs
    words, pairs = count(others)
    shared, _ = count(everything)
    total, w = 0.0, text.lower().split()
    for before, word in zip([None, *w], w):
        common = (shared[word] + 1) / (sum(shared.values()) + vocabulary + 1)
        p = (words[word] + (vocabulary + 1) * common) / (sum(words.values()) + vocabulary + 1)
        if before is not None:
            p = (pairs[before, word] + 5 * p) / (words[before] + 5)
        total -= math.log(p)
    return total / len(w)


def test_losses_match_plain_counts_of_all_other_documents(spark):
    rng = random.Random(4)
    texts = [" ".join([rng.choice(("abcdefg", "efghijk")[i % 2]) for _ in range(30)] + [f"only{i}"] * (i % 3)) for i in range(40)]
    docs = spark.createDataFrame([(i, t, i % 4 == 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words boolean")
    rows = domain_loss.loss_differences(docs, F.col("n_words")).collect()
    size = len(set(" ".join(texts).split()))
    assert sorted(r.doc_id for r in rows) == list(range(40))
    for r in rows:
        others = [t for i, t in enumerate(texts) if i != r.doc_id]
        chosen = [t for i, t in enumerate(texts) if i != r.doc_id and i % 4 == 0]
        assert r.background_loss == pytest.approx(plain_loss(texts[r.doc_id], others, others, size), rel=1e-9)
        assert r.target_loss == pytest.approx(plain_loss(texts[r.doc_id], chosen, others, size), rel=1e-9)


def test_being_part_of_the_target_is_no_advantage(spark):
    rng = random.Random(6)
    words = [[f"{kind}{i}" for i in range(400)] for kind in "ab"]
    rows = [(i, " ".join(rng.choice(words[i % 2]) for _ in range(80)), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, used boolean")
    got = {r.doc_id: r.difference for r in domain_loss.loss_differences(docs, F.col("used")).collect()}
    mean = lambda ids: sum(got[i] for i in ids) / len(ids)
    used, held_back, foreign = (mean(range(first, 400, step)) for first, step in ((0, 4), (2, 4), (1, 2)))
    assert abs(used - held_back) < 0.05 < 1 < foreign - held_back


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "a"), (2, "a")], "doc_id long, text string")
    rows = domain_loss.loss_differences(docs, F.lit(None).cast("boolean")).collect()
    assert sorted((r.n_words, r.difference is None) for r in rows) == [(0, True), (0, True), (1, False), (1, False)]
    assert domain_loss.loss_differences(docs.limit(0), F.lit(True)).collect() == []


def test_every_shared_pair_of_a_large_vocabulary_has_its_own_count(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.expr(
        "array_join(transform(sequence(1, 1000), i -> concat('w', (id div 2) * 1000 + i)), ' ')").alias("text"))
    grams = domain_loss.count_grams(docs, F.col("doc_id") == 0)
    assert tuple(grams.agg(F.count("*"), F.min("n0"), F.max("n0"), F.sum("n1")).first()) == (2500 * 1999, 2, 2, 1999)


def test_losses_do_not_depend_on_what_is_broadcast(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(rng.choice("abcdefgh") for _ in range(i))) for i in range(40)],
                                 "doc_id long, text string")
    whole, some, none = ([tuple(r) for r in domain_loss.loss_differences(docs, F.col("doc_id") % 2 == 0, frequent=n)
                          .orderBy("doc_id").collect()] for n in (1 << 20, 20, 0))
    for a, b, c in zip(whole, some, none, strict=True):
        assert (a == pytest.approx(b) and a == pytest.approx(c)) if a[1] else a == b == c
