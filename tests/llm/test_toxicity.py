import numpy as np

from careflow.llm import queries, toxicity


def test_held_out_accuracy(spark, data_dir):
    scores = queries.toxicity_scores(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    toxic = [r for r in rows if r.toxic]
    assert len(toxic) > 50
    assert np.mean([r.predicted for r in toxic]) > 0.9
    assert np.mean([r.predicted for r in rows if not r.toxic]) < 0.01


def test_pairs_of_terms_that_no_single_weight_can_tell():
    # made-up terms: label 1 exactly if both or neither of slots 1 and 2 are there
    rng = np.random.default_rng(1)
    has = rng.random((4000, 2)) < 0.5
    labels = (has[:, 0] == has[:, 1]).astype(float)
    rows, slots = np.nonzero(np.column_stack([has, np.ones(4000, bool)]))
    model = toxicity.fit(rows, slots + 1, labels, toxicity.Training(epochs=60))
    assert np.mean((model.scores(rows, slots + 1, 4000) > 0.5) == labels) > 0.95


def test_pairs_of_rare_terms_that_tell_nothing_singly():
    # made-up terms among others: slots 1 and 2 are each in 400 of 8000 documents, half of them labelled 1 as in the
    # rest, but every document with both has label 1 and none with only one of them
    rng, n = np.random.default_rng(3), 8000
    labels = (rng.random(n) < 0.5).astype(float)
    labels[:600] = np.repeat([0, 1, 0], 200)
    rows = np.concatenate([np.arange(400), np.arange(200, 600), np.repeat(np.arange(n), 20)])
    slots = np.concatenate([np.repeat([1, 2], 400), rng.integers(10, 2000, 20 * n)])
    rows, slots = np.unique(np.stack([rows, slots]), axis=1)
    scores = toxicity.fit(rows, slots, labels).scores(rows, slots, n)[:600]
    assert np.mean((scores > 0.5) == labels[:600]) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (9, None)], "doc_id long, toxic int")
    for model in (toxicity.train(docs, labels), toxicity.train(docs, labels.limit(0))):
        rows = toxicity.score(docs.selectExpr("*", "0.5 as score"), model).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score(docs.limit(0), model).collect() == []
