import corpus_pipeline
from careflow.llm import exact_dedup, mixing
from careflow.llm.storage import documents


def test_each_stage_works_on_what_the_last_kept(spark, odd_dir):
    docs, counts = documents(spark, odd_dir), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "test")
        assert docs.columns == (columns if name != "encoding" else ["ids" if c == "text" else c for c in columns])
        counts.append(docs.count())
    assert 0 < counts[2] <= counts[1] <= counts[0]
    assert counts[4] == counts[3]


def test_empty_documents(spark, odd_dir, tmp_path):
    documents(spark, odd_dir).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_extra_columns_may_have_any_name(spark, odd_dir):
    names = ["_id", "_sha", "_gone", "_row", "_shards", "row", "row_key", "id", "sha", "shards", "turn", "key", "a.b"]
    docs = documents(spark, odd_dir).limit(60).selectExpr("*", *[f"{i} AS `{n}`" for i, n in enumerate(names)])
    for stage in (exact_dedup.keep_first_copies, mixing.mixed_documents):
        got = stage(docs)
        assert got.columns == docs.columns
        assert {tuple(r)[-len(names):] for r in got.collect()} == {tuple(range(len(names)))}
