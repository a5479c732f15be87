import hashlib
import re

from careflow.llm import exact_dedup


def _expected(rows):
    groups = {}
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    for (doc_id, _), text in zip(rows, texts):
        groups.setdefault(text, []).append(doc_id)
    return sorted((doc_id, min(groups[text]), len(groups[text]), doc_id == min(groups[text]),
                   hashlib.sha256(text.encode()).hexdigest()) for (doc_id, _), text in zip(rows, texts))


ROWS = [(1, "a  b"), (2, "a b"), (3, "a\n\tb"), (4, " a b"), (5, None), (6, ""), (7, "x" * 50_000), (8, "x" * 50_000),
        (9, "x" * 49_999 + "y"), (9, "x" * 49_999 + "y"), (10, "é ü"), (11, "é ü")]


def test_groups_match_a_plain_dictionary(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "1 as keep_id", "2 as kept")
    for memory in (64 << 20, 1000):  # the second spills
        got = exact_dedup.exact_duplicates(docs, memory=memory).collect()
        assert sorted(tuple(r) for r in got) == _expected(ROWS)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(docs).collect() == []


def test_recursive_spill_finds_every_distinct_content():
    records = [(i % 37 * 2**7 + 5, str(i % 301).encode() * 40, i, 1) for i in range(3000)]
    got = list(exact_dedup.distinct_contents(records, memory=2000))
    assert sorted(r[:2] for r in got) == sorted({r[:2] for r in records})
    assert sum(r[3] for r in got) == 3000


def test_kept_documents_hold_each_text_once(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "doc_id + 1 as extra")
    kept = exact_dedup.keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 7, 9, 10, 11]
