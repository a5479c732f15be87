import hashlib

from careflow.llm import queries


def test_personal_data_counts_and_digest(spark, scratch):
    # made-up addresses and numbers
    rows = [(1, "write to a@b.org or c@d.org, host 10.0.0.1, call +1 555 555 0100"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/personal/documents.parquet")
    got = {r.doc_id: r for r in queries.personal_data(spark, f"{scratch}/personal").collect()}
    spans = "email:9:16,email:20:27,ip:34:42,phone:49:64"
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone, got[1].spans) == (2, 1, 0, 1, spans)
    assert got[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert (got[2].n_email, got[2].spans, got[2].base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
