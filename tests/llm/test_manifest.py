import hashlib
import random

from careflow.llm import queries


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The root of a list of digests, and each one's siblings from its own level upwards."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = nodes[at - at % 16: at - at % 16 + 16]
            paths[i] += run[: at % 16] + run[at % 16 + 1:]
        places = [at // 16 for at in places]
        nodes = [h(*nodes[i: i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def check(spark, folder, rows):
    columns = "doc_id long, source string, lang string, n_chars long, text string, tree string, node int"
    (spark.createDataFrame([(*r, "x", 1) for r in rows], columns).repartition(5)
     .write.mode("overwrite").parquet(f"{folder}/documents.parquet"))
    got = {r.doc_id: r for r in queries.dataset_manifest(spark, folder).collect()}
    groups = {}
    for r in sorted(rows):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf_of(*r) for r in groups[s]]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    assert len(got) == len(rows)
    for s, upper in zip(names, above):
        for r, path in zip(groups[s], trees[s][1]):
            row = got[r[0]]
            assert (row.leaf, row.subroot, row.root) == (leaf_of(*r), trees[s][0], root)
            assert row.proof_sha256 == h(*path, *upper)
            assert row.verified == (row.folded_root == root)
    return got


def test_matches_a_plain_hash_tree(spark, scratch):
    # made-up documents: groups of 1, 16, 17, 256 and 5000 rows, and one without a name
    rng, rows = random.Random(5), []
    for source, n in (("a", 1), ("b", 16), (None, 17), ("é", 256), ("", 2), ("z", 5000)):
        for _ in range(n):
            text = rng.choice([None, "", "Ab é😀", "abc", "X" * 1000])
            rows.append((len(rows) * 7 - 50, source, rng.choice([None, "en"]), rng.choice([None, 3]), text))
    got = check(spark, f"{scratch}/manifest", rows)
    changed = [r[0] for r in rows if not got[r[0]].verified]
    assert changed and all(r[4] in ("Ab é😀", "X" * 1000) for r in rows if r[0] in set(changed))


def test_single_row_and_no_rows(spark, scratch):
    row = (7, None, None, None, None)
    got = check(spark, f"{scratch}/manifest-one", [row])
    assert got[7].leaf == got[7].subroot == got[7].root and got[7].proof_sha256 == h("")
    spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string").write.parquet(
        f"{scratch}/manifest-none/documents.parquet")
    assert queries.dataset_manifest(spark, f"{scratch}/manifest-none").count() == 0
