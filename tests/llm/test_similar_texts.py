import random
import re

from careflow.llm import graph, similar_texts


def plain_groups(rows, width=5):
    """Components by comparing every pair of sets."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i: i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def corpus(seed=5):
    """Made-up texts: chains of edits, a passage many texts share, short and odd ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    rows, passage = [], [word() for _ in range(30)]
    for _ in range(25):
        text = [word() for _ in range(rng.randrange(6, 150))] + passage * rng.randrange(2)
        for _ in range(rng.randrange(1, 9)):
            rows.append(" ".join(text))
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = word()
    rows += [None, "", " \n", "One two", "one TWO", "one two three", "É x y z w v", "é x y z w v", "x" * 40_000, "x" * 40_000]
    rng.shuffle(rows)
    return [(i * 3 + 1, text) for i, text in enumerate(rows)]


def test_groups_match_comparing_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "2 as component")
    got = sorted(map(tuple, similar_texts.similar_documents(docs).collect()))
    assert got == plain_groups(rows)
    kept = similar_texts.keep_one_of_similar(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, least in got if i == least}


def test_same_id_and_clashing_names(spark):
    text = " ".join(map(str, range(50)))  # made-up texts
    rows = [(1, text), (2, text + " more"), (2, "quite another text that stays"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row_key", "2 AS _gone", "3 AS n")
    kept = similar_texts.keep_one_of_similar(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([rows[0], rows[2], rows[3]], key=lambda r: r[0])


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")] * 2 + [(None, "q r"), (None, None)], "doc_id long, text string")
    got = similar_texts.similar_documents(docs).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(
        ["(1, 2, 1)", "(1, 2, 1)", "(None, 1, None)", "(None, 0, None)"])
    assert similar_texts.similar_documents(docs.limit(0)).collect() == []


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201)]
    got = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200}
