import random

import numpy as np

from careflow.llm import repeated_text


def plain(rows, length):
    """Removed spans and kept bytes by looking up every string in a dictionary."""
    out, seen = {}, set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i: i + length] in seen:
                gone[i: i + length] = True
            seen.add(data[i: i + length])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
        out[doc_id] = (len(data), [tuple(e) for e in edges.reshape(-1, 2).tolist()], data if not gone.any() else
                       bytes(np.frombuffer(data, np.uint8)[~gone]))
    return out


def corpus():
    """Made-up texts with passages that repeat whole, in part, within a text and across edits."""
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passages = [noise(n) for n in (99, 100, 101, 130, 400, 2000)]
    rows = []
    for i in range(60):
        text = noise(rng.randrange(200))
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            a = rng.randrange(len(p) // 3 + 1)
            p = p[a: len(p) - rng.randrange(len(p) // 3 + 1)]
            if rng.random() < 0.3:
                p = p[: len(p) // 2] + "#" + p[len(p) // 2 + 1:]
            text += p + noise(rng.randrange(60))
        rows.append(text)
    rows += ["x" * 5000, "x" * 3000, "ab" * 400, "ba" * 300, None, "", rows[0], rows[5], "same word " * 200]
    rng.shuffle(rows)
    return [(i * 2, t) for i, t in enumerate(rows)]


def test_removed_spans_match_a_dictionary(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as kept", "2 as doc").repartition(6)
    got = {r.doc_id: (r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept))
           for r in repeated_text.without_repeats(docs).collect()}
    assert got == plain(rows, 100)


def test_classes_are_equal_strings():
    data = np.random.default_rng(1).integers(0, 2, 3000).astype(np.uint8)
    data[2000:2500] = data[100:600]
    starts = np.arange(2900)
    classes = repeated_text.string_classes(data, starts, 100)
    strings = [data[i: i + 100].tobytes() for i in starts]
    assert len(set(zip(classes.tolist(), strings))) == len(set(strings)) == len(set(classes.tolist()))


def test_repeated_rows_shared_ids_and_empty_table(spark):
    long = "a long made-up sentence, " * 3 + "0123456789" * 6
    rows = [(1, long), (1, long), (1, "other " + long), (None, long), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_text.without_repeats(docs).collect()
    assert len(got) == 5
    assert sum(len(r.kept) for r in got if r.doc_id is None) == 0
    assert len({bytes(r.kept) for r in got if r.n_bytes == len(long) and r.doc_id == 1}) == 1
    assert repeated_text.without_repeats(docs.limit(0)).collect() == []
