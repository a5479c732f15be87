import random
import re

from careflow.llm import license_notices, queries

BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for phrase, label in BASE.items() for i in range(len(words))
                              if words[i: i + len(phrase.split())] == phrase.split())


def found(spark, folder, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(f"{folder}/documents.parquet")
    return {r.doc_id: r for r in queries.license_notices(spark, folder).collect()}


def test_exact_phrases_match_a_plain_search(spark, scratch):
    rng = random.Random(3)
    pool = "under the MIT mit License license, apache version 2 2.0 cc CC-BY by nc nc. é   \x85 the-mit under\nthe".split(" ")
    texts = [None, "", " .,", "cc by nc" * 3, "cc by nc " * 5000, "Licensed under the Apache License, Version 2.0.",
             "acc by nc", "cc by ncé", "under the mit license under the mit license"]
    texts += [" ".join(rng.choice(pool) for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += [" ".join(rng.choice([*BASE, "cc by", "license"]) for _ in range(rng.randrange(9))) for _ in range(300)]
    got = found(spark, f"{scratch}/notices", texts)
    for i, text in enumerate(texts):
        n, places = plain_places(text)
        row = got[i]
        first, last = (places[0][0], places[-1][0]) if places else (None, None)
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (n, len(places), first, last), text
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_misspelt_notices_and_their_places(spark):
    texts = ["(c) Released under teh MIT Licence", "é Relased. All right reserved!", "GNU General Public Licence, version 3",
             "GNU General Public License version 4", "under the new law", "Under the MIT Licence"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.label, texts[r.doc_id][s.start: s.end], s.edits) for s in r.spans]
           for r in license_notices.license_notices(docs).collect()}
    assert got == {0: [], 1: [("all-rights-reserved", "All right reserved", 1)], 3: [], 4: [],
                   2: [("gpl-3", "GNU General Public Licence, version 3", 1)], 5: [("mit", "Under the MIT Licence", 1)]}


def test_every_phrase_is_found_with_all_edits_it_allows():
    # made-up misspellings: letters replaced by x, at most one for every sixteen characters
    finder, rng = license_notices.NoticeFinder(license_notices.NOTICES, 16), random.Random(4)
    for phrase, label in license_notices.NOTICES.items():
        letters = phrase.rstrip(" 0123456789")
        for _ in range(50):
            at = rng.sample([i for i, c in enumerate(letters) if c != " "], len(letters) // 16)
            text = "".join("x" if i in at else c for i, c in enumerate(phrase))
            _, spans = finder.spans(f"see {text} here".encode())
            assert [(s["label"], s["first_word"], s["edits"]) for s in spans] == [(label, 1, len(at))], text
