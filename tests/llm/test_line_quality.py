import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from careflow.llm import line_quality

MENU = "Home News Sport Weather Travel Culture Shop About\nSign in or register to read more stories"
FOOTER = "All rights reserved by the owners of this made-up site"


def words(i, n=60):
    return " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(n))


def pages():
    """Made-up pages of one host: articles below a menu, pages that hold little else, and copies of one article."""
    full = [(i, f"{MENU}\n{words(i)}\n{FOOTER}", "a") for i in range(30)]
    thin = [(100 + i, f"{MENU}\n{words(i, 2)}\n{FOOTER}", "a") for i in range(30)]
    copies = [(200 + i, f"{words(40)}\n{words(41)}", "a") for i in range(30)]
    return full, thin, copies


def test_shared_menu_and_footer_are_boilerplate_and_copies_are_not(spark):
    full, thin, copies = pages()
    docs = spark.createDataFrame(full + thin + copies, "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in line_quality.quality_verdicts(docs, min_words=5).collect()}
    assert all(rows[i].depleted and not rows[i].kept for i, *_ in thin)
    assert all(rows[i].kept for i, *_ in full + copies)


def test_copies_below_changing_menus_count_once(spark):
    # made-up pages: three articles with a footer of their own, each below the ten menus that other pages have, too
    rows = [(10 * i + k, f"{words(50 + k, 9)}\n{words(i)}\n{FOOTER}", "a") for i in range(3) for k in range(10)]
    rows += [(i, f"{words(50 + i % 10, 9)}\n{words(i)}", "a") for i in range(100, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = line_quality.boilerplate(docs).collect()
    assert len(found) == 330 and {r.removed_chars for r in found} == {len(words(0, 9))}


def test_kept_documents_lose_their_boilerplate_lines_only(spark):
    full, thin, copies = pages()
    docs = spark.createDataFrame(full + copies, "doc_id long, text string, source string").selectExpr("*", "doc_id + 1 as kept")
    good = line_quality.keep_good(docs)
    assert good.columns == docs.columns
    expected = [(i, words(i), "a", i + 1) for i, *_ in full] + [(*row, row[0] + 1) for row in copies]
    assert sorted(map(tuple, good.collect())) == expected


def plain_statistics(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, counted in a loop."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    held = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(held))


def test_statistics_match_a_plain_loop(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a", "b", "cd", " ", " ", "\n", "\t", "#", "é", "\u00a0", "😀"]) for _ in range(rng.randrange(300)))
             for _ in range(200)]
    texts += [None, "", " \n ", "a a a", "a a a a", "x\r\nx\r\nx", "long text " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit(None).cast("string"))
    rows = line_quality.quality_verdicts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = plain_statistics(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


@pytest.mark.parametrize("size", [400, 4000])
def test_common_sentences_stay_however_large_the_host(spark, size):
    # made-up pages: a footer on every tenth page, and one of 50 ordinary sentences on each
    rows = [(i, f"{words(i % 600, 8)} page {chr(97 + i % 26)}{'x' * (i // 26)}\nOrdinary sentence {'y' * (i % 50)}."
                + (f"\n{FOOTER}" if i % 10 == 0 else ""), "a") for i in range(size)]
    found = line_quality.boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == size // 10 and {r.removed_chars for r in found} == {len(FOOTER)}


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, words(1), "a")] * 2 + [(None, None, None)], "doc_id long, text string, source string")
    assert sorted(r.kept for r in line_quality.quality_verdicts(docs).collect()) == [False, True, True]
    assert line_quality.quality_verdicts(docs.limit(0)).collect() == []
