"""Document quality from text statistics and from lines that many documents of one host repeat.

Only built-in Spark expressions: text never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"


def let(value: Column, body) -> Column:
    """`body(value)` with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many of the words stand in a three-word window that the text holds twice or more.

    A first sort orders short hashes packed with their positions as plain numbers; only windows that
    have an equal neighbour there, few in most texts, are sorted again by their full hashes.
    """
    bits = 30  # positions: no string holds more words
    window = lambda w, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))

    def twins(ordered: Column, part) -> Column:
        same = lambda x, i: F.coalesce(part(x) == part(F.get(ordered, i)), F.lit(False))
        return F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def count(w: Column) -> Column:
        packed = F.sort_array(F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda _, i: F.shiftleft(window(w, i), bits).bitwiseOR(i.cast("long"))))
        likely = F.transform(let(packed, lambda s: twins(s, lambda x: F.shiftright(x, bits))),
                             lambda x: x.bitwiseAND((1 << bits) - 1).cast("int"))
        full = F.sort_array(F.transform(likely, lambda i: F.struct(window(w, i).alias("h"), i.alias("i"))))
        at = F.sort_array(F.transform(let(full, lambda s: twins(s, lambda x: x["h"])), lambda x: x["i"]))
        return let(at, covered)

    return count(words)


def with_statistics(docs: DataFrame, text: str, *keep: Column) -> DataFrame:
    """`keep` and the counts over each whole text; null counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    by_word = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    return docs.select(
        *keep, by_word.alias("by_word"),
        F.regexp_count(whole, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("*", "by_word.*").drop("by_word")


def _row_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def _line_hashes(text: Column, host: Column) -> Column:
    """For each line of a text, its hash within the host and its length, once case, digits and spacing are evened out."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[0-9]+", "0"),
                             r"[\x20\x09\x0B-\x0D]+", " ")
    return F.transform(F.transform(F.split(plain, "\n"), F.trim), lambda x: F.struct(
        F.xxhash64(host, x).alias("line"), F.char_length(x).alias("chars")))


def boilerplate(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                max_docs: int = 20, min_share: float = 0.05) -> DataFrame:
    """The documents that hold boilerplate lines of their host: row_key, chars, removed_chars and lines.

    Lines are compared in lower case with digits and spacing evened out. A line is boilerplate when more
    than `max_docs` different documents of the host hold it, and at least `min_share` of all its different
    documents; so common sentences stay, however large the host. Documents are told apart by their rare lines:
    those that no more than `max_docs` different sets of lines hold; documents without any, by all
    their lines. So copies count once, even below changing menus. `chars` and `removed_chars` count
    distinct lines; `lines` has the hashes of the boilerplate lines.
    """
    found = F.filter(_line_hashes(F.col(text), F.col(host)), lambda x: x["chars"] > 0)
    lines = docs.select(_row_key(doc_id, text).alias("row_key"), F.xxhash64(F.col(host)).alias("host"),
                        F.array_distinct(found).alias("lines"))
    joint = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total.bitwiseXOR(x["line"]))
    chars = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x["chars"])
    hosts = (lines.select("host", joint(F.col("lines")).alias("content")).distinct().groupBy("host")
             .agg(F.count("*").alias("all_docs")))
    held = lines.select("row_key", "host", joint(F.col("lines")).alias("content"), chars(F.col("lines")).alias("chars"),
                        F.explode("lines").alias("x"))

    def shared(held: DataFrame, content: str) -> DataFrame:
        """Lines that enough different contents hold."""
        return (held.select("host", F.col("x.line").alias("line"), content).distinct().groupBy("host", "line").count()
                .where(F.col("count") > max_docs).join(hosts, "host")
                .where(F.col("count") >= min_share * F.col("all_docs")).select("line"))

    common = (held.join(shared(held, "content"), F.col("x.line") == F.col("line"), "left_semi")
              .groupBy("row_key", "host", "content", "chars").agg(F.collect_set("x").alias("lines")))
    rare = F.col("content").bitwiseXOR(joint(F.col("lines")))
    common = common.select("row_key", "host", "chars", F.when(rare != 0, rare).otherwise(F.col("content")).alias("rare"),
                           F.explode("lines").alias("x"))
    return (common.join(shared(common, "rare"), F.col("x.line") == F.col("line"), "left_semi")
            .groupBy("row_key", "chars").agg(F.sum("x.chars").alias("removed_chars"), F.collect_list("x.line").alias("lines")))


def _judged(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", host: str = "source",
            min_words: int = 50, max_repeated: int = 50, min_left: float = 0.2, **limits) -> DataFrame:
    """The documents as `row`, their statistics and verdicts, and `text` without boilerplate lines."""
    found = (boilerplate(docs, doc_id=doc_id, text=text, host=host, **limits)
             .select("row_key", "lines", (F.col("chars") - F.col("removed_chars") < min_left * F.col("chars"))
                     .alias("depleted")))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    own = F.col("row").getField(text)
    left = let(_line_hashes(own, F.col("row").getField(host)), lambda marks: F.filter(
        F.split(own, "\n"), lambda _, i: ~F.array_contains("lines", F.get(marks, i)["line"])))
    return (with_statistics(docs, text, row, _row_key(doc_id, text).alias("row_key"))
            .withColumn("base_failed", failed).join(found, "row_key", "left")
            .withColumn("depleted", F.coalesce("depleted", F.lit(False)))
            .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
            .withColumn("text", F.when(F.col("lines").isNull(), own).otherwise(F.array_join(left, "\n"))))


def quality_verdicts(docs: DataFrame, *, doc_id: str = "doc_id", **params) -> DataFrame:
    """One row per document: its text statistics, whether it is kept, and its text without boilerplate lines.

    A document fails its own statistics with fewer than `min_words` (50) words, or with more than
    `max_repeated` (50) percent of its words in repeated three-word windows. It also goes when less than
    `min_left` (0.2) of the characters of its distinct lines is left without `boilerplate` (which takes
    `max_docs` and `min_share`). Statistics are those of the whole text. Null texts count as empty, so they fail; a null
    host is a host of its own; other columns are ignored; an empty table gives an empty result.
    """
    return _judged(docs, doc_id=doc_id, **params).select(
        F.col("row").getField(doc_id).alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "depleted", "text", "row_key")


def keep_good(docs: DataFrame, *, text: str = "text", **params) -> DataFrame:
    """The documents that `quality_verdicts` keeps, without boilerplate lines and with all other columns as they are."""
    return _judged(docs, text=text, **params).where("kept").select(
        *(F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns))
