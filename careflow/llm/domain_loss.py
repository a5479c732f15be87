"""How much better a target domain's language model predicts a document than a background model.

Both are bigram models of the same form over one shared vocabulary, and both fall back on the same word
distribution. A document is scored by models of all other documents: its own words and pairs are taken off the
counts first. So a pair that one document alone holds counts nothing anywhere, and only shared pairs are stored,
in tables that grow with the corpus. The most frequent ones are broadcast; documents are joined to the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from careflow.llm import arrays
from careflow.llm.storage import lookup, released, small_batches, stored

FREQUENT = 1 << 20  # words and pairs whose counts are broadcast; the result does not depend on it
FALLBACK = 5.0  # how many sightings of a word the single words' estimate of what follows it weighs


def _distinct(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A place and the count of each distinct hash of a row; and which of these stands at each place."""
    order = np.lexsort((hashes, rows))
    h, r = hashes[order], rows[order]
    new = np.ones(len(order), bool)
    new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], np.bincount(number), number


def _grams(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, hash, word, n and own of each row's distinct words and pairs of words.

    `own` is the count of the word in the row. `n` is the count of the pair; of a single word, how often
    another one follows it. Only single words have their word's hash.
    """
    w = arrays.words(column, lower=True, marks=False)
    follows = np.flatnonzero(w.rows[1:] == w.rows[:-1]) + 1
    at, own, number = _distinct(w.rows, w.hashes)
    ahead = np.bincount(number[follows - 1], minlength=len(at))
    pairs = arrays.mixed(w.hashes[follows - 1] * np.uint64(0x9E3779B97F4A7C15) + w.hashes[follows])
    first, n, _ = _distinct(w.rows[follows], pairs)
    second = follows[first]
    return tuple(map(np.concatenate, (
        (w.rows[at], w.rows[second]), (w.hashes[at], pairs[first]), (w.hashes[at], w.hashes[second]),
        (ahead, n), (own, own[number[second]]))))


def count_grams(docs: DataFrame, target: Column, *, text: str = "text") -> DataFrame:
    """Every word, and every pair of words that two or more rows hold: gram, word, docs, n0 and n1.

    `n0` counts it in all rows and `n1` in those where `target` is true; `docs` is the number of rows that hold it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held):
            gram, word, n, chosen = map(np.concatenate, zip(*held))
            found, first, place, docs = np.unique(gram, return_index=True, return_inverse=True, return_counts=True)
            n0, n1 = (np.bincount(place, x, len(found)).astype(np.int64) for x in (n, n * chosen))
            word = word[first].view(np.int64)
            order = np.lexsort((n1, word))  # rows that differ little from the one before take less room in the shuffle
            table = pa.table({name: x[order] for name, x in (
                ("gram", found.view(np.int64)), ("word", word), ("n1", n1), ("docs", docs), ("n0", n0))})
            return table.to_batches(max_chunksize=1 << 16)
        held = []
        for chunk in arrays.chunks(batches, "text"):
            rows, gram, word, n, own = _grams(chunk.column(0))
            chosen = chunk.column(1).to_numpy(zero_copy_only=False).astype(bool)[rows]
            held.append((gram, word, np.where(gram == word, own, n), chosen))
            if sum(len(x[0]) for x in held) > 1 << 19:
                yield from counted(held)
                held = []
        if held:
            yield from counted(held)

    rows = docs.select(F.col(text).alias("text"), F.coalesce(target, F.lit(False)).alias("target"))
    return (rows.mapInArrow(run, "gram long, word long, n1 long, docs long, n0 long").groupBy("gram")
            .agg(F.min("word").alias("word"), *(F.sum(c).alias(c) for c in ("n1", "docs", "n0")))
            .where("docs > 1 OR gram = word"))


def _loss(model: int, totals: Row, log: Callable, pick: Callable, single, gram, n, own, size, chosen):
    """What words and pairs add to a document's loss under the background (0) or target (1) model.

    Works on columns and on arrays alike. `gram` holds the counts n0, n1, w0 and w1 (the last two of its word) in
    all documents. The document's own are taken off: always from the background, from the target if `chosen`.
    """
    mine = chosen if model else 1
    words = totals.words + 1.0
    shared = (gram["w0"] - own + 1.0) / (totals.n0 - size + words)
    seen = gram[f"w{model}"] - mine * own
    word = (seen + words * shared) / (totals[f"n{model}"] - mine * size + words)
    alone = n * log(1 + seen / FALLBACK) - own * log(word)
    return pick(single, alone, -n * log(1 + (gram[f"n{model}"] - mine * n) / (FALLBACK * word)))


def _split(grams: DataFrame, frequent: int) -> tuple[dict[str, np.ndarray], DataFrame]:
    """At most `frequent` of the most frequent words and pairs, sorted, with their counts; and the table of all others."""
    level = F.floor(4 * F.log2("n0"))
    held, least = 0, None
    for r in sorted(grams.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += r["count"]
        if held > frequent:
            break
        least = r.level
    table = grams.where(level >= least if least is not None else F.lit(False)).toArrow()
    known = {c: table[c].to_numpy() for c in table.column_names}
    order = np.argsort(known["gram"])
    return {c: x[order] for c, x in known.items()}, grams if least is None else grams.where(level < least)


def loss_differences(docs: DataFrame, target: Column, *, doc_id: str = "doc_id", text: str = "text",
                     frequent: int = FREQUENT) -> DataFrame:
    """doc_id, n_words, target_loss, background_loss and difference (target minus background) per document.

    Losses are means over a document's words, in nats; the lower the difference, the closer the document is to
    the target. They come from all other rows, so documents of the target have no advantage over equally
    close ones; copies of a document count as others. Texts without words, null ones too, have
    null losses. A null `target` counts as false; repeated rows are returned as often as they stand.
    """
    small_batches(docs.sparkSession)
    counts = stored(count_grams(docs, target, text=text), "gram-counts")
    single = counts.where("gram = word")
    totals = single.agg(F.count("*").alias("words"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n0", "n1"))).first()
    words = single.where("docs > 1").select("word", F.col("n0").alias("w0"), F.col("n1").alias("w1"))
    grams = stored(counts.where("docs > 1").join(lookup(words), "word").select(
        "gram", (F.col("gram") == F.col("word")).alias("single"), "n0", "n1", "w0", "w1"), "shared-grams")
    released(counts)
    common, others = _split(grams, frequent)
    known = docs.sparkSession.sparkContext.broadcast(common)
    nowhere = lambda own, chosen: {"w0": own, "w1": chosen * own}  # counts of a word that no other document holds

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each document a row with the loss known so far, then one for each word and pair still to be looked up."""
        common = known.value
        for chunk in arrays.chunks(batches, "text"):
            rows, gram, word, n, own = _grams(chunk.column(2))
            key, chosen = chunk.column(0).to_numpy(), chunk.column(3).to_numpy(zero_copy_only=False).astype(np.int64)
            size = np.bincount(rows[gram == word], own[gram == word], chunk.num_rows).astype(np.int64)
            ids = gram.view(np.int64)
            at = np.minimum(np.searchsorted(common["gram"], ids), max(0, len(common["gram"]) - 1))
            seen = common["gram"][at] == ids if len(common["gram"]) else np.zeros(len(ids), bool)
            new = ~seen & (gram == word)
            sums = []
            for model in (0, 1):
                found = {c: x[at[seen]] for c, x in common.items()}
                a = _loss(model, totals, np.log, np.where, found["single"], found, n[seen], own[seen],
                          size[rows[seen]], chosen[rows[seen]])
                blank = nowhere(own[new], chosen[rows[new]]) | {"n0": n[new], "n1": n[new]}
                b = _loss(model, totals, np.log, np.where, True, blank, n[new], own[new], size[rows[new]], chosen[rows[new]])
                sums.append(0.0 + np.bincount(rows[seen], a, chunk.num_rows) + np.bincount(rows[new], b, chunk.num_rows))
            doc = pa.StructArray.from_arrays([chunk.column(1), *map(pa.array, sums)], names=["doc_id", "loss0", "loss1"])
            none = pa.nulls(len(key), pa.int64())
            yield pa.RecordBatch.from_arrays([*map(pa.array, (key, key, size, chosen)), none, none, doc], names)
            left = rows[~seen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (key[left], ids[~seen], size[left], chosen[left], n[~seen], own[~seen])]
                + [pa.nulls(len(left), doc.type)], names)

    rows = docs.select(F.xxhash64(doc_id, text, target).alias("key"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(target, F.lit(False)).alias("target"))
    names = ["key", "gram", "size", "chosen", "n", "own", "doc"]
    parts = rows.mapInArrow(run, "key long, gram long, size long, chosen long, n long, own long, "
                                 f"doc struct<doc_id: {rows.schema['doc_id'].dataType.simpleString()}, loss0: double, loss1: double>")

    def added(model: int) -> Column:
        """A document's own row brings its loss so far; a word found now replaces the loss of an unknown one."""
        pick = lambda single, a, b: F.when(single, a).otherwise(b)
        item = [F.col(c) for c in ("n", "own", "size", "chosen")]
        gram = {c: F.col(c) for c in ("n0", "n1", "w0", "w1")}
        blank = nowhere(F.col("own"), F.col("chosen")) | {"n0": F.col("n"), "n1": F.col("n")}
        unknown = F.when(F.col("single"), _loss(model, totals, F.log, pick, F.lit(True), blank, *item)).otherwise(0.0)
        return F.coalesce(F.col(f"doc.loss{model}"), _loss(model, totals, F.log, pick, F.col("single"), gram, *item) - unknown)

    # the key of a document's own row is a hash like those of words, so that these rows spread evenly in the join
    sums = (parts.join(others, "gram", "left").where("doc IS NOT NULL OR n0 IS NOT NULL")
            .select("key", "size", "doc", added(0).alias("loss0"), added(1).alias("loss1")).groupBy("key")
            .agg(F.max("doc.doc_id").alias("doc_id"), F.max("size").alias("n_words"), F.count("doc").cast("int").alias("copies"),
                 F.sum("loss0").alias("loss0"), F.sum("loss1").alias("loss1")))
    mean = lambda model: F.when(F.col("n_words") > 0, F.col(f"loss{model}") / F.col("copies") / F.col("n_words"))
    return (sums.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
            .select("doc_id", "n_words", mean(1).alias("target_loss"), mean(0).alias("background_loss"))
            .withColumn("difference", F.col("target_loss") - F.col("background_loss")))
