"""Documents whose word shingles overlap: an exact join by Jaccard similarity.

Two sets that are similar enough share an element among the first few of each, under any order that all
sets follow. Candidates come from such prefixes under an order that puts the most frequent shingles last;
they must also share prefixes under two other orders before their whole sets are compared. A bitmap of each
set travels with its prefix: the bits in which two bitmaps differ are at most the elements in which the sets
do, so pairs that differ too much are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm import arrays
from careflow.llm.graph import components
from careflow.llm.storage import lookup, released, stored

COMMON = 1 << 18  # frequent shingles that the first order puts last; the result does not depend on it
LEADERS = 32  # texts of a group that its members are held against in each turn
WORTHWHILE = 4.0  # another turn follows if one finds more links than this times the square root of all texts in groups
BEFORE = 4  # shingles in front of a shared one that are looked at to see whether two texts met before
BITMAP = 8  # 64-bit words in a set's bitmap
_OTHER_ORDER = np.uint64(0x5851F42D4C957F2D)


def _shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles and their rows, sorted by row; the words of each row; a hash of each row's words."""
    w = arrays.words(column, lower=True)
    counts = np.diff(w.first)
    place = (np.arange(len(w.hashes)) - w.first[:-1][w.rows]).astype(np.uint64)
    total = np.concatenate([[np.uint64(0)], np.cumsum(arrays.mixed(w.hashes + place * np.uint64(0xD1342543DE82EF95)))])
    content = arrays.mixed(total[w.first[1:]] - total[w.first[:-1]] + counts.astype(np.uint64))
    hashes, rows = arrays.ngrams(w, width)
    short = np.flatnonzero((counts > 0) & (counts < width))
    hashes, rows = np.concatenate([hashes, content[short]]), np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new], counts, content


def _frequent(docs: DataFrame, text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """At most `COMMON` of the most frequent shingles, sorted, with their counts.

    Every document is counted, a million shingles at a time; those found once in such a batch are
    left out, as frequent ones are found again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held):
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], names=["shingle", "n"])
        held = []
        for chunk in arrays.chunks(batches, text):
            held.append(_shingles(chunk.column(0), width)[0])
            if sum(map(len, held)) > 1 << 20:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    counts = stored(docs.select(text).mapInArrow(run, "shingle long, n long").groupBy("shingle")
                    .agg(F.sum("n").alias("n")).where("n >= 8"), "frequent-shingles")
    level = F.floor(4 * F.log2("n"))
    held, least = 0, None
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += r["count"]
        if held > COMMON:
            break
        least = r.level
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    table = counts.where(level >= least).toArrow()
    shingles = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], table["n"].to_numpy()[order]


def _bitmaps(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.StructArray:
    """For each row, as fields b0, b1 and so on, whether an odd number of its elements fall on each bit."""
    out = np.zeros(n_rows * BITMAP, np.uint64)
    word = (hashes >> np.uint64(6)).astype(np.int64) % BITMAP
    np.bitwise_xor.at(out, rows * BITMAP + word, np.uint64(1) << (hashes & np.uint64(63)))
    return pa.StructArray.from_arrays([pa.array(x.view(np.int64)) for x in out.reshape(-1, BITMAP).T.copy()],
                                      names=[f"b{i}" for i in range(BITMAP)])


def _prefix(n: np.ndarray, percent: int) -> np.ndarray:
    """How many first elements of a set of n a partner must share one of: n - ceil(n * percent / 100) + 1."""
    return n - (n * percent + 99) // 100 + 1


def _with_prefixes(docs: DataFrame, text: str, width: int, percent: int, frequent) -> DataFrame:
    """row_key, doc_id, node (hash of the words; null without words), n_shingles, prefixes and bitmap of each document.

    `prefix` follows the first order. `second` and `third` hold half of each hash in prefixes under the
    second order and under its reverse: enough to tell that two documents share none.
    """
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = known.value
        for chunk in arrays.chunks(batches, text):
            hashes, rows, n_words, content = _shingles(chunk.column(2), width)
            rank = arrays.mixed(hashes ^ np.uint64(0x2545F4914F6CDD1D)) >> np.uint64(1)
            if len(common):
                at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                seen = common[at] == hashes
                rank[seen] = np.uint64(2**63) + (counts[at[seen]].astype(np.uint64) << np.uint64(16)) \
                    + (rank[seen] >> np.uint64(47))
            size = np.bincount(rows, minlength=chunk.num_rows)
            take = np.where(size > 0, _prefix(size, percent), 0)
            place = np.arange(len(hashes)) - (np.cumsum(size) - size)[rows]
            ends = pa.array(np.concatenate([[0], np.cumsum(take)]), pa.int32())
            prefix = hashes[np.lexsort((hashes, rank, rows))][place < take[rows]]
            other = arrays.mixed(hashes ^ _OTHER_ORDER)
            other = (other[np.lexsort((other, rows))] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [chunk.column(0), chunk.column(1), pa.array(content.view(np.int64), mask=n_words == 0),
                 pa.array(size, pa.int64()),
                 *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in (
                     prefix.view(np.int64), other[place < take[rows]], other[place >= (size - take)[rows]])),
                 _bitmaps(hashes, rows, chunk.num_rows)],
                names=["row_key", "doc_id", "node", "n_shingles", "prefix", "second", "third", "bits"])

    return docs.mapInArrow(run, "row_key long, doc_id long, node long, n_shingles long, prefix array<long>, "
                                "second array<int>, third array<int>, "
                                f"bits struct<{', '.join(f'b{i}: long' for i in range(BITMAP))}>")


def _sets(docs: DataFrame, text: str, width: int) -> DataFrame:
    """node and its distinct shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches, text):
            hashes, rows, _, content = _shingles(chunk.column(0), width)
            ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=chunk.num_rows))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(content.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))],
                names=["node", "shingles"])
    return docs.mapInArrow(run, "node long, shingles array<long>")


def _similar(pairs: DataFrame, docs: DataFrame, known: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough: those that also share prefixes under the other
    orders are compared as a whole."""
    nodes = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    short = stored(known.join(nodes(pairs), "node").groupBy("node").agg(F.min(F.struct(
        "row_key", F.col("n_shingles").alias("n"), "second", "third")).alias("x")), "short-sets")
    both = (pairs.join(short.select(F.col("node").alias("a"), F.col("x").alias("x")), "a")
            .join(short.select(F.col("node").alias("b"), F.col("x").alias("y")), "b"))
    pairs = stored(both.where(100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
                   .where(F.arrays_overlap("x.second", "y.second") & F.arrays_overlap("x.third", "y.third"))
                   .select("a", "b"), "compared-pairs")
    rows = stored(short.join(nodes(pairs), "node").select("x.row_key"), "compared-rows")
    sets = _sets(docs.join(lookup(rows), "row_key", "left_semi").select(text), text, width).dropDuplicates(["node"])
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    n, m, shared = F.size("x"), F.size("y"), F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (n + m - shared)).select("a", "b")


def _distinct_texts(known: DataFrame) -> DataFrame:
    """One of the rows of each text with words."""
    first = stored(known.where("node IS NOT NULL").groupBy("node").agg(F.min("row_key").alias("row_key")), "distinct-texts")
    return known.join(lookup(first.select("row_key")), "row_key", "left_semi").where("node IS NOT NULL").withColumnRenamed(
        "n_shingles", "n")


def _shared_shingles(texts: DataFrame) -> DataFrame:
    """The shingles that a text's prefix shares with another one's: shingle, node, at (its place) and size (texts).

    Most shingles are shared with nobody. They are sorted out before anything else about a text joins them. Both
    the groups and their members are read from one shuffle, which holds as long as both use the same columns.
    """
    found = texts.select("node", F.posexplode("prefix").alias("at", "shingle")).repartition("shingle")
    shared = (found.groupBy("shingle").agg(F.min("node").alias("x"), F.max("node").alias("y"), F.count("*").alias("size"),
                                            F.min("at").alias("at"))
              .where("x <> y AND at >= 0").select("shingle", "size"))
    return found.join(shared, "shingle")


def similar_documents(docs: DataFrame, **params) -> DataFrame:
    """`similar_rows` without the row keys."""
    return similar_rows(docs, **params).drop("row_key")


def similar_rows(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                 percent: int = 80) -> DataFrame:
    """One row per document: row_key (a hash of id and text), doc_id, n_shingles and component_id.

    A document's set holds its distinct shingles of `width` words, lower-cased in A-Z; a shorter text is
    one shingle. Documents link when their sets' intersection is at least `percent` % of their union.
    The component id is the smallest document id that links lead to. Null, empty and blank texts link
    with nothing; repeated rows link with each other; ids are integers and may be null.

    Equal texts are one node. Some texts of each group with a common prefix shingle lead it, in each turn other ones.
    Every text is compared with the leader of its largest group whose bitmap is closest, of those it is not yet
    connected with, as long as that finds links; then all texts that are still apart are compared with each
    other. So a large group of near copies costs a few comparisons per member. Two texts that share many shingles
    meet at the first of them: where one just before is shared too, they have met already.
    """
    docs = docs.select(F.xxhash64(doc_id, text).alias("row_key"), F.col(doc_id).cast("long").alias("doc_id"),
                       F.col(text).alias("text"))
    known = stored(_with_prefixes(docs, "text", width, percent, _frequent(docs, "text", width)), "prefixes")
    texts = _distinct_texts(known)
    groups = stored(_shared_shingles(texts), "shared-shingles")
    largest = stored(groups.groupBy("node").agg(F.max(F.struct("size", "shingle")).alias("x"))
                     .select("node", "x.shingle").join(texts.select("node", "n", "bits"), "node"), "largest-groups")
    similar = lambda pairs: stored(_similar(pairs, docs, known, "text", width, percent), "links")

    def differing(a: str, b: str) -> Column:
        """The least number of elements that are in one of two sets only, by their bitmaps."""
        return sum(F.bit_count(F.col(f"{a}.bits.b{i}").bitwiseXOR(F.col(f"{b}.bits.b{i}"))) for i in range(BITMAP))

    def near(a: str, b: str) -> Column:
        """Whether the bitmaps of two sets allow a link."""
        return (100 + percent) * differing(a, b) <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))

    def room(a: str, b: str) -> Column:
        """Whether a shared shingle, if it is the first that two sets share, leaves the overlap they need."""
        left = lambda x: F.col(f"{x}.n") - F.col(f"{x}.at")
        return (100 + percent) * F.least(left(a), left(b)) >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))

    def placed_in(table: DataFrame, linked: DataFrame | None) -> DataFrame:
        if linked is None:
            return table.withColumn("component", F.col("node"))
        return table.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))

    links, linked, turn, least = None, None, 0, WORTHWHILE * largest.count() ** 0.5
    while True:
        own = placed_in(largest, linked)
        order = F.xxhash64("node", F.lit(turn))
        leaders = own.groupBy("shingle", F.pmod(order, F.lit(LEADERS)).alias("slot")).agg(
            F.min(F.struct(order.alias("order"), "node", "n", "bits", "component")).alias("lead"))
        distance = F.floor(20 * differing("own", "lead") / (F.col("own.n") + F.col("lead.n")))
        pairs = stored(own.alias("own").join(leaders, "shingle")
                       .where("own.component <> lead.component").where(near("own", "lead"))
                       .groupBy("own.node").agg(F.min(F.struct(distance.alias("d"), "lead.order", "lead.node")).alias("x"))
                       .select(F.least("node", "x.node").alias("a"), F.greatest("node", "x.node").alias("b")).distinct(),
                       "leader-pairs")
        more = similar(pairs)
        links, turn = links.union(more) if links else more, turn + 1
        linked = components(links)
        if more.count() <= least:
            break

    members = placed_in(groups, linked)
    mixed = (members.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x <> y").select("shingle"))
    start = F.greatest(F.col("at") - BEFORE, F.lit(0))
    members = stored(members.join(mixed, "shingle").join(texts.select("node", "n", "bits", "prefix"), "node").select(
        "shingle", "node", "component", "n", "at", "bits",
        F.slice("prefix", start + 1, F.col("at") - start).alias("before")), "open-groups")
    released(groups, largest)
    pairs = (members.alias("a").join(members.alias("b"), F.col("a.shingle") == F.col("b.shingle"))
             .where("a.node < b.node and a.component <> b.component").where(room("a", "b") & near("a", "b"))
             .where(~F.arrays_overlap("a.before", "b.before"))
             .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    pairs = stored(pairs, "other-pairs")
    released(members)
    linked = components(links.union(similar(pairs)))

    placed = known.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "row_key", "doc_id", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_similar(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **params) -> DataFrame:
    """The documents, with all their columns, that have the smallest id of their group.

    Another text with the same id as one that goes is not touched.
    """
    gone = (similar_rows(docs, doc_id=doc_id, text=text, **params)
            .where("doc_id <> component_id").select("row_key").distinct())
    gone = lookup(stored(gone, "similar-rows"))
    return docs.join(gone, F.xxhash64(docs[doc_id], docs[text]) == gone["row_key"], "left_anti")
