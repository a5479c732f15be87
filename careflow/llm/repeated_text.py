"""Remove long byte strings that already occur earlier in the corpus, wherever they start.

Positions are suffixes in buckets that are refined until the strings in each are equal:

1. Every string of 100 bytes belongs to the bucket of one of its q-grams, the one with the least hash.
   Neighbouring strings mostly share it, so a bucket's members are runs of strings.
2. Buckets that hold one position of the whole corpus are settled. Runs that are equal as a whole are too:
   all but the earliest repeat it.
3. Runs that share a q-gram but differ are cut into short blocks. A block's bucket is that of the bytes all its
   strings have in common, and blocks are settled like runs.
4. What is left, mostly the edges of repeated passages, is refined string by string: positions are sorted by their
   bucket and by the bucket of a later offset, the new buckets serve the next round, and the depth doubles
   until it is reached.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from careflow.llm import arrays
from careflow.llm.storage import lookup, stored

GRAM = 32
BLOCK = 8  # strings
_HASHES = arrays.RollingHash(21), arrays.RollingHash(22)
_PLACE_BITS = 28
_POSITION = ["doc", "tie", "start"]
_PIECE = ["gram", "h1", "h2", *_POSITION, "n", "lead"]  # a run or block of n strings; lead: from its start to the q-gram
_PIECE_SCHEMA = "gram long, h1 long, h2 long, doc long, tie int, start int, n int, lead int"


def _runs(column: pa.Array, length: int):
    """Runs of strings that share their least q-gram: row, first and last start, the q-gram's place and hash, and
    the prefix sums for others."""
    data, at = arrays.text_bytes(column)
    sums = [h.sums(data) for h in _HASHES]
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, np.zeros(0, np.uint64), sums, at
    places = np.arange(len(data) - GRAM + 1)
    grams = arrays.RollingHash.between(sums[0], places, places + GRAM)
    least = (grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | places.astype(np.uint64)
    width, span = length - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span:])
    chosen = (least & np.uint64(2**_PLACE_BITS - 1)).astype(np.int64)
    sizes = np.maximum(np.diff(at) - length + 1, 0)  # strings of each text
    rows = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + at[rows]
    chosen = chosen[starts]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(rows)) - 1
    return rows[first], starts[first], starts[last], chosen[first], grams[chosen[first]], sums, at


def _fingerprints(sums, start: np.ndarray, end: np.ndarray) -> list[pa.Array]:
    return [pa.array(arrays.RollingHash.between(s, start, end).view(np.int64)) for s in sums]


def string_classes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for the string of `length` bytes at each start; equal strings, and only they, share it.

    Bucket-pointer refinement over all positions: the first buckets hold equal 4-grams. In each round the
    positions of buckets with several members are sorted by (bucket, bucket `depth` further on).
    """
    padded = np.concatenate([data, np.zeros(length + 4, np.uint8)]).astype(np.uint32)
    size, depth = len(data), 4
    buckets = (padded[:size] | padded[1: size + 1] << 8 | padded[2: size + 2] << 16 | padded[3: size + 3] << 24)
    buckets = np.unique(buckets, return_inverse=True)[1].astype(np.int64)
    while depth < length:
        step = min(depth, length - depth)
        open_ = np.flatnonzero(np.bincount(buckets)[buckets] > 1)
        later = np.where(open_ + step < size, buckets[np.minimum(open_ + step, size - 1)], -1)
        parts = np.unique(buckets[open_] * (size + 2) + later + 1, return_inverse=True)[1]
        buckets = buckets.copy()
        buckets[open_] = parts + size  # apart from settled buckets, then numbered anew
        buckets = np.unique(buckets, return_inverse=True)[1]
        depth += step
    return buckets[starts]


def _run_texts(chunk: pa.RecordBatch, length: int):
    """The bytes of a chunk's runs (arrays of start, n and lead per text), one run after another, and for each run
    where it begins there, its row, start, number of strings and lead."""
    data, at = arrays.text_bytes(chunk.column(0))
    runs = chunk.column(3)
    row = np.repeat(np.arange(chunk.num_rows), runs.value_lengths().to_numpy())
    start, count, lead = (runs.flatten().field(i).to_numpy().astype(np.int64) for i in range(3))
    size = count + length - 1
    base = np.cumsum(size) - size
    take = np.arange(size.sum()) - np.repeat(base - start - at[row], size)
    return data[take], base, row, start, count, lead


def _blocks(length: int):
    """The runs in blocks of strings. Blocks end at fixed distances from the run's q-gram, so that equal strings are in
    blocks with the same common bytes wherever their runs end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches, "text"):
            text, base, row, start, count, lead = _run_texts(chunk, length)
            parts = lead // BLOCK - (lead - count + 1) // BLOCK + 1
            of = np.repeat(np.arange(len(parts)), parts)
            number = (lead // BLOCK)[of] - (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts))
            common = lead[of] - number * BLOCK  # where the last string of a whole block starts
            first, last = np.maximum(common - BLOCK + 1, 0), np.minimum(common, count[of] - 1)
            sums = [h.sums(text) for h in _HASHES]
            core = _fingerprints(sums[:1], base[of] + common, base[of] + common - BLOCK + 1 + length)
            whole = _fingerprints(sums, base[of] + first, base[of] + last + length)
            yield pa.RecordBatch.from_arrays(
                [*core, *whole, *(chunk.column(i).take(pa.array(row[of])) for i in (1, 2)),
                 pa.array(start[of] + first, pa.int32()), pa.array(last - first + 1, pa.int32()),
                 pa.array(np.zeros(len(of)), pa.int32())], names=_PIECE)
    return run


def _strings(length: int):
    """The strings of some runs as fingerprint and position.

    Of equal strings in a batch only the earliest is passed on for the whole corpus; the others are `known`
    to repeat it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches, "text"):
            text, base, row, start, count, _ = _run_texts(chunk, length)
            inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            starts, place = inner + np.repeat(base, count), inner + np.repeat(start, count)
            row = np.repeat(row, count)
            classes = string_classes(text, starts, length)
            doc, tie = (chunk.column(i).to_numpy()[row] for i in (1, 2))
            order = np.lexsort((place, tie, doc, classes))
            new = np.append(True, np.diff(classes[order]) != 0)
            first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]  # of each string in order, its class's earliest
            known = np.zeros(len(order), dtype=bool)  # a repeated row stands where its twin does
            known[order] = (doc[order] != doc[first]) | (tie[order] != tie[first]) | (place[order] != place[first])
            hashes = _fingerprints([h.sums(text) for h in _HASHES], starts, starts + length)
            yield pa.RecordBatch.from_arrays(
                [*hashes, pa.array(doc), pa.array(tie), pa.array(place, pa.int32()), pa.array(known)],
                names=["h1", "h2", *_POSITION, "known"])
    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the overlapping or touching spans of each document."""
    for batch in batches:
        out = []
        for spans in batch.column(2):
            pairs = np.array([(s["start"], s["end"]) for s in spans.as_py()]).reshape(-1, 2)
            pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
            reach = np.maximum.accumulate(pairs[:, 1])
            new = np.append(True, pairs[1:, 0] > reach[:-1])
            ends = reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]
            out.append([{"start": int(a), "end": int(b)} for a, b in zip(pairs[new, 0], ends)])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, batch.column(2).type)],
                                         names=["doc", "tie", "spans"])


def repeated_spans(docs: DataFrame, *, length: int = 100) -> DataFrame:
    """doc, tie and spans (array of start, end) of the bytes that repeat earlier text, for documents with any.

    `docs` has text, doc (place in the corpus) and tie (tells texts of one place apart).
    """
    texts = docs.select("text", "doc", "tie")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches, "text"):
            found, n = np.unique(_runs(chunk.column(0), length)[4], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int32())], names=["gram", "n"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches, "text"):
            rows, first, last, chosen, grams, sums, at = _runs(chunk.column(0), length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), *_fingerprints(sums, first, last + length),
                 chunk.column(1).take(pa.array(rows)), chunk.column(2).take(pa.array(rows)),
                 pa.array(first - at[rows], pa.int32()), pa.array(last - first + 1, pa.int32()),
                 pa.array(chosen - first, pa.int32())], names=_PIECE)

    shared = (texts.select("text").mapInArrow(count, "gram long, n int").groupBy("gram").agg(F.sum("n").alias("n"))
              .where("n > 1").select("gram"))
    runs = stored(texts.mapInArrow(cut, _PIECE_SCHEMA).join(shared, "gram"), "text-runs")
    span = lambda n: F.struct(F.col("start"), (F.col("start") + n + length - 1).alias("end")).alias("span")

    def settled(pieces: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Spans of the pieces that equal an earlier one; per text, the first ones that share a bucket with others."""
        distinct = stored(pieces.groupBy("gram", "h1", "h2", "n").agg(
            F.min(F.struct(*_POSITION, "lead")).alias("first"), F.count("*").alias("copies")), f"{name}-classes")
        repeats = (pieces.join(distinct.where("copies > 1").select("h1", "h2", "n", "first"), ["h1", "h2", "n"])
                   .where(F.struct(*_POSITION) > F.struct(*(f"first.{c}" for c in _POSITION)))
                   .select("doc", "tie", span(F.col("n"))))
        mixed = distinct.groupBy("gram").count().where("count > 1").select("gram")
        open_ = distinct.join(mixed, "gram").groupBy("first.doc", "first.tie").agg(
            F.collect_list(F.struct("first.start", "n", "first.lead")).alias("runs"))
        return repeats, texts.join(lookup(stored(open_, f"open-{name}"), "runs"), ["doc", "tie"]).select(
            "text", "doc", "tie", "runs")

    repeats, open_ = settled(runs, "text-run")
    blocks = stored(open_.mapInArrow(_blocks(length), _PIECE_SCHEMA), "text-blocks")
    more, open_ = settled(blocks, "text-block")
    strings = stored(open_.mapInArrow(
        _strings(length), "h1 long, h2 long, doc long, tie int, start int, known boolean"), "strings")
    earliest = F.min(F.struct(*_POSITION)).over(Window.partitionBy("h1", "h2"))
    later = (strings.where("not known").withColumn("first", earliest).where(F.struct(*_POSITION) > F.col("first"))
             .union(strings.where("known").withColumn("first", F.struct(*_POSITION))))
    return (repeats.union(more).union(later.select("doc", "tie", span(F.lit(1)))).groupBy("doc", "tie")
            .agg(F.collect_list("span").alias("spans"))
            .mapInArrow(_merged, "doc long, tie int, spans array<struct<start:int,end:int>>"))


def _place(doc_id: str, text: str) -> list[Column]:
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1)).alias("doc"),
            F.hash(F.coalesce(F.col(text), F.lit(""))).alias("tie")]


def without_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """One row per document: doc_id, n_bytes, spans (removed start and end) and kept (binary).

    A byte goes if a string of `length` bytes around it also starts earlier: in a document of smaller id, or
    further left in the same one. Texts are judged as given, in UTF-8; null counts as empty. Rows without an
    id come last. Texts that share an id are ordered by a hash; rows repeated as a whole are one
    document and get the same result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), *_place(doc_id, text))
    spans = stored(repeated_spans(rows, length=length), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches, "text"):
            data, at = arrays.text_bytes(chunk.column(1))
            kept = []
            for i, own in enumerate(chunk.column(2).to_pylist()):
                edges = [0, *(x for s in own or [] for x in (s["start"], s["end"])), at[i + 1] - at[i]]
                kept.append(b"".join(data[at[i] + a: at[i] + b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [chunk.column(0), pa.array(np.diff(at)), chunk.column(2), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])

    empty = F.array().cast("array<struct<start:int,end:int>>")
    return (rows.join(lookup(spans, "spans"), ["doc", "tie"], "left")
            .select("doc_id", "text", F.coalesce("spans", empty).alias("spans"))
            .mapInArrow(cut, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
                             "spans array<struct<start:int,end:int>>, kept binary"))
