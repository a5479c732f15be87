"""Exact duplicates by Grace hashing: buckets that fit in memory, compared by complete content."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.storage import whole_row

FAN_OUT_BITS = 4  # a bucket that does not fit is parted into 2**4 spill files

Record = tuple[int, bytes, int | None, int]  # content hash, content, smallest id, rows


def normalised(text: str) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


class ContentTable:
    """An open-addressing table with linear probing; entries are equal only if all their bytes are."""

    def __init__(self) -> None:
        self.slots = np.full(1024, -1, dtype=np.int64)
        self.entries: list[Record] = []
        self.bytes = 0

    def _slot(self, key: int, content: bytes) -> int:
        mask = len(self.slots) - 1
        at = (key ^ (key >> 32)) & mask
        while (held := self.slots[at]) >= 0:
            if self.entries[held][0] == key and self.entries[held][1] == content:
                break
            at = (at + 1) & mask
        return at

    def add(self, record: Record) -> None:
        key, content, first, rows = record
        at = self._slot(key, content)
        if (held := self.slots[at]) >= 0:
            old = self.entries[held]
            ids = [x for x in (old[2], first) if x is not None]
            self.entries[held] = (key, old[1], min(ids, default=None), old[3] + rows)
            return
        self.slots[at] = len(self.entries)
        self.entries.append(record)
        self.bytes += len(content) + 200
        if 2 * len(self.entries) > len(self.slots):
            self.slots = np.full(2 * len(self.slots), -1, dtype=np.int64)
            for i, entry in enumerate(self.entries):
                self.slots[self._slot(entry[0], entry[1])] = i


class SpillFile:
    """Records on disk until they are read once. The file has no name, so it goes with its task."""

    def __init__(self) -> None:
        self.file = tempfile.TemporaryFile()

    def write(self, record: Record) -> None:
        key, content, first, rows = record
        head = np.array([key, first is not None, first or 0, rows, len(content)], dtype=np.int64)
        self.file.write(head.tobytes() + content)

    def read(self) -> Iterator[Record]:
        self.file.seek(0)
        while head := self.file.read(40):
            key, known, first, rows, size = map(int, np.frombuffer(head, np.int64))
            yield key, self.file.read(size), first if known else None, rows
        self.file.close()


def distinct_contents(records: Iterable[Record], memory: int, depth: int = 0) -> Iterator[Record]:
    """One record per different content, holding at most about `memory` bytes of contents at once.

    Contents beyond that are parted into spill files by further bits of their hashes, and each file is
    handled the same way. Once all 64 bits are used up, contents of equal hash stay together.
    """
    table, files = ContentTable(), None
    part = lambda key: (key >> (depth * FAN_OUT_BITS)) & (2**FAN_OUT_BITS - 1)
    for record in records:
        if files is None:
            table.add(record)
            if table.bytes > memory and len(table.entries) > 1 and depth * FAN_OUT_BITS < 64:
                files = [SpillFile() for _ in range(2**FAN_OUT_BITS)]
                for entry in table.entries:
                    files[part(entry[0])].write(entry)
                table = ContentTable()
        else:
            files[part(record[0])].write(record)
    yield from table.entries
    for file in files or []:
        yield from distinct_contents(file.read(), memory, depth + 1)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            columns = batch.slice(start, 256).to_pydict()
            yield from zip(columns["key"], columns["content"], columns["keep_id"], columns["group_size"])


def _batches(records: Iterable[Record], schema: pa.Schema, limit: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record[1])
        if size > limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_SCHEMA = pa.schema([("key", pa.int64()), ("content", pa.binary()), ("keep_id", pa.int64()),
                     ("group_size", pa.int64())])


def _combine(memory: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copies within one input partition become one record; a full table is passed on and emptied."""
        table = ContentTable()
        for record in _records(batches):
            table.add(record)
            if table.bytes > memory:
                yield from _batches(table.entries, _SCHEMA, 1 << 22)
                table = ContentTable()
        yield from _batches(table.entries, _SCHEMA, 1 << 22)
    return run


def _settle(memory: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(distinct_contents(_records(batches), memory), _SCHEMA, 1 << 22)
    return run


def copy_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                memory: int = 64 << 20) -> DataFrame:
    """One row per different text: content (binary), keep_id (smallest id), group_size.

    Copies are first combined where they are read, so a text that a third of all rows repeat reaches its
    bucket once per input partition. `memory` bounds the texts that one task holds.
    """
    content = normalised(text)
    rows = docs.select(F.xxhash64(content).alias("key"), F.encode(content, "UTF-8").alias("content"),
                       F.col(doc_id).cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    schema = "key long, content binary, keep_id long, group_size long"
    return (rows.mapInArrow(_combine(memory // 2), schema).repartition("key")
            .mapInArrow(_settle(memory), schema).drop("key"))


def exact_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **params) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical once each run of white space is one space; null counts as
    empty. The row with the smallest integer id of a group stays (of several rows with that id and text, all
    do; null ids only in a group without others). An empty table gives an empty result.
    """
    groups = (copy_groups(docs, doc_id=doc_id, text=text, **params).where("group_size > 1")
              .select(F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"))
    own = docs.select(F.col(doc_id).alias("doc_id"), F.sha2(normalised(text), 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return own.join(groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def keep_first_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **params) -> DataFrame:
    """The documents, with all their columns, without later copies. Of rows with the same id and text
    one stays."""
    gone = (exact_duplicates(docs, doc_id=doc_id, text=text, **params).where("not kept")
            .select(F.col("doc_id").alias("gone_id"), F.col("text_sha256").alias("gone_sha")))
    rows = docs.select(whole_row(docs), F.col(doc_id).alias("id"), F.sha2(normalised(text), 256).alias("sha"))
    left = rows.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("sha") == F.col("gone_sha")), "left_anti")
    return left.dropDuplicates(["id", "sha"]).select("row.*")
