"""Byte-pair encoding and decoding of whole documents with an existing byte-level vocabulary.

Text is split into pieces that merges never cross. An unusually long piece is encoded by tree
concatenation: its halves are encoded on their own, and a window around each join is encoded again,
growing until it agrees with both sides.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

PIECE = r" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
REMEMBERED = 500_000  # pieces whose ids a task keeps; it starts anew when they are full


def _byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one tokenizer file's content."""

    def __init__(self, definition: str, leaf: int = 4096) -> None:
        spec = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "pre_tokenizer": None,
                                                      "truncation": None, "padding": None}))
        self.model, self.plain, self.leaf = plain.model, plain, leaf
        characters = _byte_characters()
        self.letters = {b: c for b, c in enumerate(characters)}
        value = {c: b for b, c in enumerate(characters)}
        vocabulary = plain.get_vocab() | self.special
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(value[c] for c in token)
        self.letters_of = [b.decode("latin-1").translate(self.letters) for b in self.bytes]
        self.pieces = regex.compile(PIECE)
        self.marks = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.known: dict[str, bytes] = {}  # ids as int32 values
        self.flat = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.ends = np.cumsum([0, *map(len, self.bytes)])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; special tokens that it spells out get their own ids."""
        ids: list[bytes] = []
        at = 0
        for mark in self.marks.finditer(text) if self.marks else ():
            ids += self._ordinary(text[at: mark.start()])
            ids.append(np.int32(self.special[mark[0]]).tobytes())
            at = mark.end()
        return np.frombuffer(b"".join(ids + self._ordinary(text[at:] if at else text)), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are not UTF-8 become replacement characters."""
        tokens = ids.flatten().to_numpy(zero_copy_only=False)
        size = self.ends[tokens + 1] - self.ends[tokens]
        total = np.concatenate([[0], np.cumsum(size)])
        data = self.flat[np.arange(total[-1]) + np.repeat(self.ends[tokens] - total[:-1], size)].tobytes()
        at = total[np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])].tolist()
        return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])], pa.string())

    def _ordinary(self, text: str) -> list[bytes]:
        pieces, known = self.pieces.findall(text), self.known
        if len(known) > REMEMBERED:
            known.clear()
        found = list(map(known.get, pieces))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = ids = known.get(pieces[i]) or self._piece(pieces[i])
                    if len(ids) < 256:
                        known[pieces[i]] = ids
        return found

    def _piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.model.tokenize(letters)] if len(letters) <= self.leaf else self.tree(letters)
        return np.array(ids, np.int32).tobytes()

    def tree(self, letters: str) -> list[int]:
        """Encode leaves in parallel, then join neighbours until one sequence is left."""
        leaves = [letters[i: i + self.leaf] for i in range(0, len(letters), self.leaf)]
        parts = [e.ids for e in self.plain.encode_batch(leaves, add_special_tokens=False)]
        while len(parts) > 1:
            parts = [self.join(*parts[i: i + 2]) if i + 1 < len(parts) else parts[i]
                     for i in range(0, len(parts), 2)]
        return parts[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbours' text, from the encoding of each.

        A sequence is the encoding of its text when each pair of neighbouring tokens is that of theirs. So
        a window that starts and ends with the tokens it replaces leaves nothing further to change.
        """
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            window = [t.id for t in self.model.tokenize("".join(map(self.letters_of.__getitem__, a + b)))]
            if ((len(a) == len(left) or window[0] == a[0])
                    and (len(b) == len(right) or window[-1] == b[-1])):
                return left[:-width] + window + right[width:]
            width *= 2


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content; by default `byte_bpe_50k.json` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _mapped(df: DataFrame, column: str, convert, kind: str, arrow: pa.DataType) -> DataFrame:
    """`df` with `column` converted value by value, in batches of bounded text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = convert()
        for batch in batches:
            at = batch.schema.get_field_index(column)
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                columns = part.columns
                columns[at] = change(part.column(at))
                fields = [f if i != at else pa.field(column, arrow) for i, f in enumerate(part.schema)]
                yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields))

    schema = ", ".join(f"`{f.name.replace('`', '``')}` {kind if f.name == column else f.dataType.simpleString()}"
                       for f in df.schema)
    return df.mapInArrow(run, schema)


def encode(df: DataFrame, text: str = "text", *, tokenizer: str | None = None, leaf: int = 4096) -> DataFrame:
    """`df` with the text column replaced by its token ids (array of int). Null counts as empty.

    `tokenizer` is the path of a byte-level BPE file, read where the job is planned. All other columns and
    rows stay as they are, repeated ones too.
    """
    definition = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def encoder():
        bpe = ByteBpe(definition.value, leaf)

        def change(column: pa.Array) -> pa.Array:
            ids = [bpe.encode(t or "") for t in column.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.zeros(0, np.int32), *ids]))
        return change
    return _mapped(df, text, encoder, "array<int>", pa.list_(pa.int32()))


def decode(df: DataFrame, ids: str, *, tokenizer: str | None = None) -> DataFrame:
    """`df` with a column of token ids replaced by their text; special tokens are spelled out."""
    definition = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def decoder():
        return ByteBpe(definition.value).decode
    return _mapped(df, ids, decoder, "string", pa.string())
