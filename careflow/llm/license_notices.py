"""Short licence notices in texts, also misspelt ones.

A phrase in which up to k edits are allowed is cut into k + 1 pieces, so at least one of them stands unchanged in
every match. One automaton finds all pieces; only around those is the phrase compared with edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from careflow.llm import arrays

# Phrases of well-known licences, in small letters without punctuation, and the licence each stands for.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
}
LETTERS_PER_EDIT = 16

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SPANS = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.string()), ("first_word", pa.int64()),
                            ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))


class NoticeFinder:
    """Finds phrases in plain text: words in small letters with one space before, between and after them."""

    def __init__(self, phrases: dict[str, str], letters_per_edit: int) -> None:
        self.phrases, pieces = [], {}
        for phrase, label in phrases.items():
            letters = phrase.rstrip(" 0123456789")  # a version number is never a misspelling of another
            edits = len(letters) // letters_per_edit
            near = regex.compile(rf"(?b)(?<= )(?:{letters}){{e<={edits}}}{phrase[len(letters):]}(?= )")
            cuts = [i * len(letters) // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(letters[a:b], []).append((len(self.phrases), a))
            self.phrases.append((phrase, label, edits, near))
        self.seeds = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.seeds.add_word(piece, (len(piece), places))
        self.seeds.make_automaton()

    def find(self, plain: str) -> list[tuple[int, int, int, int]]:
        """(start, end, edits, phrase number) of each match. Of misspelt matches that overlap, the closest stays."""
        found = {}
        for last, (size, places) in self.seeds.iter(plain):
            for number, offset in places:
                phrase, _, edits, near = self.phrases[number]
                start = last + 1 - size - offset
                if start > 0 and plain.startswith(f" {phrase} ", start - 1):
                    found[start, start + len(phrase), number] = 0
                elif edits:
                    left = max(0, start - edits - 1)
                    match = near.search(plain[left: start + len(phrase) + edits + 1])
                    if match:
                        found[left + match.start(), left + match.end(), number] = sum(match.fuzzy_counts)
        taken, kept = bytearray(len(plain) if found else 0), []
        for edits, (start, end, number) in sorted((e, s) for s, e in found.items()):
            if not edits or taken.find(1, start, end) < 0:
                taken[start:end] = b"\1" * (end - start)
                kept.append((start, end, edits, number))
        return sorted(kept)

    def spans(self, text: bytes) -> tuple[int, list[dict]]:
        """Number of words, and each notice with its licence, first word, place in characters and edits."""
        words = text.translate(_PLAIN).split()
        found = self.find(f" {b' '.join(words).decode('utf-8', 'replace')} ") if words else []
        if not found:
            return len(words), []
        plain, at, first, spans = b" ".join([b"", *words, b""]).decode("utf-8", "replace"), 0, -1, []
        for start, end, edits, number in found:
            first, at = first + plain.count(" ", at, start), start
            phrase, label, *_ = self.phrases[number]
            spans.append({"label": label, "phrase": phrase, "first_word": first, "edits": edits,
                          "end": first + plain.count(" ", start, end)})
        starts, ends = {s["first_word"] for s in spans}, {s["end"] for s in spans}
        places = {}
        for i, word in enumerate(_WORD.finditer(text.decode("utf-8", "replace"))):
            if i in starts:
                places[i, 0] = word.start()
            if i in ends:
                places[i, 1] = word.end()
        for s in spans:
            s["start"], s["end"] = places[s["first_word"], 0], places[s["end"], 1]
        return len(words), spans


def license_notices(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    phrases: dict[str, str] | None = None, letters_per_edit: int = LETTERS_PER_EDIT) -> DataFrame:
    """doc_id, n_words and spans for each document: its licence notices in order.

    `phrases` maps each phrase to its licence; one edit is allowed for every `letters_per_edit` characters of
    it. A span has the licence (label), the phrase, the number of its first word, its start and end in characters
    and its edits. Words are runs of ASCII letters, digits and all other than ASCII characters. Null and empty
    texts have no words and no spans; repeated rows each have their own. Other columns are left out.
    """
    known = dict(NOTICES if phrases is None else phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(known, letters_per_edit)
        for chunk in arrays.chunks(batches, "text"):
            found = [finder.spans(t or b"") for t in chunk.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [chunk.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], SPANS)],
                [doc_id, "n_words", "spans"])

    rows = docs.select(docs[doc_id], docs[text].alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    span = "label:string,phrase:string,first_word:long,start:long,end:long,edits:int"
    return rows.mapInArrow(run, f"`{doc_id}` {kind}, n_words long, spans array<struct<{span}>>")
