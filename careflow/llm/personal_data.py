"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Only built-in Spark expressions: text never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.line_quality import let


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of a number pass the Luhn check."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(digits, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def mod97(value: Column) -> Column:
    """Whether an account number with country and check digits in front leaves 1 modulo 97."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    step = lambda rest, c: let(F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1,
                               lambda n: (rest * F.when(n > 9, 100).otherwise(10) + n) % 97)
    return F.aggregate(moved, F.lit(0), step) == 1


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(low, high)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. Spans that fail `valid` go; `words` nearby add NEARBY to the score."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    words: str


# Possessive quantifiers and look-behinds keep long runs of matching characters from being read again
# from each of their positions; they match what the plain patterns do.
_LOCAL = "A-Za-z0-9._%+-"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
KINDS = (
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda value: F.lit(True), 0.8, "mail|contact|write|schreib|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda value: value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.6, "address|server|host|login|adresse"),
    Kind("card", "[0-9](?:[ -]?[0-9])++", lambda value: _digit_count(16, 19)(value) & luhn(value),
         0.8, "card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _digit_count(8, 15), 0.7, "phone|call|mobile|fax|telefon|tel"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
                 r"(?![A-Za-z0-9])", mod97, 0.8, "account|bank|iban|konto|cuenta|compte"),
    Kind("national_id", "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda value: F.lit(True),
         0.4, "social security|ssn|national id|insurance"),
)
NEARBY = 0.2
NEARBY_CHARS = 40


def running_totals(numbers: Column, block: int = 256) -> Column:
    """Sums of an array's first 1, 2, ... values; by blocks, so that long arrays stay cheap."""
    def sums(x: Column) -> Column:
        return F.aggregate(x, F.array().cast("array<int>"), lambda out, n: F.concat(
            out, F.array(n + F.coalesce(F.element_at(F.concat(F.array(F.lit(0)), F.slice(out, -1, 1)), -1), F.lit(0)))))

    def total(parts: Column) -> Column:
        before = sums(F.transform(parts, lambda p: F.coalesce(F.element_at(F.concat(F.array(F.lit(0)), p), -1), F.lit(0))))
        return let(before, lambda b: F.flatten(F.transform(parts, lambda p, i: let(
            F.coalesce(F.get(b, i - 1), F.lit(0)), lambda start: F.transform(p, lambda n: n + start)))))

    return let(numbers, lambda x: let(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(x) - 1) / block).cast("int")),
        lambda i: sums(F.slice(x, i * block + 1, block))), total))


def _spans(text: Column, kind: Kind) -> Column:
    """The valid spans of one kind in a text, in order, as (kind, start, end, score)."""
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def located(values: Column) -> Column:
        def build(gaps: Column) -> Column:
            lengths = F.zip_with(F.slice(gaps, 1, F.size(values)), values,
                                 lambda gap, value: F.char_length(gap) + F.char_length(value))
            near = lambda i: F.lower(F.concat_ws(" ", F.substring(F.get(gaps, i), -NEARBY_CHARS, NEARBY_CHARS),
                                                 F.substring(F.get(gaps, i + 1), 1, NEARBY_CHARS)))
            spans = let(running_totals(lengths), lambda ends: F.transform(values, lambda value, i: F.struct(
                F.lit(kind.name).alias("kind"), (F.get(ends, i) - F.char_length(value)).alias("start"),
                F.get(ends, i).alias("end"),
                (F.lit(kind.score) + F.when(near(i).rlike(kind.words), NEARBY).otherwise(0.0)).alias("score"),
                kind.valid(value).alias("valid"))))
            return F.transform(F.filter(spans, lambda s: s["valid"]), lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))
        return F.when(F.size(values) == 0, empty).otherwise(let(F.split(text, kind.pattern, -1), build))

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), located)


def personal_data(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  min_score: float = 0.5) -> DataFrame:
    """One row per document: doc_id and spans, an array of (kind, start, end, score).

    Spans stand by kind as in KINDS, then by start; they count code points and end exclusively. Only
    those that reach `min_score` are listed: e-mail and IP addresses, card, phone and bank account numbers
    always do, national ids with a fitting word nearby. Null texts count as empty; repeated rows
    and an empty table give as many rows.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = F.filter(F.concat(*(_spans(whole, kind) for kind in KINDS)), lambda s: s["score"] >= min_score)
    return docs.select(F.col(doc_id).alias("doc_id"), found.alias("spans"))
