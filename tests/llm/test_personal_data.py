import random
import re

from careflow.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(
            d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if passes(kind, m[0])]


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as spans")
    return {r.doc_id: r.spans for r in personal_data.personal_data(docs).collect()}


def test_base_kinds_match_plain_patterns(spark):
    # made-up addresses and numbers, and random strings of the characters that the patterns use
    rng = random.Random(2)
    texts = ["mail a.b@x.org, é😀 c@d.e.f%g@h.i", "4111 1111 1111 1111 and 4111-1111-1111-1112", None, "", "@", "a@b@c.d",
             "+1 (555) 555-0100 or +49 1", "1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.255", "x" * 100_000, "1" * 30_000,
             "a@b" + ".c" * 20_000, "a@b.c " * 1500, "4111111111111111"]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60)))
              for alphabet in ("a@.%é ", "12.5 ", "0146- ", "+1234567890() -.") for _ in range(400)]
    got = found(spark, texts)
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in got[i] if s.kind in PLAIN] == plain_spans(text), text


def test_checksums_and_words_nearby(spark):
    # made-up account and insurance numbers
    got = found(spark, ["pay to DE89 3704 0044 0532 0130 00 now", "GB82WEST12345698765432", "GB83WEST12345698765432",
                        "her social security number is 123-45-6789", "part 123-45-6789", "visa 4111111111111111"])
    spans = [[(s.kind, round(s.score, 1)) for s in got[i]] for i in range(6)]
    assert spans[0][-1][0] == "iban" and (got[0][-1].start, got[0][-1].end) == (7, 34)
    assert spans[1:] == [[("iban", 0.8)], [], [("national_id", 0.6)], [], [("card", 1.0)]]
