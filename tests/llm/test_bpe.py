import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from careflow.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
SMALL = bpe.ByteBpe(bpe.read_tokenizer(PATH), leaf=3)  # joins everywhere
WHOLE = bpe.ByteBpe(bpe.read_tokenizer(PATH))


def expected(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=80), st.text("ab ", max_size=200), st.text("thein's \n", max_size=200),
                 st.text("0=-_é", max_size=120)))
def test_ids_match_the_library(text):
    for encoder in (SMALL, WHOLE):
        assert encoder.encode(text).tolist() == expected(text)
        assert encoder.decode(pa.array([expected(text), None, []], pa.list_(pa.int32()))).to_pylist() == [text, "", ""]


@pytest.mark.parametrize("text", ["a" * 20_001, "ab" * 9000 + "c", "=" * 5000, " " * 3000 + "x", "é" * 7001,
                                  "the<|endoftext|>end", "<|endoftext|><|endoftext|>", "\x1c\x85  a᠎ b"])
def test_long_pieces_and_special_tokens(text):
    for encoder in (SMALL, WHOLE):
        assert encoder.encode(text).tolist() == expected(text)


def test_every_character_is_split_like_the_library():
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(points), 4000):
        text = "".join(f"a{chr(c)}1{chr(c)}{chr(c)} b" for c in points[start: start + 4000])
        assert WHOLE.encode(text).tolist() == expected(text), hex(points[start])


def test_round_trip_of_a_table(spark):
    rows = [(1, "one  two", 5), (1, "one  two", 5), (2, None, None), (None, "", 1), (3, "x" * 30_000, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    encoded = bpe.encode(docs, tokenizer=PATH)
    assert encoded.columns == docs.columns
    decoded = bpe.decode(encoded, "text", tokenizer=PATH)
    assert sorted(map(str, decoded.collect())) == sorted(
        str(r) for r in docs.fillna("", "text").collect())
    assert bpe.encode(docs.limit(0), tokenizer=PATH).collect() == []
