"""Token ids against the tokenizers library, and exact round trips."""

import os

import numpy as np
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from panelcast.llm import byte_pairs
from panelcast.sources.tables import load

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@settings(max_examples=500, deadline=None)
@given(st.text(max_size=60) | st.text("aehinrst 'bl\n1", max_size=60))
def test_any_text(text):
    encoder = byte_pairs.encoder(PATH)
    packed = encoder.encode(text)
    assert ids(packed) == LIBRARY.encode(text, add_special_tokens=False).ids
    assert byte_pairs.decoder(PATH)(packed) == text


def test_tables_and_odd_rows(spark, small_dir):
    odd = [None, "", "a<|endoftext|> b<|endoftext|>", "ab" * 100_000, " " * 999 + "x", "\x00\x1c\x85 　 é²½ǅ́ '", "same", "same"]
    docs = load(spark, small_dir, "documents").select("text").union(spark.createDataFrame([(t,) for t in odd], "text string"))
    for row in byte_pairs.decode_tokens(byte_pairs.encode_texts(docs)).collect():
        text = row.text or ""
        assert ids(row.tokens) == LIBRARY.encode(text, add_special_tokens=False).ids
        assert row.decoded == text
    exact = byte_pairs.encode_exactly(docs)
    assert exact.where("round_trip").count() == docs.count()
    assert exact.select("text", "tokens").exceptAll(byte_pairs.encode_texts(docs)).count() == 0
    assert byte_pairs.encode_texts(docs.limit(0)).count() == 0


def test_older_words_are_kept(monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    encoder = byte_pairs.Encoder(PATH)
    text = "one two three four five one two six seven one"
    assert ids(encoder.encode(text)) == LIBRARY.encode(text, add_special_tokens=False).ids
    assert len(encoder) <= 5
