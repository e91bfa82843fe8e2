"""Token ids equal the tokenizer library's, whatever the text and however it
is cut, and give the text back."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boletim.llm import byte_pairs
from boletim.llm.byte_pairs import ID, Encoder, decode, encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(text: str) -> list[int]:
    return Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=st.sampled_from("aabcthe  \n0.-é日"), max_size=300), st.integers(2, 40))
def test_joined_halves_equal_the_library(text, piece_bytes):
    got = Encoder(PATH, piece_bytes).encode([text])[0]
    assert np.frombuffer(got, ID).tolist() == library_ids(text)


@pytest.mark.parametrize("unit", ["a", "ab", "the", "日本", "=-", " ", "\n"])
def test_long_runs_equal_the_library(unit):
    text = unit * 20_001
    assert np.frombuffer(Encoder(PATH).encode([text])[0], ID).tolist() == library_ids(text)


def test_rows_keep_their_columns_and_give_their_text_back(spark):
    noise = random.Random(5)
    # Made up: a run without spaces that holds a special string.
    run = "".join(noise.choice("abcdefgh1234") for _ in range(9000))
    texts = [None, "", "x", "two  spaces and\ttabs ", f"{run}<|endoftext|>{run}", "same", "same", "é" * 5000]
    rows = spark.createDataFrame([(i, t, b"old") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    encoded = encode(rows, PATH, keep=("doc_id", "ids"))
    assert encoded.columns == ["doc_id", "ids"]
    assert {r.doc_id: np.frombuffer(r.ids, ID).tolist() for r in encoded.collect()} == {i: library_ids(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in decode(encoded, PATH).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert decode(encode(rows.limit(0), PATH), PATH).collect() == []


def test_any_ids_decode_as_the_library_does(spark):
    library, draw = Tokenizer.from_file(PATH), random.Random(3)
    lists = [[i] for i in range(0, 50300, 7)] + [[draw.randrange(300) for _ in range(20)] for _ in range(300)]
    lists += [[], [50256, 220, 50256], [50257, 2**32 - 1, 64], *([library.token_to_id("Ã"), i] for i in range(256))]
    rows = [(i, np.array(ids, ID).tobytes()) for i, ids in enumerate(lists)] + [(len(lists), None)]
    got = {r.doc_id: r.text for r in decode(spark.createDataFrame(rows, "doc_id long, ids binary"), PATH).collect()}
    assert [got[i] for i in range(len(rows))] == [*library.decode_batch(lists, skip_special_tokens=False), ""]


def test_a_full_memory_keeps_the_parts_in_use(monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    encoder, encoded = Encoder(PATH), []
    encode_pieces = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda pieces: encoded.extend(pieces) or encode_pieces(pieces))
    texts = ["a one two three four", "a two four five", None, "a one two"]
    for text in texts:
        assert np.frombuffer(encoder.encode([text])[0], ID).tolist() == library_ids(text or "")
    assert encoded.count(" two") == encoded.count(" four") == 1 and encoded.count(" one") == 2
