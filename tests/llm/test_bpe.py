"""Token ids against the tiktoken library, and exact round trips."""

import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from brandpulse.llm import bpe

RANKS = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
LIBRARY = tiktoken.Encoding("own", pat_str=bpe.SPLIT.pattern, mergeable_ranks=RANKS, special_tokens={})
ENCODER, LATIN = bpe.Encoder(RANKS), bpe.latin_split()


def ids(text):
    return [RANKS[t] for piece in bpe.split_text(text, LATIN) for t in ENCODER.encode(piece.encode())]


@settings(deadline=None, max_examples=400)
@given(st.text() | st.text(alphabet="ab 'st\n.9é²\xa0"))
def test_ids_equal_the_library(text):
    assert ids(text) == LIBRARY.encode_ordinary(text)


def test_every_latin_character_is_split_alike():
    for code in range(0x300):
        text = f"a{chr(code)}1{chr(code)}.{chr(code)} {chr(code)}"
        assert bpe.split_text(text, LATIN) == bpe.SPLIT.findall(text)


@pytest.mark.parametrize("letters", ["ab", "aaab", "etaoin", "é本a"])
def test_long_pieces_without_a_split(letters):
    rng = random.Random(3)
    for _ in range(150):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(20, 700)))
        assert ids(text) == LIBRARY.encode_ordinary(text)


def test_documents_round_trip(spark, small):
    rows = [(1, None, b"x"), (2, "", None), (3, "<|endoftext|> é\n\n  x", None), (3, "b" * 100_000, None), (None, "a", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, token_ids binary")
    frame = frame.unionByName(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text"), True)
    got = bpe.decode_texts(bpe.encode_texts(frame)).collect()
    assert len(got) == len(rows) + 200
    for r in got:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == LIBRARY.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")
    assert bpe.digests(frame.limit(0)).count() == 0
