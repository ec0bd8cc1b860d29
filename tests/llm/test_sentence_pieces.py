"""SentencePiece ids and texts equal those of the sentencepiece library, on texts made up for the test."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from brandpulse.llm import sentence_pieces

ODD = ["\0", "\n", "\t", "▁", "  ", "    ", "é", "é", "😀", "한국", "中文字", "﻿", "ﬁ", "<s>", "</s>", "<0x41>", "　", "aaaa", "══", "x", " "]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def vocabulary(model):
    return sentence_pieces.Vocabulary(model)


def texts(vocabulary) -> list[str]:
    rng, pieces = random.Random(1), [p.replace("▁", " ") for p in vocabulary.ids]
    letters = "abcdefghi est.,"
    found = ["", " ", "a" * 5000, "th" * 3000 + " " * 300]
    for _ in range(1500):
        found.append("".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))))
        found.append("".join(rng.choice(ODD) for _ in range(rng.randint(0, 12))))
        found.append("".join(rng.choice(letters) for _ in range(rng.randint(0, 50))))
    return found


def test_ids_and_texts_equal_the_library(spark, vocabulary, library):
    rows = [None, *texts(vocabulary)]
    frame = spark.createDataFrame([(i, t, "old") for i, t in enumerate(rows)], "doc_id long, text string, decoded string")
    got = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(frame)).collect()
    assert len(got) == len(rows)
    for row in got:
        want = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.piece_ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want) == (row.text or "").replace("▁", " ")


def test_any_ids_decode_as_in_the_library(vocabulary, library):
    rng = random.Random(2)
    for _ in range(3000):
        ids = [rng.choice([rng.randint(0, 2), rng.randint(3, 258), rng.randint(259, 31_999), 28_705]) for _ in range(rng.randint(0, 8))]
        assert sentence_pieces.decode(ids, vocabulary) == library.decode(ids)


def test_the_prefix_table_equals_merging_from_the_start(vocabulary):
    rng, encoder = random.Random(3), sentence_pieces.Encoder(vocabulary)
    for _ in range(500):
        text = "".join(rng.choice("abcdest▁") for _ in range(rng.randint(1, 25)))
        lengths = encoder.last_tokens(text)
        for end in range(1, len(text) + 1):
            assert lengths[end] == len(encoder.neighbours.merge(text[:end])[-1])


def test_empty_table_and_digests(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sentence_pieces.pieces_query(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] and got.count() == 0
