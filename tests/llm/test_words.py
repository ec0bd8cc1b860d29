"""Word spans and fingerprints against plain string handling."""

import re

import numpy as np
import pyarrow as pa

from brandpulse.llm import words as w

TEXTS = ["a bc  a\tbc", None, "", " ", "x", "é b é b\n", "end", "\x0bA-b c_d 9"]


def test_words_are_the_runs_between_white_space():
    found = w.find_words(pa.array(TEXTS))
    texts = [bytes(found.data[a:b]).decode() for a, b in zip(found.starts, found.ends)]
    want = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    assert texts == [x for row in want for x in row]
    assert found.counts.tolist() == [len(row) for row in want]
    pairs = {(t, p) for t, p in zip(texts, found.prints.tolist())}
    assert len({t for t, _ in pairs}) == len(pairs) == len({p for _, p in pairs})


def test_windows_stay_inside_a_row_and_match_by_content():
    found = w.find_words(pa.array(["a b c a b", "b c", "a b"]))
    at, keys = found.windows(2)
    assert at.tolist() == [0, 1, 2, 3, 5, 7]
    assert keys[0] == keys[3] == keys[5] and keys[1] == keys[4] and len(set(keys.tolist())) == 3


def test_slices_keep_every_row_and_bound_the_text(monkeypatch):
    monkeypatch.setattr(w, "SLICE_BYTES", 10)
    texts = ["x" * n for n in (3, 3, 3, 3, 30, 0, 1)] + [None]
    parts = list(w.slices([pa.record_batch({"text": pa.array(texts)})]))
    assert [t for p in parts for t in p.column("text").to_pylist()] == texts
    assert all(p.num_rows == 1 or sum(len(t or "") for t in p.column("text").to_pylist()) <= 10 for p in parts)


def test_repeated_and_covered():
    assert w.repeated(np.array([3, 1, 3, 2, 1, 1])).tolist() == [True, True, True, False, True, True]
    assert w.covered(np.array([1, 2]), np.array([3, 4]), 6).tolist() == [False, True, True, True, False, False]
