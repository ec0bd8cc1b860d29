"""Repetition rules against brute force, on small texts made up for the test."""

import random
import re

import numpy as np

from brandpulse.llm.repetition import repeat_lengths, repetition_rules


def brute(text, shortest):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)}
    longest, cover = 0, set()
    for i in range(len(words)):
        best = 0
        for j in range(len(words)):
            n = 0
            while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            best = max(best, n)
        if best >= shortest:
            longest = max(longest, best)
            cover |= set(range(i, i + best))
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(again), len(cover), longest,
    )


def test_counts_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a\na\n a\na", "é é é é é é #é", "a b c d e\na b c d e\r\na b c d e", "x " * 300]
    for _ in range(40):
        texts.append("".join(rng.choice(["ab", "ü", "c", "dd|"]) + rng.choice([" ", " ", "\n"]) for _ in range(rng.randint(1, 60))))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", None), (3, "a", "x")]
    got = repetition_rules(spark.createDataFrame(rows, "doc_id long, text string, kept string"), shortest=4).collect()
    assert len(got) == len(rows)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat"]
    for r in got:
        want = brute(texts[r.doc_id] if r.doc_id is not None else "a b", 4)
        assert tuple(r[c] for c in names) == want, r


def test_verdicts(spark):
    rng = random.Random(1)
    fresh = [f"w{i}" for i in range(400)]
    passage = " ".join(fresh[:30])
    cases = {
        0: (" ".join(fresh), False, True),
        1: ("too short", True, False),
        2: (" ".join(fresh[:20] * 9), True, False),
        3: (" ".join(fresh) + " " + passage, False, True),
        4: (" ".join(f"v{rng.random()}" for _ in range(2000)) + (" " + " ".join(fresh[:150])) * 2, False, False),
    }
    rows = [(k, v[0]) for k, v in cases.items()]
    for r in repetition_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert (r.base_failed, r.kept) == cases[r.doc_id][1:], r


def test_empty_table_and_repeats_in_a_periodic_sequence(spark):
    assert repetition_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert repeat_lengths(np.array([7, 7, 7, 7, 7])).tolist() == [4, 4, 3, 2, 1]
