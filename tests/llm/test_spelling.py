"""Spelling variants against a comparison of all pairs of invented words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from linetally.llm import spelling


def one_edit(one, other):
    if len(one) > len(other):
        one, other = other, one
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    return len(other) == len(one) + 1 and any(other[:at] + other[at + 1:] == one for at in range(len(other)))


def expected(found):
    counts = {word: n for word, n in Counter(found).items() if word and len(word) >= 7 and n >= 2}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return word if forms[word] is None else root(forms[word])

    return sorted(((word, forms[word], root(word), n, len(near[word]), counts.get(forms[word]))
                   for word, n in counts.items()), key=str)


def test_variants_equal_all_pairs(spark):
    choice = random.Random(2)
    found = [None, "", "short"] * 3 + ["x" * 5_000] * 2 + ["x" * 4_999] * 30
    for length in (7, 7, 8, 9, 12, 7, 10):
        word = "".join(choice.choices("abßé", k=length))
        found += [word] * 3_000
        for _ in range(60):  # up to three edits away, each step rarer than the one before
            near = word
            for times in (200, 15, 2):
                at, letter = choice.randrange(len(near) + 1), choice.choice("abßéz")
                near = choice.choice((near[:at] + letter + near[at:], near[:at] + near[at + 1:], near[:at] + letter + near[at + 1:]))
                found += [near] * choice.choice((times, 1))
    result = spelling.spelling_variants(spark.createDataFrame([(word, 1) for word in found], "word string, n int"))
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = sorted(map(tuple, result.collect()), key=str)
    assert rows == expected(found)
    assert any(form and root != form for _, form, root, *_ in rows)


def test_words_are_maximal_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Über-WÖRTER, wörterbuch2wörterbuch short\nÀBCDEFG ŁABCDEFGH"), (2, None), (None, "LETTERS")],
                                 "doc_id long, text string")
    assert sorted(map(tuple, spelling.words(docs).collect()), key=str) == sorted(
        [(1, "wörterbuch"), (1, "wörterbuch"), (1, "Àbcdefg"), (1, "abcdefgh"), (None, "letters")], key=str)


def test_no_words_and_bad_ratio(spark):
    nothing = spark.createDataFrame([], "word string")
    assert spelling.spelling_variants(nothing).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(nothing, ratio=1)
