"""Removal of shared passages against brute force on small invented rows."""

from __future__ import annotations

import random

import pytest

from linetally.llm.substring_dedup import SuffixAutomaton, remove_repeated_passages


def brute_force(docs):
    """Kept words of each document, by looking every window up in all smaller documents."""
    first = {}
    words = {doc_id: (text or "").encode().split() for doc_id, text in docs}
    for doc_id in sorted(words):
        for at in range(len(words[doc_id]) - 49):
            first.setdefault(tuple(words[doc_id][at:at + 50]), doc_id)
    kept = {}
    for doc_id, own in words.items():
        gone = {at + more for at in range(len(own) - 49) if first[tuple(own[at:at + 50])] < doc_id for more in range(50)}
        kept[doc_id] = b" ".join(word for at, word in enumerate(own) if at not in gone).decode()
    return kept


@pytest.mark.parametrize("crowd", [1_000, 3])
def test_equals_brute_force(spark, crowd):
    choice = random.Random(6)
    fresh = lambda n: [f"w{choice.randrange(10 ** 6)}é" for _ in range(n)]
    passages = [fresh(n) for n in (49, 50, 51, 70, 200)]
    docs = [(0, None), (1, ""), (2, "same " * 120), (3, "same " * 60), (4, "a b " * 70), (5, "b a " * 40)]
    for number in range(10, 60):
        words = []
        for _ in range(choice.randrange(1, 5)):
            part = list(choice.choice(passages))
            if choice.random() < 0.4:
                part[choice.randrange(len(part))] = "edited"
            words += part[choice.randrange(20):] if choice.random() < 0.3 else part
            words += fresh(choice.randrange(30))
        docs.append((number, choice.choice([" ", "\n", " \t"]).join(words)))
    docs += [(100 + number, text) for number, text in docs[10:20]]
    frame = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, n_words int")
    found = {row["doc_id"]: row for row in remove_repeated_passages(frame, crowd).collect()}
    for doc_id, kept in brute_force(docs).items():
        assert found[doc_id]["kept_text"] == kept
        assert found[doc_id]["n_removed"] == found[doc_id]["n_words"] - len(kept.split())
        assert found[doc_id]["n_removed"] == sum(span["end"] - span["start"] for span in found[doc_id]["removed_spans"])


def test_rows_without_or_with_the_same_id_stay(spark):
    text = " ".join(f"word{n}" for n in range(80))
    frame = spark.createDataFrame([(7, text), (7, text), (7, text + " more"), (None, text), (8, text)],
                                  "doc_id long, text string")
    found = remove_repeated_passages(frame).collect()
    assert sorted((row["doc_id"] or 0, row["n_removed"]) for row in found) == [(0, 0), (7, 0), (7, 0), (7, 0), (8, 80)]
    assert remove_repeated_passages(frame.limit(0)).count() == 0


def test_matching_statistics():
    choice = random.Random(1)
    for _ in range(200):
        texts = [choice.choices([b"a", b"b", b"c"], k=choice.randrange(1, 12)) for _ in range(3)]
        automaton = SuffixAutomaton()
        for text in texts:
            automaton.add(text)
        known = {tuple(text[i:j]) for text in texts for i in range(len(text)) for j in range(i + 1, len(text) + 1)}
        query = choice.choices([b"a", b"b", b"c", b"d"], k=15)
        expected = [max((n for n in range(end + 1) if tuple(query[end - n:end]) in known), default=0) for end in range(1, 16)]
        assert list(automaton.matches(query)) == expected
