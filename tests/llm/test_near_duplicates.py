"""SimHash groups and connected components against brute force on small invented rows."""

from __future__ import annotations

import random

import pytest
import xxhash

from linetally.llm import simhash
from linetally.llm.components import connected_components


def components_of(nodes, linked):
    """Smallest reachable node of each node, by search."""
    found = {}
    for node in sorted(nodes):
        if node not in found:
            open_nodes = [node]
            while open_nodes:
                one = open_nodes.pop()
                if one not in found:
                    found[one] = node
                    open_nodes += [other for other in nodes if other not in found and linked(one, other)]
    return found


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[at:at + size]) for at in range(max(len(words) - size + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(one >> bit & 1 for one in hashes) > len(hashes))


def test_components_of_chains_stars_and_rings(spark):
    choice = random.Random(4)
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 140)] + [(200, 201), (201, 202), (202, 200)]
    edges += [(choice.randrange(300, 360), choice.randrange(300, 360)) for _ in range(40)] + [(7, 7), (None, 1)]
    pairs = {frozenset(edge) for edge in edges}
    found = dict(connected_components(spark.createDataFrame(edges, "left long, right long")).collect())
    nodes = {node for edge in edges[:-2] if edge[0] != edge[1] for node in edge}
    assert found == components_of(nodes, lambda one, other: frozenset((one, other)) in pairs)
    assert connected_components(spark.createDataFrame([], "left long, right long")).count() == 0


@pytest.mark.parametrize("crowd", [256, 3])
def test_groups_equal_all_pairs(spark, crowd):
    """The same groups, whether table places are compared in pairs or through the values between."""
    choice = random.Random(9)
    base = [[f"Wört{choice.randrange(900)}" for _ in range(120)] for _ in range(6)]
    texts = [None, "", " \n", "one", "ONE", "a b c", "x y z w", "x  y\tz w"]
    for words in base:
        for _ in range(12):
            copy = list(words)
            for _ in range(choice.randrange(3)):
                copy[choice.randrange(120)] = "new"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(500 - n, text, "x") for n, text in enumerate(texts)] + [(None, "one", "x")],
                                 "doc_id long, text string, fingerprint string")
    found = simhash.near_duplicates(docs, crowd_size=crowd).collect()
    prints = {500 - n: plain_fingerprint(text) for n, text in enumerate(texts)}
    expected = components_of(prints, lambda one, other: (prints[one] ^ prints[other]).bit_count() <= 4)
    assert {row["doc_id"]: row["fingerprint"] % 2 ** 64 for row in found if row["doc_id"]} == prints
    assert {row["doc_id"]: row["component_id"] for row in found if row["doc_id"]} == expected
    assert [row["component_id"] for row in found if row["doc_id"] is None] == [expected[497]]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_of_each_group_stays_and_no_other_text_is_lost(spark):
    rows = [(1, "one text here", "a"), (1, "one text here", "a"), (1, "quite another text", "b"), (2, "one text here", "c"), (None, "one text here", "d")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[4]], key=str)
