"""Exact duplicates against a plain grouping of invented texts, and how the directory splits."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from linetally.llm import exact_dedup


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    result = []
    for text, ids in groups.items():
        keep = min((one for one in ids if one is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        result += [(one, keep, len(ids), one == keep, digest) for one in ids]
    return sorted(result, key=str)


def invented_rows():
    choice = random.Random(6)
    parts = ["a", "b", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\xa0", "é", "\x1c"]
    texts = ["".join(choice.choices(parts, k=choice.randrange(6))) for _ in range(500)]
    texts += [None, None, "", " ", "\n\n", "long " * 40_000, "long  " * 40_000] + ["the same licence\n"] * 900
    choice.shuffle(texts)
    return [(3 * number - 900, text) for number, text in enumerate(texts)] + [(None, "a"), (None, "only\x00here"), (30, "twice"), (30, "twice")]


@pytest.mark.parametrize("key_bits, bucket_bytes", [(64, 1 << 26), (64, 30), (3, 30), (1, 1)])
def test_groups_equal_a_plain_grouping(spark, key_bits, bucket_bytes):
    """The same groups whether keys are all different, shared by many texts, or in overfull buckets."""
    rows = invented_rows()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, key string, keep_id int")
    found = exact_dedup.exact_duplicates(docs.repartition(5), bucket_bytes, key_bits)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_empty_table_and_table_without_copies(spark):
    docs = spark.createDataFrame([(2, "a"), (1, "b")], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0
    assert all(row["kept"] and row["group_size"] == 1 for row in exact_dedup.exact_duplicates(docs).collect())


def test_directory_splits_only_overfull_buckets():
    quarter = 1 << exact_dedup.DEEPEST - 2
    assert exact_dedup.directory({}, 10).tolist() == [0]
    assert exact_dedup.directory({0: 9, quarter: 9, 3 * quarter: 1}, 10).tolist() == [0, 1, 2, 2]
    crowded = exact_dedup.directory({5: 100, 6: 1}, 10)  # one place that cannot be split
    assert len(crowded) == 1 << exact_dedup.DEEPEST and np.all(np.diff(crowded) >= 0)
    assert crowded[5] != crowded[4] and crowded[5] != crowded[6]
