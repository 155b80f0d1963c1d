"""Fill-in-the-middle texts against a plain version, and their exact round trip, on invented texts."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from linetally.llm import fill_in_middle
from linetally.llm.batches import Remembered

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
    n = len(tokens)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, first), (first, last), (last, n)))
    if h4 % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def invented_texts():
    choice = random.Random(1)
    parts = ["word", "é漢", " ", "\n", "\t \r\n", "<", "P>", "S>", "x" * 70, "\x1c", "\xa0", "😀", "a b c d "]
    texts = ["".join(choice.choices(parts, k=choice.randrange(1, 200))) for _ in range(600)]
    shared = " ".join(f"licence{choice.randrange(900)}" for _ in range(3_000))
    texts += [f"{number} {shared} {number}" for number in range(40)]
    texts += [None, "", " ", "\n\n", "a", " a", "a ", "<P> a b", "a <M>", "y" * 100_000, "z " * 60_000, " " * 50_000, shared + " "]
    return texts


def test_forms_and_cuts_equal_a_plain_version_and_restore_exactly(spark):
    rows = [*enumerate(invented_texts(), -5), (None, "a b c d e f"), (7, "once more"), (7, "once more")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, output int")
    found = fill_in_middle.transform(docs)
    assert sorted(map(tuple, found.collect()), key=str) == sorted((plain(*row) for row in rows), key=str)
    back = found.select("doc_id", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(tuple, back), key=str) == sorted(((doc_id, text or "") for doc_id, text in rows), key=str)
    assert {row["form"] for row in found.collect()} == {"plain", "psm", "spm"}
    assert fill_in_middle.transform(docs.limit(0)).count() == 0


def test_every_cut_of_a_text_ends_at_its_token():
    for text in (" one  two three\n", "one", "  ", "é " * 900, "w" * 40_000 + " v " * 8_000):
        tokens = TOKEN.findall(text)
        counted = fill_in_middle.Tokens(text.encode(), Remembered(fill_in_middle.summary))
        assert counted.count == len(tokens)
        for number in {0, 1, 2, len(tokens) // 3, len(tokens) - 1, len(tokens)}:
            assert counted.end(number) == len("".join(tokens[:number]).encode())


def test_chunks_are_bounded_cover_the_text_and_recur_in_shared_passages():
    choice = random.Random(5)
    shared = choice.randbytes(60_000)
    long = choice.randbytes(3 << 20)
    for data in (b"", b"a", b"a" * 100_000, long):
        ends = [0, *fill_in_middle.chunk_ends(data)]
        assert ends[-1] == len(data) and all(0 < end - start <= fill_in_middle.LONGEST_CHUNK for start, end in zip(ends, ends[1:]))

    def chunks(data):
        ends = [0, *fill_in_middle.chunk_ends(data)]
        return {data[start:end] for start, end in zip(ends, ends[1:])}

    common = chunks(b"begin" + shared) & chunks(long[:5_000] + shared)
    assert sum(map(len, common)) > 50_000
