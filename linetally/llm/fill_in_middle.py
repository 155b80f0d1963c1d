"""Fill-in-the-middle training texts: a document's middle part is moved to its end, behind markers.

Where to cut is drawn in tokens, so the tokens of a whole text must be counted first. A
rolling hash cuts texts into chunks at places that depend only on the bytes just before
them; passages that documents share thus give the same chunks. What a chunk adds to the
count is remembered by its content: its words, and whether one is cut at either edge. These
summaries add up to a text's count, and lead to the chunk that a cut falls into.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, islice, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.batches import Remembered, map_batches, read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
SEED = 42
CHANGED_PERCENT = 50  # of texts
SPM_PERCENT = 80  # of changed texts

CHUNK_BITS = 10  # a chunk has 1,024 bytes on average
LONGEST_CHUNK = 1 << 14
KNOWN_CHUNKS = 1 << 14
HASHED_BYTES = 32  # those that decide whether a chunk ends
BLOCK = 1 << 20
GEAR = np.array([zlib.crc32(bytes([byte])) for byte in range(256)], np.uint32)
WHITE, WORD = re.compile(rb"[ \t-\r]"), re.compile(rb"[^ \t-\r]+")


def chunk_ends(data: bytes) -> Iterator[int]:
    """Where the chunks of a text end. Long texts are hashed block by block."""
    codes, last = np.frombuffer(data, np.uint8), 0
    for first in range(0, len(data), BLOCK):
        begin = max(first - HASHED_BYTES + 1, 0)
        hashes, reach = GEAR[codes[begin:first + BLOCK]], 1
        while reach < HASHED_BYTES:
            hashes[reach:] += hashes[:-reach] << np.uint32(reach)
            reach *= 2
        for end in (np.flatnonzero(hashes[first - begin:] >> np.uint32(32 - CHUNK_BITS) == 0) + first + 1).tolist():
            yield from range(last + LONGEST_CHUNK, end, LONGEST_CHUNK)
            yield end
            last = end
    yield from range(last + LONGEST_CHUNK, len(data), LONGEST_CHUNK)
    if last < len(data):
        yield len(data)


def summary(chunk: bytes) -> tuple[int, bool, bool]:
    """The words of a chunk, and whether its first and its last byte belong to one."""
    return len(chunk.split()), not chunk[:1].isspace(), not chunk[-1:].isspace()


class Tokens:
    """The tokens of a text: words, each with the white space before it, and white space at the end."""

    def __init__(self, data: bytes, summaries: dict[bytes, tuple[int, bool, bool]]):
        self.data, self.ends = data, [0, *chunk_ends(data)]
        self.continued, counts, inside = [], [], False
        for start, end in pairwise(self.ends):
            words, opens, closes = summaries[data[start:end]]
            self.continued.append(inside and opens)
            counts.append(words - self.continued[-1])
            inside = closes
        self.begun = list(accumulate(counts, initial=0))  # words that begin before each chunk
        self.count = self.begun[-1] + bool(data and not inside)

    def end(self, number: int) -> int:
        """The byte at which the first `number` tokens end."""
        if not 0 < number < self.count:
            return len(self.data) if number else 0
        chunk = bisect_left(self.begun, number) - 1
        earlier = number - self.begun[chunk] + self.continued[chunk] - 1
        word = next(islice(WORD.finditer(self.data, self.ends[chunk], self.ends[chunk + 1]), earlier, None))
        after = WHITE.search(self.data, word.start())
        return after.start() if after else len(self.data)


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]


def transform(docs: DataFrame, seed: int = SEED, changed_percent: int = CHANGED_PERCENT,
              spm_percent: int = SPM_PERCENT) -> DataFrame:
    """(doc_id, n_tokens, form, prefix_chars, middle_chars, output) of every row of `docs` (doc_id, text).

    A text is cut at two tokens into prefix, middle and suffix. `output` has them as
    `<P>`prefix`<S>`suffix`<M>`middle (form psm) or `<S>`suffix`<P>`prefix`<M>`middle (spm). It is the text
    itself (plain) for the rest of the texts, and for those that are empty or hold a marker. What
    is drawn depends only on `seed` and doc_id, so repeated rows give equal rows; a null
    doc_id draws like an id of its own. A null text is empty. Other columns are not read.
    """
    def start():
        summaries = Remembered(summary, KNOWN_CHUNKS)

        def cut(doc_id, text):
            data = text.encode()
            tokens = Tokens(data, summaries)
            one, other, change, order = draws(seed, doc_id)
            if not text or change % 100 >= changed_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                return tokens.count, PLAIN, None, None, text
            first, last = sorted((tokens.end(one % (tokens.count + 1)), tokens.end(other % (tokens.count + 1))))
            prefix, middle, suffix = data[:first].decode(), data[first:last].decode(), data[last:].decode()
            if order % 100 < spm_percent:
                return tokens.count, SPM, len(prefix), len(middle), SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
            return tokens.count, PSM, len(prefix), len(middle), PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle

        def apply(rows):
            found = zip(*(cut(doc_id, text or "") for doc_id, text in zip(rows["doc_id"], rows["text"])))
            return {"doc_id": rows["doc_id"],
                    **dict(zip(("n_tokens", "form", "prefix_chars", "middle_chars", "output"), found))}
        return apply

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start,
                       "doc_id long, n_tokens long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text, from `output` and `form` alone."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)

    def joined(*order: int) -> Column:
        return F.concat(*(F.get(parts, at) for at in order))

    return F.when(form == PSM, joined(1, 3, 2)).when(form == SPM, joined(2, 3, 1)).otherwise(output)


def document_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The form, cuts and digests of every document of the table as a fill-in-the-middle text."""
    changed = transform(read_table(spark, tables_dir, "documents"))
    return changed.select(
        "doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
