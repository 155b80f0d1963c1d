"""Token counts of whole texts under a byte-level BPE tokenizer.

A text longer than one chunk is encoded in overlapping chunks with offsets. Each
chunk starts at a token of the one before it, and the two are spliced at a token
that both hold. That splice is exact: a sequence of BPE tokens is the encoding of
its text exactly when each two neighbours are the encoding of theirs, and around
a shared token all neighbours come from one chunk or the other. So long runs
without white space are cut too. Where two chunks share no token, their
overlap is widened, and in the end the chunks are.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.batches import Remembered, map_batches, read_table, tokenizer_path

# Characters with the Unicode property White_Space, at which byte-level BPE splits a text.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
LONGEST_ENDING = 3  # characters of the longest endings that the pattern splits off, such as 'll


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of `tokenizer_file` does without added tokens.

    The file must describe a byte-level BPE that splits texts by the usual
    pattern for it. Texts of up to `chunk_chars` characters are cut into segments, runs of
    other characters with the space before them, and runs of white space. No token crosses a
    segment's border, so each distinct segment is encoded once and remembered.
    """

    def __init__(self, tokenizer_file: str, chunk_chars: int = 1 << 16, overlap_chars: int = 256):
        from tokenizers import Tokenizer, processors

        with open(tokenizer_file, encoding="utf-8") as file:
            config = json.load(file)
        splitting = config["pre_tokenizer"] or {}
        if config["normalizer"] or splitting.get("type") != "ByteLevel" or splitting.get("add_prefix_space"):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # offsets count leading spaces
        self.tokens = Remembered(lambda segment: len(self.tokenizer.encode(segment, add_special_tokens=False)))
        special = sorted((token["content"] for token in config["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.unsettled = max(map(len, special), default=1) + 1
        self.chunk_chars, self.overlap_chars = chunk_chars, max(overlap_chars, self.unsettled)
        self.segment = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")

    def segments(self, text: str) -> list[str]:
        """The text cut into segments; special tokens inside it are segments of their own."""
        if self.special is None or not self.special.search(text):
            return self.segment.findall(text)
        return [segment for i, part in enumerate(self.special.split(text))
                for segment in ([part] if i % 2 else self.segment.findall(part))]

    def count(self, text: str) -> int:
        if len(text) <= self.chunk_chars:
            return sum(map(self.tokens.__getitem__, self.segments(text)))
        return self._count_chunks(text, self.chunk_chars)

    def _count_chunks(self, text: str, chunk_chars: int) -> int:
        total, counted = 0, 0  # tokens before the chunk's splice, and the chunk's own tokens before it
        chunk = Chunk(self.tokenizer, text, 0, chunk_chars)
        while chunk.end < len(text):
            overlap = self.overlap_chars
            while (meeting := self._meeting(text, chunk, overlap, chunk_chars)) is None:
                overlap *= 2
                if overlap > chunk_chars // 2:
                    return self._count_chunks(text, chunk_chars * 2)
            left, right, following = meeting
            total += left - counted
            chunk, counted = following, right
        return total + len(chunk.ids) - counted

    def _meeting(self, text: str, chunk: Chunk, overlap: int, chunk_chars: int) -> tuple[int, int, Chunk] | None:
        """The first token that `chunk` shares with the chunk after it: its number in both, and that chunk.

        A special token may be cut off at the end of `chunk`, and the white space before it is split by
        what follows, so the last few characters don't count.
        """
        cuts = chunk.cuts(chunk.end - overlap, chunk.end - self.unsettled)
        if not cuts:
            return None
        following = Chunk(self.tokenizer, text, min(cuts), chunk_chars)
        theirs = following.cuts(following.start, chunk.end - self.unsettled)
        for place, (number, *token) in cuts.items():
            if place in theirs and theirs[place][1:] == (*token,) and token[-1] is not None:
                return number, theirs[place][0], following
        return None


class Chunk:
    """The tokens of the part of a text from `start` on, with their offsets in the text."""

    def __init__(self, tokenizer, text: str, start: int, chars: int):
        self.start, self.end = start, min(start + chars, len(text))
        encoding = tokenizer.encode(text[self.start:self.end], add_special_tokens=False)
        self.ids, self.offsets, self.words = encoding.ids, encoding.offsets, encoding.word_ids

    def cuts(self, first: int, last: int) -> dict[int, tuple[int, int, str | None]]:
        """Places from `first` to `last` where a token starts a character: its number, id and place in its word.

        Words are what the tokenizer's pattern splits a text into. A word that goes on for LONGEST_ENDING
        characters is a run of one kind of characters, which ends at the same place wherever it
        was entered. Before that it may be an ending such as 'll, and its place is None.
        """
        found = {}
        number = bisect_left(self.offsets, first - self.start, key=itemgetter(0))
        word_start = number
        while word_start and self.words[word_start - 1] == self.words[min(number, len(self.words) - 1)]:
            word_start -= 1
        for number in range(number, len(self.ids)):
            start = self.offsets[number][0]
            if start + self.start > last:
                break
            if self.words[number] != self.words[word_start]:
                word_start = number
            if number and start < self.offsets[number - 1][1]:
                continue
            inside = start - self.offsets[word_start][0]
            place = "start" if number == word_start else "inside" if inside >= LONGEST_ENDING else None
            found[start + self.start] = number, self.ids[number], place
        return found


def count_tokens(docs: DataFrame, tokenizer_file: str, token_limit: int = TOKEN_LIMIT,
                 chunk_chars: int = 1 << 16, overlap_chars: int = 256) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row of `docs` (doc_id, text).

    `tokenizer_file` must be readable by every executor. A null text counts as
    empty, with no bytes and no tokens; repeated rows each give a row. Other
    columns of `docs` are not read.
    """
    def start():
        counter = TokenCounter(tokenizer_file, chunk_chars, overlap_chars)
        return lambda rows: {"doc_id": rows["doc_id"], "n_bytes": rows["n_bytes"],
                             "n_tokens": [counter.count(text) for text in rows["text"]]}

    text = F.coalesce("text", F.lit(""))
    counts = map_batches(docs.select(F.col("doc_id").cast("long"), text.alias("text"),
                                     F.octet_length(text).cast("long").alias("n_bytes")),
                         start, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > token_limit)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of the documents table."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file or tokenizer_path(TOKENIZER_FILE))
