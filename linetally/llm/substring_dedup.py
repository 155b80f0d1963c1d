"""Removing passages that a document shares with an earlier one, by suffix automata.

Every window of WINDOW words has an anchor, the gram of GRAM words in it whose hash is
smallest. Equal windows have equal anchors, so it is enough to compare the stretches
of text around one anchor with each other. For each anchor found in several
documents, the stretches of earlier documents make up a reference shard. A suffix
automaton of the shard gives, for each word of a later stretch, the length of the longest
match that ends there; matches of WINDOW words or more are removed.

The shards are dealt out with the stretches that need them instead of being broadcast,
because together they grow with the corpus. Anchors that very many documents
share would make shards without a bound: there, windows are compared by their hashes,
which Spark aggregates before it moves them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.batches import Remembered, map_batches, read_table
from linetally.session import saved

WINDOW = 50
GRAM = 12
CROWD = 5_000
STRETCH = 64  # most windows in one stretch


def mixed(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Order-sensitive hashes of pairs of hashes."""
    total = (one * np.uint64(0x9E3779B97F4A7C15)) ^ (other + (one >> np.uint64(29)))
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


class Stretches:
    """Finds the anchors of texts; it remembers the hashes of words."""

    def __init__(self):
        self.word = Remembered(xxhash.xxh64_intdigest)

    def read(self, text: str) -> tuple[list[bytes], np.ndarray, list[tuple[int, int, int]]]:
        """The words of a text, their hashes, and its stretches as (anchor, first window, end of windows)."""
        words = text.encode().split()
        if len(words) < WINDOW:
            return words, np.empty(0, np.uint64), []
        hashes = np.fromiter(map(self.word.__getitem__, words), np.uint64, len(words))
        anchors = window_minima(gram_hashes(hashes, GRAM), WINDOW - GRAM + 1)
        starts = np.union1d(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, np.arange(0, len(anchors), STRETCH))
        ends = np.append(starts[1:], len(anchors))
        return words, hashes, list(zip(anchors[starts].view(np.int64).tolist(), starts.tolist(), ends.tolist()))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every `size` neighbouring hashes, put together from runs of 1, 2, 4 ... of them."""
    count = len(hashes) - size + 1
    total, done, run, reach = np.full(count, size, np.uint64), 0, hashes, 1
    while size >= reach:
        if size & reach:
            total = mixed(total, run[done:done + count])
            done += reach
        run = mixed(run[:-reach], run[reach:])
        reach *= 2
    return total


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every `size` neighbours."""
    reach = 1
    while reach * 2 <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (size - reach)], values[size - reach:])


class SuffixAutomaton:
    """All substrings of the word sequences added so far."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._state({}, self.length[last] + 1, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return state

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Gives the shorter substrings of a state one of their own."""
        copy = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = copy
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, following: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """For each word, the length of the longest substring of the shard that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield length


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal spans that cover the same positions."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = result[-1][0], max(end, result[-1][1])
        else:
            result.append((start, end))
    return result


class Shard:
    """The stretches around one anchor, given in the order of their documents."""

    def __init__(self):
        self.automaton, self.seen = SuffixAutomaton(), set()
        self.doc_id, self.waiting = None, []

    def repeated(self, doc_id: int, text: bytes) -> list[tuple[int, int]]:
        """The spans of a stretch that earlier documents hold, as positions of words in it."""
        if doc_id != self.doc_id:
            for words in self.waiting:
                self.automaton.add(words)
            self.seen.update(b" ".join(words) for words in self.waiting)
            self.doc_id, self.waiting = doc_id, []
        words = text.split(b" ")
        if text in self.seen:
            return [(0, len(words))]
        self.waiting.append(words)
        if not self.seen:
            return []
        return merged([(end - WINDOW, end) for end, length in enumerate(self.automaton.matches(words), 1)
                       if length >= WINDOW])


def shared_anchors(docs: DataFrame, crowd: int) -> DataFrame:
    """(doc_id, anchors, crowded): the anchors of each document that others have too.

    Anchors are saved, since they are counted and then looked up; so are the shared ones, which
    lets Spark split the documents of a very common anchor over several tasks.
    """
    def start():
        stretches = Stretches()

        def apply(rows):
            return {"doc_id": rows["doc_id"],
                    "anchors": [list({one for one, _, _ in stretches.read(text)[2]}) for text in rows["text"]]}
        return apply

    anchors = saved(map_batches(docs.select("doc_id", "text"), start, "doc_id long, anchors array<long>")) \
        .select("doc_id", F.explode("anchors").alias("anchor"))
    shared = saved(anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                            F.count("*").alias("n"))
                   .where("first < last").select("anchor", (F.col("n") > crowd).alias("crowded")))
    return anchors.join(shared, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("crowded"), F.col("anchor"))).alias("anchors"),
        F.collect_list(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded"))


def stretch_rows(docs: DataFrame, anchored: DataFrame) -> DataFrame:
    """(anchor, doc_id, version, at, stretch): the stretches around shared anchors and where they start.

    For a crowded anchor there is a row for each different window instead, with the window's
    hash as its anchor, all places where it starts and no text.
    """
    def start():
        stretches = Stretches()

        def apply(rows):
            found = []
            for doc_id, version, text, anchors, crowded in zip(*rows.values()):
                places = defaultdict(list)
                words, hashes, parts = stretches.read(text)
                anchors, crowded = set(anchors), set(crowded)
                windows = gram_hashes(hashes, WINDOW).view(np.int64) if crowded else None
                for anchor, first, end in parts:
                    if anchor in anchors:
                        found.append((anchor, doc_id, version, [first], b" ".join(words[first:end + WINDOW - 1])))
                    elif anchor in crowded:
                        for at, window in enumerate(windows[first:end].tolist(), first):
                            places[window].append(at)
                found += [(window, doc_id, version, starts, None) for window, starts in places.items()]
            return dict(zip(("anchor", "doc_id", "version", "at", "stretch"), zip(*found) if found else [[]] * 5))
        return apply

    return map_batches(docs.join(anchored, "doc_id").select("doc_id", "version", "text", "anchors", "crowded"),
                       start, "anchor long, doc_id long, version long, at array<int>, stretch binary")


def repeated_spans(stretches: DataFrame) -> DataFrame:
    """(doc_id, version, start, end): spans of stretches that a document with a smaller doc_id holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, shard = None, Shard()
        for batch in batches:
            found = []
            for one, doc_id, version, at, text in zip(*(column.to_pylist() for column in batch.columns)):
                if one != anchor:
                    anchor, shard = one, Shard()
                found += [(doc_id, version, at[0] + start, at[0] + end) for start, end in shard.repeated(doc_id, text)]
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=["doc_id", "version", "start", "end"])

    texts = stretches.where("stretch is not null")
    by_shard = texts.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(
        run, "doc_id long, version long, start int, end int")
    windows = stretches.where("stretch is null").drop("stretch")
    first = windows.groupBy("anchor").agg(F.min("doc_id").alias("first"))
    by_hash = windows.join(first, "anchor").where("doc_id > first").select(
        "doc_id", "version", F.explode("at").alias("start")).withColumn("end", F.col("start") + WINDOW)
    return by_shard.union(by_hash)


def remove_repeated_passages(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_words, n_removed, removed_spans, kept_text) of every row of `docs` (doc_id, text).

    A word is removed when it lies in WINDOW words in a row that a document with a smaller
    doc_id holds too. All texts are judged as given, not by what is left of them. Words
    are runs of characters other than ASCII white space; kept ones are joined by a space.
    `removed_spans` are maximal, as positions of words. A null text has no words. Rows with
    a null doc_id are neither changed nor compared with; rows that share a doc_id are
    not compared with each other. `crowd` is the number of documents from which on an anchor's
    windows are compared by hash. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    known = docs.where("doc_id is not null and text is not null")
    spans = (repeated_spans(stretch_rows(known, shared_anchors(known, crowd))).distinct()
             .groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def start():
        def apply(rows):
            result = {name: [] for name in ("doc_id", "n_words", "n_removed", "removed_spans", "kept_text")}
            for doc_id, text, spans in zip(*rows.values()):
                words = (text or "").encode().split()
                removed = merged([(span["start"], span["end"]) for span in spans or ()])
                kept, done = [], 0
                for first, end in removed:
                    kept += words[done:first]
                    done = end
                kept += words[done:]
                for name, value in zip(result, (doc_id, len(words), len(words) - len(kept),
                                                [{"start": first, "end": end} for first, end in removed],
                                                b" ".join(kept).decode())):
                    result[name].append(value)
            return result
        return apply

    return map_batches(docs.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans"), start,
                       "doc_id long, n_words long, n_removed long, removed_spans array<struct<start:int,end:int>>, "
                       "kept_text string")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document of the table without the passages of earlier ones, as counts and a digest."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed_spans")
