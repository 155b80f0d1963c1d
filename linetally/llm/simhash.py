"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in few bits have a half in which they differ in at
most half as many. Each fingerprint is therefore entered in a table for each half, under
every value in a small Hamming ball around that half, so that near ones meet at
a value between them. Fingerprints that meet are compared in all their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.batches import map_batches, read_table
from linetally.llm.components import connected_components
from linetally.session import saved

SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Table entries with more fingerprints than this are not compared in pairs but through the values between them.
CROWD = 256
# The bits in which a fingerprint differs from every value at most two bits away.
NEAR = np.unique([(1 << one) ^ (1 << other) if one != other else bits
                  for one in range(64) for other in range(64) for bits in (0, 1 << one)]).astype(np.uint64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 without words.

    Words are runs of characters other than ASCII white space, A-Z in lower case. A bit
    is set when more than half of the shingles' XXH64 hashes have it, repeats counted.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    length = min(shingle_words, len(words))
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[start:end - 1], SEED)
                          for start, end in zip(starts, starts[length:])), np.uint64, len(words) - length + 1)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    packed = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row of `docs` (doc_id, text), the fingerprint as a signed long."""
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        lambda: lambda rows: {"doc_id": rows["doc_id"],
                              "fingerprint": [fingerprint(text, shingle_words) for text in rows["text"]]},
        "doc_id long, fingerprint long")


def table_entries(distinct: DataFrame) -> DataFrame:
    """(place, fingerprint): each fingerprint at the values within one bit of either half."""
    halves = [F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32)]
    values = [half.bitwiseXOR(F.lit(flip)).bitwiseOR(F.lit(number << 32))
              for number, half in enumerate(halves) for flip in [0, *(1 << bit for bit in range(32))]]
    return distinct.select(F.explode(F.array(*values)).alias("place"), "fingerprint")


def near_pairs(places: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints at the same place that differ in at most `max_distance` bits; places are sorted.

    Fingerprints with near halves meet at several places; the pair is given at the smallest only.
    """
    shifts = (places >> 32 << 5).astype(np.uint64)
    halves, values = prints >> shifts & np.uint64(0xFFFFFFFF), (places & 0xFFFFFFFF).astype(np.uint64)
    left, right = [], []
    first = np.arange(len(places))
    for apart in range(1, len(places)):
        first = first[:np.searchsorted(first, len(places) - apart)]
        first = first[places[first] == places[first + apart]]
        if not len(first):
            break
        differing = halves[first] ^ halves[first + apart]
        lowest = differing & (~differing + np.uint64(1))
        meeting = np.minimum(halves[first] ^ lowest, halves[first + apart] ^ lowest)
        close = first[(np.bitwise_count(prints[first] ^ prints[first + apart]) <= max_distance)
                      & (meeting == values[first])]
        left.append(prints[close])
        right.append(prints[close + apart])
    return (np.concatenate(left), np.concatenate(right)) if left else (prints[:0], prints[:0])


def compare(entries: DataFrame, max_distance: int, crowd_size: int = CROWD) -> DataFrame:
    """(left, right): pairs that meet at some place and are near; with right null, a member of a crowd.

    Entries are read in the order of their place, so a task holds one batch and at most
    `crowd_size` further entries, however many share a place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        crowded = None  # a place whose further entries all belong to its crowd

        def result(left, right, members):
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([left, members]).view(np.int64)),
                 pa.concat_arrays([pa.array(right.view(np.int64)), pa.nulls(len(members), pa.int64())])],
                names=["left", "right"])

        def settle(places, prints):
            values, starts, sizes = np.unique(places, return_index=True, return_counts=True)
            crowd = np.repeat((sizes > crowd_size) | (values == crowded if crowded is not None else False), sizes)
            return result(*near_pairs(places[~crowd], prints[~crowd], max_distance), np.unique(prints[crowd]))

        for batch in batches:
            places = np.concatenate([places, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            if not len(places):
                continue
            last = places[-1]
            open_from = np.searchsorted(places, last)
            if len(places) - open_from > crowd_size or last == crowded:
                yield settle(places, prints)
                crowded, open_from = last, len(places)
            else:
                yield settle(places[:open_from], prints[:open_from])
            places, prints = places[open_from:], prints[open_from:]
        if len(places):
            yield settle(places, prints)

    return (entries.repartition("place").sortWithinPartitions("place", "fingerprint")
            .mapInArrow(run, "left long, right long"))


def crowd_links(members: DataFrame, max_distance: int) -> DataFrame:
    """(left, right) edges that join members no more than `max_distance` bits apart, without comparing pairs.

    Two such fingerprints share a value at most half as many bits from each; every
    member is linked to the smallest one at each value near it.
    """
    flips = NEAR[np.bitwise_count(NEAR) <= max_distance // 2]
    near = map_batches(
        members, lambda: lambda rows: {
            "value": (np.repeat(np.array(rows["fingerprint"], np.int64).view(np.uint64), len(flips))
                      ^ np.tile(flips, len(rows["fingerprint"]))).view(np.int64),
            "fingerprint": np.repeat(np.array(rows["fingerprint"], np.int64), len(flips))},
        "value long, fingerprint long")
    least = saved(near.groupBy("value").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most"))
                  .where("least < most").drop("most"))  # saved, so that Spark can split a value with many members
    return near.join(least, "value").select(
        F.col("fingerprint").alias("left"), F.col("least").alias("right")).where("left != right").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE, crowd_size: int = CROWD) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of `docs` (doc_id, text).

    Documents are linked when their fingerprints differ in at most `max_distance`
    bits; a component holds all that links reach, and is named by its smallest
    doc_id. Texts without words, nulls included, have fingerprint 0 and are linked
    like others. Rows with a null doc_id belong to components but never name one, unless
    all are null. `max_distance` is 0, 2 or 4. Repeated rows each give a row; other columns are not read.
    """
    if max_distance not in (0, 2, 4):
        raise ValueError("max_distance must be 0, 2 or 4")
    prints = saved(fingerprints(docs, shingle_words))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    met = saved(compare(table_entries(distinct), max_distance, crowd_size).distinct())
    links = met.where("right is not null")
    members = met.where("right is null").select(F.col("left").alias("fingerprint"))
    if not members.isEmpty():
        links = links.union(crowd_links(members, max_distance))
    components = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = distinct.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = saved(named.groupBy("component").agg(F.min("doc_id").alias("component_id")))
    return prints.join(named.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint") \
        .select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """`docs` (doc_id, text and any other columns) with only the smallest doc_id of each near-duplicate group.

    Of equal rows with the same doc_id and text one stays. Different texts with the same doc_id
    go or stay together, so none is lost by chance. Rows without a doc_id cannot be told apart and all stay.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), shingle_words, max_distance)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id is null"))


def hexadecimal(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).withColumn(
        "fingerprint", hexadecimal(F.col("fingerprint")))
