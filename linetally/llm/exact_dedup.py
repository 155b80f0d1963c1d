"""Exact duplicates of texts, found with an extendible-hash index in the shared folder.

Every text has a 64-bit key. A directory maps the leading bits of a key to a bucket: it
starts with one bucket and doubles for as long as some bucket holds too much, which
then splits in two. Texts whose key occurs more than once are filed under their bucket,
one file each; the task that owns a bucket reads its file in the order of the keys, chains
texts that share a key and compares their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.batches import read_table
from linetally.session import saved

BUCKET_BYTES = 64 << 20
# Most leading bits of a key that the directory looks at: it has at most 65,536 places.
DEEPEST = 16
# Leading bits of a key in the bitmap of keys that occur more than once: 8 MB, whatever the corpus.
BITMAP_BITS = 26
CLASSES = "key long, text_sha256 string, keep_id long, group_size long"


def with_single_spaces(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def text_key(text: Column, key_bits: int) -> Column:
    """A hash of the text, of which only the leading `key_bits` are used."""
    return F.xxhash64(text).bitwiseAND(F.lit(-1 << 64 - key_bits))


def directory(loads: dict[int, int], bucket_bytes: int) -> np.ndarray:
    """The bucket of every place, numbered in the order of the keys.

    `loads` has the bytes of each place at DEEPEST bits. A bucket above `bucket_bytes` splits,
    and the directory doubles when that bucket has a place to itself; at DEEPEST bits it stays.
    """
    held = np.zeros(1 << DEEPEST, np.int64)
    held[list(loads)] = list(loads.values())
    buckets = np.zeros(1, np.int64)
    for depth in range(DEEPEST):
        load = np.bincount(buckets, held.reshape(1 << depth, -1).sum(1))
        split = load[buckets] > bucket_bytes
        if not split.any():
            break
        doubled = 2 * np.repeat(buckets, 2)
        doubled[1::2] += split
        buckets = np.unique(doubled, return_inverse=True)[1]
    return buckets


def bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of the leading BITMAP_BITS bits of all keys; its size is fixed."""
    place = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    bits = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    for row in keys.groupBy(F.shiftright(place, 15).alias("part")).agg(
            F.bitmap_construct_agg(place.bitwiseAND(32767)).alias("bits")).collect():
        bits[row["part"] << 12:row["part"] + 1 << 12] = np.frombuffer(row["bits"], np.uint8)
    return bits


def filed(texts: DataFrame, repeated: np.ndarray, buckets: np.ndarray) -> DataFrame:
    """The index: (bucket, key, text, keep_id, n) of `texts` (doc_id, key, text) with a repeated key.

    Equal texts of one Arrow batch are filed as one entry with their smallest doc_id and
    their number, so that a text found in a third of all documents does not fill its bucket.
    """
    depth = len(buckets).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("key").to_numpy().view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
            known = repeated[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1
            entries = pa.Table.from_batches([batch.filter(pa.array(known.astype(bool)))]).group_by(
                ["key", "text"]).aggregate([("doc_id", "min"), ("doc_id", "count", pa.compute.CountOptions(mode="all"))])
            keys = entries["key"].to_numpy().view(np.uint64)
            entries = entries.add_column(0, "bucket", pa.array(
                buckets[(keys >> np.uint64(64 - DEEPEST)) >> np.uint64(DEEPEST - depth)], pa.int32()))
            yield from entries.rename_columns(["bucket", "key", "text", "keep_id", "n"]).to_batches()

    entries = texts.mapInArrow(run, "bucket int, key long, text binary, keep_id long, n long")
    return saved(entries.repartitionById(int(buckets.max()) + 1, F.col("bucket")).sortWithinPartitions("key"))


def classes(index: DataFrame) -> DataFrame:
    """CLASSES of texts found in more than one row, from the files of the index, each read by its owner."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, chain = None, []  # the different texts with this key: bytes, smallest doc_id, number of rows

        def settled():
            return [(key, hashlib.sha256(text).hexdigest(), keep_id, n) for text, keep_id, n in chain if n > 1]

        def result(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                names=["key", "text_sha256", "keep_id", "group_size"])

        for batch in batches:
            done = []
            for one, text, keep_id, n in zip(*(batch.column(name) for name in ("key", "text", "keep_id", "n"))):
                if one.as_py() != key:
                    done += settled()
                    key, chain = one.as_py(), []
                text, keep_id, n = text.as_py(), keep_id.as_py(), n.as_py()
                for link in chain:
                    if link[0] == text:
                        link[1:] = min((one for one in (link[1], keep_id) if one is not None), default=None), link[2] + n
                        break
                else:
                    chain.append([text, keep_id, n])
            yield result(done)
        yield result(settled())

    return index.mapInArrow(run, CLASSES)


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = 64) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of `docs` (doc_id, text).

    Texts are equal when they are identical with every run of ASCII white space as one
    space; a null text is an empty one. Of equal texts, `keep_id` is the smallest doc_id, and
    the row that has it is kept. Rows that share a doc_id and a text are all marked
    alike, but each counts in `group_size`. A null doc_id is kept only where all of its group are
    null. `text_sha256` is that of the text with single spaces. Other columns are not read.
    Fewer `key_bits` than 64 only lengthen the chains; the result stays the same.
    """
    text = with_single_spaces(F.col("text"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    key = text_key(F.col("text"), key_bits).alias("key")
    rows = saved(texts.select("doc_id", key, F.sha2("text", 256).alias("text_sha256"),
                              F.octet_length("text").alias("size")))
    repeated = saved(rows.groupBy("key").agg(F.count("*").alias("n"), F.max("size").alias("size"))
                     .where("n > 1").select("key", "size"))
    loads = dict(repeated.groupBy(F.shiftrightunsigned("key", 64 - DEEPEST).cast("int")).agg(F.sum("size") + 1).collect())
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = directory(loads, min(bucket_bytes, sum(loads.values()) // tasks))
    index = filed(texts.select("doc_id", key, F.col("text").cast("binary")), bitmap(repeated), buckets)
    found = rows.join(saved(classes(index)), ["key", "text_sha256"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of the documents table stands for each text, and which rows stay."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
