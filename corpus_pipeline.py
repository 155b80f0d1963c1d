"""A corpus pipeline for language-model training: from raw documents to clean, encoded text.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last return
the columns of `docs`. The stages run in the order of STAGES, each on what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import decontamination, line_dedup, sentence_pieces, simhash, toxicity
from linetally.llm.batches import read_table, tokenizer_path
from linetally.session import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a model trained on the labels table scores as toxic."""
    labels = read_table(spark, tables_dir, "labels")
    model = toxicity.learn(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.remove_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deletes later copies of repeated line runs from the texts; every document keeps its row."""
    return line_dedup.remove_repeated_lines(docs, runs_column=None)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark table."""
    return decontamination.remove_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes the texts: (doc_id, piece_ids, text), the text as the pieces decode to it."""
    return sentence_pieces.encode_and_decode(docs, tokenizer_path(sentence_pieces.MODEL_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; what each one keeps is saved once for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
