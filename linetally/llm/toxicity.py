"""Toxicity scores from sentences, learned from labels of whole documents.

A document is a bag of sentences and counts as toxic when at least one of them
is. Each sentence gets a probability from its words, and the document the
noisy-or of them, 1 - product(1 - p). Training fits the word weights through that
formula from document labels alone, so the sentences that make a document
toxic can be named although no sentence was ever labelled.

Some labels have no cause in the text. Training therefore allows every document a
small chance, the leak, of a toxic label without a toxic sentence; otherwise harmless
words would have to explain such labels. Scores leave the leak out.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.batches import Remembered, map_batches, read_table

TOXIC_SCORE = 0.7
SENTENCE = re.compile(r"[^.!?\n]+")


def features(word: str, buckets: int) -> tuple[int, ...]:
    """The weights a word uses: one for itself and one for its stem, which its inflected forms share.

    Only letters and digits count, in lower case; the stem is the first four. Both are hashed.
    """
    plain = "".join(filter(str.isalnum, word.lower()))
    if not plain:
        return ()
    return zlib.crc32(plain.encode()) % buckets, zlib.crc32(f"{plain[:4]}-".encode()) % buckets


@dataclass(frozen=True)
class SentenceModel:
    """Word weights and bias of a sentence's log-odds of being toxic; `buckets` floats, whatever the corpus."""

    weights: np.ndarray
    bias: float

    def log_odds(self, text: str, weight: dict[str, float]) -> list[tuple[float, int, int]]:
        """(log-odds, start, end) of every sentence of a text; `weight` remembers the weights of words."""
        return [(self.bias + sum(map(weight.__getitem__, set(match[0].split()))), *match.span())
                for match in SENTENCE.finditer(text)]


def word_weights(model: SentenceModel) -> dict[str, float]:
    """The weight of each word, looked up as it is asked for."""
    return Remembered(lambda word: float(sum(model.weights[one] for one in features(word, len(model.weights)))))


def noisy_or(log_odds: list[float]) -> float:
    """The probability that at least one sentence is toxic; 0 without sentences."""
    clean = sum(-max(z, 0.0) - math.log1p(math.exp(-abs(z))) for z in log_odds)
    return -math.expm1(clean)


def train(documents: list[tuple[list[list[int]], int]], buckets: int, steps: int = 200,
          min_documents: int = 10, decay: float = 2e-5, leak: float = 0.05, toxic_weight: float = 3.0,
          shrinkage: float = 0.01) -> SentenceModel:
    """Fits a SentenceModel to (features of each sentence, label) pairs by gradient descent through the noisy-or.

    Features found in fewer than `min_documents` documents get no weight, and each step moves
    weights towards zero by `shrinkage`. `leak` is the chance of a positive label without a toxic
    sentence. Positive documents are the rarer ones and count `toxic_weight` times. Without a
    positive or without a negative document, every sentence gets the share of positive ones.
    """
    toxic = np.array([label for _, label in documents], dtype=float)
    if not 0 < toxic.sum() < len(toxic):
        share = min(max(toxic.mean() if len(toxic) else 0.0, 1e-6), 1 - 1e-6)
        return SentenceModel(np.zeros(buckets, np.float32), math.log(share / (1 - share)))
    sentences = [(number, words) for number, (bag, _) in enumerate(documents) for words in bag]
    sentence_doc = np.array([number for number, _ in sentences])
    word_sentence = np.repeat(np.arange(len(sentences)), [len(words) for _, words in sentences])
    words = np.fromiter((word for _, bag in sentences for word in bag), np.int64, len(word_sentence))

    pairs = np.unique(sentence_doc[word_sentence] * buckets + words)
    common = np.bincount(pairs % buckets, minlength=buckets) >= min_documents
    kept = common[words]
    words, word_sentence = words[kept], word_sentence[kept]

    parameters = np.zeros(buckets + 1)  # the last one is the bias
    parameters[-1] = -6.0
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        odds = parameters[-1] + np.bincount(word_sentence, parameters[words], len(sentences))
        doubt = np.bincount(sentence_doc, np.logaddexp(0, odds), len(documents))  # -log P(clean)
        clean = (1 - leak) * np.exp(-np.clip(doubt, 1e-9, 500))
        slope = np.where(toxic == 1, -toxic_weight * clean / (1 - clean), 1.0)
        push = slope[sentence_doc] / (1 + np.exp(-odds)) / len(documents)
        gradient = np.append(np.bincount(words, push[word_sentence], buckets), push.sum())
        gradient[:-1] += decay * parameters[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        parameters -= 0.15 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        parameters[:-1] = np.sign(parameters[:-1]) * np.maximum(np.abs(parameters[:-1]) - shrinkage, 0)
    return SentenceModel(parameters[:-1].astype(np.float32), float(parameters[-1]))


def training_rows(docs: DataFrame, labels: DataFrame, max_documents: int, max_chars: int) -> DataFrame:
    """(text, toxic) of the labelled documents a model learns from.

    They are a fixed pseudo-random choice of at most `max_documents` labelled ids, less
    those without a document and those of texts beyond `max_chars` characters. Each id
    gives one row: of several labels the toxic one counts, of several texts the one
    with the smallest hash. What the caller collects is thus bounded whatever the tables hold.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    return (docs.select("doc_id", "text").where(F.length("text") <= max_chars)
            .join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic")
            .agg(F.min_by("text", F.struct(F.xxhash64("text"), "text")).alias("text")).select("text", "toxic"))


def learn(docs: DataFrame, labels: DataFrame, buckets: int = 1 << 18, max_documents: int = 5_000,
          max_chars: int = 10_000) -> SentenceModel:
    """Trains on a bounded choice of labelled documents (see `training_rows`), on the driver.

    `docs` has doc_id and text, `labels` has doc_id and toxic (0 or 1; other values are ignored).
    """
    known = Remembered(lambda word: features(word, buckets))
    rows = training_rows(docs, labels, max_documents, max_chars).collect()
    bags = [([sorted({one for word in sentence.split() for one in known[word]})
              for sentence in SENTENCE.findall(row["text"])], row["toxic"]) for row in rows]
    return train(bags, buckets)


def score(docs: DataFrame, model: SentenceModel, threshold: float = TOXIC_SCORE) -> DataFrame:
    """(doc_id, score, predicted, toxic_sentences) of every row of `docs` (doc_id, text).

    `predicted` is 1 from `threshold` on. `toxic_sentences` lists start, end
    (characters, end exclusive) and score of each sentence that is likelier toxic
    than not. A null or empty text has no sentence and scores 0. Repeated rows
    each give a row; other columns are not read.
    """
    def start():
        weight = word_weights(model)

        def apply(rows):
            odds = [model.log_odds(text or "", weight) for text in rows["text"]]
            return {"doc_id": rows["doc_id"],
                    "score": [noisy_or([z for z, _, _ in bag]) for bag in odds],
                    "toxic_sentences": [[{"start": first, "end": last, "score": noisy_or([z])}
                                         for z, first, last in bag if z > 0] for bag in odds]}
        return apply

    scored = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start,
                         "doc_id long, score double, toxic_sentences array<struct<start:int,end:int,score:double>>")
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
                         "toxic_sentences")


def remove_toxic(docs: DataFrame, model: SentenceModel, threshold: float = TOXIC_SCORE) -> DataFrame:
    """`docs` (text and any other columns) without the rows that score `threshold` or more; null texts stay."""
    weight = None

    @F.pandas_udf("double")
    def document_score(texts: pd.Series) -> pd.Series:
        nonlocal weight
        weight = weight or word_weights(model)
        return texts.map(lambda text: noisy_or([z for z, _, _ in model.log_odds(text or "", weight)]))

    return docs.where(document_score("text") < threshold)


def held_out(doc_id) -> Column:
    """Whether a document's label is kept from training, to measure the scores: one in three, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the documents table by a model trained on the labels that are not held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                     "score", "predicted", "toxic_sentences")
