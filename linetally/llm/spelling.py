"""Grouping spelling variants: rare words that are one edit away from a much commoner word.

One edit changes at most one of two parts of a word that do not overlap. So each word
gives two chunks, its first and its last half, and the word it is compared with gives its
positional grams of that length. One of the chunks is among them: the first half at the same
place, or the last half moved by the difference in length, at most one place. Thousands of
words can share a half. The half that holds the edit therefore gives two chunks in the same
way, and words meet where both a half and one of these quarters agree. Words that meet are
then compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.session import saved

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10


def words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, word): every run of `min_length` or more letters in `docs` (doc_id, text), A-Z in lower case.

    Letters are those of LETTERS. Each occurrence gives a row; null texts give none.
    """
    found = docs.select("doc_id", F.explode(F.regexp_extract_all(
        "text", F.lit(f"[{LETTERS}]{{{int(min_length)},}}"), F.lit(0))).alias("word"))
    return found.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", UPPER, LOWER))
                            .otherwise(F.col("word")))


def meeting_places(length: Column) -> Column:
    """Hashes of the pairs of a half and a quarter that a word shares with one of `length` characters, one edit away.

    Parts before the edit count from the start of both words, parts after it from their end.
    """
    half, quarter = F.floor(length / 2).cast("int"), F.floor(length / 4).cast("int")
    parts = ((half + quarter, F.lit(0)), (half, quarter), (quarter, half), (F.lit(0), half + quarter))
    return F.array(*(F.xxhash64(F.left("word", before), F.right("word", after), F.lit(number))
                     for number, (before, after) in enumerate(parts)))


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n, other, other_n): pairs of words of `counts` (word, n) exactly one edit apart, both ways round.

    A word gives four rows for its own chunks and at most twelve for its grams, however long it is.
    """
    length = F.length("word")
    grams = F.array_distinct(F.concat(*(meeting_places(length + more) for more in (-1, 0, 1))))
    one = counts.select("word", "n", F.explode(meeting_places(length)).alias("place"))
    other = counts.select(F.explode(grams).alias("place"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return one.join(other, "place").where(
        (F.abs(length - F.length("other")) <= 1) & (F.levenshtein("word", "other", 1) == 1)
    ).select("word", "n", "other", "other_n").distinct()


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of the distinct words of `words` (word, one row per occurrence).

    Words shorter than `min_length` characters or found less than `min_count` times do not
    count; nulls neither. Two words are near when one inserted, deleted or replaced character
    tells them apart. `form` is the near word found most often (of equal ones the first in
    code-point order) if it is found at least `ratio` times as often as the word, else null.
    `root` is where following forms from the word ends. An empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    counts = saved(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= min_count))
    best = near_words(counts).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    form = -F.col("best.less") >= ratio * F.col("n")
    near = saved(best.select("word", "n_near", F.when(form, F.col("best.other")).alias("form"),
                             F.when(form, -F.col("best.less")).alias("form_n")))
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by `ratio` with each step to a form, so paths are short; each round doubles what is followed.
    steps = math.log(counts.agg(F.max("n")).first()[0] or 1, ratio)
    while steps > 1:
        roots = saved(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        steps /= 2
    return counts.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        "form_n")
