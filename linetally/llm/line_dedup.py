"""Deleting later copies of line runs that repeat across or within documents.

The lines of a document are a sequence of line numbers. Prefix doubling names
runs of lines: the name of a run of 2k lines is made from the names of its halves,
so runs are equal exactly when their names are. Suffixes that begin with the same
name form one interval of the corpus's suffix array with a common prefix of at least
that run. The first run of an interval stays; the lines of all later ones go.

Names are hashes, not ranks: a document doubles its names by itself, without a
sort of the whole corpus in each round, and one grouping by name at the end
brings the intervals together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.batches import read_table
from linetally.session import saved

WHITE_SPACE = " \t\n\x0b\f\r"
MIN_WORDS = 4


def word_count(line: Column) -> Column:
    """How many words a line has: runs of characters other than ASCII white space."""
    return F.size(F.filter(F.split(F.translate(line, WHITE_SPACE, " " * 6), " "), lambda word: word != ""))


def line_sequences(docs: DataFrame) -> DataFrame:
    """(place, lines, n_lines) of every row of `docs` (doc_id, version, text).

    `place` orders documents by doc_id, null ones last. `lines` holds the lines with a
    word: their position, name (a hash) and number of words.
    """
    lines = F.transform(F.split("text", "\n"), lambda line, at: F.struct(
        at.alias("at"), F.xxhash64(line).alias("name"), word_count(line).alias("words")))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    return docs.select(place.alias("place"), F.filter(lines, lambda line: line["words"] > 0).alias("lines"),
                       F.size(F.split("text", "\n")).alias("n_lines"))


def named_runs(sequences: DataFrame, min_words: int) -> DataFrame:
    """(name, place, start, end): the shortest runs of `min_words` words that begin or end at each line.

    A longer repeated run is covered by such runs inside it. They have at most
    `min_words` lines, so doubling stops there. `start` and `end` are positions among all
    lines, end exclusive; lines without a word go with the line before them.
    """
    levels = min_words.bit_length()
    named = sequences.withColumn("names0", F.transform("lines", lambda line: line["name"]))
    for level in range(1, levels):
        half = F.col(f"names{level - 1}")
        named = named.withColumn(f"names{level}", doubled(half, 1 << level - 1))

    def run(at: Column, length: Column, words: Column) -> Column:
        name = F.lit(None).cast("long")
        for level in range(levels):
            names, size = F.col(f"names{level}"), 1 << level
            name = F.when(length >= size, F.xxhash64(F.get(names, at), F.get(names, at + length - size), length)) \
                .otherwise(name) if level else F.xxhash64(F.get(names, at), F.get(names, at), length)
        end = F.coalesce(F.get("lines", at + length)["at"], F.col("n_lines"))
        return F.when(words >= min_words, F.struct(name.alias("name"), F.get("lines", at)["at"].alias("start"),
                                                   end.alias("end")))

    def reach(lines: Column) -> Column:
        """Lines and words of the shortest part of `lines`, from its first on, with `min_words` words."""
        return F.aggregate(lines, F.struct(F.lit(0).alias("length"), F.lit(0).alias("words")), lambda done, line: F.when(
            done["words"] >= min_words, done).otherwise(F.struct(
                (done["length"] + 1).alias("length"), (done["words"] + line["words"]).alias("words"))))

    def onward(line: Column, at: Column) -> Column:
        return bound(reach(F.slice("lines", at + 1, F.lit(min_words))),
                     lambda part: run(at, part["length"], part["words"]))

    def backward(line: Column, at: Column) -> Column:
        first = F.greatest(at - min_words + 1, F.lit(0))
        return F.when(line["words"] < min_words, bound(
            reach(F.reverse(F.slice("lines", first + 1, at - first + 1))),
            lambda part: run(at - part["length"] + 1, part["length"], part["words"])))

    runs = F.concat(F.transform("lines", onward), F.transform("lines", backward))
    return (named.select("place", F.explode(F.array_distinct(F.array_compact(runs))).alias("run"))
            .select("run.name", "place", "run.start", "run.end"))


def doubled(names: Column, length: int) -> Column:
    """Names of runs twice as long as the given ones, which have `length` lines."""
    return F.transform(names, lambda name, at: F.xxhash64(name, F.get(names, at + length)))


def bound(value: Column, use) -> Column:
    """`use(value)` with `value` computed once however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def later_copies(runs: DataFrame) -> DataFrame:
    """(place, removed): the positions of all lines in a run that has an earlier copy.

    A copy within the same document counts from where it no longer overlaps the first one.
    The first copies are saved before the join: Spark can split the copies of a very common
    line over several tasks only when the other side is not grouped in the same stage.
    """
    first = saved(runs.groupBy("name").agg(
        F.count("*").alias("copies"), F.min(F.struct("place", "start", "end")).alias("first"))
        .where("copies > 1").drop("copies"))
    copies = runs.join(first, "name").where(
        (F.col("place") != F.col("first.place")) | (F.col("start") >= F.col("first.end")))
    return copies.groupBy("place").agg(F.collect_set(F.struct("start", "end")).alias("runs")).select(
        "place", F.array_distinct(F.flatten(F.transform(
            "runs", lambda run: F.sequence(run["start"], run["end"] - 1)))).alias("removed"))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, runs_column: str | None = "removed_runs") -> DataFrame:
    """`docs` (doc_id, text and any other columns) without later copies of repeated line runs.

    A run is one or more lines in a row with at least `min_words` words together. Its first
    copy, by doc_id and then position, stays. Adds the column `runs_column`, unless it is None: the maximal runs
    removed from the row as structs of start and end line (end exclusive). A document made of copies
    keeps its row with an empty text; a null text stays null. Equal rows count as one
    document and are treated alike; a null doc_id comes after all others.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text").where("text is not null")
    removed = later_copies(named_runs(line_sequences(texts), min_words)).select(
        F.col("place.doc_id").alias("removed_from"), F.col("place.version").alias("removed_version"), "removed")
    rows = docs.select(F.struct(*docs.columns).alias("document"))  # keeps its columns apart from those joined
    text = F.col("document.text")
    joined = rows.join(removed, F.col("document.doc_id").eqNullSafe(F.col("removed_from"))
                       & (F.xxhash64(text) == F.col("removed_version")), "left")
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    text = F.when(F.col("removed").isNull(), text).otherwise(
        bound(lines, lambda lines: F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")))

    def edges(step: int) -> Column:
        return F.sort_array(F.array_except("removed", F.transform("removed", lambda at: at + step)))

    runs = F.coalesce(F.zip_with(edges(1), edges(-1), lambda start, last: F.struct(
        start.alias("start"), (last + 1).alias("end"))), F.array().cast("array<struct<start:int,end:int>>"))
    result = joined.select("document", text.alias("left"), runs.alias("runs"))
    return result.select(*(F.col("left" if name == "text" else f"document.{name}").alias(name)
                           for name in docs.columns if name != runs_column),
                         *([F.col("runs").alias(runs_column)] if runs_column else []))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the table without its later copies of repeated line runs."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
