"""Quality rules learned as a decision list: ordered conjunctions of thresholds that reject a text.

Rules are learned one after the other from labelled text statistics. Each is
grown on two thirds of the rows that earlier rules leave, condition by condition,
then pruned on the last third. The result is an ordered Spark conditional expression
that a person can read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.batches import read_table
from linetally.session import saved

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Statistics that the learned rules may test, each independent of a text's length or the length itself.
FEATURES = {
    "length": "double(n_words)",
    "mean_word_chars": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "duplicate_lines_per_word": "try_divide(n_dup_lines, n_words)",
    "repeated_share": "try_divide(n_repeat_words, n_words)",
    "upper_case_share": "try_divide(n_upper, word_chars)",
    "digit_share": "try_divide(n_digits, word_chars)",
    "distinct_share": "try_divide(n_distinct_words, n_words)",
}


@dataclass(frozen=True)
class Condition:
    """A threshold on one statistic."""

    feature: str
    above: bool
    limit: float

    def column(self) -> Column:
        return F.col(self.feature) > self.limit if self.above else F.col(self.feature) <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    """Whether a row meets every condition of a rule; a null statistic meets none."""
    met = F.lit(True)
    for condition in rule:
        met = met & condition.column()
    return F.coalesce(met, F.lit(False))


def characters_of(text: Column, characters: str) -> Column:
    """How many of a text's characters are among `characters`."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of REPEAT_WINDOW words that the array holds twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    windows = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at + 1, F.lit(REPEAT_WINDOW))))

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda window, at: F.struct(
            window.alias("window"), at.alias("at"))))

        def repeats(ordered: Column) -> Column:
            twice = F.filter(ordered, lambda one, at: (one["window"] == F.get(ordered, at - 1)["window"])
                             | (one["window"] == F.get(ordered, at + 1)["window"]))
            return F.sort_array(F.transform(twice, lambda one: one["at"]))

        def union(places: Column) -> Column:
            return F.aggregate(F.transform(places, lambda place, at: F.least(
                F.coalesce(F.get(places, at + 1) - place, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW))),
                F.lit(0), lambda total, length: total + length)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            bound(bound(ordered, repeats), union))

    return F.when(F.size(words) > REPEAT_WINDOW, bound(windows, covered)).otherwise(0)


def bound(value: Column, use) -> Column:
    """`use(value)` with `value` computed once per row however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every row of `docs` (doc_id, text).

    Words are runs of characters other than ASCII white space. A null text has no
    words. Repeated rows each give a row; other columns are not read.
    """
    text = F.col("text")
    words = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", F.filter(F.split(F.translate(text, WHITE_SPACE, " " * 6), " "), lambda word: word != ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.translate(text, WHITE_SPACE, "")),
        "n_symbols": characters_of(text, SYMBOLS),
        "n_dup_lines": bound(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_upper": characters_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_digits": characters_of(text, "0123456789"),
        "n_distinct_words": F.size(F.array_distinct("words")),
    }
    return words.select("doc_id", *(count.cast("long").alias(name) for name, count in counts.items()))


def base_failed() -> Column:
    """The fixed rule: too few words, or too large a share of repeated ones."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def gain(bad: float, good: float, all_bad: float, all_good: float) -> float:
    """Information gained on the bad rows when a condition keeps `bad` and `good` of all rows."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def learn_rules(labelled: DataFrame, steps: int = 24, max_rules: int = 8, max_conditions: int = 3,
                min_precision: float = 0.8) -> list[Rule]:
    """A decision list that finds the bad rows of `labelled` (doc_id, FEATURES, bad as 0 or 1).

    Thresholds are taken from `steps` quantiles of each statistic. A rule is kept
    when at least `min_precision` of the rows it covers in the pruning third are bad;
    learning ends with the first rule that is not. All counts are Spark aggregates;
    the driver sees at most one row for each quantile of each statistic.
    """
    names = list(FEATURES)
    quantiles = labelled.agg(*(F.percentile_approx(name, [i / steps for i in range(steps + 1)]).alias(name)
                               for name in names)).first()
    limits = {name: sorted({limit for limit in quantiles[name] or () if not math.isnan(limit)}) for name in names}
    growing = F.pmod(F.xxhash64("doc_id"), F.lit(3)) < 2
    rules: list[Rule] = []

    def best_condition(rows: DataFrame) -> tuple[float, Condition | None]:
        """The condition that gains most on these rows."""
        place = {name: sum(((F.col(name) > limit).cast("int") for limit in limits[name]), F.lit(0)) for name in names}
        counted = (rows.select("bad", F.explode(F.array(*(F.struct(
            F.lit(name).alias("name"), F.when(F.col(name).isNotNull(), place[name]).alias("place"))
            for name in names))).alias("one"))
            .groupBy("one.name", "one.place").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect())
        bad_rows = sum(row["bad"] for row in counted if row["name"] == names[0])
        all_rows = sum(row["n"] for row in counted if row["name"] == names[0])
        best: tuple[float, Condition | None] = (0.0, None)
        for name in names:
            rows_at = {row["place"]: (row["bad"], row["n"]) for row in counted if row["name"] == name}
            for at, limit in enumerate(limits[name], 1):
                for above in (True, False):
                    chosen = [counts for place, counts in rows_at.items()
                              if place is not None and (place >= at) == above]
                    bad, rows_in = sum(one[0] for one in chosen), sum(one[1] for one in chosen)
                    gained = gain(bad, rows_in - bad, bad_rows, all_rows - bad_rows)
                    if gained > best[0] + 1e-9:
                        best = gained, Condition(name, above, limit)
        return best

    while len(rules) < max_rules:
        left = labelled
        for rule in rules:
            left = left.where(~covers(rule))
        rule: Rule = ()
        while len(rule) < max_conditions:
            gained, condition = best_condition(left.where(growing & covers(rule)))
            if condition is None:
                break
            rule += (condition,)
        if not rule:
            break
        prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
        held = left.where(~growing).agg(*(F.sum(covers(prefix).cast("int") * value).alias(f"{kind}{at}")
                                          for at, prefix in enumerate(prefixes)
                                          for kind, value in (("bad", F.col("bad")), ("n", F.lit(1))))).first()
        worth = [((held[f"bad{at}"] or 0) / (held[f"n{at}"] or 1), held[f"bad{at}"] or 0) for at in range(len(prefixes))]
        best = max(range(len(prefixes)), key=lambda at: (2 * worth[at][0] - 1) * math.sqrt(worth[at][1]))
        if worth[best][0] < min_precision:
            break
        rules.append(prefixes[best])
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The rules in order as one conditional expression: the number of the first that fits, else null."""
    if not rules:
        return F.lit(None).cast("int")
    chosen = F.when(covers(rules[0]), 1)
    for number, rule in enumerate(rules[1:], 2):
        chosen = chosen.when(covers(rule), number)
    return chosen


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every row of `docs` (doc_id, text), by rules learned from `labels` (doc_id, quality).

    quality 0 marks a bad text, 1 a good one; other labels are ignored. `kept` is false
    when the fixed rule fails or a learned rule fits; `rule` then names the learned one.
    The statistics are saved once, so each text is read once.
    """
    statistics = saved(text_statistics(docs)).withColumns(
        {name: F.expr(value) for name, value in FEATURES.items()})
    bad = labels.where(F.col("quality").isin(0, 1)).select("doc_id", (1 - F.col("quality")).alias("bad"))
    rules = learn_rules(saved(statistics.join(bad, "doc_id").select("doc_id", "bad", *FEATURES)))
    number = verdict(rules)
    texts = F.array(*(F.lit(" and ".join(map(str, rule))) for rule in rules)) if rules else F.array(F.lit(""))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", base_failed().alias("base_failed"),
        (~base_failed() & number.isNull()).alias("kept"), F.get(texts, number - 1).alias("rule"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts on the documents table, learned from its labels."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
