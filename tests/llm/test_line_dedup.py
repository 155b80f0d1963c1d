"""Removal of repeated line runs against brute force on small invented rows."""

from __future__ import annotations

import random

from linetally.llm.line_dedup import later_copies, remove_repeated_lines


def brute_force(texts, min_words):
    """Positions removed from each text, found by comparing every run with every earlier one."""
    rows = []
    for text in texts:
        lines = [] if text is None else text.split("\n")
        filled = [at for at, line in enumerate(lines) if line.split()]
        rows.append((lines, filled))
    firsts, removed = {}, [set() for _ in texts]
    for number, (lines, filled) in enumerate(rows):
        for i in range(len(filled)):
            for j in range(i + 1, len(filled) + 1):
                run = [lines[at] for at in filled[i:j]]
                counts = [len(line.split()) for line in run]
                if sum(counts) < min_words or (j - i > 1 and min(sum(counts[1:]), sum(counts[:-1])) >= min_words):
                    continue
                end = filled[j] if j < len(filled) else len(lines)
                first = firsts.setdefault(tuple(run), (number, end))
                if first[0] < number or filled[i] >= first[1]:
                    removed[number].update(range(filled[i], end))
    return removed


def test_equals_brute_force_on_short_lines(spark):
    choice = random.Random(11)
    lines = ["a", "b", "c d", "e f g", "one two three four", "", " ", "é ü", "five six seven eight nine"]
    for min_words in (1, 4, 6):
        texts = [None, "", "\n"] + ["\n".join(choice.choices(lines, k=choice.randrange(12))) for _ in range(60)]
        docs = spark.createDataFrame([(n, "kept", text) for n, text in enumerate(texts)],
                                     "doc_id long, removed string, text string")
        found = {row["doc_id"]: row for row in remove_repeated_lines(docs, min_words).collect()}
        expected = brute_force(texts, min_words)
        for number, text in enumerate(texts):
            gone = {at for run in found[number]["removed_runs"] for at in range(run["start"], run["end"])}
            seen_later = [n for n in range(number) if texts[n] == text]
            assert seen_later or gone == expected[number], (text, min_words)
            assert found[number]["removed"] == "kept"
            if text is not None:
                left = [line for at, line in enumerate(text.split("\n")) if at not in gone]
                assert found[number]["text"] == "\n".join(left)


def test_copies_lose_their_text_and_equal_rows_stay(spark):
    text = "first line of some words\n\nsecond line of some words"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (3, "other words on a line\n" + text)],
                                 "doc_id long, text string")
    found = sorted(remove_repeated_lines(docs).collect(), key=lambda row: row["doc_id"] or 9)
    assert [row["text"] for row in found] == [text, text, "", "other words on a line", ""]
    assert [[tuple(run) for run in row["removed_runs"]] for row in found] == [[], [], [(0, 3)], [(1, 4)], [(0, 3)]]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_an_existing_column_of_that_name_stays(spark):
    docs = spark.createDataFrame([(1, "a b c d e", 3), (2, "a b c d e", 4)], "doc_id long, text string, removed_runs int")
    kept = remove_repeated_lines(docs, runs_column=None)
    assert sorted(map(tuple, kept.collect())) == [(1, "a b c d e", 3), (2, "", 4)]


def test_copies_of_a_very_common_line_are_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        runs = spark.range(0, 200_000, numPartitions=16).selectExpr(
            "if(id % 10 < 9, 7, id % 1000) as name", "named_struct('unnamed', false, 'doc_id', id, 'version', id) as place",
            "0 as start", "1 as end")
        removed = later_copies(runs)
        assert len(removed.collect()) == 200_000 - len({7 if n % 10 < 9 else n % 1000 for n in range(200_000)})
        assert "skew=true" in removed._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
