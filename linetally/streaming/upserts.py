"""A keyed totals table that streaming jobs upsert into after every micro-batch.

Plain parquet has no MERGE, so the table is kept as a change log: batch N
appends the new values of the keys it changed to `<table>/batch_id=N`, and
the current table is, for every key, its row from the latest batch that
touched it. A batch that Structured Streaming replays after a failure reads
the same input offsets against the same saved state, so it appends rows equal
to the ones it wrote before (or completes a write cut short); "latest row per
key" reads the same totals either way, and nothing is ever deleted. Together
with the stream's checkpoint this makes each input row count exactly once.

A table that is to grow for months is compacted between two batches (`CompactedTable`). The current
rows are written to a hidden folder, which appears under its final name in one step as
`<table>/_compacted/through=N`. Readers take the newest such folder and the batches after N,
so they see either the old files or the new ones, and each key once. A stop in between
leaves the old files in force, and a replayed batch up to N is not read again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.folders import folder_names, publish, remove_folder

BATCH_COLUMN = "batch_id"
COMPACTED, THROUGH = "_compacted", "through="


def write_changes(changes: DataFrame, table: str, batch_id: int) -> str:
    """Stores one batch's changed rows and returns their folder; a replay of the batch appends the same rows again."""
    folder = f"{table.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}"
    changes.write.mode("append").parquet(folder)
    return folder


def change_log(spark: SparkSession, table: str) -> DataFrame:
    """The changed rows of every batch; those of compacted batches come from the newest compacted folder."""
    table = table.rstrip("/")
    compacted = [int(name.removeprefix(THROUGH)) for name in folder_names(spark, f"{table}/{COMPACTED}") if name.startswith(THROUGH)]
    if not compacted:
        return spark.read.parquet(table)
    through = max(compacted)
    rows = spark.read.parquet(f"{table}/{COMPACTED}/{THROUGH}{through}").withColumn(BATCH_COLUMN, F.lit(through).cast("bigint"))
    return rows.unionByName(spark.read.schema(rows.schema).parquet(table).where(F.col(BATCH_COLUMN) > through))


def current_rows(spark: SparkSession, table: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The table's current content: each key's row from the latest batch that changed it.

    A partially aggregated max_by per key, so even a key changed by every
    batch costs one row per task in the shuffle. Rows a replayed batch wrote
    twice are equal, so either one is the answer. Before the first batch the
    table does not exist yet; given its `schema`, that reads as no rows.
    """
    try:
        log = change_log(spark, table)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in (*keys, BATCH_COLUMN)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact(spark: SparkSession, table: str, keys: Sequence[str], snapshot: str) -> None:
    """Writes the current content as a new table at `snapshot`, for readers that want one file set."""
    current_rows(spark, table, keys).write.mode("errorifexists").parquet(snapshot)


class CompactedTable:
    """Stores the batches of one run of a stream and compacts the table after every `every` of them.

    What a compaction replaces is removed when the next one is done, so that readers that began
    before it can finish. Only folders that this run made itself are removed: after a restart, the
    files of earlier runs are no longer read, but stay until someone clears them away.
    """

    def __init__(self, table: str, keys: Sequence[str], every: int):
        if every < 1:
            raise ValueError("a table is compacted after one batch or more")
        self.table, self.keys, self.every = table.rstrip("/"), keys, every
        self.in_force, self.replaced = [], []  # folders of this run

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        earlier = f"{BATCH_COLUMN}={batch_id}" in folder_names(spark, self.table)
        folder = write_changes(changes, self.table, batch_id)
        if not earlier:
            self.in_force.append(folder)
        if (batch_id + 1) % self.every == 0 and f"{THROUGH}{batch_id}" not in folder_names(spark, f"{self.table}/{COMPACTED}"):
            self.compact(spark, batch_id)

    def compact(self, spark: SparkSession, through: int) -> None:
        """Puts the current rows in the place of all batches up to `through`."""
        written = f"{self.table}/{COMPACTED}/_{uuid.uuid4().hex}"
        current_rows(spark, self.table, self.keys).write.parquet(written)
        target = f"{self.table}/{COMPACTED}/{THROUGH}{through}"
        publish(spark, written, target)
        for folder in self.replaced:
            remove_folder(spark, folder)
        self.replaced, self.in_force = self.in_force, [target]
