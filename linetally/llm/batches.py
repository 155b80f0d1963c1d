"""Running Python over the Arrow batches of a DataFrame, and reading the corpus tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 1_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The parquet table `name` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def values(column: pa.Array) -> list:
    """The values of a column; lists of integers are converted in bulk, which is much faster."""
    if not (pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type)) or column.values.null_count:
        return column.to_pylist()
    numbers, ends = column.values.to_numpy(), column.offsets.to_pylist()
    return [numbers[start:end].tolist() if valid else None
            for start, end, valid in zip(ends, ends[1:], column.is_valid().to_pylist())]


def map_batches(rows: DataFrame, start: Callable[[], Callable[[dict[str, list]], dict[str, list]]],
                schema: str) -> DataFrame:
    """Applies a function over columns to `rows`, ROWS_AT_ONCE or fewer at a time; it returns lists or Arrow arrays.

    `start` runs once in each task and returns that function, so a model or a
    cache is set up once and lives as long as its task. Spark's batches are cut up
    because Python objects take several times the memory of Arrow's columns.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in (whole.slice(first, ROWS_AT_ONCE) for whole in batches
                      for first in range(0, whole.num_rows, ROWS_AT_ONCE)):
            columns = apply({name: values(column) for name, column in zip(batch.schema.names, batch.columns)})
            yield pa.RecordBatch.from_arrays([
                column.cast(field.type) if isinstance(column := columns[field.name], pa.Array) else pa.array(column, field.type)
                for field in arrow], schema=arrow)

    return rows.mapInArrow(run, schema)


class Remembered(dict):
    """Values of a function of one key, computed once per key; it forgets all of them beyond `limit` keys."""

    def __init__(self, function: Callable, limit: int = 500_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value
