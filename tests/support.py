"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from datetime import datetime, timezone
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.inputs import INPUT_SCHEMAS


def at(text: str) -> datetime:
    """Parse ``MM-DD hh:mm`` as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=timezone.utc)


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(spark, rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


class InputTables:
    """A directory of Parquet input tables, exposed as DuckDB views."""

    def __init__(self, data_dir: Path):
        self.dir = str(data_dir)

    @cached_property
    def _database(self):
        connection = duckdb.connect()
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{self.dir}/{name}.parquet'"
            )
        return connection

    def execute(self, sql: str) -> None:
        self._database.execute(sql)

    def sql(self, sql: str) -> pa.Table:
        return pa.table(self._database.sql(sql))

    def rows(self, sql: str) -> list[tuple]:
        return as_tuples(self.sql(sql))


def write_tables(data_dir: Path, rows_by_table: dict) -> InputTables:
    """Write all input tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return InputTables(data_dir)


def as_tuples(result) -> list[tuple]:
    """Convert the rows of a DataFrame, Arrow table or list to tuples, preserving order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in result
    ]


def _to_multiset(result) -> Counter:
    def normalize_value(value):
        return f"{round(value, 10) + 0.0:.9g}" if isinstance(value, float) else value

    return Counter(tuple(map(normalize_value, row)) for row in as_tuples(result))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared to nine significant digits."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including full scan details."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
