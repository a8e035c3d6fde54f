"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar import schema
from tallystar.plain_sql import read_plain_sql

INPUT_TABLES = (
    *schema.STAR_TABLES,
    schema.CURRENT_EXPORT,
    schema.LEGACY_EXPORT,
    schema.DELIVERED_FILES,
    schema.STAGED_FACTS,
    schema.STAGED_MEMBERS,
)


def create_arrow_table(
    spark_schema: StructType, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are set to null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.fieldNames(), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_dataframe(
    spark: SparkSession,
    spark_schema: StructType | str,
    rows: Iterable[Mapping | Sequence],
) -> DataFrame:
    spark_schema = (
        StructType.fromDDL(spark_schema)
        if isinstance(spark_schema, str)
        else spark_schema
    )
    return spark.createDataFrame(create_arrow_table(spark_schema, rows), spark_schema)


def make_raw_rows(*responses: Mapping) -> list[dict]:
    """Build raw export rows numbered in input order, defaulting to country "Aland" and batch 1."""
    return [
        {"row_no": row_no, "batch_no": 1, "country": "Aland", **row}
        for row_no, row in enumerate(responses, 1)
    ]


def create_raw_dataframe(spark: SparkSession, *responses: Mapping) -> DataFrame:
    return create_dataframe(
        spark, schema.CURRENT_EXPORT.schema, make_raw_rows(*responses)
    )


def write_tables(data_dir: Path, **rows: Iterable[Mapping | Sequence]) -> str:
    """Write rows, keyed by table name, to Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table.schema, rows.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    ]


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first, with timestamps converted to epoch microseconds."""
    return _sort_nulls_first(
        _arrow_to_tuples((rows.select(*columns) if columns else rows).toArrow())
    )


def _sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(statement: str, data_dir: str, columns: Sequence[str]) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        result = pa.table(connection.sql(statement))
    assert sorted(result.column_names) == sorted(columns)
    return _sort_nulls_first(_arrow_to_tuples(result.select(columns)))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match, comparing floats with a relative tolerance. Both inputs must be sorted."""

    def values_match(left: object, right: object) -> bool:
        return (
            math.isclose(left, right, rel_tol=1e-9)
            if type(left) is type(right) is float
            else left == right
        )

    rows_match = len(actual) == len(expected) and all(
        all(map(values_match, *row_pair)) for row_pair in zip(actual, expected)
    )
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert (
        rows_match
    ), f"unexpected: {list(unexpected)[:3]}\nmissing: {list(missing)[:3]}"


def assert_matches_sql(rows: DataFrame, query_name: str, data_dir: str) -> None:
    assert_same_rows(
        collect_sorted_tuples(rows),
        run_sql(read_plain_sql(query_name), data_dir, rows.columns),
    )


def technologies(answer: str | None) -> frozenset[str]:
    return frozenset(item.strip(" ") for item in (answer or "").split(";")) - {""}
