"""Helpers for building small tables and comparing results."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, timedelta
from io import StringIO
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from oddtape.tables import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
}

CLOSES_SCHEMA = "market string, ticker string, date date, close double"
RETURNS_SCHEMA = "market string, ticker string, date date, daily_variation_pct double"


def day(offset: int) -> date:
    """Return the date `offset` days after a fixed Monday."""
    return date(2026, 3, 2) + timedelta(offset)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [field.strip().rsplit(" ", 1) for field in schema.split(",")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.table(
        {
            name: pa.array(column, _ARROW_TYPES[data_type])
            for (name, data_type), column in zip(fields, columns, strict=True)
        }
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    quoted_schema = ", ".join(
        "`{}` {}".format(*field.strip().rsplit(" ", 1)) for field in schema.split(",")
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), quoted_schema)


def write_input_file(source: Path, table: Table, rows: Iterable[Sequence]) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = source / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(table.schema, rows), table_dir / file_name)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as row tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_records(selected_df)), key=_sort_key
    )


def group_records(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return dict(groups)


def index_by_ticker_day(rows: Iterable[dict]) -> dict[tuple, dict]:
    """Index rows by (ticker, date), which must be a unique key."""
    return {key: row for key, (row,) in group_records(rows, "ticker", "date").items()}


def project(rows: Iterable[dict], columns: Sequence[str]) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def run_sql(source: Path | str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_rows_equal(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 0.0,
) -> None:
    """Assert that rows match in any order. Doubles may differ by rounding error or `tolerance`."""
    datasets = [
        collect_records(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    assert len(datasets[0]) == len(datasets[1])
    float_columns = {
        name for row in datasets[0] for name in row if isinstance(row[name], float)
    }

    def row_sort_key(row: dict) -> list:
        return _sort_key(
            [row[name] for name in sorted(row, key=lambda c: (c in float_columns, c))]
        )

    for actual_row, expected_row in zip(
        *(sorted(rows, key=row_sort_key) for rows in datasets)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), (actual_row, expected_row)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(values: Sequence) -> list:
    return [(0, 0) if v is None else (2, 0) if v != v else (1, v) for v in values]


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if previous is None else spark.conf.set(key, previous)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, with the final operator first."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def fail_once(func: Callable, should_fail: Callable[..., bool]) -> Callable:
    """Wrap `func` to raise `OSError` on the first call whose positional arguments satisfy `should_fail`."""
    failed = []

    def wrapper(*args, **kwargs):
        if not failed and should_fail(*args):
            failed.append(True)
            raise OSError("made-up outage")
        return func(*args, **kwargs)

    return wrapper
